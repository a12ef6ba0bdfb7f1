"""CSV files with unknown columns, stored as one table with inferred types.

A column's type is the first of boolean, bigint, double and string that fits
all its fields, as pandas would choose it.  Whether a type fits is a yes or no for
each field, so it can be gathered hour by hour and put together for the whole
table: files are read once to learn the types and once to store the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.typing import integer_text, is_missing
from tidemark.session import checkpoint_dir
from tidemark.sources import storage
from tidemark.sources.csv_files import csv_columns, read_hour_csvs

HOUR = "hour_path"
#: A decimal number with spaces around it, and the characters that tell it from an integer.
NUMBER_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
FRACTION_SIGNS = ".eE"
#: What is gathered about a column: missing fields, fields, and fields that each type fits.
EVIDENCE = ("missing", "fields", "booleans", "integers", "numbers", "fractions")


def field_kind(text: Column) -> Column:
    """The one thing that a field is: missing, boolean, integer, fraction, digits (too many for an integer) or text.

    Only one pattern is searched, as patterns take most of the time.
    """
    fraction = reduce(or_, [F.contains(text, F.lit(sign)) for sign in FRACTION_SIGNS])
    number = F.when(fraction, "fraction").when(F.btrim(text, F.lit(" ")).try_cast("bigint").isNotNull(), "integer").otherwise("digits")
    return (F.when(is_missing(text), "missing").when(text.rlike(NUMBER_TEXT), number)
            .when(F.lower(text).isin("true", "false"), "boolean").otherwise("text"))


def evidence(kind: Column) -> Column:
    """Counts that decide the type of a column of field kinds, over whatever rows are aggregated; sums of them decide it for all."""
    numbers = kind.isin("integer", "fraction", "digits")
    counts = (kind == "missing", kind != "missing", kind == "boolean", kind == "integer", numbers, kind == "fraction")
    return F.struct(*[F.count_if(c).alias(name) for name, c in zip(EVIDENCE, counts, strict=True)])


def fitting_type(seen: dict[str, Column]) -> Column:
    """The first type that fits all fields; a column without any is double."""
    fits = {"boolean": seen["booleans"], "bigint": seen["integers"]}
    kind = F.when(seen["fields"] == 0, F.lit("double"))
    for name, fitting in fits.items():
        kind = kind.when(fitting == seen["fields"], F.lit(name))
    return kind.when((seen["numbers"] == seen["fields"]) & (seen["fractions"] > 0), F.lit("double")).otherwise(F.lit("string"))


def column_types(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per hour and column of text ``rows``: its place, the type that fits the hour, the one that fits all, missing fields.

    Every task reduces its fields to one row for each hour and column before
    they are shuffled.  Fields are judged one a row: code for all columns at
    once would grow too long to be compiled.
    """
    fields = rows.select(HOUR, F.posexplode(F.array(*[F.col(quoted(c)) for c in columns])).alias("place", "field"))
    seen = (fields.select(HOUR, (F.col("place") + 1).alias("position"), field_kind(F.col("field")).alias("kind"))
            .groupBy(HOUR, "position").agg(evidence(F.col("kind")).alias("seen")))
    listed = seen.select(HOUR, F.element_at(F.array(*map(F.lit, columns)), F.col("position")).alias("column_name"), "position", "seen.*")
    totals = listed.groupBy("position").agg(*[F.sum(e).alias(e) for e in EVIDENCE])
    table = totals.select("position", fitting_type({e: F.col(e) for e in EVIDENCE}).alias("table_type"))
    return listed.join(table, "position").select(
        HOUR, "column_name", "position", fitting_type({e: F.col(e) for e in EVIDENCE}).alias("file_type"), "table_type",
        F.col("missing").alias("n_missing"))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def typed(text: Column, kind: str) -> Column:
    """A field as its column's type; missing ones are NULL, and strings stay as they are."""
    there = F.when(~is_missing(text), text)
    return {"boolean": F.lower(there) == "true", "bigint": integer_text(there),
            "double": F.btrim(there, F.lit(" ")).cast("double"), "string": there}[kind]


def store_inferred(spark: SparkSession, paths: Sequence[str] | str, table_path: str) -> DataFrame:
    """Store headed CSV files of hour folders as one typed table, partitioned by hour; report each hour's column types.

    All files must have the same header.  Every column and row is kept, and
    hours that are stored again are replaced.
    """
    checkpoint_dir(spark)
    columns = csv_columns(spark, paths)
    rows = read_hour_csvs(spark, paths, columns)
    report = column_types(rows, columns).checkpoint()
    kinds = {r["column_name"]: r["table_type"] for r in report.select("column_name", "table_type").distinct().collect()}
    stored = rows.select(HOUR, *[typed(F.col(quoted(c)), kinds.get(c, "string")).alias(c) for c in columns])
    storage.write_partitions(stored, table_path, [HOUR], gather=False)  # a file's rows are of one hour and in one task
    return report

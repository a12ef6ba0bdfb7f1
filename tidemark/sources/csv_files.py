"""Headed CSV files in hour folders (``.../yyyy/MM/dd/HH/data.csv``).

Fields are read as text, exactly as written: doubled quotes unescape,
quoted fields may span lines, and no white space is trimmed.  Typing is left
to :func:`tidemark.plans.hourly.typed_rows`, which applies pandas' missing
value tokens and the 64-bit integer rule.  The hour of a row is the folder
its file sits in, recovered from the file path; listing only the wanted hour
folders reads nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOUR_IN_PATH = r"([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/[^/]+$"


def hour_paths(root: str, hours: Sequence[str], file_name: str = "data.csv") -> list[str]:
    """File paths of the named hours under ``root``."""
    return [f"{root.rstrip('/')}/{hour}/{file_name}" for hour in hours]


def _reader(spark: SparkSession):
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE"))


def csv_columns(spark: SparkSession, paths: Sequence[str] | str) -> list[str]:
    """Column names in the header of the first of the files."""
    return _reader(spark).csv(list(paths) if not isinstance(paths, str) else paths).columns


def read_hour_csvs(spark: SparkSession, paths: Sequence[str] | str,
                   columns: Sequence[str] = ("name", "value")) -> DataFrame:
    """Read headed CSV files as text columns plus ``hour_path`` taken from each file's folder.

    A line with fewer fields than columns has NULL in the missing ones.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = _reader(spark).schema(schema).csv(list(paths) if not isinstance(paths, str) else paths)
    # Searching the whole path would take longer than parsing the row.
    hour = F.regexp_extract(F.substring_index(F.col("_metadata.file_path"), "/", -5), HOUR_IN_PATH, 1)
    return rows.select(F.when(hour != "", hour).alias("hour_path"), *[F.col(f"`{c.replace('`', '``')}`") for c in columns])

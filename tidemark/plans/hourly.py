"""Hourly rows: typing, counts and completeness checks.

An hourly batch is the lines of one ``data.csv`` in a Seoul-time folder
``yyyy/MM/dd/HH``.  Rows are typed as a pandas CSV read would type them:
missing-value tokens become NULL and ``value`` must be a 64-bit integer text;
rows whose value fails are kept apart with a reason rather than coerced.
Counts are per (name, value) with names compared byte for byte.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import timekeys as tk
from tidemark.functions.typing import integer_reject_reason, integer_text, missing_to_null
from tidemark.operators.ordering import with_global_position
from tidemark.sources.csv_files import read_hour_csvs
from tidemark.sources.tables import read_table

HOURS_TO_READ = ("2025/03/20/09", "2025/03/20/10", "2025/04/01/00")
SPAN_FIRST_HOUR = "2025/03/12/00"
SPAN_LAST_HOUR = "2025/04/10/23"
LATE_AFTER_MINUTES = 60
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def hourly_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hourly_rows")


def typed_rows(raw: DataFrame) -> DataFrame:
    """Raw hourly lines with typed ``name`` and ``value`` and a ``reason`` for invalid rows."""
    value = F.col("value")
    return raw.select(
        "row_id", "hour_path",
        missing_to_null(F.col("name")).alias("name"),
        integer_text(value).alias("value"),
        value.alias("value_text"),
        integer_reject_reason(value).alias("reason"),
        "landed_at",
    )


def typed_hour_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Valid rows of hourly ``data.csv`` files as ``hour_path, name, value``, typed like stored hourly lines."""
    value = F.col("value")
    return (read_hour_csvs(spark, paths).where(integer_reject_reason(value).isNull())
            .select("hour_path", missing_to_null(F.col("name")).alias("name"), integer_text(value).alias("value")))


def valid_rows(raw: DataFrame) -> DataFrame:
    return typed_rows(raw).where(F.col("reason").isNull())


def counted_rows(raw: DataFrame) -> DataFrame:
    """Valid rows with both fields present: the rows that counts are made of."""
    return valid_rows(raw).where(F.col("name").isNotNull() & F.col("value").isNotNull())


def count_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def seoul_day_of_hour(hour_path) -> F.Column:
    return F.regexp_replace(F.substring(hour_path, 1, 10), "/", "")


# -- jobs over a table folder ---------------------------------------------------

def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed hourly rows: missing tokens as NULL, value as a 64-bit integer."""
    return valid_rows(hourly_rows(spark, base_dir)).select("row_id", "hour_path", "name", "value")


def csv_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly rows whose value text is not a 64-bit integer, with the reason."""
    typed = typed_rows(hourly_rows(spark, base_dir))
    return typed.where(F.col("reason").isNotNull()).select(
        "row_id", "hour_path", "name", "value_text", "reason")


def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (name, value) across all hours."""
    return count_by(counted_rows(hourly_rows(spark, base_dir)), ["name", "value"])


def sorted_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The overall counts with their 1-based position in (name, value) order."""
    return with_global_position(group_count(spark, base_dir), ["name", "value"], "pos")


def daily_group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per Seoul day and (name, value); a day is its hours' folder date."""
    rows = counted_rows(hourly_rows(spark, base_dir)).withColumn(
        "day", seoul_day_of_hour(F.col("hour_path")))
    return count_by(rows, ["day", "name", "value"])


def hour_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour: rows, valid rows, distinct valid names and the arrival range."""
    typed = typed_rows(hourly_rows(spark, base_dir))
    valid = F.col("reason").isNull()
    return typed.groupBy("hour_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(valid).alias("n_valid"),
        F.count_distinct(F.when(valid, F.col("name"))).alias("n_names"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def hour_partition_scan(spark: SparkSession, base_dir: str,
                        hours: Sequence[str] = HOURS_TO_READ) -> DataFrame:
    """Raw rows of the named hours only; the key filter is pushed into the scan."""
    return hourly_rows(spark, base_dir).where(F.col("hour_path").isin(*hours))


def late_hourly_rows(spark: SparkSession, base_dir: str,
                     late_after_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Rows that landed more than an hour after their Seoul hour ended."""
    raw = hourly_rows(spark, base_dir)
    hour_end = tk.hour_path_start_micros(F.col("hour_path")) + F.lit(tk.MICROS_PER_HOUR)
    late_by = F.unix_micros("landed_at") - hour_end
    return (raw.select("row_id", "hour_path", "landed_at", late_by.alias("_late"))
            .where(F.col("_late") > F.lit(late_after_minutes * tk.MICROS_PER_MINUTE))
            .select("row_id", "hour_path", "landed_at",
                    tk.floor_div(F.col("_late"), tk.MICROS_PER_MINUTE).alias("lateness_minutes")))


def hour_calendar(spark: SparkSession, first_hour: str, last_hour: str) -> DataFrame:
    """Every ``yyyy/MM/dd/HH`` key from ``first_hour`` to ``last_hour``, both included."""
    bounds = spark.createDataFrame([(first_hour, last_hour)], "first string, last string")
    hours = F.sequence(tk.hour_path_start(F.col("first")), tk.hour_path_start(F.col("last")),
                       F.expr("INTERVAL 1 HOUR"))
    return bounds.select(F.explode(hours).alias("_h")).select(tk.hour_key(F.col("_h")).alias("hour_path"))


def missing_hours(spark: SparkSession, base_dir: str, first_hour: str = SPAN_FIRST_HOUR,
                  last_hour: str = SPAN_LAST_HOUR) -> DataFrame:
    """Hours of the expected span that no hourly row belongs to."""
    seen = hourly_rows(spark, base_dir).select("hour_path").distinct()
    return hour_calendar(spark, first_hour, last_hour).join(seen, "hour_path", "left_anti")


def to_local_time(spark: SparkSession, base_dir: str, zone: str = tk.SEOUL) -> DataFrame:
    """Each row's arrival instant as Seoul wall-clock time."""
    raw = hourly_rows(spark, base_dir)
    return raw.select("row_id", tk.to_local_time(F.col("landed_at"), zone).alias("landed_local"))


def time_keys(spark: SparkSession, base_dir: str, zone: str = tk.SEOUL) -> DataFrame:
    """Day, hour-path and run-stamp keys of each row's arrival time in Seoul."""
    local = tk.to_local_time(F.col("landed_at"), zone)
    return hourly_rows(spark, base_dir).select(
        "row_id", tk.day_key(local).alias("day_key"), tk.hour_key(local).alias("hour_key"),
        tk.run_stamp(local).alias("run_stamp"))


@F.pandas_udf(T.StringType())
def name_normal_form(names: pd.Series) -> pd.Series:
    """NFC form, trimmed of ASCII white space at both ends, lower-cased."""
    def normal(name):
        if name is None:
            return None
        return unicodedata.normalize("NFC", name).strip("\t\n\x0b\x0c\r ").lower()
    return names.map(normal)


def name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal forms shared by two or more distinct raw names.

    Names are first reduced to one row per distinct raw name, so the Python
    normalisation runs once per name, not once per row.
    """
    rows = valid_rows(hourly_rows(spark, base_dir)).where(F.col("name").isNotNull())
    per_name = rows.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    normal = per_name.withColumn("norm_name", name_normal_form(F.col("name")))
    grouped = normal.groupBy("norm_name").agg(
        F.count(F.lit(1)).alias("_n_names"),
        F.array_sort(F.collect_list("name")).alias("variants"),
        F.sum("n").cast("bigint").alias("n_rows"))
    return grouped.where(F.col("_n_names") >= 2).select("norm_name", "variants", "n_rows")


def approx_distinct_pairs(spark: SparkSession, base_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per hour, a HyperLogLog++ estimate of distinct (name, value) pairs."""
    rows = counted_rows(hourly_rows(spark, base_dir))
    pair = F.xxhash64(F.col("name"), F.col("value"))
    return rows.groupBy("hour_path").agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("est_pairs"))


def value_quantiles_approx(spark: SparkSession, base_dir: str,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per name, approximate median and 95th percentile of value (mergeable sketches)."""
    rows = counted_rows(hourly_rows(spark, base_dir))
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (rows.groupBy("name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def heavy_names_approx(spark: SparkSession, base_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Names holding at least ``share`` of the valid named rows, with their row counts.

    Counts are exact (a partial aggregate per task, then one shuffle of one
    row per distinct name), which is within any stated error.
    """
    rows = valid_rows(hourly_rows(spark, base_dir)).where(F.col("name").isNotNull())
    total = rows.count()
    per_name = rows.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.where(F.col("n") >= F.lit(share * total))
            .select("name", F.col("n").cast("double").alias("est_rows")))


ON_TIME_GRACE_HOURS = 2


def late_count_drift(spark: SparkSession, base_dir: str, grace_hours: int = ON_TIME_GRACE_HOURS) -> DataFrame:
    """Per hour, how far the counts known on time fall short of the final counts.

    A row is on time if it landed at most ``grace_hours`` after its Seoul
    hour ended.  ``n_final`` and ``n_on_time`` count the counted rows (valid,
    name and value present); ``pairs_changed`` counts the (name, value) pairs
    whose count grew after the cutoff, i.e. the lines of an hour's counts file
    written at the cutoff that later became stale.
    """
    rows = counted_rows(hourly_rows(spark, base_dir))
    deadline = tk.hour_path_start_micros(F.col("hour_path")) + F.lit((1 + grace_hours) * tk.MICROS_PER_HOUR)
    on_time = F.unix_micros("landed_at") <= deadline
    per_pair = rows.groupBy("hour_path", "name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(on_time).alias("n_on_time"))
    return per_pair.groupBy("hour_path").agg(
        F.sum("n").cast("bigint").alias("n_final"),
        F.sum("n_on_time").cast("bigint").alias("n_on_time"),
        (F.sum("n") - F.sum("n_on_time")).cast("bigint").alias("n_late"),
        F.count_if(F.col("n") != F.col("n_on_time")).alias("pairs_changed"))

"""Completion ledger jobs: pending days, hand-off delays and the downstream movie job.

A completion marker is a row ``(dataset, dt, marked_at)`` in a ledger table,
the table form of an empty ``<dt>/_DONE`` file.  Downstream work joins
against the ledger instead of polling for files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import timekeys as tk
from tidemark.functions.codes import is_calendar_day
from tidemark.operators.dimension import BEFORE_ALL_DAYS, DAY, MOVIE_ATTRS, MOVIE_KEY, daily_states
from tidemark.operators.enrich import fill_from_dimension
from tidemark.plans.dimension import feed_table
from tidemark.session import checkpoint_dir, run_dir
from tidemark.sources import storage
from tidemark.sources.tables import DIMENSION, MOVIE_OUTPUT, MOVIE_OUTPUT_COLUMNS, read_table, with_string_field

UPSTREAM = "dailyboxoffice"
DOWNSTREAM = "movies_after"
SCHEDULE_FIRST_DAY = "2024-01-01"
SCHEDULE_LAST_DAY = "2024-12-31"
WAIT_LIMIT_SECONDS = 3600

LEDGER_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("marked_at", T.TimestampType()),
])


def ledger_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "done_ledger")


def done_days(ledger: DataFrame, dataset: str) -> DataFrame:
    return ledger.where(F.col("dataset") == dataset).select(DAY).distinct()


def record_markers(spark: SparkSession, days: DataFrame, dataset: str, ledger_path: str) -> None:
    """Append one completion marker per day to a ledger table."""
    markers = days.select(F.lit(dataset).alias("dataset"), DAY,
                          F.current_timestamp().alias("marked_at"))
    markers.write.mode("append").parquet(ledger_path)


def day_calendar(spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
    """Every day from ``first_day`` to ``last_day`` (``yyyy-MM-dd``), both included, as ``yyyyMMdd``."""
    bounds = spark.createDataFrame([(first_day, last_day)], "first string, last string")
    days = F.sequence(F.to_date("first"), F.to_date("last"))
    return bounds.select(F.explode(days).alias("_d")).select(F.date_format("_d", "yyyyMMdd").alias(DAY))


def pending_partitions(spark: SparkSession, base_dir: str, dataset: str = UPSTREAM,
                       first_day: str = SCHEDULE_FIRST_DAY, last_day: str = SCHEDULE_LAST_DAY) -> DataFrame:
    """Days of the schedule's range that the ingest has not marked done yet."""
    done = done_days(ledger_table(spark, base_dir), dataset)
    return day_calendar(spark, first_day, last_day).join(done, DAY, "left_anti")


def handoff_lag(spark: SparkSession, base_dir: str,
                wait_limit_seconds: int = WAIT_LIMIT_SECONDS) -> DataFrame:
    """Per upstream-done day, the wait until the downstream marker and whether it timed out."""
    ledger = ledger_table(spark, base_dir)
    up = (ledger.where(F.col("dataset") == UPSTREAM).groupBy(DAY)
          .agg(F.min("marked_at").alias("upstream_at")))
    down = ledger.where(F.col("dataset") == DOWNSTREAM).select(DAY, F.col("marked_at").alias("_down"))
    waits = (up.join(down, DAY, "left").groupBy(DAY, "upstream_at")
             .agg(F.min(F.when(F.col("_down") >= F.col("upstream_at"), F.col("_down"))).alias("downstream_at")))
    lag = tk.floor_div(F.unix_micros("downstream_at") - F.unix_micros("upstream_at"), tk.MICROS_PER_SECOND)
    return waits.select(DAY, "upstream_at", "downstream_at", lag.alias("lag_seconds"),
                        (F.col("downstream_at").isNull() | (lag > wait_limit_seconds)).alias("timed_out"))


# -- downstream movie job --------------------------------------------------------------

def dimension_as_of_days(states: DataFrame, days: list[str], start: DataFrame | None = None) -> DataFrame:
    """The dimension on each of ``days``: for every key seen by then, its latest state.

    ``states`` are per-(key, day) states from :func:`daily_states`; each
    change opens a version that lasts until the key's next change.  ``start``
    (one row per key) is the dimension before the first of ``states``' days
    and opens a version for each of its keys.  A version is expanded only
    over the listed days it covers, so the work is the size of the output.
    ``days`` is a calendar list, bounded by the schedule.
    """
    versions = states.where("changed").drop("changed")
    if start is not None:
        before = start.select(MOVIE_KEY, *MOVIE_ATTRS).withColumn(DAY, F.lit(BEFORE_ALL_DAYS))
        versions = versions.unionByName(before)
    nxt = F.lead(DAY).over(Window.partitionBy(MOVIE_KEY).orderBy(DAY))
    versions = versions.withColumn("_until", nxt)
    calendar = F.array(*[F.lit(d) for d in sorted(days)])
    covered = F.filter(calendar, lambda d: (d >= F.col(DAY)) & (F.col("_until").isNull() | (d < F.col("_until"))))
    return versions.select(MOVIE_KEY, *MOVIE_ATTRS, F.explode(covered).alias(DAY))


def run_movies_after(spark: SparkSession, feed: DataFrame, upstream_days: DataFrame, root: str,
                     start: DataFrame | None = None) -> DataFrame:
    """Build meta and movie outputs for every feed day the upstream marked done.

    Writes ``meta`` (the dimension as of each processed day) and ``movie``
    (that day's feed rows enriched from it), both partitioned by ``dt``, then
    appends a downstream marker per processed day to ``done``.  Returns the
    movie outputs read back.  ``start``, when given, is the dimension folded
    over every feed day before ``feed``'s first day (one row per key), so
    ``feed`` need only hold the days after it.
    """
    days = [r[DAY] for r in feed.select(DAY).distinct().join(upstream_days, DAY, "left_semi").collect()]
    meta_path, movie_path, done_path = f"{root}/meta", f"{root}/movie", f"{root}/done"
    if days:
        checkpoint_dir(spark)
        states = daily_states(feed, start=start).checkpoint(eager=True)
        facts = feed.where(F.col(DAY).isin(*days)).select(*MOVIE_OUTPUT_COLUMNS)
        movies = fill_from_dimension(facts, states.drop("changed"), extra_keys=[DAY])
        storage.write_partitions(dimension_as_of_days(states, days, start), meta_path, [DAY])
        storage.write_partitions(movies, movie_path, [DAY])
        processed = spark.createDataFrame([(d,) for d in days], f"{DAY} string")
        record_markers(spark, processed, DOWNSTREAM, done_path)
    return read_movie_outputs(spark, root)


def read_movie_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Movie outputs of every processed day under a downstream job's root folder."""
    movie_path = f"{root}/movie"
    if not storage.path_exists(spark, movie_path):
        return spark.createDataFrame([], MOVIE_OUTPUT)
    return storage.read_parquet(spark, movie_path, MOVIE_OUTPUT).select(*MOVIE_OUTPUT_COLUMNS)


def movies_after_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downstream job: per upstream-done feed day, store the meta and enriched movie outputs."""
    upstream = done_days(ledger_table(spark, base_dir), UPSTREAM)
    return run_movies_after(spark, feed_table(spark, base_dir), upstream, run_dir(spark, "movies_after_job"))


def read_meta_outputs(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_parquet(spark, f"{root}/meta", with_string_field(DIMENSION, DAY))


def ledger_anomalies(spark: SparkSession, base_dir: str, first_day: str = SCHEDULE_FIRST_DAY,
                     last_day: str = SCHEDULE_LAST_DAY) -> DataFrame:
    """Completion markers that deserve a look, per (dataset, day), with the issues found.

    Issues: ``repeated`` (the day was marked more than once),
    ``downstream_without_upstream`` (a downstream marker with no ingest
    marker for the day) and ``outside_schedule`` (the day is not a calendar
    day of the schedule's range).
    """
    ledger = ledger_table(spark, base_dir)
    per_day = ledger.groupBy("dataset", DAY).agg(
        F.count(F.lit(1)).alias("n_markers"), F.min("marked_at").alias("first_marked_at"),
        F.max("marked_at").alias("last_marked_at"))
    upstream = done_days(ledger, UPSTREAM).withColumn("_has_upstream", F.lit(True))
    first, last = first_day.replace("-", ""), last_day.replace("-", "")
    in_schedule = is_calendar_day(F.col(DAY)) & F.col(DAY).between(first, last)
    issues = F.array_compact(F.array(
        F.when(F.col("n_markers") > 1, F.lit("repeated")),
        F.when((F.col("dataset") == DOWNSTREAM) & F.col("_has_upstream").isNull(),
               F.lit("downstream_without_upstream")),
        F.when(~in_schedule, F.lit("outside_schedule"))))
    return (per_day.join(upstream, DAY, "left")
            .select("dataset", DAY, "n_markers", "first_marked_at", "last_marked_at", issues.alias("issues"))
            .where(F.size("issues") > 0))

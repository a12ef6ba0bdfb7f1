"""Movie dimension jobs: fold, build, daily create-or-append, backfill and change views.

The dimension holds one row per ``movieCd`` with the greatest value each
attribute has been given (see :mod:`tidemark.operators.dimension`).  These
jobs read the stored snapshot (``meta_snapshot``) and the refined daily feed
(``daily_feed``) of a table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dimension import (
    DAY, MOVIE_ATTRS, MOVIE_KEY, changes_against, daily_states, merge_dimension,
    new_keys_per_day, reduce_greatest,
)
from tidemark.plans.dimension_store import DimensionStore
from tidemark.session import run_dir
from tidemark.sources import storage
from tidemark.sources.tables import DIMENSION, read_table, with_string_field

RUN_DAY = "20240615"
BUILD_DAY = "20240630"
BACKFILL_FIRST_DAY = "20240101"
BACKFILL_LAST_DAY = "20241231"
BACKFILL_DAYS_PER_RUN = 92

DIM_COLUMNS = [MOVIE_KEY, *MOVIE_ATTRS]


def feed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_feed")


def meta_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "meta_snapshot")


def day_batch(feed: DataFrame, day: str) -> DataFrame:
    """One day's feed rows projected to the dimension columns (the daily job's batch)."""
    return feed.where(F.col(DAY) == day).select(*DIM_COLUMNS)


def build_dimension(feed: DataFrame, day: str) -> DataFrame:
    """The dimension folded from every feed day up to and including ``day``."""
    return reduce_greatest(feed.where(F.col(DAY) <= day), [MOVIE_KEY], MOVIE_ATTRS)


# -- folds ----------------------------------------------------------------------

def dimension_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored dimension with the whole feed folded in."""
    return merge_dimension(meta_table(spark, base_dir), feed_table(spark, base_dir))


def meta_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored dimension reduced to one row per movie."""
    return reduce_greatest(meta_table(spark, base_dir), [MOVIE_KEY], MOVIE_ATTRS)


def dimension_build(spark: SparkSession, base_dir: str, day: str = BUILD_DAY) -> DataFrame:
    """Build and store the meta output for ``day`` from all feed days up to it."""
    out = run_dir(spark, "dimension_build") + "/meta"
    dim = build_dimension(feed_table(spark, base_dir), day)
    storage.write_partitions(dim.withColumn(DAY, F.lit(day)), out, [DAY])
    stored = storage.read_parquet(spark, out, with_string_field(DIMENSION, DAY))
    return stored.where(F.col(DAY) == day).select(*DIM_COLUMNS)


def variant_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (day, movie) gathering the attribute each request variant carries."""
    out = run_dir(spark, "variant_merge") + "/merged"
    merged = reduce_greatest(feed_table(spark, base_dir), [DAY, MOVIE_KEY], MOVIE_ATTRS)
    storage.write_partitions(merged, out, [DAY])
    stored = storage.read_parquet(spark, out, with_string_field(DIMENSION, DAY))
    return stored.select(DAY, *DIM_COLUMNS)


def duplicate_meta_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys stored more than once, with their row count and distinct attribute pairs."""
    versions = meta_table(spark, base_dir).groupBy(*DIM_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(MOVIE_KEY).agg(F.sum("n").cast("bigint").alias("n_rows"),
                                              F.count(F.lit(1)).alias("n_versions"))
    return per_key.where(F.col("n_rows") > 1)


def dimension_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """New movies and changed attributes that folding the whole feed brings."""
    return changes_against(meta_table(spark, base_dir), feed_table(spark, base_dir))


def dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's attribute pair after every feed day that changed it."""
    states = daily_states(feed_table(spark, base_dir), start=meta_table(spark, base_dir))
    return states.where("changed").select(MOVIE_KEY, F.col(DAY).alias("valid_from"), *MOVIE_ATTRS)


def new_movies_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed day, movies never seen before and the dimension's size after the day."""
    return new_keys_per_day(feed_table(spark, base_dir),
                            known=meta_table(spark, base_dir).select(MOVIE_KEY))


def growth_check(spark: SparkSession, base_dir: str, day: str = RUN_DAY) -> DataFrame:
    """Row counts of previous dimension, batch and merge, with the strict growth predicate.

    One aggregation over the tagged union gives all three counts; the merge's
    row count is its number of distinct keys, NULL counting as one key.
    """
    prev = meta_table(spark, base_dir).select(MOVIE_KEY, F.lit(0).alias("_src"))
    batch = day_batch(feed_table(spark, base_dir), day).select(MOVIE_KEY, F.lit(1).alias("_src"))
    counts = prev.unionByName(batch).agg(
        F.count_if(F.col("_src") == 0).alias("n_previous"),
        F.count_if(F.col("_src") == 1).alias("n_batch"),
        (F.count_distinct(MOVIE_KEY)
         + F.coalesce(F.max(F.col(MOVIE_KEY).isNull().cast("int")), F.lit(0))).alias("n_merged"))
    return counts.select(
        "n_previous", "n_batch", F.col("n_merged").cast("bigint").alias("n_merged"),
        ((F.col("n_merged") > F.col("n_previous")) & (F.col("n_merged") > F.col("n_batch")))
        .alias("is_valid"))


# -- stored dimension jobs --------------------------------------------------------

def movie_meta_job(spark: SparkSession, base_dir: str, day: str = RUN_DAY) -> DataFrame:
    """Daily job on a store holding the snapshot: back up, merge the day, report, overwrite."""
    store = DimensionStore(spark, run_dir(spark, "movie_meta_job"))
    store.install(meta_table(spark, base_dir))
    store.run_day(day_batch(feed_table(spark, base_dir), day), day)
    return store.read_current()


def movie_meta_create(spark: SparkSession, base_dir: str, day: str = RUN_DAY) -> DataFrame:
    """Create mode: a new store starts from the day's feed rows as they are."""
    store = DimensionStore(spark, run_dir(spark, "movie_meta_create"))
    store.run_day(day_batch(feed_table(spark, base_dir), day), day)
    return store.read_current()


def snapshot_backup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the stored dimension to the store's backup and read the copy back."""
    store = DimensionStore(spark, run_dir(spark, "snapshot_backup"))
    storage.write_table(meta_table(spark, base_dir).select(*DIM_COLUMNS), store.backup_path)
    return store.read_backup()


def parquet_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the stored dimension whole with its fold over the feed, keeping a backup."""
    store = DimensionStore(spark, run_dir(spark, "parquet_overwrite"))
    store.install(meta_table(spark, base_dir))
    previous = store.previous_generation()
    store.replace(merge_dimension(previous, feed_table(spark, base_dir)))
    return store.read_current()


def movie_meta_backfill(spark: SparkSession, base_dir: str, first_day: str = BACKFILL_FIRST_DAY,
                        last_day: str = BACKFILL_LAST_DAY,
                        days_per_run: int = BACKFILL_DAYS_PER_RUN) -> DataFrame:
    """Catch the stored dimension up over a range of days; returns each day's growth report."""
    store = DimensionStore(spark, run_dir(spark, "movie_meta_backfill"))
    store.install(meta_table(spark, base_dir))
    store.backfill(feed_table(spark, base_dir), first_day, last_day, days_per_run)
    return store.read_reports()

"""Streaming feed jobs: folding into the stored dimension, enrichment and downstream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.dimension import DAY, MOVIE_ATTRS, MOVIE_KEY, merge_dimension, reduce_greatest
from tidemark.operators.enrich import fill_from_dimension
from tidemark.plans.dimension_store import DimensionStore
from tidemark.plans.ledger import DOWNSTREAM, UPSTREAM, run_movies_after
from tidemark.session import checkpoint_dir
from tidemark.sources import storage
from tidemark.sources.tables import DIMENSION, MOVIE_OUTPUT_COLUMNS
from tidemark.streaming.runner import with_trigger

GENERATIONS = f"number int, {DAY} string"


def fold_batch(store: DimensionStore, batch: DataFrame) -> None:
    """Fold one batch of feed rows into the stored dimension (backup, merge, replace).

    The greatest-value merge is idempotent, so a batch replayed after a
    restart leaves the dimension as it was.
    """
    previous = store.previous_generation()
    merged = merge_dimension(previous, batch, store.key, store.attrs).checkpoint(eager=True)
    store.replace(merged)


def start_incremental_dimension(feed_rows: DataFrame, store: DimensionStore, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Fold each arriving batch of feed rows into the stored dimension, one batch at a time."""
    checkpoint_dir(feed_rows.sparkSession)

    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_batch(store, batch.select(*store.columns))

    return with_trigger(feed_rows.writeStream.foreachBatch(fold)
                        .option("checkpointLocation", checkpoint), available_now).start()


def start_enrich_stream(feed_rows: DataFrame, dimension: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Enrich arriving feed rows from a static dimension; each output row is written once."""
    facts = feed_rows.select(*MOVIE_OUTPUT_COLUMNS)
    enriched = fill_from_dimension(facts, dimension)
    return with_trigger(enriched.writeStream.format("parquet").partitionBy(DAY)
                        .option("checkpointLocation", checkpoint).option("path", out_path),
                        available_now).start()


class FoldedFeed:
    """The feed folded per key up to a day, kept in two alternating folders.

    A new generation goes to the folder that the newest one does not use
    and is recorded only after its write completed, so the newest recorded
    generation is always whole, whatever stopped an earlier run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/generations"

    def newest(self) -> tuple[int, str | None]:
        """Number and last day of the newest generation; ``(0, None)`` before the first."""
        if not storage.path_exists(self.spark, self.log_path):
            return 0, None
        row = storage.read_parquet(self.spark, self.log_path, GENERATIONS).orderBy(F.desc("number")).first()
        return (row["number"], row[DAY]) if row else (0, None)

    def read(self, number: int) -> DataFrame:
        """Generation ``number``, which must be the newest or the one before it."""
        return storage.read_parquet(self.spark, f"{self.root}/state-{number % 2}", DIMENSION)

    def advance(self, feed: DataFrame, days: list[str]) -> None:
        """Fold in the feed days up to the last of ``days``, and those of ``days`` that came late.

        The greatest-value merge takes days in any order and more than once.
        """
        number, through = self.newest()
        target = max(days) if through is None else max(through, *days)
        if through is None:
            rows = feed.where(F.col(DAY) <= target).select(MOVIE_KEY, *MOVIE_ATTRS)
            folded = reduce_greatest(rows, [MOVIE_KEY], MOVIE_ATTRS)
        else:
            is_new = (F.col(DAY) > through) & (F.col(DAY) <= target)
            folded = merge_dimension(self.read(number), feed.where(is_new | F.col(DAY).isin(*days)),
                                     MOVIE_KEY, MOVIE_ATTRS)
        storage.write_table(folded, f"{self.root}/state-{(number + 1) % 2}")
        storage.write_table(self.spark.createDataFrame([(number + 1, target)], GENERATIONS), self.log_path, "append")


def start_movies_after_on_markers(markers: DataFrame, feed: DataFrame, root: str, checkpoint: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Run the downstream meta and movie outputs when a day's ingest marker arrives.

    A day already marked done downstream is never run again, so later
    markers for it and replayed batches trigger nothing; neither does a
    marker for a day without feed rows.  Each run starts from the newest
    folded generation and reads only the feed days after it, so a daily
    marker costs one day of feed, not the whole history.  A late upstream
    day, at or before that generation, gets its outputs from the feed's first
    day on and is folded into the generation, so later days know its movies.
    """
    spark: SparkSession = markers.sparkSession
    folded = FoldedFeed(spark, f"{root}/folded")
    done_path = f"{root}/done"

    def on_markers(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(F.col("dataset") == UPSTREAM).select(DAY).distinct()
        marked = feed.select(DAY).distinct().join(arrived, DAY, "left_semi")
        if storage.path_exists(spark, done_path):
            processed = spark.read.parquet(done_path).where(F.col("dataset") == DOWNSTREAM).select(DAY)
            marked = marked.join(processed, DAY, "left_anti")
        days = [r[DAY] for r in marked.collect()]
        if not days:
            return
        upstream_days = spark.createDataFrame([(d,) for d in days], f"{DAY} string")
        number, through = folded.newest()
        # Folded first: a day marked done downstream is then always part of the generation.
        folded.advance(feed, days)
        window = feed.where(F.col(DAY) <= max(days))
        if through is not None and min(days) > through:
            window = window.where(F.col(DAY) > through)
            run_movies_after(spark, window, upstream_days, root, start=folded.read(number))
        else:
            run_movies_after(spark, window, upstream_days, root)

    return with_trigger(markers.writeStream.foreachBatch(on_markers)
                        .option("checkpointLocation", checkpoint), available_now).start()

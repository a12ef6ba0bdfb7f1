"""Release of feed rows once they and their day's completion marker have arrived, whichever comes first.

Rows and markers come in one stream.  Both are kept with the number of the
batch that brought them, so a row is released by the later of two batches: its
own and that of its day's first marker.  A batch thus finds what it releases in
the stored tables alone, and gives the same rows when it runs again.  Rows that
wait for weeks lie in Parquet files, not in the memory of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.dimension import DAY
from tidemark.plans.ledger import UPSTREAM
from tidemark.sources.parts import PartsTable
from tidemark.sources.tables import DAILY_FEED, FEED_COLUMNS
from tidemark.streaming.runner import start_batches

_FEED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DAILY_FEED.fields)


def first_markers(markers: DataFrame) -> DataFrame:
    """The marker of each day that came first; later ones change nothing."""
    first = F.min(F.struct("batch", "marked_at")).alias("first")
    return markers.groupBy(DAY).agg(first).select(DAY, "first.marked_at", "first.batch")


class ReleaseTables:
    """Landed rows, first markers and released rows under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.landed = PartsTable(spark, f"{root}/landed", f"{_FEED}, batch bigint", order_by=[DAY])
        self.markers = PartsTable(spark, f"{root}/markers", f"{DAY} string, marked_at timestamp, batch bigint", first_markers)
        self.released = PartsTable(spark, f"{root}/released", f"{_FEED}, released_at timestamp", order_by=[DAY])

    def apply(self, batch: DataFrame, stream_id: str, number: int) -> None:
        """Store what a batch brought and release what it completes."""
        if self.released.has_batch(stream_id, number):
            return
        batch = batch.withColumn("batch", F.lit(number).cast("bigint")).persist()
        self.landed.append(batch.where("marked_at is null"), stream_id, number)
        self.markers.append(first_markers(batch.where("marked_at is not null")), stream_id, number)
        batch.unpersist()
        markers = self.markers.read()
        new_days = [r[DAY] for r in markers.where(F.col("batch") == number).select(DAY).collect()]  # calendar days
        rows = self.landed.read().where((F.col("batch") == number) | F.col(DAY).isin(new_days)).drop("batch")
        ready = rows.join(markers.drop("batch"), DAY).withColumn("released_at", F.greatest("loaded_at", "marked_at"))
        self.released.append(ready, stream_id, number)


def start_feed_release(feed: DataFrame, ledger: DataFrame, root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Release rows of the streaming ``feed`` by the completion markers of the streaming ``ledger``."""
    tables = ReleaseTables(feed.sparkSession, root)
    markers = ledger.where(F.col("dataset") == UPSTREAM).select(DAY, "marked_at")
    both = feed.select(*FEED_COLUMNS).unionByName(markers, allowMissingColumns=True)
    return start_batches(both, tables.apply, checkpoint, available_now)


def read_released(spark: SparkSession, root: str) -> DataFrame:
    return ReleaseTables(spark, root).released.read()

"""Streaming hourly jobs: typed ingest, on-time counts per hour and an upserted counts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import timekeys as tk
from tidemark.plans.hourly import typed_rows
from tidemark.sources.parts import PartsTable
from tidemark.streaming.runner import start_batches, with_trigger

GRACE_HOURS = 2
COUNT_KEYS = ["hour_path", "name", "value"]

COUNTS_SCHEMA = "hour_path string, name string, value bigint, count bigint, last_landed_at timestamp"


def start_typed_ingest(rows: DataFrame, typed_path: str, rejects_path: str, checkpoint: str,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Type landing hourly rows; append valid rows by hour and quarantine invalid ones.

    Both outputs are file sinks, whose commit log makes every row land once
    whatever the restarts.
    """
    typed = typed_rows(rows)
    valid = typed.where(F.col("reason").isNull()).select("row_id", "hour_path", "name", "value")
    rejects = typed.where(F.col("reason").isNotNull()).select(
        "row_id", "hour_path", "name", "value_text", "reason")
    q1 = with_trigger(valid.writeStream.format("parquet").partitionBy("hour_path")
                      .option("checkpointLocation", f"{checkpoint}/typed").option("path", typed_path),
                      available_now).start()
    q2 = with_trigger(rejects.writeStream.format("parquet")
                      .option("checkpointLocation", f"{checkpoint}/rejects").option("path", rejects_path),
                      available_now).start()
    return [q1, q2]


def is_on_time(grace_hours: int = GRACE_HOURS) -> F.Column:
    """Landed at most ``grace_hours`` after the row's hour ended."""
    deadline = tk.hour_path_start_micros(F.col("hour_path")) + F.lit((1 + grace_hours) * tk.MICROS_PER_HOUR)
    return F.unix_micros("landed_at") <= deadline


def add_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*COUNT_KEYS).agg(
        F.sum("count").cast("bigint").alias("count"), F.max("last_landed_at").alias("last_landed_at"))


def counts_table(spark: SparkSession, table_path: str) -> PartsTable:
    """Stored counts: every batch adds its own, and readers sum them up."""
    return PartsTable(spark, table_path, COUNTS_SCHEMA, add_counts, order_by=["hour_path"])


def apply_count_batch(table: PartsTable, batch: DataFrame, stream_id: str, batch_id: int) -> None:
    """Add one batch of hourly rows to the stored counts, once even if it is replayed after a restart."""
    typed = typed_rows(batch).where(F.col("reason").isNull() & F.col("name").isNotNull()
                                    & F.col("value").isNotNull())
    table.append(typed.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("count"),
                                                F.max("landed_at").alias("last_landed_at")), stream_id, batch_id)


def start_counts_upsert(rows: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep a counts table per (hour, name, value) current as rows land, late rows included."""
    table = counts_table(rows.sparkSession, table_path)
    return start_batches(rows, lambda batch, stream, number: apply_count_batch(table, batch, stream, number),
                         checkpoint, available_now)


def start_on_time_counts(rows: DataFrame, counts_path: str, late_path: str, checkpoint: str,
                         grace_hours: int = GRACE_HOURS, available_now: bool = True) -> list[StreamingQuery]:
    """Counts per (hour, name, value) of rows landing on time; late rows to a side output.

    Whether a row is on time depends on the row alone, so no watermark is
    needed: rows may land in any order, and even before their hour starts.
    """
    on_time = is_on_time(grace_hours)
    counts = start_counts_upsert(rows.where(on_time), counts_path, f"{checkpoint}/counts", available_now)
    late = rows.where(~on_time).select("row_id", "hour_path", "landed_at")
    side = with_trigger(late.writeStream.format("parquet")
                        .option("checkpointLocation", f"{checkpoint}/late").option("path", late_path),
                        available_now).start()
    return [counts, side]


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Stored counts per (hour, name, value) with the last landing time behind each."""
    return counts_table(spark, table_path).read()

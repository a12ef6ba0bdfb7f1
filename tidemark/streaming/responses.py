"""Streaming response ingest: a later usable fetch of a request replaces the earlier rows.

Every batch appends the rows of its usable fetches, each tagged with its
fetch.  Readers keep the rows of each request's latest fetch, and merging the
stored parts drops the others.  So nothing that is stored is overwritten, and a
stop at any point loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.boxoffice import RECORD_COLUMNS, RECORD_SCHEMA, REQUEST, USED, classify_responses, flatten_items
from tidemark.sources.parts import PartsTable
from tidemark.streaming.runner import start_batches

FETCH = ["fetched_at", "response_id"]
_ROWS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA.fields)
#: ``has_item`` is false for a fetch whose item list is empty: it has no row of its own, but replaces earlier ones.
ROWS_SCHEMA = f"{_ROWS}, fetched_at timestamp, response_id bigint, has_item boolean"


def latest_fetches(rows: DataFrame) -> DataFrame:
    """Only the rows of each request's latest fetch, once."""
    fetch = F.struct(*FETCH)
    latest = rows.withColumn("_latest", F.max(fetch).over(Window.partitionBy(*REQUEST))).where(fetch == F.col("_latest"))
    return latest.drop("_latest")


def rows_table(spark: SparkSession, root: str) -> PartsTable:
    return PartsTable(spark, f"{root}/rows", ROWS_SCHEMA, latest_fetches, order_by=["dt"])


def apply_response_batch(table: PartsTable, batch: DataFrame, stream_id: str, batch_id: int) -> None:
    """Append the rows of one batch's usable responses."""
    if table.has_batch(stream_id, batch_id):
        return
    used = classify_responses(batch).where(F.col("outcome") == USED)
    known = table.read().select(*[F.col(c).alias(f"_{c}") for c in [*REQUEST, "response_id"]]).distinct()
    seen = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*REQUEST, "response_id"]]
    used = used.join(known, seen, "left_anti")  # a copy of a fetch that is stored already adds nothing
    items = flatten_items(used, keep=FETCH).withColumn("has_item", F.lit(True))
    empty = used.where(F.size("items") == 0).select(*REQUEST, *FETCH, F.lit(False).alias("has_item"))
    table.append(items.unionByName(empty, allowMissingColumns=True), stream_id, batch_id)


def start_responses_stream(responses: DataFrame, root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Flatten responses as they are stored; a later usable fetch replaces the earlier rows."""
    table = rows_table(responses.sparkSession, root)
    return start_batches(responses, lambda batch, stream, number: apply_response_batch(table, batch, stream, number),
                         checkpoint, available_now)


def read_response_rows(spark: SparkSession, root: str) -> DataFrame:
    return rows_table(spark, root).read().where("has_item").select(*RECORD_COLUMNS)

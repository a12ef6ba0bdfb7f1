"""Starting and draining streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.session import checkpoint_dir


def landing_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def with_trigger(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Drain what has landed and stop, or keep running on a short processing-time trigger."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_batches(rows: DataFrame, apply: Callable[[DataFrame, str, int], None], checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Call ``apply(batch, stream id, batch number)`` for every batch.

    A batch can come again after a stop, with the same number.  The stream id
    is kept in the checkpoint: a stream with a new checkpoint numbers its
    batches from 0 again, and has another id.
    """
    checkpoint_dir(rows.sparkSession)
    stream_id: Future[str] = Future()
    query = with_trigger(rows.writeStream.foreachBatch(lambda batch, number: apply(batch, stream_id.result(), number))
                         .option("checkpointLocation", checkpoint), available_now).start()
    stream_id.set_result(query.id)
    return query


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` to finish, surfacing any failure."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query {query.name} failed: {query.exception()}")

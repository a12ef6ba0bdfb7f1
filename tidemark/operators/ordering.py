"""Gap-free global positions without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Instead the rows are range-partitioned and sorted in parallel,
each row takes its index inside its partition, and a tiny table of partition
sizes (one row per partition) supplies each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_position(df: DataFrame, order_by: Sequence[Column | str], pos_col: str = "pos",
                         num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total order ``order_by`` (ascending, NULLs first)."""
    checkpoint_dir(df.sparkSession)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    # Materialise once: the range bounds come from a sample, so recomputing
    # the plan could place rows differently between the two uses below.
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    cols = [c for c in df.columns]
    return positioned.select(*cols, (F.col("_offset") + local + 1).cast("bigint").alias(pos_col))

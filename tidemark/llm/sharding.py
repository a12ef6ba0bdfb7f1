"""Cut a table into shards of bounded size by extendible hashing.

A directory maps leading bits of each row's hash to a shard.  All rows start in
one shard; a shard above its byte limit splits on the next bit, others stay as
they are.  A shard's name is its hash prefix, so it tells which rows belong to
it, and growth of one part of the table leaves the names of the others alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import documents
from tidemark.session import run_dir

#: Bits examined for each pass over the table beyond those that the total size calls for.
SPARE_BITS = 4
HASH_BITS = 64
SHARD_BYTES = 8 << 20
#: A directory of up to this many slots, about 100 bytes each, is sent to all tasks, so that whole rows aren't shuffled to find their shard.
BROADCAST_SLOTS = 200_000


def assign_shards(rows: DataFrame, keys: Sequence[str], size: str, limit: int) -> DataFrame:
    """Add ``shard`` (hash-prefix bits) and ``shard_size`` to ``rows``.

    ``size`` names a column of non-negative sizes; NULL counts as 0.  No shard
    exceeds ``limit`` unless a single row does.  Rows whose keys are equal
    share a hash, so where they alone exceed the limit, they are told apart by
    a copy number.  Input columns named like the two new ones are replaced.  An
    empty table gives an empty result.
    """
    spread, shards = _split(rows, [F.col(k) for k in keys], size, limit)
    crowded = shards.filter("total > %d and n > 1" % limit)
    if crowded.isEmpty():
        return spread
    columns = [c for c in rows.columns if c not in ("shard", "shard_size")]
    same = spread.join(crowded.select("shard"), "shard", "left_semi").select(*columns)
    copies = (same.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
              .select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")))
    again, _ = _split(copies, [F.hash(*keys), F.xxhash64(F.col("_copy"), *columns)], size, limit)
    again = again.withColumn("shard", F.concat(F.lit("r"), "shard")).drop("_copy")
    return spread.join(crowded.select("shard"), "shard", "left_anti").select(*again.columns).unionByName(again)


def _split(rows: DataFrame, keys: Sequence[Column], size: str, limit: int) -> tuple[DataFrame, DataFrame]:
    """Rows with shard and shard_size, and the shards (shard, total, n)."""
    columns = [F.col(f"row.`{c}`").alias(c) for c in rows.columns if c not in ("shard", "shard_size")]
    at = rows.select(F.struct(*rows.columns).alias("row"), F.xxhash64(*keys).alias("_hash"),
                     F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"), F.lit("").alias("_prefix"))
    total = at.agg(F.sum("_size")).first()[0] or 0
    bits = min(20, max(1, math.ceil(math.log2(max(total, 1) / limit)) if total > limit else 0) + SPARE_BITS)
    done = None
    depth = 0
    while True:
        width = min(bits, HASH_BITS - depth)
        slot = F.shiftrightunsigned(F.shiftleft(F.col("_hash"), depth), HASH_BITS - width)
        at = at.withColumn("_slot", F.lpad(F.conv(slot.cast("string"), 10, 2), width, "0"))
        slots = (at.groupBy("_prefix", "_slot").agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("n"))
                 .checkpoint())
        directory = _directory(slots, width, limit, last=depth + width >= HASH_BITS).checkpoint()
        at = at.join(F.broadcast(directory) if directory.count() <= BROADCAST_SLOTS else directory, ["_prefix", "_slot"])
        full = at.filter(~F.col("open")).select(*columns, F.col("leaf").alias("shard"), F.col("total").alias("shard_size"))
        done = full if done is None else done.unionByName(full)
        leaves = directory.filter(~F.col("open")).select(F.col("leaf").alias("shard"), "total", "n").distinct()
        shards = leaves if depth == 0 else shards.unionByName(leaves)
        if directory.filter("open").isEmpty():
            return done, shards
        at = at.filter("open").select("row", "_hash", "_size", F.col("leaf").alias("_prefix"))
        depth, bits = depth + width, 8


def _directory(slots: DataFrame, width: int, limit: int, last: bool) -> DataFrame:
    """For every slot, the shortest prefix whose rows fit the limit; ``open`` where none does yet."""
    prefixes = slots.select("*", F.explode(F.sequence(F.lit(0), F.lit(width))).alias("depth"))
    prefixes = prefixes.withColumn("leaf", F.concat("_prefix", F.expr("left(_slot, depth)")))
    totals = prefixes.groupBy("_prefix", "depth", "leaf").agg(F.sum("size").alias("total"), F.sum("n").alias("n"))
    fits = (F.col("total") <= limit) | ((F.col("depth") == width) & ((F.col("n") == 1) | F.lit(last)))
    choice = F.struct("depth", "leaf", "total", "n", (~fits).alias("open"))
    best = (prefixes.select("_prefix", "_slot", "depth", "leaf").join(totals, ["_prefix", "depth", "leaf"])
            .filter(fits | (F.col("depth") == width)).groupBy("_prefix", "_slot").agg(F.min(choice).alias("c")))
    return best.select("_prefix", "_slot", "c.leaf", "c.total", "c.n", "c.open")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard of ``sharded`` (as :func:`assign_shards` returns it) into a folder of its own."""
    sharded.drop("shard_size").repartition("shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of all shards that :func:`write_shards` stored; ``schema`` is that of the rows with their ``shard``.

    Names stay text, so leading zeros count, and a table that fits one shard has the empty name.
    """
    return spark.read.schema(schema).parquet(path).withColumn("shard", F.coalesce("shard", F.lit("")))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store whole documents in shards of at most 8 MiB of text; return where each one is found, read back from the shards."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sharded = assign_shards(documents(spark, base_dir).withColumn("n_bytes", n_bytes), ["doc_id"], "n_bytes", SHARD_BYTES)
    path = run_dir(spark, "shards")
    write_shards(sharded, path)
    found = read_shards(spark, path, sharded.drop("shard_size").schema).select("doc_id", n_bytes.alias("n_bytes"), "shard")
    return found.join(found.groupBy("shard").agg(F.sum("n_bytes").alias("shard_size")), "shard").select("doc_id", "n_bytes", "shard", "shard_size")

"""Exact deduplication of texts by grouping, with a stored index of the distinct texts.

Texts are grouped by a 64-bit key and then by their bytes, so texts that only
share a key stay apart.  Copies are combined in every task before the shuffle:
a text that makes up a third of the corpus reaches its owner as one row for
each task.  The index has one entry for each distinct text and is stored in
buckets of an extendible hash directory, whose overfull buckets split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.sharding import assign_shards
from tidemark.llm.tables import documents, stored, unused_name, with_ids

BUCKET_ENTRIES = 1_000_000


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def build_index(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES, key=text_key) -> DataFrame:
    """Stored index of the distinct texts of ``docs`` (doc_id, text).

    One entry for each distinct text: bucket, key, text_sha256, keep_id (its
    largest doc_id) and group_size.  Entries whose texts differ but share a key
    form a chain.  NULL counts as the empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    entries = (docs.select("doc_id", text.alias("text")).withColumn("key", key(F.col("text")))
               .groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size",
                       F.lit(1).alias("entries")))
    placed = assign_shards(stored(entries, "text-entries"), ["key", "text_sha256"], "entries", bucket_entries)
    return stored(placed.select(F.col("shard").alias("bucket"), "key", "text_sha256", "keep_id", "group_size")
                  .repartition("bucket").sortWithinPartitions("bucket", "key"), "text-index")


def find_copies(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES, key=text_key) -> DataFrame:
    """For every document, which document of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per row
    of ``docs``.  Of equal texts the largest doc_id stays; NULL ids are the
    smallest, and NULL texts are empty ones.
    """
    index = build_index(docs, bucket_entries, key).drop("bucket")
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", key(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    return keyed.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, columns unchanged.

    Where the row that stays is itself repeated, one of its repeats stays.
    """
    index = build_index(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    keep, digest = unused_name(docs, "keep"), unused_name(docs, "digest")
    kept = docs.join(index.select(F.col("keep_id").alias(keep), F.col("text_sha256").alias(digest)),
                     F.col("doc_id").eqNullSafe(F.col(keep)) & (F.sha2(text, 256) == F.col(digest)), "left_semi")
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    if repeated.isEmpty():
        return kept
    once = with_ids(kept, repeated, "left_semi").withColumn(digest, F.xxhash64(text)).dropDuplicates(["doc_id", digest])
    return with_ids(kept, repeated, "left_anti").unionByName(once.drop(digest))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each group that stays."""
    return find_copies(documents(spark, base_dir))

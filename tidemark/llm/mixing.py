"""Mix the sources of a corpus to target weights, counted in words.

Every document gets a hash-random key.  Within a source, documents are taken
in key order until the source's word budget is used up; a budget above the
source's size repeats the source in whole epochs first.  The position of a
document in that order comes from distributed prefix sums: keys are dealt into
blocks by their leading bits, block totals are summed in order, and only a
block's own rows are sorted together.  A source that holds most of the corpus
is therefore spread over thousands of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import WORD, documents, word_count
from tidemark.operators.ordering import with_global_position

#: Blocks per source are 2 to this power.
BLOCK_BITS = 12
WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word target of every source of ``sizes`` (source, size).

    Sources in code-point order, NULL last, carry ``weights`` in turn and share
    the total size by weight.  A target stops at ``max_epochs`` times its
    source's size; what exceeds that is shared again by weight among the
    others.  Returns source, source_size, target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_global_position(totals, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    shares = ranked.select("source", "source_size", weight.alias("weight"),
                           (F.col("source_size") * max_epochs).cast("double").alias("most")).checkpoint()
    level = _water_level(shares)
    return shares.select("source", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def _water_level(shares: DataFrame) -> float:
    """Words per unit of weight at which the capped targets add up to the total size."""
    total, free = shares.agg(F.sum("source_size"), F.sum("weight")).first()
    if not total:
        return 0.0
    level = total / free
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        capped, free = shares.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (capped or 0.0)) / free if free else level
        if raised <= level * (1 + 1e-12):
            return level
        level = raised


def take_to_targets(rows: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add source_size, target and taken to ``rows`` (source, size, key and any payload).

    ``taken`` is how many of a row's words the mix uses, repeats counted; over
    a source it adds up to the target, rounded to whole words.
    """
    targets = source_targets(rows.select("source", "size"), weights, max_epochs)
    block = F.shiftrightunsigned(F.col("key"), 64 - BLOCK_BITS)
    rows = rows.withColumn("block", block)
    earlier_blocks = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
              .withColumn("block_start", F.coalesce(F.sum("block_size").over(earlier_blocks), F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select(F.col("source").alias("of"), F.col("block").alias("at"), "block_start", "source_size", "target"))
    earlier_rows = (Window.partitionBy("source", "block").orderBy("key", "size")
                    .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("before", F.coalesce(F.sum("size").over(earlier_rows), F.lit(0)))
              .join(blocks, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("block_start") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.withColumn("taken", taken.cast("long")).drop("of", "at", "block", "before", "block_start", "key")


def _key(doc_id: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id, text)


def mixing_plan(docs: DataFrame, seed: int = 0, weights: Sequence[float] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, size, source_size, target and taken, one row per row of
    ``docs`` (doc_id, text, source; other columns are ignored).  Documents
    without words have size 0 and are taken 0 words; NULL is a source of its
    own; repeated rows are separate documents.  An empty table gives an empty
    result.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       _key(F.col("doc_id"), F.col("text"), seed).alias("key"))
    return take_to_targets(rows, weights, max_epochs).select("doc_id", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, seed: int = 0, weights: Sequence[float] = WEIGHTS,
                  max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``.

    A document appears once for each epoch that takes it whole.  Where a
    source's budget ends inside a document, that copy is cut after the last
    word taken, and an ``n_chars`` column follows the cut.  Documents without
    words stay once: they cost no budget.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", word_count(F.col("text")).alias("size"),
                       _key(F.col("doc_id"), F.col("text"), seed).alias("key"))
    mixed = take_to_targets(rows, weights, max_epochs)
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    part = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0).cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    out = mixed.select("row", F.explode(copies).alias("words"))
    words = F.regexp_extract_all(F.col("row.text"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = F.when(F.col("words") == 0, F.col("row.text")).otherwise(F.array_join(F.slice(words, 1, F.col("words")), ""))
    cut = {"text": text}
    if "n_chars" in docs.columns:
        cut["n_chars"] = F.when(F.col("words") == 0, F.col("row.n_chars")).otherwise(
            F.length(text)).cast(docs.schema["n_chars"].dataType)
    return out.select(*[cut.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a 1:2:3 mix of the corpus's sources takes from each document."""
    return mixing_plan(documents(spark, base_dir))

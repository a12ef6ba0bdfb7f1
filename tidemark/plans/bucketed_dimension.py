"""The movie dimension in buckets of its key, so that a daily merge leaves the stored rows where they are.

A day's batch is tiny beside the dimension.  With the dimension stored in
buckets, only the batch is shuffled: each task reads one bucket, joins the
batch's rows of that bucket and writes the bucket of the next generation.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dimension import MOVIE_ATTRS, MOVIE_KEY, reduce_greatest
from tidemark.plans.dimension import RUN_DAY, day_batch, feed_table, meta_table
from tidemark.session import run_dir

BUCKETS = 64


class BucketedDimension:
    """Generations of a keyed dimension under ``root``, each stored in ``buckets`` buckets of the key.

    Buckets that fit an executor's memory keep merges free of spills, so let
    their number grow with the dimension.  The newest generation is the one
    that was registered last; it is never overwritten.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = MOVIE_KEY, attrs: Sequence[str] = MOVIE_ATTRS, buckets: int = BUCKETS):
        self.spark, self.root, self.key, self.attrs, self.buckets = spark, root.rstrip("/"), key, tuple(attrs), buckets
        self.table: str | None = None

    def store(self, dimension: DataFrame) -> None:
        """Write a new generation and make it the current one; rows with the same key stay together."""
        name = f"dimension_{uuid.uuid4().hex[:12]}"
        (dimension.select(self.key, *self.attrs).write.format("parquet").bucketBy(self.buckets, self.key).sortBy(self.key)
         .option("path", f"{self.root}/{name}").saveAsTable(name))
        self.table = name

    def read(self) -> DataFrame:
        if self.table is None:
            raise RuntimeError(f"no dimension is stored under {self.root} yet")
        return self.spark.table(self.table)

    def merged(self, batch: DataFrame) -> DataFrame:
        """The dimension with a batch folded in: one row for each key, with its greatest values.

        Rows without a key are one key of their own.  A join cannot match them
        by bucket, so they are folded apart; they fit one row for each task.
        """
        rows = self.read()
        known = reduce_greatest(rows.where(F.col(self.key).isNotNull()), [self.key], self.attrs)
        new = reduce_greatest(batch.where(F.col(self.key).isNotNull()), [self.key], self.attrs)
        folded = known.alias("known").join(new.alias("new"), self.key, "full_outer").select(
            self.key, *[F.greatest(f"known.{a}", f"new.{a}").alias(a) for a in self.attrs])
        keyless = rows.unionByName(batch.select(*rows.columns)).where(F.col(self.key).isNull())
        return folded.unionByName(reduce_greatest(keyless, [self.key], self.attrs))

    def merge(self, batch: DataFrame) -> None:
        """Fold a batch into the stored dimension."""
        self.store(self.merged(batch))


def bucketed_meta_job(spark: SparkSession, base_dir: str, day: str = RUN_DAY) -> DataFrame:
    """Store the dimension in buckets, fold one day's feed rows in and read the result."""
    dimension = BucketedDimension(spark, run_dir(spark, "bucketed_meta_job"))
    dimension.store(meta_table(spark, base_dir))
    dimension.merge(day_batch(feed_table(spark, base_dir), day))
    return dimension.read()

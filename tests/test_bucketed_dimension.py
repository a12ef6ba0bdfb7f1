"""The bucketed dimension: same result as a plain fold, and no shuffle of the stored rows."""

from __future__ import annotations

from pathlib import Path
from tidemark.operators.dimension import merge_dimension
from tidemark.plans.bucketed_dimension import BucketedDimension
from tidemark.sources.tables import DIMENSION

STORED = [("m1", "N", None), ("m1", None, "K"), ("m2", None, None), (None, "N", None), (None, None, "F")]
BATCH = [("m1", "Y", None), ("m3", None, "F"), ("m3", "N", None), (None, "Y", None)]


def test_merge_equals_a_plain_fold_and_shuffles_only_the_batch(spark, tmp_path):
    stored, batch = spark.createDataFrame(STORED, DIMENSION), spark.createDataFrame(BATCH, DIMENSION)
    dimension = BucketedDimension(spark, str(tmp_path), buckets=16)
    dimension.store(stored)
    for _ in range(2):
        dimension.merge(batch)
        assert {tuple(r) for r in dimension.read().collect()} == {tuple(r) for r in merge_dimension(stored, batch).collect()}
        assert dimension.read().count() == 4
    plan = dimension.merged(batch)._jdf.queryExecution().executedPlan().toString()
    stored_side = plan[plan.index("FullOuter"):].split("Exchange", 1)[0]
    assert "FileScan parquet" in stored_side and "Bucketed: true" in stored_side

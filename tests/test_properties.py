"""Property tests: fold laws and global positions on generated rows, against plain Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.dimension import merge_dimension
from tidemark.operators.ordering import with_global_position
from tidemark.sources.tables import DIMENSION

keys = st.sampled_from([None, "m1", "m2", "m3", "m10"])
codes = st.sampled_from([None, "Y", "N", "y", "K", "F", "k", ""])
rows = st.lists(st.tuples(keys, codes, codes), max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def fold(pools):
    """Greatest non-NULL value per key and attribute, by code point."""
    out = {}
    for key, m, r in (row for pool in pools for row in pool):
        cur = out.setdefault(key, [None, None])
        for i, v in enumerate((m, r)):
            if v is not None and (cur[i] is None or v > cur[i]):
                cur[i] = v
    return {(k, v[0], v[1]) for k, v in out.items()}


@SETTINGS
@given(previous=rows, batch=rows, more=rows)
def test_fold_laws(spark, previous, batch, more):

    def df(data):
        return spark.createDataFrame(data, DIMENSION)

    once = merge_dimension(df(previous), df(batch))
    assert {tuple(r) for r in once.collect()} == fold([previous, batch])
    assert {tuple(r) for r in merge_dimension(once, df(batch)).collect()} == fold([previous, batch])
    grouped = merge_dimension(merge_dimension(df(previous), df(more)), df(batch))
    assert {tuple(r) for r in grouped.collect()} == fold([previous, batch, more])


@SETTINGS
@given(values=st.lists(st.tuples(st.text(max_size=3), st.integers(-5, 5)), min_size=1, max_size=40, unique=True),
       parts=st.integers(1, 7))
def test_global_positions(spark, values, parts):
    df = spark.createDataFrame(values, "name string, value bigint")
    got = [(r.name, r.value, r.pos) for r in with_global_position(df, ["name", "value"], num_partitions=parts).collect()]
    expected = sorted(values, key=lambda v: (v[0].encode("utf-8"), v[1]))
    assert sorted(got, key=lambda g: g[2]) == [(n, v, i + 1) for i, (n, v) in enumerate(expected)]

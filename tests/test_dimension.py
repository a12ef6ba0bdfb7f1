"""Greatest-value fold laws and the stored dimension's daily job."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators.dimension import daily_states, merge_dimension, new_keys_per_day
from tidemark.plans import dimension
from tidemark.plans.dimension_store import DimensionStore, GrowthCheckFailed
from tidemark.sources import storage
from tidemark.sources.tables import DIMENSION

PREVIOUS = [("m1", "Y", None), ("m2", "N", "F"), ("m3", None, None), (None, "N", None)]
BATCH = [("m1", "N", "K"), ("m2", None, "K"), ("m4", "N", None), ("m4", None, "F"), (None, None, "F")]
EXPECTED = {("m1", "Y", "K"), ("m2", "N", "K"), ("m3", None, None), ("m4", "N", "F"), (None, "N", "F")}


def rows(df):
    return {tuple(r) for r in df.collect()}


def dim(spark, data):
    return spark.createDataFrame(data, DIMENSION)


def test_fold_takes_greatest_value_per_attribute(spark):
    assert rows(merge_dimension(dim(spark, PREVIOUS), dim(spark, BATCH))) == EXPECTED


def test_fold_is_idempotent_and_order_free(spark):
    merged = merge_dimension(dim(spark, PREVIOUS), dim(spark, BATCH))
    assert rows(merge_dimension(merged, dim(spark, BATCH))) == EXPECTED
    assert rows(merge_dimension(dim(spark, BATCH), dim(spark, PREVIOUS))) == EXPECTED


def test_code_point_order_lets_lower_case_win(spark):
    data = [("m1", "Y", "K"), ("m1", "y", "F"), ("m1", "N", "k")]
    assert rows(merge_dimension(dim(spark, []), dim(spark, data))) == {("m1", "y", "k")}


def feed_rows(spark, data):
    return spark.createDataFrame(data, "movieCd string, dt string, multiMovieYn string, repNationCd string")


def test_daily_states_record_only_changes(spark):
    feed = feed_rows(spark, [("m1", "20240101", "N", None), ("m1", "20240102", "N", None),
                             ("m1", "20240103", None, "K"), ("m1", "20240104", "Y", None),
                             ("m2", "20240102", None, None), (None, "20240103", "N", None)])
    start = dim(spark, [("m1", None, None), ("m9", "Y", "F")])
    changes = rows(daily_states(feed, start=start).where("changed").select("movieCd", "dt", "multiMovieYn",
                                                                            "repNationCd"))
    assert changes == {("m1", "20240101", "N", None), ("m1", "20240103", "N", "K"), ("m1", "20240104", "Y", "K"),
                       ("m2", "20240102", None, None), (None, "20240103", "N", None)}


def test_folding_day_by_day_equals_one_fold(spark):
    feed = feed_rows(spark, [("m1", "20240101", "N", None), ("m1", "20240102", "Y", None),
                             ("m2", "20240102", None, "F"), ("m1", "20240103", None, "K")])
    states = daily_states(feed)
    last = states.groupBy("movieCd").agg(F.max("dt").alias("dt")).join(states, ["movieCd", "dt"])
    assert rows(last.select("movieCd", "multiMovieYn", "repNationCd")) == rows(
        merge_dimension(dim(spark, []), feed.select("movieCd", "multiMovieYn", "repNationCd")))


def test_new_keys_per_day_counts_known_keys_first(spark):
    feed = feed_rows(spark, [("a", "20240101", None, None), ("b", "20240101", None, None),
                             ("a", "20240102", None, None), ("c", "20240103", None, None),
                             (None, "20240103", None, None)])
    known = dim(spark, [("a", None, None), ("a", None, None)]).select("movieCd")
    assert rows(new_keys_per_day(feed, known=known)) == {("20240101", 1, 2), ("20240102", 0, 2),
                                                         ("20240103", 2, 4)}


def new_store(spark):
    return DimensionStore(spark, tempfile.mkdtemp(prefix="tidemark-store-"))


def test_store_create_append_replay(spark):
    store = new_store(spark)
    assert store.mode() == "create"
    assert store.run_day(dim(spark, BATCH), "20240102") is None
    assert sorted(map(repr, store.read_current().collect())) == sorted(map(repr, dim(spark, BATCH).collect()))
    store2 = new_store(spark)
    store2.install(dim(spark, PREVIOUS))
    report = store2.run_day(dim(spark, BATCH), "20240102")
    assert (report.n_previous, report.n_batch, report.n_merged, report.is_valid) == (4, 5, 5, False)
    assert rows(store2.read_current()) == EXPECTED
    assert rows(store2.read_backup()) == set(PREVIOUS)
    store2.run_day(dim(spark, BATCH), "20240102")
    assert rows(store2.read_current()) == EXPECTED
    assert rows(store2.read_reports().select("dt", "n_previous")) == {("20240102", 5)}


def test_unknown_mode_is_an_error(spark):
    with pytest.raises(ValueError):
        new_store(spark).run_day(dim(spark, BATCH), "20240102", mode="upsert")


def test_strict_check_stops_before_overwrite(spark):
    store = new_store(spark)
    store.install(dim(spark, PREVIOUS))
    with pytest.raises(GrowthCheckFailed):
        store.run_day(dim(spark, BATCH), "20240102", strict=True)
    assert rows(store.read_current()) == set(PREVIOUS)


def test_restart_after_interrupted_overwrite_resumes_from_backup(spark):
    store = new_store(spark)
    store.install(dim(spark, PREVIOUS))
    store.previous_generation()
    # An overwrite that stopped midway leaves a folder without its completion marker.
    dim(spark, BATCH[:1]).write.mode("overwrite").parquet(store.current_path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store.current_path + "/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(marker, False)
    assert not store.current_complete() and store.backup_complete()
    assert store.mode() == "append"
    store.run_day(dim(spark, BATCH), "20240102")
    assert rows(store.read_current()) == EXPECTED
    assert rows(store.read_backup()) == set(PREVIOUS)
    store.run_day(dim(spark, BATCH), "20240102")
    assert rows(store.read_current()) == EXPECTED


def test_backfill_resumes_and_matches_one_fold(spark, sf_small):
    store = new_store(spark)
    store.install(dimension.meta_table(spark, sf_small))
    feed = dimension.feed_table(spark, sf_small)
    store.backfill(feed, "20240101", "20240331", days_per_run=40)
    applied = store.applied_days()
    store.backfill(feed, "20240101", "20241231", days_per_run=40)
    assert store.applied_days()[:len(applied)] == applied
    assert rows(store.read_current()) == rows(dimension.dimension_merge(spark, sf_small))
    reports = store.read_reports().orderBy("dt").collect()
    assert all(a.n_merged == b.n_previous for a, b in zip(reports, reports[1:]))
    assert reports[0].n_previous == dimension.meta_table(spark, sf_small).count()


def test_backfill_folds_in_a_day_that_loads_late(spark):
    store = new_store(spark)
    store.install(dim(spark, PREVIOUS))
    days = [("20240101", "m5", "Y", None), ("20240103", "m6", None, "K"), ("20240102", "m7", "N", "F")]
    feed = spark.createDataFrame(days, "dt string, movieCd string, multiMovieYn string, repNationCd string")
    store.backfill(feed.where("dt != '20240102'"), "20240101", "20240131")
    store.backfill(feed, "20240101", "20240131")
    assert store.applied_days() == ["20240101", "20240102", "20240103"]
    assert rows(store.read_current()) == set(PREVIOUS) | {d[1:] for d in days}


FEED_TYPE = "dt string, movieCd string, multiMovieYn string, repNationCd string"


def test_backfill_keeps_every_days_dimension_readable(spark):
    days = [("20240101", "m5", "Y", None), ("20240103", "m5", None, "K"), ("20240102", "m5", "Z", "F"),
            ("20240103", "m6", "N", None)]
    feed = spark.createDataFrame(days, FEED_TYPE)
    store = new_store(spark)
    store.install(dim(spark, PREVIOUS))
    store.backfill(feed.where("dt != '20240102'"), "20240101", "20240131")
    store.backfill(feed, "20240101", "20240131")
    for day in ("20240101", "20240102", "20240103"):
        expected = merge_dimension(dim(spark, PREVIOUS), feed.where(F.col("dt") <= day))
        assert rows(store.read_day(day)) == rows(expected)


def test_backfill_stopped_before_any_write_resumes_with_unchanged_reports(spark, monkeypatch):
    feed = spark.createDataFrame([("20240101", "m5", "Y", None), ("20240102", "m6", None, "K"),
                                  ("20240102", "m5", None, "F")], FEED_TYPE)
    reports = {("20240101", 4, 1, 5, True), ("20240102", 5, 2, 6, True)}
    real = {name: getattr(storage, name) for name in ("write_table", "write_partitions")}
    stopped, stop_at = True, 0
    while stopped:
        store = new_store(spark)
        store.install(dim(spark, PREVIOUS))
        writes = iter(range(100))

        def guarded(name):
            def write(*args, **kwargs):
                if next(writes) == stop_at:
                    raise KeyboardInterrupt
                return real[name](*args, **kwargs)
            return write

        for name in real:
            monkeypatch.setattr(storage, name, guarded(name))
        try:
            store.backfill(feed, "20240101", "20240131")
            stopped = False
        except KeyboardInterrupt:
            stop_at += 1
        monkeypatch.undo()
        store.backfill(feed, "20240101", "20240131")
        assert {tuple(r) for r in store.read_reports().collect()} == reports
        assert rows(store.read_current()) == rows(merge_dimension(dim(spark, PREVIOUS), feed))
        assert store.applied_days() == ["20240101", "20240102"]
    assert stop_at > 5


def test_daily_runs_and_backfills_share_one_record_of_applied_days(spark):
    """A day that a daily run applied keeps its report, and every day's dimension is complete."""
    days = [("20240101", "m5", "Y", None), ("20240102", "m5", "Z", "F"), ("20240102", "m6", None, None), ("20240103", "m7", None, "K")]
    feed = spark.createDataFrame(days, FEED_TYPE)

    def batch(day):
        return feed.where(F.col("dt") == day)

    for first, later in (("20240101", "20240103"), ("20240102", "20240101"), ("20240103", "20240102")):
        store = new_store(spark)
        store.install(dim(spark, PREVIOUS))
        store.run_day(batch(first), first)
        store.run_day(batch(later), later)
        reports = rows(store.read_reports())
        store.backfill(feed, "20240101", "20240131")
        assert reports < rows(store.read_reports()) and store.applied_days() == ["20240101", "20240102", "20240103"]
        assert rows(store.read_current()) == rows(merge_dimension(dim(spark, PREVIOUS), feed))
        for day in store.applied_days():
            assert rows(store.read_day(day)) == rows(merge_dimension(dim(spark, PREVIOUS), feed.where(F.col("dt") <= day)))


def test_a_created_dimension_counts_its_day_as_applied(spark):
    feed = spark.createDataFrame([("20240101", "m5", "Y", None), ("20240102", "m6", None, "K")], FEED_TYPE)
    store = new_store(spark)
    store.run_day(feed.where("dt = '20240101'"), "20240101")
    store.backfill(feed, "20240101", "20240131")
    assert {tuple(r) for r in store.read_reports().collect()} == {("20240102", 1, 1, 2, True)}
    assert rows(store.read_day("20240101")) == {("m5", "Y", None)}


def test_only_a_failed_assertion_is_reported_as_missing_growth(spark, monkeypatch):
    from tidemark.plans import dimension_store

    report = dimension_store.GrowthReport("20240101", 5, 1, 5)
    with pytest.raises(GrowthCheckFailed):
        dimension_store.assert_growth(spark, report)
    monkeypatch.setattr(dimension_store.F, "assert_true", lambda *args: F.expr("1 DIV 0"))
    with pytest.raises(Exception) as failure:
        dimension_store.assert_growth(spark, report)
    assert not isinstance(failure.value, GrowthCheckFailed)

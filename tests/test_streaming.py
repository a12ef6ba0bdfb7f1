"""Streaming jobs over small landing folders: restarts, replays and equality with batch forms."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from tests.tables import utc
from tidemark.plans.dimension_store import DimensionStore
from tidemark.plans.ledger import read_meta_outputs, read_movie_outputs, run_movies_after
from tidemark.sources.tables import API_RESPONSES, DAILY_FEED, DIMENSION, DONE_LEDGER, HOURLY_ROWS
from tidemark.streaming import feed as feed_streams
from tidemark.streaming import hourly as hourly_streams
from tidemark.streaming import release, watch
from tidemark.streaming import responses as response_streams
from tidemark.streaming.runner import await_all, landing_stream


def land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def hourly_batches():
    # Hour 2025/03/12/00 (Seoul) ends at 16:00 UTC; rows landing after 18:00 UTC are late.
    first = [(1, "2025/03/12/00", "a", "1", utc("2025-03-11 16:05:00")),
             (2, "2025/03/12/00", "a", "1", utc("2025-03-11 16:06:00")),
             (3, "2025/03/12/00", "b", "x", utc("2025-03-11 16:07:00")),
             (4, "2025/03/12/01", "a", "2", utc("2025-03-11 17:05:00"))]
    second = [(5, "2025/03/12/00", "a", "1", utc("2025-03-11 17:59:59")),
              (6, "2025/03/12/00", "a", "1", utc("2025-03-11 18:00:01")),
              (7, "2025/03/12/01", "NA", "2", utc("2025-03-11 18:30:00")),
              (8, "2025/03/12/05", "c", "3", utc("2025-03-11 21:10:00"))]
    return first, second


def test_typed_ingest_writes_each_row_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    first, second = hourly_batches()
    for rows in (first, second, []):
        if rows:
            land(spark, rows, HOURLY_ROWS, f"{root}/landing")
        stream = landing_stream(spark, f"{root}/landing", HOURLY_ROWS, files_per_batch=1)
        await_all(hourly_streams.start_typed_ingest(stream, f"{root}/typed", f"{root}/rejects", f"{root}/ckpt"))
    typed = sorted(r.row_id for r in spark.read.parquet(f"{root}/typed").collect())
    rejects = [(r.row_id, r.reason) for r in spark.read.parquet(f"{root}/rejects").collect()]
    assert typed == [1, 2, 4, 5, 6, 7, 8]
    assert rejects == [(3, "not_integer")]


def test_on_time_counts_leave_out_late_rows(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    first, second = hourly_batches()
    for rows in (first, second):
        land(spark, rows, HOURLY_ROWS, f"{root}/landing")
        stream = landing_stream(spark, f"{root}/landing", HOURLY_ROWS, files_per_batch=1)
        await_all(hourly_streams.start_on_time_counts(stream, f"{root}/counts", f"{root}/late", f"{root}/ckpt"))
    counts = {(r.hour_path, r.name, r.value): r["count"]
              for r in hourly_streams.read_counts(spark, f"{root}/counts").collect()}
    assert counts == {("2025/03/12/00", "a", 1): 3, ("2025/03/12/01", "a", 2): 1, ("2025/03/12/05", "c", 3): 1}
    assert sorted(r.row_id for r in spark.read.parquet(f"{root}/late").collect()) == [6]


def test_on_time_counts_keep_rows_after_one_lands_before_its_hour(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    early = [(1, "2025/03/20/00", "z", "9", utc("2025-03-11 16:00:00"))]
    first, second = hourly_batches()
    for rows in (early + first, second):
        land(spark, rows, HOURLY_ROWS, f"{root}/landing")
        stream = landing_stream(spark, f"{root}/landing", HOURLY_ROWS, files_per_batch=1)
        await_all(hourly_streams.start_on_time_counts(stream, f"{root}/counts", f"{root}/late", f"{root}/ckpt"))
    counts = {(r.hour_path, r.name, r.value): r["count"]
              for r in hourly_streams.read_counts(spark, f"{root}/counts").collect()}
    assert counts == {("2025/03/20/00", "z", 9): 1, ("2025/03/12/00", "a", 1): 3,
                      ("2025/03/12/01", "a", 2): 1, ("2025/03/12/05", "c", 3): 1}


def test_counts_upsert_adds_rows_of_a_new_stream_to_an_existing_table(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    for name, rows in zip(("old", "new"), hourly_batches()):
        land(spark, rows, HOURLY_ROWS, f"{root}/landing-{name}")
        for _ in range(2):
            stream = landing_stream(spark, f"{root}/landing-{name}", HOURLY_ROWS)
            await_all([hourly_streams.start_counts_upsert(stream, f"{root}/counts", f"{root}/ckpt-{name}")])
    counts = {(r.hour_path, r.name, r.value): r["count"]
              for r in hourly_streams.read_counts(spark, f"{root}/counts").collect()}
    assert counts == {("2025/03/12/00", "a", 1): 4, ("2025/03/12/01", "a", 2): 1, ("2025/03/12/05", "c", 3): 1}


def test_counts_upsert_counts_a_replayed_batch_once(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    first, second = hourly_batches()
    table = f"{root}/counts"
    for batch_id, rows in (0, first), (1, second), (1, second):
        hourly_streams.apply_count_batch(hourly_streams.counts_table(spark, table), spark.createDataFrame(rows, HOURLY_ROWS), "s", batch_id)
    got = {(r.hour_path, r.name, r.value): (r["count"], r.last_landed_at.isoformat())
           for r in hourly_streams.read_counts(spark, table).collect()}
    assert got == {("2025/03/12/00", "a", 1): (4, "2025-03-11T18:00:01"),
                   ("2025/03/12/01", "a", 2): (1, "2025-03-11T17:05:00"),
                   ("2025/03/12/05", "c", 3): (1, "2025-03-11T21:10:00")}


def feed_row(dt, code, multi, nation, loaded):
    return (dt, code, "Made-up", multi, nation, None, 1, 1, 1, 1, utc(loaded))


def test_incremental_dimension_equals_one_fold_and_ignores_replays(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    store = DimensionStore(spark, f"{root}/store")
    store.install(spark.createDataFrame([("m1", "N", None), ("m1", "Y", None), (None, None, "F")], DIMENSION))
    batches = [[feed_row("20240102", "m1", None, "K", "2024-01-03 01:00:00"),
                feed_row("20240102", "m2", "N", None, "2024-01-03 01:00:00")],
               [feed_row("20240101", "m2", "Y", None, "2024-02-20 01:00:00"),
                feed_row("20240103", None, "N", None, "2024-02-21 01:00:00")]]
    for rows in batches:
        land(spark, rows, DAILY_FEED, f"{root}/landing")
        stream = landing_stream(spark, f"{root}/landing", DAILY_FEED, files_per_batch=1)
        await_all([feed_streams.start_incremental_dimension(stream, store, f"{root}/ckpt")])
    expected = {("m1", "Y", "K"), ("m2", "Y", None), (None, "N", "F")}
    assert {tuple(r) for r in store.read_current().collect()} == expected
    feed_streams.fold_batch(store, spark.createDataFrame(batches[1], DAILY_FEED).select(*store.columns))
    assert {tuple(r) for r in store.read_current().collect()} == expected


def test_enrich_stream_fills_from_dimension_once_per_row(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    dim = spark.createDataFrame([("m1", "Y", "K")], DIMENSION)
    rows = [feed_row("20240102", "m1", None, None, "2024-01-03 01:00:00"),
            feed_row("20240102", "m1", "N", None, "2024-01-03 01:00:00"),
            feed_row("20240102", None, None, None, "2024-01-03 01:00:00")]
    for part in (rows[:2], rows[2:]):
        land(spark, part, DAILY_FEED, f"{root}/landing")
        stream = landing_stream(spark, f"{root}/landing", DAILY_FEED, files_per_batch=1)
        await_all([feed_streams.start_enrich_stream(stream, dim, f"{root}/out", f"{root}/ckpt")])
    got = Counter((r.movieCd, r.multiMovieYn, r.repNationCd) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == Counter({("m1", "Y", "K"): 1, ("m1", "N", "K"): 1, (None, None, None): 1})


def test_markers_trigger_each_day_once(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    feed = spark.createDataFrame([feed_row("20240101", "m1", "N", None, "2024-01-02 01:00:00"),
                                  feed_row("20240102", "m1", None, "K", "2024-01-03 01:00:00")], DAILY_FEED)
    markers = [[("dailyboxoffice", "20240101", utc("2024-01-02 01:30:00")),
                ("movies_after", "20240102", utc("2024-01-02 01:40:00"))],
               [("dailyboxoffice", "20240101", utc("2024-01-05 01:30:00")),
                ("dailyboxoffice", "20240102", utc("2024-01-03 01:30:00"))]]
    for rows in markers:
        land(spark, rows, DONE_LEDGER, f"{root}/landing")
        stream = landing_stream(spark, f"{root}/landing", DONE_LEDGER, files_per_batch=1)
        await_all([feed_streams.start_movies_after_on_markers(stream, feed, f"{root}/out", f"{root}/ckpt")])
    done = sorted(r.dt for r in spark.read.parquet(f"{root}/out/done").collect())
    assert done == ["20240101", "20240102"]
    movies = {(r.dt, r.multiMovieYn, r.repNationCd) for r in read_movie_outputs(spark, f"{root}/out").collect()}
    assert movies == {("20240101", "N", None), ("20240102", "N", "K")}


def test_markers_fold_only_new_days_and_match_one_batch_run(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    feed = spark.createDataFrame([
        feed_row("20240101", "m1", "N", None, "2024-01-02 01:00:00"),
        feed_row("20240101", "m2", None, "K", "2024-01-02 01:00:00"),
        feed_row("20240101", None, "Y", None, "2024-01-02 01:00:00"),
        feed_row("20240102", "m1", None, "K", "2024-01-03 01:00:00"),
        feed_row("20240103", "m1", "Y", None, "2024-01-04 01:00:00"),
        feed_row("20240103", "m3", None, None, "2024-01-04 01:00:00"),
        feed_row("20240104", "m2", "N", "F", "2024-01-05 01:00:00"),
        feed_row("20240104", "m1", None, None, "2024-01-05 01:00:00"),
        feed_row("20240104", None, None, "J", "2024-01-05 01:00:00")], DAILY_FEED)
    # Day 20240103 is marked last, after the fold has passed it.
    markers = [[("dailyboxoffice", "20240101", utc("2024-01-02 01:30:00")),
                ("dailyboxoffice", "20240102", utc("2024-01-03 01:30:00"))],
               [("dailyboxoffice", "20240104", utc("2024-01-05 01:30:00"))],
               [("dailyboxoffice", "20240103", utc("2024-01-06 01:30:00"))]]
    for rows in markers:
        land(spark, rows, DONE_LEDGER, f"{root}/landing")
        stream = landing_stream(spark, f"{root}/landing", DONE_LEDGER, files_per_batch=1)
        await_all([feed_streams.start_movies_after_on_markers(stream, feed, f"{root}/out", f"{root}/ckpt")])
    all_days = spark.createDataFrame([(d,) for d in ("20240101", "20240102", "20240103", "20240104")], "dt string")
    run_movies_after(spark, feed, all_days, f"{root}/batch")

    def rows(df):
        return Counter(tuple(r) for r in df.collect())

    assert rows(read_meta_outputs(spark, f"{root}/out")) == rows(read_meta_outputs(spark, f"{root}/batch"))
    assert rows(read_movie_outputs(spark, f"{root}/out")) == rows(read_movie_outputs(spark, f"{root}/batch"))
    meta_day4 = {r.movieCd: (r.multiMovieYn, r.repNationCd)
                 for r in read_meta_outputs(spark, f"{root}/out").where("dt = '20240104'").collect()}
    assert meta_day4 == {"m1": ("Y", "K"), "m2": ("N", "K"), "m3": (None, None), None: ("Y", "J")}


def test_a_day_loaded_and_marked_late_reaches_the_next_days_meta(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    rows = {"20240101": feed_row("20240101", "m1", "N", None, "2024-01-02 01:00:00"),
            "20240103": feed_row("20240103", "m3", None, "K", "2024-01-04 01:00:00"),
            "20240102": feed_row("20240102", "m2", "Y", None, "2024-01-05 01:00:00"),
            "20240104": feed_row("20240104", "m1", None, "F", "2024-01-05 02:00:00")}
    loaded = []
    for day, row in rows.items():
        loaded.append(row)
        # The far-future marker has no feed rows, so it must not move the fold past later days.
        land(spark, [("dailyboxoffice", day, row[-1]), ("dailyboxoffice", "20250101", row[-1])],
             DONE_LEDGER, f"{root}/landing")
        feed = spark.createDataFrame(loaded, DAILY_FEED)
        stream = landing_stream(spark, f"{root}/landing", DONE_LEDGER)
        await_all([feed_streams.start_movies_after_on_markers(stream, feed, f"{root}/out", f"{root}/ckpt")])
    meta = {}
    for r in read_meta_outputs(spark, f"{root}/out").collect():
        meta.setdefault(r.dt, set()).add((r.movieCd, r.multiMovieYn, r.repNationCd))
    assert meta == {"20240101": {("m1", "N", None)}, "20240102": {("m1", "N", None), ("m2", "Y", None)},
                    "20240103": {("m1", "N", None), ("m3", None, "K")},
                    "20240104": {("m1", "N", "F"), ("m2", "Y", None), ("m3", None, "K")}}
    assert feed_streams.FoldedFeed(spark, f"{root}/out/folded").newest() == (4, "20240104")


def test_markers_recover_when_a_run_stopped_before_its_fold_advanced(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    feed = spark.createDataFrame([
        feed_row("20240101", "m1", "N", None, "2024-01-02 01:00:00"),
        feed_row("20240102", "m2", None, "K", "2024-01-03 01:00:00"),
        feed_row("20240103", "m1", None, "F", "2024-01-04 01:00:00"),
        feed_row("20240104", "m2", "Y", None, "2024-01-05 01:00:00")], DAILY_FEED)
    land(spark, [("dailyboxoffice", "20240101", utc("2024-01-02 01:30:00")),
                 ("dailyboxoffice", "20240102", utc("2024-01-03 01:30:00"))], DONE_LEDGER, f"{root}/landing")
    stream = landing_stream(spark, f"{root}/landing", DONE_LEDGER, files_per_batch=1)
    await_all([feed_streams.start_movies_after_on_markers(stream, feed, f"{root}/out", f"{root}/ckpt")])
    # Day 20240103 was written and marked done by a run that stopped before folding it in.
    day3 = spark.createDataFrame([("20240103",)], "dt string")
    run_movies_after(spark, feed.where("dt <= '20240103'"), day3, f"{root}/out")
    land(spark, [("dailyboxoffice", "20240104", utc("2024-01-05 01:30:00"))], DONE_LEDGER, f"{root}/landing")
    stream = landing_stream(spark, f"{root}/landing", DONE_LEDGER, files_per_batch=1)
    await_all([feed_streams.start_movies_after_on_markers(stream, feed, f"{root}/out", f"{root}/ckpt")])
    all_days = spark.createDataFrame([(d,) for d in ("20240101", "20240102", "20240103", "20240104")], "dt string")
    run_movies_after(spark, feed, all_days, f"{root}/batch")

    def rows(df):
        return Counter(tuple(r) for r in df.collect())

    assert rows(read_meta_outputs(spark, f"{root}/out")) == rows(read_meta_outputs(spark, f"{root}/batch"))
    assert rows(read_movie_outputs(spark, f"{root}/out")) == rows(read_movie_outputs(spark, f"{root}/batch"))


def response(rid, fetched, status, items, page=1):
    body = '{"result":{"items":[%s]}}' % ",".join('{"movieCd":"%s"}' % i for i in items) if items is not None else "{"
    return (rid, "20240101", None, None, page, utc(fetched), status, body)


def test_refetch_replaces_earlier_rows_and_failures_change_nothing(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    batches = [[response(1, "2024-01-02 01:00:00", 200, ["a", "b"]), response(2, "2024-01-02 01:00:00", 200, ["c"], 2)],
               [response(3, "2024-01-09 01:00:00", 200, ["a2"]), response(4, "2024-01-10 01:00:00", 500, None),
                response(5, "2024-01-10 02:00:00", 200, None, 2)],
               [response(1, "2024-01-02 01:00:00", 200, ["a", "b"])]]
    for rows in batches:
        land(spark, rows, API_RESPONSES, f"{root}/landing")
        stream = landing_stream(spark, f"{root}/landing", API_RESPONSES, files_per_batch=1)
        await_all([response_streams.start_responses_stream(stream, f"{root}/tables", f"{root}/ckpt")])
    got = sorted((r.cur_page, r.movieCd) for r in response_streams.read_response_rows(spark, f"{root}/tables").collect())
    assert got == [(1, "a2"), (2, "c")]
    response_streams.apply_response_batch(response_streams.rows_table(spark, f"{root}/tables"), spark.createDataFrame(batches[1], API_RESPONSES), "again", 0)
    again = sorted((r.cur_page, r.movieCd) for r in response_streams.read_response_rows(spark, f"{root}/tables").collect())
    assert again == got


def release_in(spark, root, steps):
    """Land each step's feed rows and markers, and drain the stream after every one."""
    for name, schema in ("feed", DAILY_FEED), ("ledger", DONE_LEDGER):
        land(spark, [], schema, f"{root}/{name}")
    for feed_rows, markers in steps:
        land(spark, feed_rows, DAILY_FEED, f"{root}/feed")
        land(spark, markers, DONE_LEDGER, f"{root}/ledger")
        streams = [landing_stream(spark, f"{root}/{name}", schema) for name, schema in (("feed", DAILY_FEED), ("ledger", DONE_LEDGER))]
        await_all([release.start_feed_release(*streams, f"{root}/out", f"{root}/ckpt")])


def test_rows_and_markers_are_released_whichever_comes_first(spark, tmp_path):
    early, late = feed_row("20240101", "m1", None, None, "2024-01-02 01:00:00"), feed_row("20240101", "m2", None, None, "2024-03-01 01:00:00")
    other = feed_row("20240102", None, None, None, "2024-01-03 01:00:00")
    marker = ("dailyboxoffice", "20240101", utc("2024-01-02 02:00:00"))
    again = ("dailyboxoffice", "20240101", utc("2024-02-01 02:00:00"))
    wrong = ("movies_after", "20240102", utc("2024-01-03 02:00:00"))
    release_in(spark, tmp_path / "marker", [([], [marker, wrong]), ([early, early, other], []), ([late], [again])])
    release_in(spark, tmp_path / "rows", [([early, early, other], [wrong]), ([], []), ([late], [marker]), ([], [again])])
    for root in tmp_path / "marker", tmp_path / "rows":
        got = sorted((r.movieCd, str(r.released_at)) for r in release.read_released(spark, f"{root}/out").collect())
        assert got == [("m1", "2024-01-02 02:00:00")] * 2 + [("m2", "2024-03-01 01:00:00")]


def test_a_release_stopped_midway_runs_again_without_losing_or_repeating_rows(spark, tmp_path):
    rows = [feed_row("20240101", "m1", None, None, "2024-01-02 01:00:00")]
    feed = spark.createDataFrame(rows, DAILY_FEED).selectExpr("*", "CAST(NULL AS TIMESTAMP) marked_at")
    marker = spark.createDataFrame([("20240101", utc("2024-01-02 02:00:00"))], "dt string, marked_at timestamp")
    for stopped in ("landed", "markers", "released"):
        root = str(tmp_path / stopped)
        release.ReleaseTables(spark, root).apply(feed, "s", 0)
        batch = feed.unionByName(marker, allowMissingColumns=True)
        tables = release.ReleaseTables(spark, root)
        getattr(tables, stopped).append = lambda *args: 1 / 0
        with pytest.raises(ZeroDivisionError):
            tables.apply(batch, "s", 1)
        for _ in range(2):
            release.ReleaseTables(spark, root).apply(batch, "s", 1)
        assert release.read_released(spark, root).count() == 2


def test_hours_close_by_time_alone_and_alerts_come_once(spark, tmp_path):
    def rows(day, hour, n, landed):
        return [(i, f"2025/03/{day}/{hour}", "a", "x", utc(landed)) for i in range(n)]

    told = []
    batches = [rows("12", "00", 5, "2025-03-11 16:05:00"), rows("12", "01", 4, "2025-03-11 17:05:00"),
               rows("12", "00", 1, "2025-03-11 18:00:00") + rows("13", "00", 2, "2025-03-12 18:00:00") + rows("12", "00", 9, "2025-03-12 18:00:00"),
               rows("13", "00", 1, "2025-03-12 18:00:01") + rows("11", "00", 1, "2025-03-12 18:00:01")]
    for batch in batches:
        land(spark, batch, HOURLY_ROWS, f"{tmp_path}/landing")
        for _ in range(2):
            watcher = watch.HourWatch(spark, f"{tmp_path}/watch", told.extend, "2025/03/12/00", "2025/03/13/01")
            await_all([watch.start_hour_watch(landing_stream(spark, f"{tmp_path}/landing", HOURLY_ROWS), watcher, f"{tmp_path}/ckpt")])
    assert "2025/03/13/01" not in {r.hour_path for r in watcher.closed.read().collect()}
    watcher.finish()
    watcher.finish()
    closed = {r.hour_path: (r.n_rows, r.expected, r.alert) for r in watcher.closed.read().collect()}
    assert len(closed) == watcher.closed.read().count() == 26
    assert closed["2025/03/12/00"] == (6, None, None) and closed["2025/03/12/02"] == (0, None, "missing")
    assert closed["2025/03/13/00"] == (2, 6.0, "low") and closed["2025/03/13/01"] == (0, 4.0, "missing")
    assert sorted(r.hour_path for r in told) == sorted(h for h, (*_, alert) in closed.items() if alert)

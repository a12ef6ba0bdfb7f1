"""Response classification, flattening, partition replacement and the downstream job."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from tests.tables import table_folder, utc
from tidemark.plans import boxoffice, catchup, feed, ledger, response_fields
from tidemark.sources import storage
from tidemark.sources.tables import API_RESPONSES


def body(items, dt="20240101", page=1):
    return json.dumps({"result": {"dt": dt, "page": page, "items": items}})


ITEM = {"rank": "1", "movieCd": "10000001", "movieNm": "Made-up Title", "openDt": "2023-12-01",
        "audiCnt": "100", "salesAmt": "1000", "scrnCnt": "3", "showCnt": "9"}

# Stored responses invented for the test: a refetch, a copy, a failure, a cut-off body and odd items.
RESPONSES = [
    (1, "20240101", None, None, 1, utc("2024-01-02 01:00:00"), 200, body([ITEM])),
    (2, "20240101", None, None, 1, utc("2024-01-09 01:00:00"), 200, body([dict(ITEM, audiCnt="150"), {}])),
    (2, "20240101", None, None, 1, utc("2024-01-09 01:00:00"), 200, body([dict(ITEM, audiCnt="150"), {}])),
    (3, "20240101", "multiMovieYn", "Y", 1, utc("2024-01-02 01:00:00"), 500, '{"fault":{"code":500}}'),
    (4, "20240101", "multiMovieYn", "Y", 1, utc("2024-01-02 02:00:00"), 200, body([ITEM])[:40]),
    (5, "20240101", "repNationCd", "K", 1, utc("2024-01-02 01:00:00"), 200,
     body([dict(ITEM, openDt="  ", rank="+2", scrnCnt="3000000000", showCnt=" 9", audiCnt="")])),
    (6, "20240102", "repNationCd", "F", 2, utc("2024-01-03 01:00:00"), 200, body([], "20240102", 2)),
    (7, "20240101", "repNationCd", "K", 1, utc("2024-01-02 01:00:00"), 200, '{"result":{"items":{"a":1}}}'),
]


def test_every_response_gets_one_outcome(spark):
    base = table_folder(spark, {"api_responses": RESPONSES})
    got = {r.response_id: (r.outcome, r.n_items, r.n_copies)
           for r in boxoffice.response_validation(spark, base).collect()}
    assert got == {1: ("superseded", 1, 1), 2: ("used", 2, 2), 3: ("failed", None, 1), 4: ("malformed", None, 1),
                   5: ("used", 1, 1), 6: ("used", 0, 1), 7: ("malformed", None, 1)}


def test_text_after_the_json_value_makes_a_body_malformed(spark):
    # Bodies made up for the test: one good value, then more text.
    good = body([ITEM])
    bodies = [good + " trailing", good + good, good + "}", good + ",1", f" {good}\n"]
    rows = [(i, "20240101", "repNationCd", f"v{i}", 1, utc("2024-01-02 01:00:00"), 200, b) for i, b in enumerate(bodies)]
    base = table_folder(spark, {"api_responses": rows})
    got = {r.response_id: r.outcome for r in boxoffice.response_validation(spark, base).collect()}
    assert [got[i] for i in range(5)] == ["malformed"] * 4 + ["used"]


def test_records_are_typed_and_tagged(spark):
    base = table_folder(spark, {"api_responses": RESPONSES})
    got = sorted(boxoffice.records_to_rows(spark, base).collect(), key=lambda r: (r.param_name or "", r.audiCnt or 0))
    assert len(got) == 3
    empty, plain, nation = got
    assert (empty.movieCd, empty.rank, empty.audiCnt) == (None, None, None)
    assert (plain.audiCnt, plain.multiMovieYn, plain.repNationCd) == (150, None, None)
    assert (nation.rank, nation.openDt, nation.scrnCnt, nation.showCnt, nation.audiCnt, nation.repNationCd) == (
        2, None, None, None, None, "K")


def test_reload_replaces_one_day_and_empties_a_day_without_rows(spark):
    base = table_folder(spark, {"api_responses": RESPONSES})
    path = tempfile.mkdtemp(prefix="tidemark-raw-") + "/raw"
    rows = boxoffice.responses_to_records(boxoffice.responses_table(spark, base)).checkpoint(eager=True)
    storage.write_partitions(rows, path, ["dt"])
    extra = rows.withColumn("dt", F.lit("20240105"))
    storage.write_partitions(extra, path, ["dt"])

    def stored():
        table = storage.read_parquet(spark, path, boxoffice.RECORD_SCHEMA)
        return {r.dt: r.n for r in table.groupBy("dt").agg(F.count(F.lit(1)).alias("n")).collect()}

    assert stored() == {"20240101": 3, "20240105": 3}
    storage.replace_partitions(rows, path, ["dt"], ["20240101"])
    assert stored() == {"20240101": 3, "20240105": 3}
    storage.replace_partitions(rows.where("false"), path, ["dt"], ["20240105"])
    assert stored() == {"20240101": 3}


def test_ingest_marks_only_days_with_rows(spark):
    base = table_folder(spark, {"api_responses": RESPONSES})
    root = tempfile.mkdtemp(prefix="tidemark-ingest-")
    for _ in range(2):
        merged = boxoffice.run_ingest(spark, boxoffice.responses_table(spark, base), root)
    assert {(r.dt, r.movieCd, r.multiMovieYn, r.repNationCd) for r in merged.collect()} == {
        ("20240101", "10000001", None, "K"), ("20240101", None, None, None)}
    done = {(r.dataset, r.dt) for r in spark.read.parquet(f"{root}/done").collect()}
    assert done == {("dailyboxoffice", "20240101")}
    raw = storage.read_parquet(spark, f"{root}/raw", boxoffice.RECORD_SCHEMA)
    assert raw.count() == 3
    assert {r.param_name for r in raw.select("param_name").distinct().collect()} == {None, "repNationCd"}
    quarantined = {r.response_id for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert quarantined == {3, 4, 7}


def test_ingest_rerun_without_failures_clears_the_quarantine(spark):
    root = tempfile.mkdtemp(prefix="tidemark-ingest-")
    for rows in (RESPONSES, [r for r in RESPONSES if r[0] in (1, 2)]):
        boxoffice.run_ingest(spark, boxoffice.responses_table(spark, table_folder(spark, {"api_responses": rows})), root)
    left = storage.read_parquet(spark, f"{root}/quarantine").where("dt = '20240101'")
    assert left.count() == 0


def test_movies_after_outputs_follow_markers(spark, sf_small):
    root = tempfile.mkdtemp(prefix="tidemark-after-")
    feed_df = feed.feed_table(spark, sf_small)
    upstream = ledger.done_days(ledger.ledger_table(spark, sf_small), ledger.UPSTREAM)
    movies = ledger.run_movies_after(spark, feed_df, upstream, root)
    days = sorted(r.dt for r in movies.select("dt").distinct().collect())
    meta = ledger.read_meta_outputs(spark, root)
    assert sorted(r.dt for r in meta.select("dt").distinct().collect()) == days
    for day in days[:: max(1, len(days) // 4)]:
        expected = {tuple(r) for r in feed.build_dimension(feed_df, day).collect()}
        got = {tuple(r) for r in meta.where(F.col("dt") == day).drop("dt").collect()}
        assert got == expected
    markers = spark.read.parquet(f"{root}/done")
    assert sorted(r.dt for r in markers.collect()) == days


def test_title_model_predicts_every_target_and_holds_accuracy(spark, sf_medium):
    predictions = {r.movieCd: r.predicted for r in feed.nation_from_title(spark, sf_medium).collect()}
    movies = feed.movie_titles_and_labels(feed.feed_table(spark, sf_medium)).collect()
    targets = [m for m in movies if m.label is None or m.movieCd.endswith("0")]
    assert set(predictions) == {m.movieCd for m in targets}
    holdout = [m for m in targets if m.label is not None]
    correct = sum(predictions[m.movieCd] == m.label for m in holdout)
    assert holdout and correct / len(holdout) >= 0.75


def test_rows_by_parameter_read_back_in_one_read(spark, tmp_path):
    def row(day, name, value, movie):
        tag = {"multiMovieYn": None, "repNationCd": None} | ({name: value} if name in ("multiMovieYn", "repNationCd") else {})
        return (day, name, value, 1, 2, movie, "Made-up", None, tag["multiMovieYn"], tag["repNationCd"], 5, None, 1, 1)

    rows = [row("20240101", None, None, "a"), row("20240101", "multiMovieYn", "Y", "a"), row("20240101", "multiMovieYn", "Y", "a"),
            row("20240101", "repNationCd", None, "b"), row("00240102", "repNationCd", "K", None), row("20240103", "area", "a/b +%2F=ü", "c")]
    for _ in range(2):
        boxoffice.write_by_parameter(spark.createDataFrame(rows, boxoffice.RECORD_SCHEMA), str(tmp_path / "raw"))
    assert sorted(map(repr, map(tuple, boxoffice.read_by_parameter(spark, str(tmp_path / "raw")).collect()))) == sorted(map(repr, rows))


def test_exactly_the_valid_json_bodies_are_used_whatever_the_session(spark):
    bodies = {'{"result":{"items":[]}}': "used", ' {"result":{"items":[],"items":[]}} \n': "used", '{"result":{"items":[]}},"end"] junk': "malformed",
              '{"result":{"items":[]}} x': "malformed", '{"result":{"items":{}}}': "malformed", '{"result":{"items":[]}}, 1': "malformed", "": "malformed"}
    other = spark.newSession()
    other.conf.unset("spark.sql.variant.allowDuplicateKeys")
    rows = [(i, "20240101", None, None, i, utc("2024-01-02 01:00:00"), 200, body) for i, body in enumerate(bodies)]
    got = boxoffice.classify_responses(other.createDataFrame(rows, API_RESPONSES)).collect()
    assert {r.body: r.outcome for r in got} == bodies


def test_catch_up_sends_each_attempt_once_and_marks_complete_days(spark, tmp_path):
    good = json.dumps({"result": {"items": [{"movieCd": "m1", "rank": "1"}]}})  # made up, like all answers here
    answers = {("20240101", None): [(200, good)], ("20240101", "Y"): [(500, "{}"), (200, good)], ("20240102", None): [(200, "{"), (200, "{")]}

    def send(request):
        with open(tmp_path / "log", "a") as log:
            log.write(f"{request.dt} {request.param_value} {request.cur_page} {request.attempt}\n")
        given = answers.get((request.dt, request.param_value), [(200, good)] if request.dt == "20240101" else [])
        return given[request.attempt - 1] if request.attempt <= len(given) else None

    days = spark.createDataFrame([("20240101",), ("20240102",)], "dt string")
    pages = spark.createDataFrame([("20240101", None, None, 1), ("20240101", None, None, 2)], "dt string, param_name string, param_value string, cur_page int")
    got = {(r.dt, r.param_value, r.cur_page): (r.n_attempts, r.status, r.n_items, r.day_done)
           for r in catchup.catch_up(spark, days, pages, send, str(tmp_path / "out")).collect()}
    assert len(got) == 11 and got["20240101", None, 2] == (1, 200, 1, True) and got["20240101", "Y", 1] == (2, 200, 1, True)
    assert got["20240102", None, 1] == (2, 200, None, False) and got["20240102", "K", 1] == (2, None, None, False)
    log = (tmp_path / "log").read_text().splitlines()
    assert len(log) == len(set(log)) == sum(n for n, *_ in got.values())
    assert [r.dt for r in spark.read.parquet(str(tmp_path / "out/done")).collect()] == ["20240101"]
    assert spark.read.parquet(str(tmp_path / "out/raw")).count() == 6


def test_inventory_finds_new_fields_at_any_depth(spark):
    deep = '{"a":' * 300 + "1" + "}" * 300
    bodies = ['{"result":{"items":[{"movieCd":"1","new":[{"x":null},{"x":2.5}]},{"movieCd":7}]}}', '{"fault":true,"fault":{"code":"x"}}', '{"a":NaN}', "{", "[1]", deep]
    rows = [(i, f"2024010{i + 1}", None, None, 1, utc("2024-01-02 01:00:00"), 500, body) for i, body in enumerate(bodies)]
    got = {(r.path, r.kind): tuple(r)[2:] for r in response_fields.inventory(spark.createDataFrame(rows + rows[:1], API_RESPONSES)).collect()}
    assert got["result.items[].movieCd", "string"] == (1, 1, "20240101", "20240101", True)
    assert got["result.items[].new[].x", "number"] == (1, 1, "20240101", "20240101", False)
    assert got["result.items[]", "object"] == (2, 1, "20240101", "20240101", True)
    assert got["fault", "object"][0] == 1 and ("fault", "boolean") not in got and ("[]", "number") in got
    assert got[".".join("a" * 300), "number"][0] == 1 and ("a", "number") not in got

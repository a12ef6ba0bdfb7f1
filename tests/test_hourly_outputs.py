"""CSV outputs, global positions and the approximate hourly queries."""

from __future__ import annotations

import csv
import glob
import io
import math
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tests.tables import table_folder, utc
from tidemark.operators.ordering import with_global_position
from tidemark.plans import hourly, hourly_job

# Names with quotes, commas, line breaks and edge spaces, made up for the test.
ODD_NAMES = ['a', 'Load', ' load', 'load', 'c,"d"', 'line\nbreak', 'cr\rname', 'tab\tname', 'é', 'é', '한글']


def odd_table(spark):
    rows, rid = [], 0
    for i, name in enumerate(ODD_NAMES):
        for value in ["10", "2", "-3", "2"][: 1 + i % 4]:
            rows.append((rid, f"2025/03/12/{i % 3:02d}", name, value, utc("2025-03-11 16:10:00")))
            rid += 1
    return table_folder(spark, {"hourly_rows": rows}), rows


def test_sorted_counts_positions_follow_code_point_order(spark):
    base, rows = odd_table(spark)
    got = sorted(hourly.sorted_counts(spark, base).collect(), key=lambda r: r.pos)
    expected = sorted(Counter((n, int(v)) for _, _, n, v, _ in rows).items(),
                      key=lambda kv: (kv[0][0].encode("utf-8"), kv[0][1]))
    assert [(r.name, r.value, r["count"]) for r in got] == [(n, v, c) for (n, v), c in expected]
    assert [r.pos for r in got] == list(range(1, len(expected) + 1))


def test_global_position_is_gap_free_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    positioned = with_global_position(df, ["k"], num_partitions=13)
    assert [r.pos for r in positioned.orderBy("k").collect()] == list(range(1, 5001))


def test_csv_sink_round_trip(spark):
    base, rows = odd_table(spark)
    out = tempfile.mkdtemp(prefix="tidemark-csv-") + "/counts"
    lines = hourly_job.write_counts_csv(spark, hourly.sorted_counts(spark, base), out)
    records = sorted(lines.collect(), key=lambda r: r.line_no)
    assert records[0].line == "name,value,count"
    assert [r.line_no for r in records] == list(range(1, len(records) + 1))
    files = glob.glob(f"{out}/part-*")
    assert len(files) == 1
    with open(files[0], newline="") as handle:
        text = handle.read()
    assert text == "\n".join(r.line for r in records) + "\n"
    parsed = list(csv.reader(io.StringIO(text, newline="")))
    counted = Counter((n, int(v)) for _, _, n, v, _ in rows)
    assert parsed[0] == ["name", "value", "count"]
    assert {(n, int(v)): int(c) for n, v, c in parsed[1:]} == dict(counted)
    assert len(parsed) - 1 == len(counted)


def test_hourly_job_writes_one_sorted_csv_per_hour_and_reruns_cleanly(spark):
    base, rows = odd_table(spark)
    root = tempfile.mkdtemp(prefix="tidemark-hourly-")
    raw = hourly.hourly_rows(spark, base)
    for _ in range(2):
        counts = hourly_job.run_hourly_counts(spark, raw, root)
    assert counts.count() == len(Counter((h, n, v) for _, h, n, v, _ in rows))
    typed = hourly_job.read_typed_hours(spark, f"{root}/typed")
    assert typed.count() == len(rows)
    for hour in {h for _, h, _, _, _ in rows}:
        files = glob.glob(f"{root}/counts/hour_path={hour.replace('/', '%2F')}/part-*")
        assert len(files) == 1
        with open(files[0], newline="") as handle:
            parsed = list(csv.reader(handle))
        assert parsed[0] == ["name", "value", "count"]
        keys = [(n.encode("utf-8"), int(v)) for n, v, _ in parsed[1:]]
        assert keys == sorted(keys)
        expected = Counter((n, int(v)) for _, h, n, v, _ in rows if h == hour)
        assert {(n, int(v)): int(c) for n, v, c in parsed[1:]} == dict(expected)


def test_approximate_hourly_queries_within_bounds(spark, sf_medium):
    counted = hourly.counted_rows(hourly.hourly_rows(spark, sf_medium))
    exact_pairs = {r.hour_path: r.n for r in counted.groupBy("hour_path").agg(
        F.count_distinct("name", "value").alias("n")).collect()}
    est_pairs = {r.hour_path: r.est_pairs for r in hourly.approx_distinct_pairs(spark, sf_medium).collect()}
    assert est_pairs.keys() == exact_pairs.keys()
    assert all(abs(est_pairs[h] - n) <= 0.05 * n for h, n in exact_pairs.items())

    named = hourly.valid_rows(hourly.hourly_rows(spark, sf_medium)).where(F.col("name").isNotNull())
    total = named.count()
    per_name = {r.name: r.n for r in named.groupBy("name").agg(F.count(F.lit(1)).alias("n")).collect()}
    heavy = {r.name: r.est_rows for r in hourly.heavy_names_approx(spark, sf_medium).collect()}
    assert all(n / total < 0.011 or name in heavy for name, n in per_name.items())
    assert all(per_name[name] / total >= 0.009 and abs(est - per_name[name]) <= 0.01 * per_name[name]
               for name, est in heavy.items())


def test_value_quantiles_within_rank_error(spark, sf_medium):
    counted = hourly.counted_rows(hourly.hourly_rows(spark, sf_medium))
    values = {}
    for r in counted.select("name", "value").collect():
        values.setdefault(r.name, []).append(r.value)
    for r in hourly.value_quantiles_approx(spark, sf_medium).collect():
        vs = sorted(values[r.name])
        assert r.n == len(vs)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(vs))
            lo = sum(v < got for v in vs) + 1
            hi = sum(v <= got for v in vs)
            slack = max(1, 0.01 * len(vs))
            assert hi >= lo and lo - slack <= target <= hi + slack, (r.name, q, got)


def test_hourly_job_rerun_replaces_outputs_of_hours_left_without_rows(spark):
    landed = utc("2025-03-11 16:10:00")
    root = tempfile.mkdtemp(prefix="tidemark-hourly-")

    def run(rows):
        hourly_job.run_hourly_counts(spark, hourly.hourly_rows(spark, table_folder(spark, {"hourly_rows": rows})), root)
        typed = {(r.hour_path, r.row_id) for r in hourly_job.read_typed_hours(spark, f"{root}/typed").collect()}
        rejects = {(r.hour_path, r.row_id) for r in spark.read.parquet(f"{root}/rejects").collect()}
        lines = {h: "".join(open(f).read() for f in glob.glob(f"{root}/counts/hour_path=2025%2F03%2F12%2F{h}/part-*"))
                 for h in ("00", "01", "02")}
        return typed, rejects, lines

    h0, h1, h2 = ("2025/03/12/00", "2025/03/12/01", "2025/03/12/02")
    header = "name,value,count\n"
    assert run([(1, h0, "a", "1", landed), (2, h1, "b", "x", landed), (3, h2, "c", "3", landed)]) == (
        {(h0, 1), (h2, 3)}, {(h1, 2)}, {"00": header + "a,1,1\n", "01": header, "02": header + "c,3,1\n"})
    assert run([(4, h0, "a", "x", landed), (5, h1, "b", "2", landed)]) == (
        {(h1, 5), (h2, 3)}, {(h0, 4)}, {"00": header, "01": header + "b,2,1\n", "02": header + "c,3,1\n"})

"""CSV hour folders and the request fan-out."""

from __future__ import annotations

import csv
import json
import os
import tempfile
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tidemark.plans import boxoffice, hourly, hourly_job
from tidemark.operators.ordering import with_global_position
from tidemark.sources import csv_files, service

# Hourly lines made up for the test, written the way a pandas CSV writer would.
HOURS = {
    "2025/03/12/00": [("a", "10"), ("a", "2"), ("a", "2"), ("b", "1"), ("", "1"), ("NA", "1"), ("b", ""),
                      ('c,"d"', "3"), (" load", "7"), ("multi\nline", "4")],
    "2025/03/12/01": [("a", "1e3"), ("a", "+5")],
}


def write_hours(root: Path):
    for hour, rows in HOURS.items():
        folder = root / hour
        folder.mkdir(parents=True)
        with open(folder / "data.csv", "w", newline="") as handle:
            writer = csv.writer(handle, lineterminator="\n")
            writer.writerow(["name", "value"])
            writer.writerows(rows)


def test_hour_csv_folders_read_and_type_like_pandas(spark):
    root = Path(tempfile.mkdtemp(prefix="tidemark-csv-"))
    write_hours(root)
    raw = csv_files.read_hour_csvs(spark, csv_files.hour_paths(str(root), list(HOURS)))
    raw = raw.withColumn("row_id", F.monotonically_increasing_id()).withColumn("landed_at", F.current_timestamp())
    counts = {(r.hour_path, r.name, r.value): r["count"]
              for r in hourly.count_by(hourly.counted_rows(raw), ["hour_path", "name", "value"]).collect()}
    assert counts == {("2025/03/12/00", "a", 10): 1, ("2025/03/12/00", "a", 2): 2, ("2025/03/12/00", "b", 1): 1,
                      ("2025/03/12/00", 'c,"d"', 3): 1, ("2025/03/12/00", " load", 7): 1,
                      ("2025/03/12/00", "multi\nline", 4): 1, ("2025/03/12/01", "a", 5): 1}
    rejects = [(r.hour_path, r.value_text, r.reason) for r in hourly.typed_rows(raw).where("reason IS NOT NULL").collect()]
    assert rejects == [("2025/03/12/01", "1e3", "not_integer")]
    only_one = csv_files.read_hour_csvs(spark, csv_files.hour_paths(str(root), ["2025/03/12/01"]))
    assert {r.hour_path for r in only_one.collect()} == {"2025/03/12/01"}


def test_a_line_with_only_a_name_has_no_value(spark):
    folder = Path(tempfile.mkdtemp(prefix="tidemark-csv-")) / "2025/03/12/02"
    folder.mkdir(parents=True)
    (folder / "data.csv").write_text("name,value\nalone\na,1\n")
    read = csv_files.read_hour_csvs(spark, str(folder / "data.csv")).collect()
    assert {(r.name, r.value) for r in read} == {("alone", None), ("a", "1")}


def test_counts_csv_reads_back_to_the_same_rows(spark):
    root = Path(tempfile.mkdtemp(prefix="tidemark-csv-"))
    write_hours(root)
    raw = csv_files.read_hour_csvs(spark, str(root / "2025/03/12/00" / "data.csv"))
    raw = raw.withColumn("row_id", F.monotonically_increasing_id()).withColumn("landed_at", F.current_timestamp())
    positioned = with_global_position(hourly.count_by(hourly.counted_rows(raw), ["name", "value"]),
                                             ["name", "value"], "pos")
    out = tempfile.mkdtemp(prefix="tidemark-out-") + "/2025/03/12/00"
    hourly_job.write_counts_csv(spark, positioned, out)
    back = spark.read.option("header", True).option("escape", '"').option("multiLine", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .schema("name string, value bigint, count bigint").csv(out)
    expected = Counter((n, int(v)) for n, v in HOURS["2025/03/12/00"] if n not in ("", "NA") and v != "")
    assert {(r.name, r.value): r["count"] for r in back.collect()} == dict(expected)


def test_fan_out_fetches_five_variants_per_day(spark):
    def fetch(dt, name, value, page):
        if name == "repNationCd" and value == "F":
            return 503, '{"fault":{"code":503}}'
        items = [{"movieCd": f"{dt}{value or '-'}", "rank": "1"}]
        return 200, json.dumps({"result": {"dt": dt, "page": page, "items": items}})

    days = spark.createDataFrame([("20240101",), ("20240102",)], "dt string")
    requests = service.variant_requests(days)
    assert requests.count() == 10
    responses = service.fetch_responses(requests, fetch, parallelism=3)
    outcomes = Counter(r.outcome for r in boxoffice.classify_responses(responses).collect())
    assert outcomes == Counter({"used": 8, "failed": 2})
    rows = boxoffice.flatten_items(boxoffice.classify_responses(responses).where("outcome = 'used'"))
    assert sorted(r.movieCd for r in rows.collect()) == sorted(
        f"{d}{v}" for d in ("20240101", "20240102") for v in ("-", "Y", "N", "K"))


def test_ingest_calls_the_service_once_per_request(spark):
    root = tempfile.mkdtemp(prefix="tidemark-calls-")

    def fetch(dt, name, value, page):
        # Tasks run in other processes, so each call leaves a file of its own.
        os.close(tempfile.mkstemp(dir=root, suffix=".call")[0])
        return 200, json.dumps({"result": {"dt": dt, "page": page, "items": [{"movieCd": dt}]}})

    days = spark.createDataFrame([("20240101",), ("20240102",)], "dt string")
    merged = boxoffice.run_ingest(spark, service.fetch_responses(service.variant_requests(days), fetch), f"{root}/tables")
    assert sorted(r.dt for r in merged.collect()) == ["20240101", "20240102"]
    assert len([f for f in os.listdir(root) if f.endswith(".call")]) == 10

"""Typing of hourly text fields and zone-aware time keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.tables import table_folder, utc
from tidemark.operators.days import drop_local_days
from tidemark.plans import hourly


def test_value_typing_and_reject_reasons(spark):
    values = [
        ("1", "a", "12"), ("2", "a", " 12 "), ("3", "a", "+7"), ("4", "a", "007"), ("5", "a", "-0"),
        ("6", "a", None), ("7", "a", "NA"), ("8", "a", ""), ("9", "a", "2.0"), ("10", "a", "1e3"),
        ("11", "a", "1,000"), ("12", "a", "１２"), ("13", "a", "9223372036854775808"),
        ("14", "a", "-9223372036854775808"), ("15", "a", "\t5"), ("16", "a", "abc"), ("17", "a", " NA"),
        ("18", "a", "99999999999999999999999"),
    ]
    rows = [(int(i), "2025/03/12/00", n, v, utc("2025-03-11 16:00:00")) for i, n, v in values]
    base = table_folder(spark, {"hourly_rows": rows})
    scanned = {r.row_id: r.value for r in hourly.csv_scan(spark, base).collect()}
    rejected = {r.row_id: r.reason for r in hourly.csv_rejects(spark, base).collect()}
    assert scanned == {1: 12, 2: 12, 3: 7, 4: 7, 5: 0, 6: None, 7: None, 8: None,
                       14: -9223372036854775808}
    assert rejected == {9: "not_integer", 10: "not_integer", 11: "not_integer", 12: "not_integer",
                        13: "out_of_range", 15: "not_integer", 16: "not_integer", 17: "not_integer",
                        18: "out_of_range"}
    assert set(scanned) | set(rejected) == {r[0] for r in rows}


def test_a_final_line_break_is_part_of_the_value(spark):
    # Values made up for the test: digits followed by characters that end a line.
    texts = ["12\n", "12\u0085", "12\r\n", "12"]
    rows = [(i, "2025/03/12/00", "a", v, utc("2025-03-11 16:00:00")) for i, v in enumerate(texts)]
    base = table_folder(spark, {"hourly_rows": rows})
    assert {r.row_id: r.value for r in hourly.csv_scan(spark, base).collect()} == {3: 12}
    assert {r.reason for r in hourly.csv_rejects(spark, base).collect()} == {"not_integer"}


def test_name_tokens_match_whole_and_case_sensitively(spark):
    names = ["NA", "na", "Null ", "null", "none", "None", " load", "load", "#N/A N/A", "-nan", "nan "]
    rows = [(i, "2025/03/12/00", n, "1", utc("2025-03-11 16:00:00")) for i, n in enumerate(names)]
    base = table_folder(spark, {"hourly_rows": rows})
    typed = {r.row_id: r.name for r in hourly.csv_scan(spark, base).collect()}
    assert [typed[i] for i in range(len(names))] == [
        None, "na", "Null ", None, "none", None, " load", "load", None, None, "nan "]


def test_time_keys_from_seoul_wall_clock(spark):
    instants = ["2024-01-09 14:59:59", "2024-01-09 15:00:00", "2024-01-11 14:59:59",
                "2024-01-11 15:00:00", "2024-12-31 15:00:00", "2025-03-11 15:00:00.999999"]
    rows = [(i, "2025/03/12/00", "a", "1", utc(t)) for i, t in enumerate(instants)]
    base = table_folder(spark, {"hourly_rows": rows})
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            keys = {r.row_id: (r.day_key, r.hour_key, r.run_stamp) for r in hourly.time_keys(spark, base).collect()}
            assert keys == {
                0: ("20240109", "2024/01/09/23", "20240109T235959"),
                1: ("20240110", "2024/01/10/00", "20240110T000000"),
                2: ("20240111", "2024/01/11/23", "20240111T235959"),
                3: ("20240112", "2024/01/12/00", "20240112T000000"),
                4: ("20250101", "2025/01/01/00", "20250101T000000"),
                5: ("20250312", "2025/03/12/00", "20250312T000000"),
            }
            local = hourly.to_local_time(spark, base).where(F.col("row_id") == 5).first().landed_local
            assert local.isoformat() == "2025-03-12T00:00:00.999999"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_late_rows_boundary_is_exclusive(spark):
    # Hour 2025/03/12/00 in Seoul ends at 2025-03-11 16:00 UTC.
    rows = [(1, "2025/03/12/00", "a", "1", utc("2025-03-11 17:00:00")),
            (2, "2025/03/12/00", "a", "1", utc("2025-03-11 17:00:00.000001")),
            (3, "2025/03/12/00", "a", "1", utc("2025-03-11 19:30:59"))]
    base = table_folder(spark, {"hourly_rows": rows})
    late = {r.row_id: r.lateness_minutes for r in hourly.late_hourly_rows(spark, base).collect()}
    assert late == {2: 60, 3: 210}


def test_denied_days_follow_the_seoul_calendar(spark):
    instants = {"2024-01-09 14:59:59": True, "2024-01-09 15:00:00": False, "2024-01-11 14:59:59": False,
                "2024-01-11 15:00:00": True, "2024-12-31 15:00:00": True}
    df = spark.createDataFrame([(utc(t),) for t in instants], "ts timestamp")
    kept = {r.ts.isoformat(sep=" ") for r in drop_local_days(df, "ts", ["20240110", "20240111"]).collect()}
    assert kept == {t for t, keep in instants.items() if keep}

"""Wiki page views from lines made up for the tests."""

from __future__ import annotations

from tidemark.plans import wiki, wiki_trends
from tidemark.sources.tables import WIKI_PAGEVIEWS
from tests.tables import table_folder

LINES = [
    (1, "2024/01/01/00", "ko", "Caf%C3%A9_Ori", 3), (1, "2024/01/01/00", "ko", "Caf%C3%A9_Ori", 3),
    (2, "2024/01/01/05", "ko.m", "café Ori ", 4), (3, "2024/01/01/05", "KO", "Café__Ori", None),
    (4, "2024/01/01/05", "ko", "C++_100%", 1), (5, "2024/01/01/05", "ko", "-", 2), (6, "2024/01/01/05", "ko", None, 5),
    (7, "2024/01/10/00", "ko", "Café_Ori", 50), (8, "2024/01/12/23", "ko", "Café_Ori", 7), (9, "2024/04/01/00", "ko", "Late", 1),
]


def test_daily_views_gather_spellings_and_count_lines_once(spark):
    daily = wiki.daily_page_views(spark.createDataFrame(LINES, WIKI_PAGEVIEWS), "20240101", "20240109")
    assert {tuple(r) for r in daily.collect()} == {
        ("20240101T090000", "ko", "Café Ori", 7, 4, 2, "20240101"),
        ("20240101T090000", "ko", "C++ 100%", 1, 0, 2, "20240101"),
        ("20240101T090000", "ko", None, 7, 0, 2, "20240101")}


def test_meta_leaves_out_denied_days(spark):
    base = table_folder(spark, {"wiki_pageviews": LINES})
    assert {tuple(r) for r in wiki.wiki_meta_job(spark, base).collect()} == {
        ("ko", "Café Ori", "20240101", "20240112", 2, 14, "20240112"), ("ko", "C++ 100%", "20240101", "20240101", 1, 1, "20240101")}


def test_trends_count_stored_hours_and_a_rerun_replaces_its_days(spark, tmp_path):
    quiet = [(day, f"2024/01/0{day}/{hour:02d}", "en", "A_b", 10) for day, hour in ((1, 0), (2, 5))]
    busy = [(10 + h, f"2024/01/03/{h:02d}", "en.m", " A b", 35) for h in range(4)]
    steady = [(20, "2024/01/02/05", "en", "Steady", 60), (21, "2024/01/03/00", "en", "Steady", 200)]
    path = str(tmp_path / "trends")
    wiki_trends.store_trending(spark.createDataFrame(quiet + busy + steady, WIKI_PAGEVIEWS), path, ["20240103"])
    assert [tuple(r)[1:] for r in wiki_trends.read_trending(spark, path).collect()] == [("en", "A b", 140, 40.0)]
    wiki_trends.store_trending(spark.createDataFrame(quiet + busy[:2], WIKI_PAGEVIEWS), path, ["20240103"])
    assert wiki_trends.read_trending(spark, path).count() == 0

"""Charts, market shares and forecasts on small feeds made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.tables import utc
from tidemark.plans import charts
from tidemark.sources.tables import DAILY_FEED, DIMENSION


def feed_of(spark, rows):
    """A feed from (day, movie, title, audience, sales) rows."""
    return spark.createDataFrame([(d, m, t, None, None, None, a, s, None, None, None) for d, m, t, a, s in rows], DAILY_FEED)


def test_weekly_chart_ranks_each_movie_once(spark):
    feed = feed_of(spark, [
        ("20240101", "1", "One", 10, 100), ("20240101", "1", None, 12, None), ("20240107", "1", None, 5, None),
        ("20240102", "2", None, 17, None), ("20240103", "3", "Three", 4, 1),
        ("20240108", "1", None, 1, 7), ("20240109", "3", None, 9, 2), ("20240122", "1", None, 2, 3),
        ("20240230", "1", None, 99, 9), ("20240101", None, "None", 99, 9), ("20240101", "4", "Four", None, 9)])
    rows = {(r.week_start.day, r.movieCd): tuple(r)[2:] for r in charts.weekly_chart(feed).collect()}
    assert all(isinstance(r.week_start, dt.date) for r in charts.weekly_chart(feed).take(1))
    assert rows == {
        (1, "1"): ("One", 17, 100, 1, None, 17), (1, "2"): (None, 17, None, 1, None, 17), (1, "3"): ("Three", 4, 1, 3, None, 4),
        (8, "3"): ("Three", 9, 2, 1, 3, 13), (8, "1"): ("One", 1, 7, 2, 1, 18),
        (22, "1"): ("One", 2, 3, 1, None, 20)}


def test_market_shares_use_the_dimension(spark):
    feed = feed_of(spark, [("20240101", "1", None, 30, 3), ("20240102", "1", None, 30, None), ("20240101", "2", None, 20, None),
                           ("20240101", "3", None, 20, 1), ("20240201", "3", None, 0, None)])
    dimension = spark.createDataFrame([("1", "n", "K"), ("2", None, "F"), ("3", None, "f"), ("9", "Y", "K")], DIMENSION)
    assert {tuple(r) for r in charts.market_shares(feed, dimension).collect()} == {
        ("202401", "K", "N", 1, 60, 3, 0.6), ("202401", "F", None, 2, 40, 1, 0.4), ("202402", "F", None, 1, 0, None, None)}


def test_forecasts_follow_the_fading_and_ignore_the_future(spark):
    # Every movie loses a tenth of its audience a day.
    rows = [(f"202401{d:02}", str(m), None, round(m * 1e6 * 0.9 ** d), None) for m in (1, 2, 3) for d in range(1, 29)]
    result = {(r.dt, r.movieCd): r.forecast for r in charts.forecast_audiences(feed_of(spark, rows), "20240110", "20240120").collect()}
    assert len(result) == 33
    actual = {(d, m): a for d, m, _, a, _ in rows}
    assert all(abs(f - actual[key]) < 0.001 * actual[key] for key, f in result.items())
    changed = [(d, m, t, a if d < "20240115" else 1, s) for d, m, t, a, s in rows]
    again = {(r.dt, r.movieCd): r.forecast for r in charts.forecast_audiences(feed_of(spark, changed), "20240110", "20240120").collect()}
    assert all(abs(again[key] - f) < 1e-6 * f for key, f in result.items() if key[0] <= "20240115")


def test_forecasts_need_an_earlier_day(spark):
    feed = feed_of(spark, [("20240110", "1", None, 5, None), ("20240111", "1", None, 7, None), ("20240111", "2", None, 7, None)])
    assert [(r.dt, r.movieCd, round(r.forecast, 6)) for r in charts.forecast_audiences(feed, "20240101", "20240131").collect()] == [
        ("20240111", "1", 5.0)]


def test_revisions_compare_the_published_chart_with_late_rows(spark):
    def row(day, movie, audience, loaded):
        return (day, movie, "Made-up", None, None, None, audience, None, None, None, utc(loaded))

    rows = [row("20240101", "a", 10, "2024-01-02 01:00:00"), row("20240102", "a", 5, "2024-01-08 10:10:00"), row("20240103", "a", 9, "2024-01-08 10:10:01"),
            row("20240107", "b", 12, "2024-01-08 01:00:00"), row("20240107", "b", 14, "2024-02-08 01:00:00"), row("20240107", "c", 30, "2024-02-08 01:00:00")]
    got = {tuple(r)[1:] for r in charts.chart_revisions(spark.createDataFrame(rows, DAILY_FEED)).collect()}
    assert got == {("a", 15, 24, 1, 2, 1), ("b", 12, 14, 2, 3, 0), ("c", None, 30, None, 1, 1)}

"""Opening forecasts from page views and audiences made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tidemark.plans.openings import forecast_openings
from tidemark.sources.tables import DAILY_FEED, WIKI_PAGEVIEWS

#: Movie, day of January on which it opens, audience a day, page views a day before.
MOVIES = [("a", 3, 100, 5), ("b", 4, 900, 60), ("c", 5, 300, 20), ("d", 20, 500, 40), ("e", 20, 1, None)]


def feed_rows(last_day=31):
    return [(f"202401{day:02d}", movie, f"Film_{movie}", None, None, None, audience, 0, 1, 1, None)
            for movie, opening, audience, _ in MOVIES for day in range(opening, min(opening + 9, last_day + 1))]


def page_lines(last_day=31):
    return [(100 * i + day, f"2024/01/{day:02d}/00", "ko", f"Film_{movie}", views)
            for i, (movie, _, _, views) in enumerate(MOVIES) if views for day in range(1, last_day + 1)]


def forecasts(spark, lines, feed):
    rows = forecast_openings(spark.createDataFrame(lines, WIKI_PAGEVIEWS), spark.createDataFrame(feed, DAILY_FEED), "2024-01-01", "2024-01-31")
    return {r["movieCd"]: (r["opening_day"], r["forecast"]) for r in rows.collect()}


def test_forecast_is_the_line_through_earlier_openings(spark):
    found = forecasts(spark, page_lines(), feed_rows())
    assert set(found) == {"a", "b", "c", "d"} and found["d"][0] == dt.date(2024, 1, 20)
    assert found["a"][1] == found["b"][1] == 0  # no first week was over yet

    def interest(opening, views):
        return math.log(((opening - 1) * math.log1p(views) + 1) / (opening - 1 + 3))

    x = [interest(opening, views) for _, opening, _, views in MOVIES[:3]]
    y = [math.log1p(7 * audience) for _, _, audience, _ in MOVIES[:3]]
    mean_x, mean_y = sum(x) / 3, sum(y) / 3
    slope = sum((a - mean_x) * (b - mean_y) for a, b in zip(x, y)) / (sum((a - mean_x) ** 2 for a in x) + 2.5)
    assert found["d"][1] == pytest.approx(math.expm1(mean_y + slope * (interest(20, 40) - mean_x)))


def test_nothing_from_the_opening_day_on_is_used(spark):
    later = [(f"202401{day}", "b", "Film_d", None, None, None, 10**6, 0, 1, 1, None) for day in (20, 25)]
    opening = [("20240120", "d", "Film_d", None, None, None, 7, 0, 1, 1, None)]
    known = forecasts(spark, page_lines(), feed_rows())["d"]
    changed = forecasts(spark, page_lines(last_day=19), feed_rows(last_day=19) + opening + later)["d"]
    assert changed == (known[0], pytest.approx(known[1]))


def test_empty_tables_have_no_forecasts(spark):
    assert forecasts(spark, [], []) == {} and forecasts(spark, [], feed_rows()) == {}

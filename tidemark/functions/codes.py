"""Form checks for feed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The documented attribute codes of the box-office service.
MULTI_MOVIE_CODES = ("Y", "N")
NATION_CODES = ("K", "F")


def is_calendar_day(day: Column) -> Column:
    """True when text is a real calendar date written ``yyyyMMdd``."""
    parsed = F.try_to_date(day, "yyyyMMdd")
    return F.coalesce(day.rlike(r"^[0-9]{8}\z") & parsed.isNotNull()
                      & (F.date_format(parsed, "yyyyMMdd") == day), F.lit(False))


def is_movie_code(code: Column) -> Column:
    """True when the movie code is exactly eight ASCII digits."""
    return F.coalesce(code.rlike(r"^[0-9]{8}\z"), F.lit(False))

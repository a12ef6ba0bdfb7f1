"""Day-level filters on instants, in a region's local calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timekeys import SEOUL, day_key, to_local_time


def drop_local_days(df: DataFrame, instant_col: str, denied_days: Sequence[str], zone: str = SEOUL) -> DataFrame:
    """Rows whose instant does not fall on a denied ``yyyyMMdd`` day of ``zone``'s calendar.

    Where a stored day key exists, filter on it instead: a formatted
    timestamp cannot be pushed into the Parquet scan.
    """
    local_day = day_key(to_local_time(F.col(instant_col), zone))
    return df.where(~local_day.isin(*denied_days))

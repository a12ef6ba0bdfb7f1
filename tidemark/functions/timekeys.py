"""Zone-aware time keys that do not depend on the session time zone.

Instants (``TIMESTAMP``) are first turned into UTC wall-clock values
(``TIMESTAMP_NTZ``) by microsecond arithmetic, then converted to a region's
wall clock with ``convert_timezone``.  Formatting a ``TIMESTAMP_NTZ`` never
consults the session zone, so the keys are stable on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEOUL = "Asia/Seoul"

DAY_FORMAT = "yyyyMMdd"
HOUR_PATH_FORMAT = "yyyy/MM/dd/HH"
RUN_STAMP_FORMAT = "yyyyMMdd'T'HHmmss"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def _epoch() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def utc_wall_clock(instant: Column) -> Column:
    """An instant as UTC wall-clock time (TIMESTAMP_NTZ), microseconds kept."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def to_local_time(instant: Column, zone: str = SEOUL) -> Column:
    """An instant as wall-clock time in ``zone`` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def wall_clock_micros(wall: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ value."""
    return F.timestamp_diff("MICROSECOND", _epoch(), wall)


def day_key(local: Column) -> Column:
    return F.date_format(local, DAY_FORMAT)


def hour_key(local: Column) -> Column:
    return F.date_format(local, HOUR_PATH_FORMAT)


def run_stamp(local: Column) -> Column:
    return F.date_format(local, RUN_STAMP_FORMAT)


def hour_path_start(hour_path: Column) -> Column:
    """Wall-clock start (TIMESTAMP_NTZ) of a ``yyyy/MM/dd/HH`` key; NULL if malformed."""
    ok = hour_path.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}\z")

    def part(pos: int, length: int) -> Column:
        return F.substring(hour_path, pos, length).try_cast("int")

    return F.when(ok, F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                                F.lit(0), F.lit(0)))


def local_to_utc(local: Column, zone: str = SEOUL) -> Column:
    """A wall-clock time in ``zone`` as UTC wall-clock time."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def hour_path_start_micros(hour_path: Column, zone: str = SEOUL) -> Column:
    """Epoch microseconds of the instant a local hour key starts."""
    return wall_clock_micros(local_to_utc(hour_path_start(hour_path), zone))


def day_end_micros(day: Column, zone: str = SEOUL) -> Column:
    """Epoch microseconds of 24:00 local time on a ``yyyyMMdd`` day."""
    start = F.to_timestamp_ntz(F.try_to_date(day, DAY_FORMAT).cast("string"))
    return wall_clock_micros(local_to_utc(F.timestamp_add("DAY", F.lit(1), start), zone))


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return F.floor(numerator / F.lit(denominator)).cast("bigint")

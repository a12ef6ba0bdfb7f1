"""Watching hourly data as it lands: every scheduled hour closes once, and missing or thin hours raise an alert.

Time is told by the rows themselves: rows land in order, so an hour's grace
time is over as soon as a later row has landed.  An hour without rows closes in
the same way.  Each batch adds its rows to the hours' counts, closes the hours
that have become due and hands their alerts to the notifier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import timekeys as tk
from tidemark.plans.hourly import SPAN_FIRST_HOUR, SPAN_LAST_HOUR, hour_calendar
from tidemark.sources.parts import PartsTable
from tidemark.streaming.hourly import GRACE_HOURS, is_on_time
from tidemark.streaming.runner import start_batches

DAYS_BEFORE = 7
MISSING, LOW = "missing", "low"
LOW_SHARE = 0.5
CLOSED = "hour_path string, closed_at timestamp, n_rows bigint, expected double, alert string"

Notify = Callable[[list[Row]], None]


def sum_hours(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_path").agg(F.sum("n_rows").cast("bigint").alias("n_rows"), F.max("last_landed_at").alias("last_landed_at"))


def closing_time(grace_hours: int) -> Column:
    return F.timestamp_micros(tk.hour_path_start_micros(F.col("hour_path")) + F.lit((1 + grace_hours) * tk.MICROS_PER_HOUR))


class HourWatch:
    """The state of a watch under one folder, and what each batch does to it.

    ``notify`` gets the alerts of a batch as a list of rows.  Each is recorded
    as handed over right afterwards.  Only a stop between the two repeats it, so a
    notifier may use ``hour_path`` to tell a repeat.
    """

    def __init__(self, spark: SparkSession, root: str, notify: Notify | None = None, first_hour: str = SPAN_FIRST_HOUR,
                 last_hour: str = SPAN_LAST_HOUR, grace_hours: int = GRACE_HOURS):
        self.spark, self.notify, self.grace_hours = spark, notify, grace_hours
        self.first_hour, self.last_hour = first_hour, last_hour
        self.counts = PartsTable(spark, f"{root}/counts", "hour_path string, n_rows bigint, last_landed_at timestamp", sum_hours)
        self.closed = PartsTable(spark, f"{root}/closed", CLOSED)
        self.told = PartsTable(spark, f"{root}/told", "hour_path string")

    def apply(self, batch: DataFrame, stream_id: str, number: int) -> None:
        """Count a batch's rows that landed in time, then close the hours whose grace time has ended."""
        on_time = F.count_if(is_on_time(self.grace_hours))
        self.counts.append(batch.groupBy("hour_path").agg(on_time.alias("n_rows"), F.max("landed_at").alias("last_landed_at")), stream_id, number)
        now = self.counts.read().agg(F.max("last_landed_at")).first()[0]
        # Rows that land at the closing instant itself still count, and may come in the next batch.
        self._close(F.lit(False) if now is None else F.col("closed_at") < F.lit(now), stream_id, number)

    def finish(self) -> None:
        """Close all hours that are still open, as no more rows will come."""
        self._close(F.lit(True), "finish", max(0, self.closed.version().number))

    def _close(self, due: Column, stream_id: str, number: int) -> None:
        if not self.closed.has_batch(stream_id, number):
            open_ = self.scheduled().join(self.closed.read().select("hour_path"), "hour_path", "left_anti").where(due)
            self.closed.append(open_.coalesce(1), stream_id, number)
        if self.notify:
            alerts = self.closed.read().where("alert is not null").join(self.told.read(), "hour_path", "left_anti").orderBy("hour_path").collect()
            if alerts:
                self.notify(alerts)
                told = self.spark.createDataFrame([(a["hour_path"],) for a in alerts], "hour_path string")
                self.told.append(told.coalesce(1), "told", self.told.version().number)

    def scheduled(self) -> DataFrame:
        """Every scheduled hour with its rows so far and what the same clock hour had on the days before."""
        hours = hour_calendar(self.spark, self.first_hour, self.last_hour).join(self.counts.read(), "hour_path", "left")
        n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
        # One row for each hour of the schedule, so these windows stay small.
        week = Window.partitionBy(F.substring("hour_path", 12, 2)).orderBy("hour_path").rowsBetween(-DAYS_BEFORE, -1)
        hours = hours.select("hour_path", closing_time(self.grace_hours).alias("closed_at"), n_rows.alias("n_rows"),
                             F.avg(n_rows).over(week).alias("expected"))
        alert = F.when(F.col("n_rows") == 0, F.lit(MISSING)).when(F.col("n_rows") < LOW_SHARE * F.col("expected"), F.lit(LOW))
        return hours.withColumn("alert", alert)


def start_hour_watch(rows: DataFrame, watch: HourWatch, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Watch the streaming hourly ``rows``."""
    return start_batches(rows, watch.apply, checkpoint, available_now)

"""The stored movie dimension and the daily job that maintains it.

Layout under the store's root folder:

* ``current``  -- the live dimension; complete only when ``_SUCCESS`` exists.
* ``backup``   -- one previous generation, copied aside before every append.
* ``growth_reports`` -- one growth report per applied day, partitioned by ``dt``.
* ``history``  -- per day, the keys whose attribute pair that day changed
  (the day's change set), partitioned by ``valid_from``.
* ``baseline`` -- the dimension before the first day was applied; with ``history``
  it gives the dimension after any applied day.
* ``open_days`` -- days of the run last started.
* ``applied_days`` -- days already folded in, by a daily run or a backfill;
  recording them here is what makes a run count.

An append never reads and overwrites the same folder in one plan: it copies
``current`` to ``backup`` first and merges from the backup.  If a run stops
while ``current`` is being replaced, ``current`` has no completion marker and
the next run resumes from the complete backup instead of starting over from
the batch alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.dimension import (
    DAY, MOVIE_ATTRS, MOVIE_KEY, daily_states, merge_dimension, new_keys_per_day,
)
from tidemark.session import checkpoint_dir
from tidemark.sources import storage

CREATE = "create"
APPEND = "append"

REPORT_SCHEMA = T.StructType([
    T.StructField("n_previous", T.LongType()),
    T.StructField("n_batch", T.LongType()),
    T.StructField("n_merged", T.LongType()),
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("dt", T.StringType()),
])
DAYS_SCHEMA = T.StructType([T.StructField(DAY, T.StringType())])


class GrowthCheckFailed(RuntimeError):
    """Raised by a strict run when the merged dimension did not grow."""


def assert_growth(spark: SparkSession, report: "GrowthReport") -> None:
    """Fail unless the strict growth rule holds, evaluated by Spark's ``assert_true``.

    The one-row check is collected, not counted: a count may prune the
    asserting column away and never evaluate it.
    """
    row = spark.createDataFrame([(report.n_previous, report.n_batch, report.n_merged)],
                                "n_previous bigint, n_batch bigint, n_merged bigint")
    rule = (F.col("n_merged") > F.col("n_previous")) & (F.col("n_merged") > F.col("n_batch"))
    try:
        row.select(F.assert_true(rule, F.lit(f"dimension did not grow on {report.dt}"))).collect()
    except PySparkException as failure:
        if failure.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise GrowthCheckFailed(f"dimension did not grow on {report.dt}: {report}") from failure


@dataclass(frozen=True)
class GrowthReport:
    dt: str
    n_previous: int
    n_batch: int
    n_merged: int

    @property
    def is_valid(self) -> bool:
        """The strict rule: the merge has more rows than either input."""
        return self.n_merged > self.n_previous and self.n_merged > self.n_batch


class DimensionStore:
    """A keyed dimension kept as Parquet with one backup generation."""

    def __init__(self, spark: SparkSession, root: str, key: str = MOVIE_KEY,
                 attrs: Sequence[str] = MOVIE_ATTRS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.attrs = tuple(attrs)
        self.current_path = f"{self.root}/current"
        self.backup_path = f"{self.root}/backup"
        self.reports_path = f"{self.root}/growth_reports"
        self.history_path = f"{self.root}/history"
        self.baseline_path = f"{self.root}/baseline"
        self.open_path = f"{self.root}/open_days"
        self.applied_path = f"{self.root}/applied_days"
        self.schema = T.StructType([T.StructField(c, T.StringType()) for c in self.columns])

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attrs]

    # -- state -----------------------------------------------------------
    def current_complete(self) -> bool:
        return storage.is_complete(self.spark, self.current_path)

    def backup_complete(self) -> bool:
        return storage.is_complete(self.spark, self.backup_path)

    def mode(self) -> str:
        """``append`` when a complete generation exists, else ``create``."""
        return APPEND if self.current_complete() or self.backup_complete() else CREATE

    def read_current(self) -> DataFrame:
        return storage.read_parquet(self.spark, self.current_path, self.schema)

    def read_backup(self) -> DataFrame:
        return storage.read_parquet(self.spark, self.backup_path, self.schema)

    def read_reports(self) -> DataFrame:
        return storage.read_parquet(self.spark, self.reports_path, REPORT_SCHEMA).select(
            "dt", "n_previous", "n_batch", "n_merged", "is_valid")

    def read_history(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("valid_from", T.StringType())])
        return storage.read_parquet(self.spark, self.history_path, schema).select(
            self.key, "valid_from", *self.attrs)

    # -- writes ----------------------------------------------------------
    def install(self, dimension: DataFrame) -> None:
        """Adopt an existing dimension as the stored generation, rows unchanged."""
        self.replace(dimension)

    def replace(self, dimension: DataFrame) -> None:
        """Replace the live dimension whole; the committer marks it complete at the end."""
        self._write_current(dimension)
        if self._read_days(self.open_path):
            self._write_days([], self.open_path, "overwrite")

    def _write_current(self, dimension: DataFrame) -> None:
        storage.write_table(dimension.select(*self.columns), self.current_path)

    def previous_generation(self) -> DataFrame:
        """The generation an append starts from, backing it up first.

        A backfill run that stopped before its days were recorded is undone.
        A complete ``current`` is copied to ``backup`` and read from there.  An
        incomplete ``current`` next to a complete backup means an earlier run
        stopped mid-overwrite: the backup is used as it is and left intact.
        """
        self._undo_open_run()
        if self.current_complete():
            storage.write_table(self.read_current(), self.backup_path)
        elif not self.backup_complete():
            raise RuntimeError(f"no complete stored dimension under {self.root}")
        return self.read_backup()

    def _undo_open_run(self) -> None:
        """Put the backup back if a backfill run started but its days were never recorded."""
        if set(self._read_days(self.open_path)) - set(self.applied_days()):
            self.replace(self.read_backup())

    def write_report(self, report: GrowthReport) -> None:
        row = [(report.n_previous, report.n_batch, report.n_merged, report.is_valid, report.dt)]
        storage.write_partitions(self.spark.createDataFrame(row, REPORT_SCHEMA),
                                 self.reports_path, ["dt"])

    # -- jobs --------------------------------------------------------------
    def run_day(self, batch: DataFrame, day: str, mode: str | None = None,
                strict: bool = False) -> GrowthReport | None:
        """Create the dimension from a day's rows, or fold them into the stored one.

        Create keeps the batch rows as they are (repeats included).  Append
        backs up, merges, writes the growth report and only then replaces the
        live dimension.  The report's counts are observed while the merge is
        computed.  With ``strict`` a report that fails the strict growth
        rule stops the run before the overwrite.  Either way the day is then
        recorded as applied, so no backfill folds it in again.
        """
        mode = mode or self.mode()
        if mode not in (CREATE, APPEND):
            raise ValueError(f"unknown mode {mode!r}; expected 'create' or 'append'")
        batch = batch.select(*self.columns)
        if mode == CREATE:
            self.replace(batch)
            storage.write_table(self.read_current(), self.baseline_path)
            self._write_days([day], self.applied_path, "overwrite")
            return None
        checkpoint_dir(self.spark)
        previous = self._begin([day])
        counts = [Observation() for _ in range(3)]
        n_rows = F.count(F.lit(1)).alias("n")
        merged = merge_dimension(previous.observe(counts[0], n_rows), batch.observe(counts[1], n_rows), self.key, self.attrs)
        merged = merged.observe(counts[2], n_rows).checkpoint(eager=True)
        report = GrowthReport(day, *[count.get["n"] for count in counts])
        self._store_changes(batch.withColumn(DAY, F.lit(day)), [day])
        self.write_report(report)
        if strict:
            assert_growth(self.spark, report)
        self._write_current(merged)
        self._write_days([day], self.applied_path, "append")
        return report

    def _read_days(self, path: str) -> list[str]:
        if not storage.path_exists(self.spark, path):
            return []
        rows = storage.read_parquet(self.spark, path, DAYS_SCHEMA).distinct().collect()
        return sorted(r[DAY] for r in rows)

    def _write_days(self, days: list[str], path: str, mode: str) -> None:
        """Write a list of days as one file, so that it is stored whole or not at all."""
        rows = self.spark.createDataFrame([(d,) for d in days], DAYS_SCHEMA)
        storage.write_table(rows.coalesce(1), path, mode)

    def applied_days(self) -> list[str]:
        return self._read_days(self.applied_path)

    def backfill(self, feed: DataFrame, first_day: str, last_day: str,
                 days_per_run: int = 92) -> None:
        """Fold every feed day of a range that is not applied yet, in day order.

        Days are applied in runs of up to ``days_per_run`` feed days with no
        applied day between them.  A run stores each day's change set
        (``history``) and growth report, then the state after its last day, and
        counts only once its days are recorded as applied.  A run stopped before
        that is undone by whatever uses the store next.  A day that loads late
        is folded in by the next backfill.
        """
        checkpoint_dir(self.spark)
        in_range = feed.where(F.col(DAY).between(first_day, last_day))
        done = set(self.applied_days())
        runs: list[list[str]] = [[]]
        for day in sorted(r[DAY] for r in in_range.select(DAY).distinct().collect()):
            if day in done or len(runs[-1]) == days_per_run:
                runs.append([])
            if day not in done:
                runs[-1].append(day)
        for days in filter(None, runs):
            self._apply_days(in_range, days)

    def _begin(self, days: list[str]) -> DataFrame:
        """Back the dimension up, note the days about to be applied and give the backup."""
        start = self.previous_generation()
        if not self.applied_days():
            storage.write_table(start, self.baseline_path)
        self._write_days(days, self.open_path, "overwrite")
        return start

    def _store_changes(self, rows: DataFrame, days: list[str]) -> None:
        """Store the change sets of ``days``; a day that was applied before keeps what it changed then."""
        rows = rows.select(self.key, DAY, *self.attrs)
        if again := set(days) & set(self.applied_days()):
            if storage.path_exists(self.spark, self.history_path):
                earlier = self.read_history().where(F.col("valid_from").isin(*again))
                rows = rows.unionByName(earlier.withColumnRenamed("valid_from", DAY))
        states = daily_states(rows, self.key, self.attrs, DAY, start=self._as_of(F.col("valid_from") < days[0]))
        changes = states.where("changed").select(*self.columns, F.col(DAY).alias("valid_from"))
        storage.replace_partitions(changes.checkpoint(eager=True), self.history_path, ["valid_from"], days)

    def _apply_days(self, feed: DataFrame, days: list[str]) -> None:
        start = self._begin(days)
        rows = feed.where(F.col(DAY).isin(days)).select(self.key, DAY, *self.attrs)
        self._store_changes(rows, days)
        batch_sizes = rows.groupBy(DAY).agg(F.count(F.lit(1)).alias("n_batch"))
        totals = new_keys_per_day(rows, self.key, DAY, known=start.select(self.key))
        by_day = Window.orderBy(DAY)
        reports = (totals.join(batch_sizes, DAY)
                   .select(DAY, F.coalesce(F.lag("n_total").over(by_day), F.lit(start.count()))
                           .alias("n_previous"), "n_batch", F.col("n_total").alias("n_merged")))
        reports = reports.withColumn("is_valid", (F.col("n_merged") > F.col("n_previous"))
                                     & (F.col("n_merged") > F.col("n_batch")))
        storage.write_partitions(reports.select(*REPORT_SCHEMA.fieldNames()), self.reports_path, ["dt"])
        self._write_current(merge_dimension(start, rows, self.key, self.attrs))
        self._write_days(days, self.applied_path, "append")

    def _as_of(self, is_covered: F.Column) -> DataFrame:
        """The state before the first applied day with the covered change sets of applied days folded in."""
        baseline = storage.read_parquet(self.spark, self.baseline_path, self.schema)
        if not storage.path_exists(self.spark, self.history_path):
            return baseline
        applied = F.col("valid_from").isin(self.applied_days())
        return merge_dimension(baseline, self.read_history().where(is_covered & applied), self.key, self.attrs)

    def read_day(self, day: str) -> DataFrame:
        """The dimension as it stood after ``day``, from the days applied so far."""
        return self._as_of(F.col("valid_from") <= day)

"""The hourly job: typed Parquet per hour, counts per (name, value) and a sorted CSV per hour.

Each ``hour_path`` is one hour's ``data.csv``.  The job stores the hour's
valid rows as typed Parquet (replacing that hour's earlier output), keeps
invalid rows apart with their reason, counts the typed rows per (name, value)
and writes each hour's counts as a CSV file with a header, ordered by name in
code-point order and then value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.csvtext import csv_header, csv_record
from tidemark.plans.hourly import count_by, hourly_rows, sorted_counts, typed_rows
from tidemark.session import checkpoint_dir, run_dir
from tidemark.sources import storage
from tidemark.sources.partition_parts import PartitionedParts

TYPED_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("hour_path", T.StringType()),
])
COUNT_HEADER = csv_header("name", "value", "count")


def hours_of(rows: DataFrame) -> list[str]:
    """The hours ``rows`` covers; the list is bounded by the calendar."""
    return sorted(r["hour_path"] for r in rows.select("hour_path").distinct().collect())


def write_typed_hours(typed: DataFrame, path: str, hours: list[str]) -> None:
    """Store valid typed rows partitioned by hour, replacing whatever ``hours`` held."""
    valid = typed.where(F.col("reason").isNull()).select("row_id", "name", "value", "hour_path")
    storage.replace_partitions(valid, path, ["hour_path"], hours)


def write_rejects(typed: DataFrame, path: str, hours: list[str]) -> None:
    """Keep invalid rows apart with their raw value text and reason, replacing whatever ``hours`` held."""
    rejects = typed.where(F.col("reason").isNotNull()).select(
        "row_id", "name", "value_text", "reason", "hour_path")
    storage.replace_partitions(rejects, path, ["hour_path"], hours)


def read_typed_hours(spark: SparkSession, path: str) -> DataFrame:
    return storage.read_parquet(spark, path, TYPED_SCHEMA)


def write_hour_csvs(counts: DataFrame, path: str, hours: list[str]) -> None:
    """One headed, sorted counts CSV for each of ``hours``, with the header alone where nothing counted.

    Rows are hash-partitioned by hour so each hour is written by one task as
    one file; within the task rows are sorted header first, then by name and
    value.  Other hours stay as they are.
    """
    records = counts.select("hour_path", F.lit(1).alias("_kind"), "name", "value",
                            csv_record(F.col("name"), F.col("value"), F.col("count")).alias("line"))
    headers = counts.sparkSession.createDataFrame([(h,) for h in hours], "hour_path string").select(
        "hour_path", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("bigint").alias("value"), F.lit(COUNT_HEADER).alias("line"))
    lines = (records.unionByName(headers).repartition("hour_path")
             .sortWithinPartitions("hour_path", "_kind", "name", "value"))
    (lines.select("line", "hour_path").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("hour_path").text(path))


def run_hourly_counts(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Run the hourly job over every hour in ``raw``; returns the stored typed rows' counts.

    A rerun replaces all outputs of the hours in ``raw``, also where an hour
    has no valid, invalid or counted rows any more.
    """
    typed, hours = typed_rows(raw), hours_of(raw)
    write_typed_hours(typed, f"{root}/typed", hours)
    write_rejects(typed, f"{root}/rejects", hours)
    stored = read_typed_hours(spark, f"{root}/typed").where(F.col("hour_path").isin(*hours))
    counts = count_by(stored.where(F.col("name").isNotNull() & F.col("value").isNotNull()),
                      ["hour_path", "name", "value"])
    checkpoint_dir(spark)
    counts = counts.checkpoint(eager=True)
    write_hour_csvs(counts, f"{root}/counts", hours)
    return counts.select("hour_path", "name", "value", "count")


def hourly_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly job over all hours: typed Parquet, rejects, counts and one CSV per hour."""
    return run_hourly_counts(spark, hourly_rows(spark, base_dir), run_dir(spark, "hourly_counts_job"))


def csv_to_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store each hour's valid rows as typed Parquet; report rows written and rejected per hour."""
    typed = typed_rows(hourly_rows(spark, base_dir))
    checkpoint_dir(spark)
    report = typed.groupBy("hour_path").agg(
        F.count_if(F.col("reason").isNull()).alias("rows_written"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected")).checkpoint()
    write_typed_hours(typed, run_dir(spark, "csv_to_parquet") + "/typed", hours_of(report))
    return report


def hourly_parts(spark: SparkSession, root: str) -> PartitionedParts:
    """Typed hourly rows under ``root`` that grow by batches, late rows included."""
    return PartitionedParts(spark, root, "row_id bigint, name string, value bigint, hour_path string", "hour_path")


def compact_hours(table: PartitionedParts) -> DataFrame:
    """Merge the small files of every hour; reports the hour's rows and its files before and after."""
    checkpoint_dir(table.spark)
    before = table.files().select("hour_path", F.col("files").alias("files_before")).checkpoint()
    table.merge_partitions()
    rows = table.read().groupBy("hour_path").agg(F.count(F.lit(1)).alias("n_rows"))
    after = table.files().select("hour_path", F.col("files").alias("files_after"))
    return rows.join(before, "hour_path").join(after, "hour_path")


def write_single_csv(lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` records, in line order, as one text file.

    A single file has a single writer: records are built in parallel, then
    sorted and written by one task, so this sink is meant for aggregated
    output such as counts.
    """
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("overwrite").text(path))


def write_counts_csv(spark: SparkSession, positioned: DataFrame, out: str) -> DataFrame:
    """Write positioned counts (``name, value, count, pos``) as one headed CSV; return its records."""
    body = positioned.select((F.col("pos") + 1).alias("line_no"),
                             csv_record(F.col("name"), F.col("value"), F.col("count")).alias("line"))
    header = spark.createDataFrame([(1, COUNT_HEADER)], "line_no bigint, line string")
    lines = header.unionByName(body)
    write_single_csv(lines, out)
    return lines


def csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the overall counts as one headed CSV file and return its records."""
    out = run_dir(spark, "csv_sink") + "/counts_csv"
    return write_counts_csv(spark, sorted_counts(spark, base_dir), out)

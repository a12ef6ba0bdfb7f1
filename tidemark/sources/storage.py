"""Parquet storage helpers: partition-scoped overwrites and completion markers.

Completion of an unpartitioned table is Spark's own ``_SUCCESS`` file, which
the committer writes only after every task's output is in place.  Partitioned
tables are rewritten with dynamic partition overwrite, which replaces exactly
the partitions a write produces and leaves every other partition untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder carries the committer's ``_SUCCESS`` marker."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if there is no such folder."""
    fs, jpath = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder. Only for folders that the caller wrote itself."""
    fs, jpath = _fs_path(spark, path)
    fs.delete(jpath, True)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], gather: bool = True) -> None:
    """Replace only the partitions present in ``df``; others stay as they are.

    Rows are first shuffled by the partition columns under the ``rebalance``
    hint: small partitions are gathered into one task, one file each, and
    adaptive execution splits a partition too large for one task.  Without
    ``gather`` there is no shuffle, for rows that few tasks of a partition hold.
    """
    ((df.hint("rebalance", *partition_cols) if gather else df)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def replace_partitions(rows: DataFrame, path: str, partition_cols: Sequence[str],
                       covered: Sequence[str]) -> None:
    """Make the stored partitions of ``covered`` hold exactly ``rows``.

    ``covered`` lists the values of the first partition column that a run
    answers for, such as its days or hours.  A partition of one of them that
    held rows before but that ``rows`` no longer produces is overwritten
    empty instead of keeping its old rows; all others stay as they are.  Only
    then are ``rows`` evaluated a second time, for their partition values.
    """
    spark, cols = rows.sparkSession, list(partition_cols)
    before: set[tuple] = set()
    if path_exists(spark, path):
        stored = read_parquet(spark, path, rows.schema)
        before = {tuple(r) for r in stored.where(F.col(cols[0]).isin(*covered)).select(*cols).distinct().collect()}
    write_partitions(rows, path, cols)
    if before:
        written = {tuple(r) for r in rows.select(*cols).distinct().collect()}
        data_schema = T.StructType([f for f in rows.schema.fields if f.name not in cols])
        for values in sorted(before - written, key=repr):
            empty_partition(spark, path, list(zip(cols, values)), data_schema)


def partition_dir(path: str, spec: Sequence[tuple[str, str | None]]) -> str:
    parts = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else _escape(v)}" for c, v in spec]
    return "/".join([path.rstrip("/"), *parts])


def _escape(value: str) -> str:
    out = []
    for ch in value:
        if ch in '"#%\'*/:=?\\\x7f{[]^' or ord(ch) < 0x20:
            out.append(f"%{ord(ch):02X}")
        else:
            out.append(ch)
    return "".join(out)


def empty_partition(spark: SparkSession, path: str, spec: Sequence[tuple[str, str | None]],
                    data_schema: T.StructType) -> None:
    """Overwrite one partition folder with an empty file, so the partition holds no rows."""
    spark.createDataFrame([], data_schema).coalesce(1).write.mode("overwrite").parquet(
        partition_dir(path, spec))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a (possibly partitioned) Parquet table; a declared schema keeps key types as written."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)

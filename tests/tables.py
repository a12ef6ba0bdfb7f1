"""Small hand-built tables written as a table folder for the jobs under test."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from tidemark.sources.tables import SCHEMAS


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table_folder(spark: SparkSession, tables: dict[str, list[tuple]], root: str | None = None) -> str:
    """Write each table's rows with its declared schema; tables not given are written empty."""
    root = root or tempfile.mkdtemp(prefix="tidemark-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root

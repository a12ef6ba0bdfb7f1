"""Declared schemas of the raw tables and a reader for a folder of them.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with a declared schema skips footer inference and fails loudly when a
producer changes a column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HOURLY_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("hour_path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

DAILY_FEED = T.StructType([
    T.StructField("dt", T.StringType()),
    T.StructField("movieCd", T.StringType()),
    T.StructField("movieNm", T.StringType()),
    T.StructField("multiMovieYn", T.StringType()),
    T.StructField("repNationCd", T.StringType()),
    T.StructField("openDt", T.StringType()),
    T.StructField("audiCnt", T.LongType()),
    T.StructField("salesAmt", T.LongType()),
    T.StructField("scrnCnt", T.IntegerType()),
    T.StructField("showCnt", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("dt", T.StringType()),
    T.StructField("param_name", T.StringType()),
    T.StructField("param_value", T.StringType()),
    T.StructField("cur_page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DIMENSION = T.StructType([
    T.StructField("movieCd", T.StringType()),
    T.StructField("multiMovieYn", T.StringType()),
    T.StructField("repNationCd", T.StringType()),
])

DONE_LEDGER = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("marked_at", T.TimestampType()),
])

WIKI_PAGEVIEWS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("hour_path", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("views", T.LongType()),
])

SCHEMAS = {
    "hourly_rows": HOURLY_ROWS,
    "daily_feed": DAILY_FEED,
    "api_responses": API_RESPONSES,
    "meta_snapshot": DIMENSION,
    "done_ledger": DONE_LEDGER,
    "wiki_pageviews": WIKI_PAGEVIEWS,
}

FEED_COLUMNS = [f.name for f in DAILY_FEED.fields]
MOVIE_OUTPUT_COLUMNS = [c for c in FEED_COLUMNS if c != "loaded_at"]
MOVIE_OUTPUT = T.StructType([DAILY_FEED[c] for c in MOVIE_OUTPUT_COLUMNS])


def with_string_field(schema: T.StructType, name: str) -> T.StructType:
    """A copy of ``schema`` with one more string column (such as a partition key)."""
    return T.StructType([*schema.fields, T.StructField(name, T.StringType())])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))

"""Wiki page views: cleaned daily figures per page, and what is known about each page over time.

Stored lines spell the same page in several ways, and a line may be stored
twice.  The daily job counts every line once and gathers the spellings of a
page.  The meta job folds the daily figures into one row per page.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import timekeys as tk
from tidemark.plans.feed import DENIED_DAYS
from tidemark.session import run_dir
from tidemark.sources import storage
from tidemark.sources.tables import read_table

WIKI_FIRST_DAY = "20240101"
WIKI_LAST_DAY = "20240331"

DAILY_PAGES = T.StructType([
    T.StructField("run_stamp", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("mobile_views", T.LongType()),
    T.StructField("hours_stored", T.LongType()),
    T.StructField("dt", T.StringType()),
])


@F.pandas_udf(T.StringType())
def composed(titles: pd.Series) -> pd.Series:
    """Titles in Unicode's composed form (NFC)."""
    return titles.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def page_name(title: Column) -> Column:
    """The page a title leads to: decoded, underscores as single spaces, first letter upper-case.

    Titles that name no page (NULL, empty or ``-``) give NULL.  Case matters
    after the first letter, as it does in a wiki.
    """
    literal_plus = F.replace(title, F.lit("+"), F.lit("%2B"))
    decoded = F.coalesce(F.try_url_decode(literal_plus), title)
    spaced = F.btrim(F.regexp_replace(decoded, r"[_\s]+", " "))
    named = F.concat(F.upper(F.substring(spaced, 1, 1)), F.substring(spaced, 2, 1 << 30))
    return F.when(~spaced.isin("", "-"), named)


def daily_page_views(lines: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Views per Seoul day, project and page, for the days from ``first_day`` to ``last_day``.

    A project's mobile site (``ko.m``) counts towards the project.
    ``hours_stored`` tells for how many hours of the day any lines exist, so
    an outage is not mistaken for a loss of interest.  ``run_stamp`` is the
    Seoul time at which the day's run is due: midnight UTC.
    """
    day = F.replace(F.substring("hour_path", 1, 10), F.lit("/"), F.lit(""))
    # Text order is time order, and a filter on the stored column reaches the scan.
    first, last = (f"{d[:4]}/{d[4:6]}/{d[6:]}" for d in (first_day, last_day))
    covered = lines.where((F.col("hour_path") >= f"{first}/00") & (F.col("hour_path") <= f"{last}/23")).withColumn("dt", day)
    project = F.lower("project")
    per_title = (covered.dropDuplicates(["line_id"])
                 .groupBy("dt", F.regexp_replace(project, r"\.m$", "").alias("project"), "page_title")
                 .agg(F.sum("views").alias("views"), F.sum(F.when(project.endswith(".m"), F.col("views"))).alias("mobile_views")))
    # Python sees each title once a day and project, not once a line.
    pages = (per_title.withColumn("page", composed(page_name(F.col("page_title")))).groupBy("dt", "project", "page")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("views", "mobile_views")]))
    hours = covered.groupBy("dt").agg(F.count_distinct("hour_path").alias("hours_stored"))
    due = tk.to_local_time(F.to_timestamp(F.concat("dt", F.lit(" +00:00")), "yyyyMMdd XXX"))
    return pages.join(hours, "dt").withColumn("run_stamp", tk.run_stamp(due)).select(*DAILY_PAGES.fieldNames())


def page_meta(daily: DataFrame) -> DataFrame:
    """One row per project and page: first and last day seen, days seen, views and the busiest day."""
    return (daily.where(F.col("page").isNotNull()).groupBy("project", "page")
            .agg(F.min("dt").alias("first_day"), F.max("dt").alias("last_day"), F.count(F.lit(1)).alias("n_days"),
                 F.sum("views").alias("views"), F.max_by("dt", F.struct("views", "dt")).alias("busiest_day")))


# -- jobs over a table folder ---------------------------------------------------------

def wiki_proc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily page views of the first quarter, stored by day and read back."""
    path = run_dir(spark, "wiki_proc_job") + "/pages"
    lines = read_table(spark, base_dir, "wiki_pageviews")
    storage.write_partitions(daily_page_views(lines, WIKI_FIRST_DAY, WIKI_LAST_DAY), path, ["dt"])
    return storage.read_parquet(spark, path, DAILY_PAGES)


def wiki_meta_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page meta merged from the stored daily views, leaving out the denied days."""
    return page_meta(wiki_proc_job(spark, base_dir).where(~F.col("dt").isin(*DENIED_DAYS)))

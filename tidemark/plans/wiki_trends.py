"""Interest in wiki pages: which pages trend, and how views of a movie's title go with its audience.

A page's views are compared with its own level of the week before.  Levels are
views per stored hour, so an outage doesn't look like a loss of interest, and
the hours after one don't look like a trend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.codes import is_calendar_day
from tidemark.operators.dimension import MOVIE_KEY
from tidemark.plans.charts import daily_figures
from tidemark.plans.dimension import feed_table
from tidemark.plans.wiki import composed
from tidemark.session import run_dir
from tidemark.sources import storage
from tidemark.sources.tables import read_table

#: A page trends from this many views a day, if they are this many times what its week before leads to expect.
LEAST_VIEWS, LEAST_RISE = 100, 3
DAYS_BEFORE = 7

TRENDING = T.StructType([
    T.StructField("wiki", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("expected", T.DoubleType()),
    T.StructField("dt", T.StringType()),
])


def normal_title(title: Column) -> Column:
    """A title with spaces for underscores, in composed Unicode form, without outer spaces; NULL if nothing is left."""
    return F.nullif(F.btrim(composed(F.translate(title, "_", " ")), F.lit(" ")), F.lit(""))


def day_of(hour_path: Column) -> Column:
    return F.to_date(F.substring(hour_path, 1, 10), "yyyy/MM/dd")


def title_views(lines: DataFrame) -> DataFrame:
    """Views per day, wiki and title: ``day, wiki, title, views``.

    Lines with the same line_id are one line.  A wiki's mobile site counts
    towards the wiki.  Lines without views or a title belong to no page.
    """
    wiki = F.regexp_replace(F.lower("project"), r"\.m\z", "")
    counted = lines.where("views is not null and page_title is not null").dropDuplicates(["line_id"])
    # Python sees each spelling once a day and wiki, not once a line.
    spelled = counted.groupBy(day_of(F.col("hour_path")).alias("day"), wiki.alias("wiki"), "page_title").agg(F.sum("views").alias("views"))
    return (spelled.withColumn("title", normal_title(F.col("page_title"))).where("title is not null")
            .groupBy("day", "wiki", "title").agg(F.sum("views").alias("views")))


def stored_hours(lines: DataFrame) -> DataFrame:
    """For each day with any line, its number of stored hours and that of the week before: one row a day."""
    hours = lines.select("hour_path").distinct().groupBy(day_of(F.col("hour_path")).alias("day")).agg(F.count(F.lit(1)).alias("hours"))
    before = Window.orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
    return hours.withColumn("hours_before", F.sum("hours").over(before))


def trending_pages(lines: DataFrame) -> DataFrame:
    """Pages whose views rise far above their level of the week before: ``day, wiki, title, views, expected``.

    Days without a stored hour in the week before have no trends.
    """
    # A window holds one row for each day of a page, however many lines the page has.
    before = Window.partitionBy("wiki", "title").orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
    pages = title_views(lines).withColumn("views_before", F.coalesce(F.sum("views").over(before), F.lit(0)))
    levels = pages.where(F.col("views") >= LEAST_VIEWS).join(stored_hours(lines).where("hours_before > 0"), "day")
    views, hours, views_before, hours_before = (F.col(c).cast("decimal(19,0)") for c in ("views", "hours", "views_before", "hours_before"))
    rises = views * hours_before >= views_before * hours * LEAST_RISE
    return levels.where(rises).select("day", "wiki", "title", "views", (F.col("views_before") / F.col("hours_before") * F.col("hours")).alias("expected"))


def store_trending(lines: DataFrame, path: str, days: list[str]) -> None:
    """Store the trends of ``days`` (``yyyyMMdd``), one partition a day, in place of what these days held before."""
    trends = trending_pages(lines).withColumn("dt", F.date_format("day", "yyyyMMdd")).where(F.col("dt").isin(*days))
    storage.replace_partitions(trends.select(*TRENDING.fieldNames()), path, ["dt"], days)


def read_trending(spark: SparkSession, path: str) -> DataFrame:
    return storage.read_parquet(spark, path, TRENDING).select(F.to_date("dt", "yyyyMMdd").alias("day"), "wiki", "title", "views", "expected")


def movie_titles(feed: DataFrame) -> DataFrame:
    """Every title that a movie is listed under: distinct ``movieCd, title``."""
    spelled = feed.where(F.col(MOVIE_KEY).isNotNull() & F.col("movieNm").isNotNull()).select(MOVIE_KEY, "movieNm").distinct()
    return spelled.select(MOVIE_KEY, normal_title(F.col("movieNm")).alias("title")).where("title is not null").distinct()


def interest_and_attendance(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Page views and audience of each movie title, for the days that have any page views stored.

    Returns ``day, title, views, audience, days_from_opening``.  Views are those
    of all wikis, 0 where none are stored; audience is that of all movies with
    the title, NULL where none has one.  The opening is the earliest real
    opening date listed for any of them.
    """
    titles = movie_titles(feed)
    is_date = F.col("openDt").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & is_calendar_day(F.replace("openDt", F.lit("-"), F.lit("")))
    openings = feed.where(is_date).groupBy(MOVIE_KEY).agg(F.min("openDt").alias("opening"))
    opened = titles.join(openings, MOVIE_KEY, "left").groupBy("title").agg(F.to_date(F.min("opening")).alias("opening"))
    audience = daily_figures(feed).join(titles, MOVIE_KEY).groupBy("day", "title").agg(F.sum("audience").alias("audience"))
    figures = title_views(lines).select("day", "title", "views").unionByName(audience, allowMissingColumns=True)
    days = lines.select(day_of(F.col("hour_path")).alias("day")).distinct()
    return (figures.groupBy("day", "title").agg(F.coalesce(F.sum("views"), F.lit(0)).alias("views"), F.sum("audience").alias("audience"))
            .join(opened, "title").join(days, "day", "left_semi")
            .select("day", "title", "views", "audience", F.date_diff("day", "opening").alias("days_from_opening")))


# -- jobs over a table folder ---------------------------------------------------------

def wiki_trending_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trending pages of every day, stored by day and read back."""
    lines, path = read_table(spark, base_dir, "wiki_pageviews"), run_dir(spark, "wiki_trending_job")
    days = lines.select(F.date_format(day_of(F.col("hour_path")), "yyyyMMdd")).distinct().collect()
    store_trending(lines, path, sorted(day for day, in days))
    return read_trending(spark, path)


def wiki_boxoffice_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily page views of every movie title beside its audience."""
    return interest_and_attendance(read_table(spark, base_dir, "wiki_pageviews"), feed_table(spark, base_dir))

"""Forecasts of a movie's first week from the page views of its titles before it opens.

A movie's interest is what its titles' page views come to on an average stored
day before the opening, on a logarithmic scale, so that single days with
extreme views don't decide.  How interest foretells attendance is learned from
movies whose first week was over when the movie in question opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.codes import is_calendar_day
from tidemark.operators.dimension import DAY, MOVIE_KEY
from tidemark.plans.charts import daily_figures
from tidemark.plans.dimension import feed_table
from tidemark.plans.wiki_trends import day_of, normal_title, title_views
from tidemark.sources.tables import read_table

FIRST_OPENING, LAST_OPENING = "2024-02-01", "2024-12-25"
WEEK_DAYS = 7
#: Interest and days assumed for every movie beside its own, so that a few stored days don't give extreme averages.
PRIOR_INTEREST, PRIOR_DAYS = 1, 3
#: Holds the slope near zero while there are few examples.
SLOPE_PENALTY = 2.5


def first_weeks(feed: DataFrame) -> DataFrame:
    """One row per movie with an audience: ``movieCd, opening_day, audience``, the latter over that day and the next six."""
    opening = F.min("day").over(Window.partitionBy(MOVIE_KEY))
    return (daily_figures(feed).withColumn("opening_day", opening).where(F.date_diff("day", "opening_day") < WEEK_DAYS)
            .groupBy(MOVIE_KEY, "opening_day").agg(F.sum("audience").alias("audience")))


def listed_titles(feed: DataFrame) -> DataFrame:
    """Every title of a movie and the first day that lists it: ``movieCd, title, listed``; NULL where no row has a real day."""
    day = F.when(is_calendar_day(F.col(DAY)), F.to_date(DAY, "yyyyMMdd"))
    spelled = (feed.where(F.col(MOVIE_KEY).isNotNull() & F.col("movieNm").isNotNull())
               .groupBy(MOVIE_KEY, "movieNm").agg(F.min(day).alias("listed")))
    return (spelled.select(MOVIE_KEY, normal_title(F.col("movieNm")).alias("title"), "listed").where("title is not null")
            .groupBy(MOVIE_KEY, "title").agg(F.min("listed").alias("listed")))


def sums_until(figures: DataFrame, days: DataFrame) -> DataFrame:
    """Sums of the columns of ``figures`` over each day of either table and all days before it: one row a day."""
    names = [c for c in figures.columns if c != "day"]
    daily = (figures.unionByName(days.select("day").distinct(), allowMissingColumns=True)
             .groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]))
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each calendar day
    return daily.select("day", *[F.sum(c).over(until).alias(c) for c in names])


def interest_before_opening(lines: DataFrame, feed: DataFrame, openings: DataFrame) -> DataFrame:
    """``openings`` (movieCd, opening_day, ...) that had page views before, with their ``interest`` and ``early_interest``.

    The latter leaves out titles that were not listed until after the movie's
    first week, and is NULL where no other title had views.
    """
    views = title_views(lines).groupBy("day", "title").agg(F.log1p(F.greatest(F.sum("views"), F.lit(0))).alias("level"))
    early = F.col("listed") < F.date_add("opening_day", WEEK_DAYS)
    seen = (openings.join(listed_titles(feed), MOVIE_KEY).join(views, "title").where("day < opening_day")
            .groupBy(*openings.columns).agg(F.sum("level").alias("levels"), F.sum(F.when(early, F.col("level"))).alias("early_levels")))
    stored = lines.select(F.date_add(day_of(F.col("hour_path")), 1).alias("day")).distinct().withColumn("stored_days", F.lit(1))
    days = sums_until(stored, openings.select(F.col("opening_day").alias("day"))).withColumnRenamed("day", "opening_day")

    def average(levels: str) -> F.Column:
        return F.log((F.col(levels) + PRIOR_INTEREST) / (F.col("stored_days") + PRIOR_DAYS))

    return seen.join(days, "opening_day").select(
        *openings.columns, average("levels").alias("interest"), average("early_levels").alias("early_interest"))


def forecast_openings(lines: DataFrame, feed: DataFrame, first_opening: str, last_opening: str) -> DataFrame:
    """Expected first-week audience of movies that open in the given days: ``movieCd, opening_day, forecast``.

    Only movies with page views before their opening have a forecast.  It is a
    straight line through the interest and log audience of earlier openings;
    where none of those had page views, it is their average, and 0 where there
    are none.  Page views and audiences of the opening day or later are not used.
    """
    weeks = first_weeks(feed).withColumn("y", F.log1p(F.greatest("audience", F.lit(0)))).drop("audience")
    movies = interest_before_opening(lines, feed, weeks)
    over = F.date_add("opening_day", WEEK_DAYS).alias("day")
    x, y = F.col("early_interest"), F.col("y")
    with_views = movies.where(x.isNotNull()).select(over, F.lit(1).alias("n"), x.alias("x"), y, (x * x).alias("xx"), (x * y).alias("xy"))
    examples = with_views.unionByName(weeks.select(over, F.lit(1).alias("n_all"), y.alias("y_all")), allowMissingColumns=True)
    targets = movies.where(F.col("opening_day").between(F.lit(first_opening).cast("date"), F.lit(last_opening).cast("date")))
    known = sums_until(examples, targets.select(F.col("opening_day").alias("day"))).withColumnRenamed("day", "opening_day")
    mean_x, mean_y = F.try_divide("x", "n"), F.try_divide(known["y"], "n")
    slope = (F.col("xy") - F.col("x") * mean_y) / (F.col("xx") - F.col("x") * mean_x + SLOPE_PENALTY)
    line = mean_y + slope * (F.col("interest") - mean_x)
    level = F.coalesce(line, F.try_divide("y_all", "n_all"), F.lit(0.0))
    return targets.drop("y").join(known, "opening_day").select(MOVIE_KEY, "opening_day", F.greatest(F.expm1(level), F.lit(0.0)).alias("forecast"))


def opening_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-week forecasts for the movies that open from February on."""
    return forecast_openings(read_table(spark, base_dir, "wiki_pageviews"), feed_table(spark, base_dir), FIRST_OPENING, LAST_OPENING)

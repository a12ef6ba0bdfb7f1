"""Box-office reports from the daily feed: weekly charts, monthly market shares and audience forecasts.

The feed lists a movie several times a day, once for each request variant and
again where a day was loaded twice.  All reports therefore start from one row
per day and movie holding the greatest figures listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import timekeys as tk
from tidemark.functions.codes import is_calendar_day
from tidemark.operators.dimension import DAY, MOVIE_ATTRS, MOVIE_KEY
from tidemark.plans.dimension import dimension_merge, feed_table

FORECAST_FIRST_DAY = "20240701"
FORECAST_LAST_DAY = "20241231"
#: A forecast looks back on this many of the movie's latest days.
FORECAST_HISTORY_DAYS = 14


def daily_figures(feed: DataFrame) -> DataFrame:
    """One row per day and movie with a known audience: ``day, movieCd, audience, sales``.

    Rows whose day is not a calendar date or whose movie or audience is NULL
    do not count.
    """
    known = feed.where(F.col(MOVIE_KEY).isNotNull() & F.col("audiCnt").isNotNull() & is_calendar_day(F.col(DAY)))
    return (known.groupBy(DAY, MOVIE_KEY).agg(F.max("audiCnt").alias("audience"), F.max("salesAmt").alias("sales"))
            .select(F.to_date(DAY, "yyyyMMdd").alias("day"), MOVIE_KEY, "audience", "sales"))


def weekly_chart(feed: DataFrame) -> DataFrame:
    """Every movie's week: audience, sales, rank, rank the week before and audience so far.

    Weeks begin on Monday.  Movies with equal audiences share a rank.
    """
    weeks = (daily_figures(feed).groupBy(F.date_trunc("week", "day").cast("date").alias("week_start"), MOVIE_KEY)
             .agg(F.sum("audience").alias("audience"), F.sum("sales").alias("sales")))
    titles = feed.groupBy(MOVIE_KEY).agg(F.max("movieNm").alias("movieNm"))
    ranked = weeks.withColumn("rank", F.rank().over(Window.partitionBy("week_start").orderBy(F.desc("audience"))))
    run = Window.partitionBy(MOVIE_KEY).orderBy("week_start")
    last_week = F.lag("week_start").over(run) == F.date_sub("week_start", 7)
    return (ranked.withColumn("prev_rank", F.when(last_week, F.lag("rank").over(run)))
            .withColumn("audience_total", F.sum("audience").over(run))
            .join(titles, MOVIE_KEY, "left")
            .select("week_start", MOVIE_KEY, "movieNm", "audience", "sales", "rank", "prev_rank", "audience_total"))


def published_at(week_start: Column) -> Column:
    """Epoch microseconds at which a week's chart is published: 10:10 UTC on the Monday after it, when the daily jobs run."""
    return (F.unix_date(week_start) + 7) * F.lit(24 * tk.MICROS_PER_HOUR) + F.lit(610 * tk.MICROS_PER_MINUTE)


def chart_revisions(feed: DataFrame) -> DataFrame:
    """Every movie's week as first published and as known now, with the number of days that came too late.

    Both charts come from one pass: a day's greatest audience is taken over
    all rows, and over those that were there at publication.
    """
    known = feed.where(F.col(MOVIE_KEY).isNotNull() & F.col("audiCnt").isNotNull() & is_calendar_day(F.col(DAY)))
    week = F.date_trunc("week", F.to_date(DAY, "yyyyMMdd")).cast("date")
    in_time = F.unix_micros("loaded_at") <= published_at(F.col("week_start"))
    days = (known.withColumn("week_start", week).groupBy("week_start", DAY, MOVIE_KEY)
            .agg(F.max("audiCnt").alias("audience"), F.max(F.when(in_time, F.col("audiCnt"))).alias("published")))
    weeks = days.groupBy("week_start", MOVIE_KEY).agg(
        F.sum("published").alias("published_audience"), F.sum("audience").alias("audience"),
        F.count_if(F.col("published").isNull()).cast("int").alias("late_days"))

    def rank(of: str) -> Column:
        return F.rank().over(Window.partitionBy("week_start").orderBy(F.desc_nulls_last(of)))

    published_rank = F.when(F.col("published_audience").isNotNull(), rank("published_audience"))
    return weeks.select("week_start", MOVIE_KEY, "published_audience", "audience", published_rank.alias("published_rank"),
                        rank("audience").alias("rank"), "late_days")


def market_shares(feed: DataFrame, dimension: DataFrame) -> DataFrame:
    """Monthly audience and sales of each group of movies with the same attributes in ``dimension``."""
    month = F.date_format("day", "yyyyMM").alias("month")
    movies = (daily_figures(feed).groupBy(month, MOVIE_KEY)
              .agg(F.sum("audience").alias("audience"), F.sum("sales").alias("sales")))
    attributes = dimension.select(MOVIE_KEY, *[F.upper(a).alias(a) for a in MOVIE_ATTRS])
    groups = (movies.join(attributes, MOVIE_KEY, "left").groupBy("month", "repNationCd", "multiMovieYn")
              .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("audience").alias("audience"), F.sum("sales").alias("sales")))
    total = F.sum("audience").over(Window.partitionBy("month"))
    return groups.withColumn("audience_share", F.when(total != 0, F.col("audience") / total))


def fading_rates(daily: DataFrame) -> DataFrame:
    """How fast audiences faded, as known before each day: ``day, rate``.

    ``rate`` is the slope of log audience over days, fitted within all movies
    together on earlier days alone.  Each observation adds its part to the
    sums of squares when it arrives, measured from the means of the movie's
    observations before it, so one pass gives the fit as of every day.
    """
    seen = Window.partitionBy(MOVIE_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    x, y = F.unix_date("day").cast("double"), F.log1p("audience")
    n = F.count(F.lit(1)).over(seen)
    from_mean = x - F.avg(x).over(seen)
    weight = n / (n + 1)
    parts = daily.select("day", (weight * from_mean * (y - F.avg(y).over(seen))).alias("xy"),
                         (weight * from_mean * from_mean).alias("xx"))
    per_day = parts.groupBy("day").agg(F.sum("xy").alias("xy"), F.sum("xx").alias("xx"))  # one row for each calendar day
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    xx = F.sum("xx").over(before)
    return per_day.select("day", F.when(xx > 0, F.sum("xy").over(before) / xx).otherwise(0.0).alias("rate"))


def forecast_audiences(feed: DataFrame, first_day: str, last_day: str, history_days: int = FORECAST_HISTORY_DAYS) -> DataFrame:
    """Expected audience of every movie and day from ``first_day`` to ``last_day`` that has earlier days to go by.

    Each of the movie's latest days, faded to the day in question at the rate
    that all movies showed until then, suggests an audience; their median is
    the forecast.  Nothing from the day itself or later is used.
    """
    daily = daily_figures(feed.where(F.col(DAY) <= last_day)).withColumn("audience", F.greatest("audience", F.lit(0)))
    latest = Window.partitionBy(MOVIE_KEY).orderBy("day").rowsBetween(-history_days, -1)
    past = F.collect_list(F.struct("day", F.log1p("audience").alias("level"))).over(latest)
    targets = (daily.withColumn("past", past).withColumn(DAY, F.date_format("day", "yyyyMMdd"))
               .where((F.col(DAY) >= first_day) & (F.size("past") > 0)))
    faded = F.array_sort(F.transform("past", lambda p: p["level"] + F.col("rate") * F.date_diff(F.col("day"), p["day"])))
    half = F.size("levels") / 2
    # With an odd number of levels both are the middle one.
    low, high = F.element_at("levels", F.ceil(half).cast("int")), F.element_at("levels", (F.floor(half) + 1).cast("int"))
    return (targets.join(fading_rates(daily), "day").withColumn("levels", faded)
            .select(DAY, MOVIE_KEY, F.greatest(F.expm1((low + high) / 2), F.lit(0.0)).alias("forecast")))


# -- jobs over a table folder ---------------------------------------------------------

def weekly_chart_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly chart of all movies in the feed."""
    return weekly_chart(feed_table(spark, base_dir))


def chart_revision_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which movies' weekly audience and rank changed after the chart was published."""
    return chart_revisions(feed_table(spark, base_dir))


def market_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly market shares of domestic, foreign and multi-national movies, as the merged dimension knows them."""
    return market_shares(feed_table(spark, base_dir), dimension_merge(spark, base_dir))


def audience_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audience forecasts for the second half of the year, each from the days before it."""
    return forecast_audiences(feed_table(spark, base_dir), FORECAST_FIRST_DAY, FORECAST_LAST_DAY)

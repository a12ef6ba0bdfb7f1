"""Daily feed jobs: scans, quality checks, load delays and enrichment.

``daily_feed`` holds one row per movie listed in one request variant's
response for a day.  The five variants are the request without parameter,
``multiMovieYn`` = Y or N, and ``repNationCd`` = K or F; a variant sets at
most its own attribute column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import timekeys as tk
from tidemark.functions.codes import MULTI_MOVIE_CODES, NATION_CODES, is_calendar_day, is_movie_code
from tidemark.operators.dimension import DAY, MOVIE_ATTRS, MOVIE_KEY
from tidemark.operators.enrich import enrich_as_of_day, fill_from_dimension
from tidemark.plans.dimension import BUILD_DAY, build_dimension, feed_table
from tidemark.session import run_dir
from tidemark.sources import storage
from tidemark.sources.tables import DAILY_FEED, MOVIE_OUTPUT, MOVIE_OUTPUT_COLUMNS, read_table

SCAN_FIRST_DAY = "20240301"
SCAN_LAST_DAY = "20240307"
DENIED_DAYS = ("20240110", "20240111")
BACKFILL_DELAY_HOURS = 48
DISTINCT_RSD = 0.01
UPSTREAM_DATASET = "dailyboxoffice"

# The five request variants, as labelled by ``variant_label``.
EXPECTED_VARIANTS = ("multiMovieYn=N", "multiMovieYn=Y", "none", "repNationCd=F", "repNationCd=K")


def attribute_values(feed: DataFrame) -> DataFrame:
    """One row per (feed row, attribute): ``movieCd, attribute, value`` (value may be NULL)."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                      for a in MOVIE_ATTRS])
    return feed.select(MOVIE_KEY, F.inline(pairs))


def variant_label(multi: F.Column, nation: F.Column) -> F.Column:
    return (F.when(multi.isNull() & nation.isNull(), F.lit("none"))
            .when(nation.isNull(), F.concat(F.lit("multiMovieYn="), multi))
            .when(multi.isNull(), F.concat(F.lit("repNationCd="), nation))
            .otherwise(F.lit("both")))


# -- scans --------------------------------------------------------------------------

def day_partition_scan(spark: SparkSession, base_dir: str, first_day: str = SCAN_FIRST_DAY,
                       last_day: str = SCAN_LAST_DAY) -> DataFrame:
    """Feed rows of a day range; the range filter is pushed into the Parquet scan."""
    return feed_table(spark, base_dir).where(F.col(DAY).between(first_day, last_day))


def exclude_dates(spark: SparkSession, base_dir: str, denied: Sequence[str] = DENIED_DAYS) -> DataFrame:
    """Feed rows except those of denied Seoul days."""
    return feed_table(spark, base_dir).where(~F.col(DAY).isin(*denied))


def completed_partitions(spark: SparkSession, base_dir: str,
                         dataset: str = UPSTREAM_DATASET) -> DataFrame:
    """Feed rows of the days the upstream ingest has marked done."""
    done = (read_table(spark, base_dir, "done_ledger").where(F.col("dataset") == dataset)
            .select(DAY).distinct())
    return feed_table(spark, base_dir).join(done, DAY, "left_semi")


# -- quality ------------------------------------------------------------------------

def feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct feed rows with the number of identical copies."""
    cols = [f.name for f in DAILY_FEED.fields]
    return feed_table(spark, base_dir).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))


def validation_reason() -> F.Column:
    multi, nation = F.col("multiMovieYn"), F.col("repNationCd")
    bad_code = ((multi.isNotNull() & ~multi.isin(*MULTI_MOVIE_CODES))
                | (nation.isNotNull() & ~nation.isin(*NATION_CODES)))
    return (F.when(~is_calendar_day(F.col(DAY)), F.lit("bad_dt"))
            .when(~is_movie_code(F.col(MOVIE_KEY)), F.lit("bad_movie_cd"))
            .when(bad_code, F.lit("bad_code"))
            .when(multi.isNotNull() & nation.isNotNull(), F.lit("two_params")))


def feed_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine feed rows that break the feed's form, each with its first failing reason."""
    out = run_dir(spark, "feed_validation") + "/quarantine"
    failing = (feed_table(spark, base_dir)
               .select(DAY, MOVIE_KEY, *MOVIE_ATTRS, validation_reason().alias("reason"))
               .where(F.col("reason").isNotNull()))
    storage.write_table(failing, out)
    return spark.read.parquet(out)


def dirty_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute values outside the documented codes, with rows and distinct movies."""
    values = attribute_values(feed_table(spark, base_dir))
    documented = ((F.col("attribute") == "multiMovieYn") & F.col("value").isin(*MULTI_MOVIE_CODES)) | (
        (F.col("attribute") == "repNationCd") & F.col("value").isin(*NATION_CODES))
    dirty = values.where(F.col("value").isNotNull() & ~documented)
    return dirty.groupBy("attribute", F.col("value").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(MOVIE_KEY).alias("n_movies"))


def attribute_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies given two or more distinct raw values for one attribute."""
    values = attribute_values(feed_table(spark, base_dir)).where(
        F.col(MOVIE_KEY).isNotNull() & F.col("value").isNotNull())
    per_value = values.groupBy(MOVIE_KEY, "attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    per_attr = per_value.groupBy(MOVIE_KEY, "attribute").agg(
        F.array_sort(F.collect_list("value")).alias("vals"),
        F.sum("n").cast("bigint").alias("n_rows"))
    return per_attr.where(F.size("vals") >= 2)


def variant_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed day, how many of the five request variants delivered rows and which are missing."""
    feed = feed_table(spark, base_dir)
    labelled = feed.select(DAY, variant_label(F.col("multiMovieYn"), F.col("repNationCd")).alias("v"))
    present = labelled.distinct().groupBy(DAY).agg(F.collect_set("v").alias("_present"))
    expected = F.array(*[F.lit(v) for v in EXPECTED_VARIANTS])
    return present.select(
        DAY, F.size(F.array_intersect(expected, F.col("_present"))).cast("int").alias("n_variants"),
        F.array_sort(F.array_except(expected, F.col("_present"))).alias("missing"))


def late_feed_days(spark: SparkSession, base_dir: str,
                   backfill_hours: int = BACKFILL_DELAY_HOURS) -> DataFrame:
    """Per feed day, the load range and the delay from the Seoul day's end to the first load."""
    per_day = feed_table(spark, base_dir).groupBy(DAY).agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    delay = tk.floor_div(F.unix_micros("first_loaded_at") - tk.day_end_micros(F.col(DAY)),
                         tk.MICROS_PER_HOUR)
    return per_day.select(DAY, "first_loaded_at", "last_loaded_at", delay.alias("delay_hours"),
                          (delay >= backfill_hours).alias("backfilled"))


def approx_distinct_movies(spark: SparkSession, base_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per feed day, a HyperLogLog++ estimate of distinct movies."""
    return feed_table(spark, base_dir).groupBy(DAY).agg(
        F.approx_count_distinct(MOVIE_KEY, rsd).cast("double").alias("est_movies"))


# -- enrichment -----------------------------------------------------------------------

def enrich_day(feed: DataFrame, day: str) -> DataFrame:
    """A day's movie output: its feed rows with missing attributes filled from the dimension up to it."""
    facts = feed.where(F.col(DAY) == day).select(*MOVIE_OUTPUT_COLUMNS)
    return fill_from_dimension(facts, build_dimension(feed, day))


def dimension_enrich(spark: SparkSession, base_dir: str, day: str = BUILD_DAY) -> DataFrame:
    """Write and return one day's movie output."""
    out = run_dir(spark, "dimension_enrich") + "/movie"
    storage.write_partitions(enrich_day(feed_table(spark, base_dir), day), out, [DAY])
    return storage.read_parquet(spark, out, MOVIE_OUTPUT).where(F.col(DAY) == day).select(*MOVIE_OUTPUT_COLUMNS)


def point_in_time_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row enriched from the dimension as it stood on the row's day."""
    feed = feed_table(spark, base_dir)
    return enrich_as_of_day(feed.select(*MOVIE_OUTPUT_COLUMNS), feed).select(*MOVIE_OUTPUT_COLUMNS)


# -- title model -------------------------------------------------------------------------

HOLDOUT_SUFFIX = "0"


def movie_titles_and_labels(feed: DataFrame) -> DataFrame:
    """Per movie: its most frequent trimmed title and its domestic/foreign label, if any."""
    rows = feed.where(F.col(MOVIE_KEY).isNotNull())
    titles = (rows.where(F.col("movieNm").isNotNull())
              .groupBy(MOVIE_KEY, F.btrim("movieNm", F.lit(" ")).alias("title"))
              .agg(F.count(F.lit(1)).alias("n")))
    best = Window.partitionBy(MOVIE_KEY).orderBy(F.col("n").desc(), F.col("title"))
    title = titles.withColumn("_r", F.row_number().over(best)).where("_r = 1").select(MOVIE_KEY, "title")
    label = rows.groupBy(MOVIE_KEY).agg(F.upper(F.max("repNationCd")).alias("_code"))
    label = label.select(MOVIE_KEY, F.when(F.col("_code").isin(*NATION_CODES), F.col("_code")).alias("label"))
    return title.join(label, MOVIE_KEY, "left")


def title_tokens(title: F.Column) -> F.Column:
    """Words of a title's head (the text before ' - ') plus markers of its form.

    Long titles carry a free-form tail after ' - '; the head says more about
    the production: its script (Hangul or Latin), a 'Word: ...' pattern or a
    leading article.  Markers are repeated so they weigh like the words.
    """
    head = F.split(title, " - ", 2)[0]
    words = F.split(F.btrim(F.lower(F.regexp_replace(head, r"[\p{Punct}]", " "))), r"\s+")
    script = F.when(head.rlike(r"^\p{IsHangul}"), F.lit("#script=hangul")).otherwise(F.lit("#script=latin"))
    markers = F.array(script, script, script,
                      F.when(head.contains(":"), F.lit("#colon")),
                      F.when(head.startswith("The "), F.lit("#article")))
    return F.concat(F.filter(words, lambda w: w != ""), F.filter(markers, lambda m: m.isNotNull()))


def nation_from_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the missing domestic (K) or foreign (F) code of movies from their titles.

    A multinomial naive Bayes model over hashed title tokens (see
    :func:`title_tokens`) learns from labelled movies, leaving out a holdout
    (codes ending in '0') for measuring accuracy; it predicts every
    unlabelled and holdout movie.  Training aggregates token counts per class
    across the cluster; scoring is a per-row map inside the JVM.
    """
    movies = movie_titles_and_labels(feed_table(spark, base_dir)).withColumn(
        "tokens", title_tokens(F.col("title")))
    holdout = F.col("label").isNotNull() & F.col(MOVIE_KEY).endswith(HOLDOUT_SUFFIX)
    train = (movies.where(F.col("label").isNotNull() & ~holdout)
             .withColumn("y", (F.col("label") == "K").cast("double")))
    targets = movies.where(F.col("label").isNull() | holdout)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18),
        NaiveBayes(featuresCol="features", labelCol="y", smoothing=1.0, modelType="multinomial"),
    ])
    model = pipeline.fit(train)
    scored = model.transform(targets)
    return scored.select(MOVIE_KEY, F.when(F.col("prediction") == 1.0, F.lit("K"))
                         .otherwise(F.lit("F")).alias("predicted"))

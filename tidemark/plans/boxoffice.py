"""Box-office ingest: stored service responses to partitioned feed rows.

Each stored fetch is one response to a request ``(dt, param_name,
param_value, cur_page)``.  A response is usable when its status is 200 and its
body is JSON with an array at ``result.items``; per request only the latest
usable response counts.  Failed and malformed responses are quarantined, never
loaded.  Items are flattened into feed rows tagged with the request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.typing import integer_text
from tidemark.operators.dimension import DAY, MOVIE_ATTRS, MOVIE_KEY, reduce_greatest
from tidemark.plans.ledger import UPSTREAM, record_markers
from tidemark.session import checkpoint_dir, run_dir
from tidemark.sources import storage
from tidemark.sources.tables import read_table

REQUEST = ("dt", "param_name", "param_value", "cur_page")
RELOAD_DAY = "20240615"

ITEM_FIELDS = ("rank", "movieCd", "movieNm", "openDt", "audiCnt", "salesAmt", "scrnCnt", "showCnt")

RECORD_SCHEMA = T.StructType([
    T.StructField("dt", T.StringType()),
    T.StructField("param_name", T.StringType()),
    T.StructField("param_value", T.StringType()),
    T.StructField("cur_page", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("movieCd", T.StringType()),
    T.StructField("movieNm", T.StringType()),
    T.StructField("openDt", T.StringType()),
    T.StructField("multiMovieYn", T.StringType()),
    T.StructField("repNationCd", T.StringType()),
    T.StructField("audiCnt", T.LongType()),
    T.StructField("salesAmt", T.LongType()),
    T.StructField("scrnCnt", T.IntegerType()),
    T.StructField("showCnt", T.IntegerType()),
])
RECORD_COLUMNS = RECORD_SCHEMA.fieldNames()
PARAMETERS = ("param_name", "param_value")
RAW_PARTITIONS = ("dt", *PARAMETERS)

USED, SUPERSEDED, FAILED, MALFORMED = "used", "superseded", "failed", "malformed"


def responses_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per response id with its ``outcome``, parsed ``items`` and ``n_copies``.

    A body counts as parsed only if the whole text is valid JSON and
    ``result.items`` is a JSON array; its items stay as VARIANT values.

    Copies of a stored fetch share the request, so every window below is
    partitioned by the request (plus finer keys) and the rows shuffle once.
    """
    responses = responses.repartition(*REQUEST)
    copy = Window.partitionBy(*REQUEST, "response_id")
    first_copy = copy.orderBy("fetched_at")
    # Repeated object names are valid JSON, whatever the session was started with.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value. Inside an array that ends with the body's own digest, anything that follows shows.
    end = F.sha2("body", 256)
    framed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(',"'), end, F.lit('"]')))
    is_whole = (F.size(F.try_variant_get(framed, "$", "array<variant>")) == 2) & (F.try_variant_get(framed, "$[1]", "string") == end)
    whole = F.when(is_whole, framed)
    parsed = F.when(F.col("status") == 200, whole)
    items = F.try_variant_get(parsed, "$[0].result.items", "array<variant>")
    deduped = (responses
               .withColumn("n_copies", F.count(F.lit(1)).over(copy))
               .withColumn("_copy", F.row_number().over(first_copy))
               .where("_copy = 1")
               .withColumn("items", items)
               .withColumn("_usable", (F.col("status") == 200) & F.col("items").isNotNull()))
    latest = Window.partitionBy(*REQUEST, "_usable").orderBy(F.col("fetched_at").desc(),
                                                             F.col("response_id").desc())
    ranked = deduped.withColumn("_rank", F.row_number().over(latest))
    outcome = (F.when(F.col("status") != 200, F.lit(FAILED))
               .when(~F.col("_usable"), F.lit(MALFORMED))
               .when(F.col("_rank") == 1, F.lit(USED))
               .otherwise(F.lit(SUPERSEDED)))
    return ranked.select("response_id", *REQUEST, "fetched_at", "status", "body", "items",
                         "n_copies", outcome.alias("outcome"))


def flatten_items(used: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Feed rows from used responses: one per item, typed and tagged with the request.

    ``keep`` names extra response columns to carry onto every row.
    """
    rows = used.select(*REQUEST, *keep, F.explode("items").alias("it"))

    def field(name: str) -> F.Column:
        return F.try_variant_get(F.col("it"), f"$.{name}", "string")

    open_dt = field("openDt")

    def tag(name: str) -> F.Column:
        return F.when(F.col("param_name") == name, F.col("param_value"))

    return rows.select(
        "dt", "param_name", "param_value", "cur_page",
        integer_text(field("rank"), "int", trim_spaces=False).alias("rank"),
        field("movieCd").alias("movieCd"),
        field("movieNm").alias("movieNm"),
        F.when(F.btrim(open_dt, F.lit(" ")) != "", open_dt).alias("openDt"),
        tag("multiMovieYn").alias("multiMovieYn"),
        tag("repNationCd").alias("repNationCd"),
        integer_text(field("audiCnt"), "bigint", trim_spaces=False).alias("audiCnt"),
        integer_text(field("salesAmt"), "bigint", trim_spaces=False).alias("salesAmt"),
        integer_text(field("scrnCnt"), "int", trim_spaces=False).alias("scrnCnt"),
        integer_text(field("showCnt"), "int", trim_spaces=False).alias("showCnt"),
        *keep,
    )


def responses_to_records(responses: DataFrame) -> DataFrame:
    classified = classify_responses(responses)
    return flatten_items(classified.where(F.col("outcome") == USED))


def quarantine_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome").isin(FAILED, MALFORMED)).select(
        "response_id", *REQUEST, "fetched_at", "status", "body", "outcome", "n_copies")


# -- jobs over a table folder ---------------------------------------------------------

def response_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored response classified as used, superseded, failed or malformed."""
    classified = classify_responses(responses_table(spark, base_dir))
    n_items = F.when(F.col("outcome").isin(USED, SUPERSEDED), F.size("items")).cast("int")
    return classified.select("response_id", "dt", "outcome", n_items.alias("n_items"), "n_copies")


def records_to_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows from each request's latest usable response; unusable responses quarantined."""
    root = run_dir(spark, "records_to_rows")
    classified = classify_responses(responses_table(spark, base_dir))
    storage.write_table(quarantine_of(classified), f"{root}/quarantine")
    return flatten_items(classified.where(F.col("outcome") == USED))


def write_by_parameter(rows: DataFrame, path: str) -> None:
    """Store whole days of feed rows under ``dt=``, and below it those of a request parameter under its name and value.

    The rows of requests without a parameter lie in the day's folder itself.
    They are written first, as that replaces the whole day.
    """
    rows = rows.checkpoint(eager=True)
    storage.write_partitions(rows.where("param_name is null").drop(*PARAMETERS, *MOVIE_ATTRS), path, [DAY])
    for (name,) in rows.where("param_name is not null").select("param_name").distinct().collect():
        own = rows.where(F.col("param_name") == name).drop(*MOVIE_ATTRS).withColumn(name, F.col("param_value"))
        storage.write_partitions(own.drop(*PARAMETERS), path, [DAY, name])


def read_by_parameter(spark: SparkSession, path: str) -> DataFrame:
    """All rows that :func:`write_by_parameter` stored, in one read; their day and parameter come from the folders' names."""
    folders = T.StructType([f for f in RECORD_SCHEMA if f.name not in (DAY, *PARAMETERS, *MOVIE_ATTRS)])
    rows = spark.read.schema(folders).option("recursiveFileLookup", True).parquet(path)

    def folder(pattern: str) -> Column:
        """A part of the folders' names, unescaped; NULL for none and for the folder of NULL."""
        found = F.regexp_extract(F.col("_metadata.file_path"), pattern, 1)
        text = F.url_decode(F.replace(F.url_decode(F.replace(found, F.lit("+"), F.lit("%2B"))), F.lit("+"), F.lit("%2B")))
        return F.when(~found.isin("", "__HIVE_DEFAULT_PARTITION__"), text)

    rows = rows.select("*", folder("/dt=([^/]*)/").alias(DAY), folder("/dt=[^/]*/([^/=]*)=").alias("param_name"),
                       folder("/dt=[^/]*/[^/=]*=([^/]*)/").alias("param_value"))
    return rows.withColumns({a: F.when(F.col("param_name") == a, F.col("param_value")) for a in MOVIE_ATTRS}).select(*RECORD_COLUMNS)


def partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the feed rows partitioned by day and request parameter; report each partition."""
    out = run_dir(spark, "partitioned_write") + "/raw"
    write_by_parameter(responses_to_records(responses_table(spark, base_dir)), out)
    return read_by_parameter(spark, out).groupBy(DAY, *PARAMETERS).agg(F.count(F.lit(1)).alias("n_rows"))


def partition_replace(spark: SparkSession, base_dir: str, day: str = RELOAD_DAY) -> DataFrame:
    """Store the feed rows by day, reload one day from the same responses, report rows per day."""
    out = run_dir(spark, "partition_replace") + "/raw"
    responses = responses_table(spark, base_dir)
    storage.write_partitions(responses_to_records(responses), out, ["dt"])
    checkpoint_dir(spark)
    reloaded = responses_to_records(responses.where(F.col("dt") == day)).checkpoint(eager=True)
    storage.replace_partitions(reloaded, out, ["dt"], [day])
    stored = storage.read_parquet(spark, out, RECORD_SCHEMA)
    return stored.groupBy("dt").agg(F.count(F.lit(1)).alias("n_rows"))


def run_ingest(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Daily ingest of every day present in ``responses``, each day being one run.

    Stores flattened rows by day and parameter, quarantines failed and
    malformed responses, writes the merged day table (one row per day and
    movie) and records a completion marker for each day that produced rows,
    after its merge is stored.  A rerun replaces all outputs of its days and
    no others.  ``responses`` is evaluated once, so a source that calls a
    service does so once per request.
    """
    checkpoint_dir(spark)
    classified = classify_responses(responses).checkpoint(eager=True)
    days = [r["dt"] for r in classified.select("dt").distinct().collect()]
    storage.replace_partitions(quarantine_of(classified), f"{root}/quarantine", ["dt"], days)
    rows = flatten_items(classified.where(F.col("outcome") == USED)).checkpoint(eager=True)
    storage.replace_partitions(rows, f"{root}/raw", RAW_PARTITIONS, days)
    merged = reduce_greatest(rows, [DAY, MOVIE_KEY], MOVIE_ATTRS).checkpoint(eager=True)
    storage.replace_partitions(merged, f"{root}/merged", [DAY], days)
    record_markers(spark, merged.select(DAY).distinct(), UPSTREAM, f"{root}/done")
    schema = T.StructType([RECORD_SCHEMA[c] for c in (MOVIE_KEY, *MOVIE_ATTRS)]).add(DAY, T.StringType())
    return storage.read_parquet(spark, f"{root}/merged", schema).select(DAY, MOVIE_KEY, *MOVIE_ATTRS)


def boxoffice_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest every stored day: raw rows by day and parameter, merged day table, markers."""
    return run_ingest(spark, responses_table(spark, base_dir), run_dir(spark, "boxoffice_ingest_job"))


# -- reconciliation ---------------------------------------------------------------------

MISSING_IN_FEED = "missing_in_feed"
MISSING_IN_RESPONSES = "missing_in_responses"
ATTRIBUTE_MISMATCH = "attribute_mismatch"


def reconcile_with_feed(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Per (day, movie) on days both sources hold, where the refined feed and the responses disagree.

    Both sides are reduced per (day, movie) by the greatest-value rule in a
    single aggregation over their tagged union, so the comparison costs one
    shuffle and no join of the row-level tables.  Only non-NULL movie codes
    are compared.
    """
    cols = [DAY, MOVIE_KEY, *MOVIE_ATTRS]
    tagged = (feed.select(*cols).withColumn("_feed", F.lit(True))
              .unionByName(records.select(*cols).withColumn("_feed", F.lit(False)))
              .where(F.col(MOVIE_KEY).isNotNull()))
    aggs = [F.max(F.col("_feed").cast("int")).alias("_in_feed"),
            F.max((~F.col("_feed")).cast("int")).alias("_in_resp")]
    for a in MOVIE_ATTRS:
        aggs.append(F.max(F.when(F.col("_feed"), F.col(a))).alias(f"feed_{a}"))
        aggs.append(F.max(F.when(~F.col("_feed"), F.col(a))).alias(f"resp_{a}"))
    per_movie = tagged.groupBy(DAY, MOVIE_KEY).agg(*aggs)
    both_days = (per_movie.groupBy(DAY).agg(F.max("_in_feed").alias("f"), F.max("_in_resp").alias("r"))
                 .where("f = 1 AND r = 1").select(DAY))
    differs = F.lit(False)
    for a in MOVIE_ATTRS:
        differs = differs | ~F.col(f"feed_{a}").eqNullSafe(F.col(f"resp_{a}"))
    status = (F.when(F.col("_in_feed") == 0, F.lit(MISSING_IN_FEED))
              .when(F.col("_in_resp") == 0, F.lit(MISSING_IN_RESPONSES))
              .when(differs, F.lit(ATTRIBUTE_MISMATCH)))
    return (per_movie.join(both_days, DAY, "left_semi")
            .select(DAY, MOVIE_KEY, status.alias("status"),
                    *[f"feed_{a}" for a in MOVIE_ATTRS], *[f"resp_{a}" for a in MOVIE_ATTRS])
            .where(F.col("status").isNotNull()))


def feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the refined daily feed and the stored service responses disagree, per day and movie."""
    records = responses_to_records(responses_table(spark, base_dir))
    return reconcile_with_feed(records, read_table(spark, base_dir, "daily_feed"))

"""Catching up on days that the ingest never finished.

Every page of the days' requests is asked for once, and once more if the answer
is missing or not usable.  Usable answers replace the days' stored rows.  A day
is marked done, after its rows are stored, if all its pages were answered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.dimension import DAY
from tidemark.plans.boxoffice import RAW_PARTITIONS, REQUEST, SUPERSEDED, USED, classify_responses, flatten_items
from tidemark.plans.ledger import UPSTREAM, record_markers
from tidemark.session import checkpoint_dir
from tidemark.sources import storage
from tidemark.sources.request_source import ANSWERS, Request, Send, read_answers
from tidemark.sources.service import same_request, variant_requests

ATTEMPTS = 2


def pages_to_ask(days: DataFrame, pages: DataFrame) -> DataFrame:
    """Every page that the service lists in ``pages`` for the requests of ``days``, or else the first."""
    requests = variant_requests(days).drop("cur_page").alias("asked")
    listed = pages.select(*REQUEST).distinct().alias("listed")
    return (requests.join(listed, same_request("asked", "listed"), "left")
            .select("asked.*", F.coalesce("listed.cur_page", F.lit(1)).alias("cur_page")))


def classified(answers: DataFrame) -> DataFrame:
    """Answers judged like stored responses; attempts without an answer are left out."""
    answered = answers.where("status is not null").withColumn("response_id", F.xxhash64(*REQUEST, "attempt"))
    return classify_responses(answered)


def catch_up(spark: SparkSession, days: DataFrame, pages: DataFrame, send: Send, root: str) -> DataFrame:
    """Ask for all pages of ``days``, load what came back and mark complete days done; one row for each page.

    The first and second answers are kept under ``answers-1`` and ``answers-2``, rows by day and parameter under
    ``raw``, and markers under ``done``.
    """
    checkpoint_dir(spark)
    asked = pages_to_ask(days, pages).checkpoint()
    usable = F.col("outcome").isin(USED, SUPERSEDED)
    left, tries = asked, []
    for attempt in range(1, ATTEMPTS + 1):
        requests = [Request(*row, attempt) for row in left.select(*REQUEST).orderBy(*REQUEST).collect()]
        storage.write_table(read_answers(spark, requests, send), f"{root}/answers-{attempt}")
        tries.append(storage.read_parquet(spark, f"{root}/answers-{attempt}", ANSWERS))
        good = classified(tries[-1]).where(usable).select(*[F.col(c).alias(f"_{c}") for c in REQUEST])
        left = left.join(good, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in REQUEST], "left_anti")
    answers = reduce(DataFrame.unionByName, tries)
    judged = classified(answers).checkpoint()
    covered = [r[DAY] for r in days.collect()]
    storage.replace_partitions(flatten_items(judged.where(F.col("outcome") == USED)), f"{root}/raw", RAW_PARTITIONS, covered)

    last = answers.groupBy(*REQUEST).agg(F.max("attempt").alias("n_attempts"), F.max_by("status", "attempt").alias("status"))
    items = judged.where(usable).groupBy(*REQUEST).agg(F.max_by(F.size("items"), "fetched_at").alias("n_items")).alias("good")
    same = same_request("last", "good") & (F.col("last.cur_page") == F.col("good.cur_page"))
    complete = F.count("n_items").over(Window.partitionBy(DAY)) == F.count(F.lit(1)).over(Window.partitionBy(DAY))
    report = (last.alias("last").join(items, same, "left").select("last.*", "n_items")
              .select(*REQUEST, "n_attempts", "status", "n_items", complete.alias("day_done"))).checkpoint()
    record_markers(spark, report.where("day_done").select(DAY).distinct(), UPSTREAM, f"{root}/done")
    return report

"""A year's requests to the box-office service, and what each of them brought back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.boxoffice import SUPERSEDED, USED, classify_responses, responses_table
from tidemark.plans.ledger import SCHEDULE_FIRST_DAY, SCHEDULE_LAST_DAY, day_calendar
from tidemark.session import run_dir
from tidemark.sources import storage
from tidemark.sources.service import REQUEST_KEY, replay_responses, same_request, variant_requests
from tidemark.sources.tables import API_RESPONSES


def request_report(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Per request, its responses, pages with a usable response, rows to load, and whether it is still missing.

    A usable response with an empty item list counts as an answer without rows.
    """
    classified = classify_responses(answers)
    usable = F.col("outcome").isin(USED, SUPERSEDED)
    came_back = classified.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_distinct(F.when(usable, F.col("cur_page"))).alias("n_pages"),
        F.sum(F.when(F.col("outcome") == USED, F.size("items"))).alias("n_rows"))
    sent, back = requests.alias("sent"), came_back.alias("back")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_responses", "n_pages", "n_rows")]
    return (sent.join(back, same_request("sent", "back"), "left")
            .select(*[f"sent.{c}" for c in REQUEST_KEY], *counts)
            .withColumn("is_missing", F.col("n_pages") == 0))


def fanout_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send five requests for every scheduled day, store the answers as received, and report on each request.

    The stored responses answer in place of the service.
    """
    requests = variant_requests(day_calendar(spark, SCHEDULE_FIRST_DAY, SCHEDULE_LAST_DAY)).drop("cur_page")
    path = run_dir(spark, "fanout_ingest") + "/answers"
    storage.write_table(replay_responses(requests, responses_table(spark, base_dir)), path)
    return request_report(requests, storage.read_parquet(spark, path, API_RESPONSES))

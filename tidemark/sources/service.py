"""Fan-out of box-office service requests: five request variants per day, fetched on executors.

The service is asked for each day without a parameter, with ``multiMovieYn``
Y and N, and with ``repNationCd`` K and F.  Requests are rows, so fetching is
spread over tasks by ``mapInPandas``; the caller supplies the fetch function,
which runs on executors and must be safe to repeat because tasks can be
retried.  Responses come back in the stored-response layout, ready for
:func:`tidemark.plans.boxoffice.classify_responses`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The request variants of one day: (parameter name, parameter value).
REQUEST_VARIANTS = (
    (None, None),
    ("multiMovieYn", "Y"),
    ("multiMovieYn", "N"),
    ("repNationCd", "K"),
    ("repNationCd", "F"),
)

REQUEST_KEY = ("dt", "param_name", "param_value")

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("dt", T.StringType()),
    T.StructField("param_name", T.StringType()),
    T.StructField("param_value", T.StringType()),
    T.StructField("cur_page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

Fetch = Callable[[str, "str | None", "str | None", int], tuple[int, str]]


def variant_requests(days: DataFrame, pages: int = 1) -> DataFrame:
    """One request row per day, variant and page (``dt, param_name, param_value, cur_page``)."""
    variants = F.array(*[F.struct(F.lit(n).cast("string").alias("param_name"),
                                  F.lit(v).cast("string").alias("param_value")) for n, v in REQUEST_VARIANTS])
    return (days.select("dt", F.inline(variants))
            .withColumn("cur_page", F.explode(F.sequence(F.lit(1), F.lit(pages)))))


def fetch_responses(requests: DataFrame, fetch: Fetch, parallelism: int | None = None) -> DataFrame:
    """Call ``fetch(dt, param_name, param_value, page) -> (status, body)`` for every request.

    ``parallelism`` caps how many tasks call the service at once.
    """
    if parallelism:
        requests = requests.repartition(parallelism)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                name = None if pd.isna(r.param_name) else r.param_name
                value = None if pd.isna(r.param_value) else r.param_value
                status, body = fetch(r.dt, name, value, int(r.cur_page))
                out.append((r.dt, name, value, int(r.cur_page), pd.Timestamp.now(tz="UTC"), int(status), body))
            yield pd.DataFrame(out, columns=["dt", "param_name", "param_value", "cur_page",
                                             "fetched_at", "status", "body"])

    fetched_schema = T.StructType(RESPONSE_SCHEMA.fields[1:])
    fetched = requests.select("dt", "param_name", "param_value", "cur_page").mapInPandas(call, fetched_schema)
    response_id = F.xxhash64("dt", "param_name", "param_value", "cur_page", "fetched_at")
    return fetched.select(response_id.alias("response_id"), *fetched_schema.fieldNames())


def same_request(left: str, right: str) -> Column:
    """Join condition of two aliased tables: same day and parameter, no parameter being equal to none."""
    return reduce(and_, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in REQUEST_KEY])


def replay_responses(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Answer each request with every response to it in ``stored``, failed ones and all pages included.

    For backfills and dry runs that must not call the service again.
    """
    return stored.alias("stored").join(requests.alias("sent"), same_request("stored", "sent"), "left_semi")

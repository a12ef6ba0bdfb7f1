"""Inventory of everything that stored service responses hold, so that new or changed fields are noticed.

Bodies can nest to any depth, which column expressions cannot follow.  Each task
therefore walks its bodies in Python and hands on one row for each kind of
value it has met, not one for each value.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.boxoffice import ITEM_FIELDS, responses_table

KNOWN = ("result", "result.items", "result.items[]", *[f"result.items[].{name}" for name in ITEM_FIELDS])
_KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
_FOUND = "path string, kind string, n_values long, n_responses long, first_dt string, last_dt string"
#: Kinds of values that a task keeps before it hands them on.
MOST_KEPT = 50_000


def _not_json(token: str) -> None:
    raise ValueError(f"{token} is no JSON")


def values(body: object) -> Iterator[tuple[str, str]]:
    """Path and kind of every value inside a parsed body, however deep it lies."""
    waiting = [("", body)]
    while waiting:
        path, value = waiting.pop()
        if path:
            yield path, _KINDS[type(value)]
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}" if path else name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]


def inventory(responses: DataFrame) -> DataFrame:
    """Every path and kind of value in the valid JSON bodies of ``responses`` (response_id, dt, body).

    Returns how many values and responses have it, the first and last day, and
    whether loading reads it.  Copies of a response count once.
    """
    def walk(batches):
        found: dict[tuple[str, str], list] = {}

        def rows() -> pa.RecordBatch:
            columns = zip(*[(*key, *counts) for key, counts in found.items()], strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in _FOUND.split(", ")])

        for batch in batches:
            for day, text in zip(batch.column("dt").to_pylist(), batch.column("body").to_pylist(), strict=True):
                try:
                    body = json.loads(text, parse_constant=_not_json)
                except ValueError:
                    continue
                here: dict[tuple[str, str], int] = {}
                for key in values(body):
                    here[key] = here.get(key, 0) + 1
                for key, n in here.items():
                    total = found.setdefault(key, [0, 0, day, day])
                    total[:] = total[0] + n, total[1] + 1, min(total[2], day), max(total[3], day)
                if len(found) > MOST_KEPT:
                    yield rows()
                    found.clear()
        if found:
            yield rows()

    single = responses.where("body is not null").dropDuplicates(["response_id"]).select("dt", "body")
    return (single.mapInArrow(walk, _FOUND).groupBy("path", "kind")
            .agg(F.sum("n_values").alias("n_values"), F.sum("n_responses").alias("n_responses"),
                 F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt"))
            .withColumn("is_known", F.col("path").isin(*KNOWN)))


def response_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the stored responses hold, whatever their status."""
    return inventory(responses_table(spark, base_dir))

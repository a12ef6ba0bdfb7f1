"""Filling missing fact attributes from a keyed dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dimension import DAY, MOVIE_ATTRS, MOVIE_KEY, daily_states


def fill_from_dimension(facts: DataFrame, dim: DataFrame, key: str = MOVIE_KEY,
                        attrs: Sequence[str] = MOVIE_ATTRS, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Each attribute is the fact's own value when present, else the dimension's.

    ``dim`` must be unique on ``key`` (plus ``extra_keys``).  A NULL key matches
    nothing, so such facts keep their own values.  The join is left outer, so
    adaptive execution may broadcast a small dimension or split a skewed key.
    """
    keys = [key, *extra_keys]
    renamed = dim.select(*[F.col(k).alias(f"_dim_{k}") for k in keys],
                         *[F.col(a).alias(f"_dim_{a}") for a in attrs])
    cond = None
    for k in keys:
        c = facts[k] == renamed[f"_dim_{k}"]
        cond = c if cond is None else cond & c
    joined = facts.join(renamed, cond, "left")
    out = []
    for c in facts.columns:
        out.append(F.coalesce(F.col(c), F.col(f"_dim_{c}")).alias(c) if c in attrs else F.col(c))
    return joined.select(*out)


def enrich_as_of_day(facts: DataFrame, feed: DataFrame, key: str = MOVIE_KEY,
                     attrs: Sequence[str] = MOVIE_ATTRS, day: str = DAY) -> DataFrame:
    """Enrich each fact from the dimension folded over all feed days up to the fact's day.

    The state after each (key, day) comes from :func:`daily_states`; facts
    join it on (key, day), which spreads a popular key over its days.
    """
    states = daily_states(feed, key, attrs, day).drop("changed")
    return fill_from_dimension(facts, states, key, attrs, extra_keys=[day])

"""Keyed dimension folding under the greatest-value rule.

Every attribute of a key is the greatest non-NULL value any row gave it,
strings compared by code point (Spark orders strings by UTF-8 bytes, which is
the same order).  The rule is associative, commutative and idempotent, so a
dimension can be folded a day at a time, a month at a time or all at once and
replays change nothing.  Grouping keeps NULL keys together as one key.

All folds aggregate with a map-side partial step, so a key that holds a large
share of the rows is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOVIE_KEY = "movieCd"
MOVIE_ATTRS = ("multiMovieYn", "repNationCd")
DAY = "dt"
BEFORE_ALL_DAYS = ""  # sorts before every yyyyMMdd day


def reduce_greatest(df: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """One row per key; each attribute its greatest non-NULL value."""
    return df.groupBy(*keys).agg(*[F.max(a).alias(a) for a in attrs])


def merge_dimension(previous: DataFrame, batch: DataFrame, key: str = MOVIE_KEY,
                    attrs: Sequence[str] = MOVIE_ATTRS) -> DataFrame:
    """Fold a batch into a previous dimension: union all, then reduce per key."""
    cols = [key, *attrs]
    pooled = previous.select(*cols).unionByName(batch.select(*cols))
    return reduce_greatest(pooled, [key], attrs)


def daily_states(feed: DataFrame, key: str = MOVIE_KEY, attrs: Sequence[str] = MOVIE_ATTRS,
                 day: str = DAY, start: DataFrame | None = None) -> DataFrame:
    """The dimension's state per (key, day with rows), folded in day order.

    Returns ``key, day, *attrs, changed``: the attributes after folding that
    day into everything before it (including ``start``, the stored dimension
    before the first day), and whether that day changed the key's attribute
    pair, a key's first appearance counting as a change.  Rows are first
    reduced per (key, day), so each window partition holds at most one row
    per day of the key's life, however many rows a popular key has.
    """
    per_day = reduce_greatest(feed.select(key, day, *attrs), [key, day], attrs)
    if start is not None:
        before = reduce_greatest(start.select(key, *attrs), [key], attrs)
        per_day = per_day.unionByName(before.withColumn(day, F.lit(BEFORE_ALL_DAYS)))
    ordered = Window.partitionBy(key).orderBy(day)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select(key, day, *[F.max(a).over(so_far).alias(a) for a in attrs])
    previous = [F.lag(a).over(ordered) for a in attrs]
    is_first = F.row_number().over(ordered) == 1
    differs = [~F.col(a).eqNullSafe(p) for a, p in zip(attrs, previous)]
    changed = is_first
    for d in differs:
        changed = changed | d
    states = running.select(key, day, *attrs, changed.alias("changed"))
    return states.where(F.col(day) != F.lit(BEFORE_ALL_DAYS))


def new_keys_per_day(feed: DataFrame, key: str = MOVIE_KEY, day: str = DAY,
                     known: DataFrame | None = None) -> DataFrame:
    """Per feed day: keys never seen before it (``n_new``) and keys known after it (``n_total``).

    A key's first day is the least day it appears on; keys of ``known`` count
    as seen before every day.  The running total is a window over one row per
    day, so its single partition is bounded by the calendar, not the data.
    """
    sightings = feed.select(key, day)
    if known is not None:
        sightings = sightings.unionByName(known.select(key).withColumn(day, F.lit(BEFORE_ALL_DAYS)))
    first_days = sightings.groupBy(key).agg(F.min(day).alias(day))
    per_first = first_days.groupBy(day).agg(F.count(F.lit(1)).alias("n_new"))
    days = feed.select(day).distinct().withColumn("_is_day", F.lit(True))
    table = per_first.join(days, day, "full_outer")
    by_day = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_new = F.coalesce(F.col("n_new"), F.lit(0)).cast("bigint")
    totals = table.select(day, F.col("_is_day"), n_new.alias("n_new"),
                          F.sum(n_new).over(by_day).cast("bigint").alias("n_total"))
    return totals.where(F.col("_is_day")).select(day, "n_new", "n_total")


def changes_against(old: DataFrame, added: DataFrame, key: str = MOVIE_KEY,
                    attrs: Sequence[str] = MOVIE_ATTRS) -> DataFrame:
    """Keys that folding ``added`` into the dimension of ``old`` creates or changes.

    ``change`` is 'new' for keys absent from ``old`` and 'changed' where an
    attribute differs (NULL equal to NULL).  Old and new folds come from one
    aggregation over the tagged union (no join), so the comparison costs a
    single shuffle on the key.
    """
    tagged = (old.select(key, *attrs).withColumn("_old", F.lit(True))
              .unionByName(added.select(key, *attrs).withColumn("_old", F.lit(False))))
    aggs = [F.max(F.col("_old").cast("int")).alias("_in_old")]
    for a in attrs:
        aggs.append(F.max(F.when(F.col("_old"), F.col(a))).alias(f"old_{a}"))
        aggs.append(F.max(a).alias(a))
    folded = tagged.groupBy(key).agg(*aggs)
    differs = F.lit(False)
    for a in attrs:
        differs = differs | ~F.col(a).eqNullSafe(F.col(f"old_{a}"))
    change = F.when(F.col("_in_old") == 0, F.lit("new")).when(differs, F.lit("changed"))
    return (folded.select(key, change.alias("change"), *[f"old_{a}" for a in attrs], *attrs)
            .where(F.col("change").isNotNull()))

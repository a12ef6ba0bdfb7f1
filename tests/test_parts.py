"""Tables of appended parts: stops at every step, replays and merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.sources import storage
from tidemark.sources.parts import PartsTable

SCHEMA = "key string, n bigint"


def add(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def table(spark, root, **kwargs):
    return PartsTable(spark, str(root), SCHEMA, add, ["key"], **kwargs)


def total(spark, root):
    return {r.key: r.n for r in table(spark, root).read().collect()}


def test_batches_add_up_once_however_many_merges_follow(spark, tmp_path):
    counts = table(spark, tmp_path, parts_per_merge=2)
    for batch in range(7):
        rows = spark.createDataFrame([("a", 1), (str(batch), 1)], SCHEMA)
        assert counts.append(rows, "s", batch)
        assert not counts.append(rows, "s", batch)
        assert total(spark, tmp_path) == {"a": batch + 1} | {str(b): 1 for b in range(batch + 1)}
    assert [level for _, level in counts.version().parts] == [2, 1, 0]
    assert counts.append(rows, "another stream", 0) and total(spark, tmp_path)["a"] == 8


def test_a_stop_before_any_write_ends_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    """A batch is stopped before, in the middle of and after each of its writes, and then runs again."""
    write, batches = storage.write_table, 0
    for stop_at in range(4):
        for moment in ("before", "within", "after"):
            calls = []

            def stopped(df, path, mode="overwrite", stop_at=stop_at, moment=moment, calls=calls):
                calls.append(path)
                if len(calls) - 1 != stop_at:
                    return write(df, path, mode)
                if moment != "before":
                    write(df, path, mode)
                if moment == "within":
                    storage.remove(spark, f"{path}/_SUCCESS")
                raise KeyboardInterrupt

            rows = spark.createDataFrame([("a", 1)], SCHEMA)
            monkeypatch.setattr(storage, "write_table", stopped)
            try:
                table(spark, tmp_path, parts_per_merge=2).append(rows, "s", batches)
            except KeyboardInterrupt:
                pass
            monkeypatch.setattr(storage, "write_table", write)
            assert total(spark, tmp_path).get("a", 0) in (batches, batches + 1)
            table(spark, tmp_path, parts_per_merge=2).append(rows, "s", batches)
            batches += 1
            assert total(spark, tmp_path) == {"a": batches}


def test_only_folders_of_the_same_run_are_removed(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1)], SCHEMA)
    table(spark, tmp_path, parts_per_merge=2).append(rows, "old", 0)
    later = table(spark, tmp_path, parts_per_merge=2)
    for batch in range(5):
        later.append(rows, "new", batch)
    names = storage.folder_names(spark, f"{tmp_path}/parts")
    assert "old-0" in names and "new-0" not in names
    assert total(spark, tmp_path) == {"a": 6}


@pytest.mark.parametrize("root", ["none"])
def test_a_new_table_is_empty(spark, tmp_path, root):
    assert table(spark, tmp_path / root).read().collect() == []

"""Merging the files of a partitioned table that grew by batches made up for the tests."""

from __future__ import annotations

import pytest

from tidemark.sources.partition_parts import PartitionedParts

SCHEMA = "n bigint, hour string"


def table_of(spark, root) -> PartitionedParts:
    return PartitionedParts(spark, str(root), SCHEMA, "hour")


def rows_of(table) -> list[tuple]:
    return sorted(tuple(r) for r in table.read().collect())


def file_counts(table) -> dict[str, int]:
    return {r["hour"]: r["files"] for r in table.files().collect()}


def fill(table) -> list[tuple]:
    batches = [[(1, "2024/01/01/00"), (2, "2024/01/01/01")], [(1, "2024/01/01/00")], [(3, "2024/01/01/00"), (4, "2024/01/01/02")]]
    for number, rows in enumerate(batches):
        assert table.append(table.spark.createDataFrame(rows, SCHEMA), "landed", number)
    assert not table.append(table.spark.createDataFrame(batches[0], SCHEMA), "landed", 0)
    return sorted(row for rows in batches for row in rows)


def test_merge_keeps_rows_and_a_second_merge_rewrites_nothing(spark, tmp_path):
    table = table_of(spark, tmp_path / "hours")
    assert rows_of(table) == [] and table.merge_partitions() == []
    rows = fill(table)
    assert file_counts(table) == {"2024/01/01/00": 3, "2024/01/01/01": 1, "2024/01/01/02": 1}
    assert len(table.merge_partitions()) == 3
    assert rows_of(table) == rows and set(file_counts(table).values()) == {1}
    version = table.version()
    assert table.merge_partitions() == [] and table.version() == version
    assert not list((tmp_path / "hours").glob("parts/*/hour=2024%2F01%2F01%2F00/*.parquet"))[1:]


def test_merge_that_stops_before_its_version_counts_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    table = table_of(spark, tmp_path / "hours")
    rows = fill(table)

    def stop(version):
        raise KeyboardInterrupt

    monkeypatch.setattr(table, "_commit", stop)
    with pytest.raises(KeyboardInterrupt):
        table.merge_partitions()
    again = table_of(spark, tmp_path / "hours")
    assert rows_of(again) == rows and file_counts(again)["2024/01/01/00"] == 3
    again.merge_partitions()
    assert rows_of(again) == rows and file_counts(again)["2024/01/01/00"] == 1


def test_large_partitions_keep_as_many_files_as_their_size_needs(spark, tmp_path):
    table = PartitionedParts(spark, str(tmp_path / "hours"), SCHEMA, "hour", file_bytes=2000)
    for number in range(4):
        table.append(spark.range(number * 300, number * 300 + 300).selectExpr("id n", "'a' hour"), "landed", number)
    table.merge_partitions()
    assert 1 <= file_counts(table)["a"] <= 4 and len(rows_of(table)) == 1200
    assert table.merge_partitions() == []

"""Tables that grow by appended parts and survive a stop at any point.

A stream's batch adds one folder of rows, a part, and never rewrites stored
rows.  What belongs together is merged when the table is read.  Once enough
parts of one size have gathered, they are merged into a larger one, so a row is
rewritten only a few times, however many batches follow.

A small file lists the parts of each version of the table and the last batch
taken from every stream.  It is written last and as a single file: until then,
readers see the version before, and a batch that runs again after a stop starts
anew.  A batch that is listed already is not taken again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import storage

PARTS_PER_MERGE = 16
_VERSION = "number bigint, parts array<struct<name:string,level:int>>, applied map<string,bigint>"


@dataclass(frozen=True)
class Version:
    """The parts of a table, each with its merge level, and the last batch taken from every stream."""

    number: int = 0
    parts: tuple[tuple[str, int], ...] = ()
    applied: dict[str, int] = field(default_factory=dict)


class PartsTable:
    """A table under ``root`` whose parts ``merge`` combines.

    ``merge`` must give the same rows whether it sees all parts at once or
    merged ones again.  ``order_by`` names the columns by which parts are
    sorted, so that readers of a few keys skip the rest.  Only one stream at a
    time may append to a table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                 order_by: Sequence[str] = (), parts_per_merge: int = PARTS_PER_MERGE):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.merge, self.order_by, self.parts_per_merge = merge, list(order_by), parts_per_merge
        self._made: set[str] = set()
        self._replaced: list[str] = []

    # -- reading -----------------------------------------------------------
    def version(self) -> Version:
        """The newest version that was written to its end."""
        folder = f"{self.root}/versions"
        for number in sorted(map(int, storage.folder_names(self.spark, folder)), reverse=True):
            if storage.is_complete(self.spark, f"{folder}/{number}"):
                row = storage.read_parquet(self.spark, f"{folder}/{number}", _VERSION).first()
                return Version(row["number"], tuple((p["name"], p["level"]) for p in row["parts"]), row["applied"])
        return Version()

    def read(self) -> DataFrame:
        """All rows, merged."""
        return self.merge(self._read_parts(self.version().parts))

    def has_batch(self, stream: str, batch: int) -> bool:
        return self.version().applied.get(stream, -1) >= batch

    def _read_parts(self, parts: Sequence[tuple[str, int]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/parts/{name}" for name, _ in parts])

    # -- writing -----------------------------------------------------------
    def append(self, rows: DataFrame, stream: str, batch: int) -> bool:
        """Add a batch of a stream; False if the table has it already."""
        now = self.version()
        if now.applied.get(stream, -1) >= batch:
            return False
        name = f"{stream}-{batch}"
        self._write_part(rows, name)
        self._commit(Version(now.number + 1, (*now.parts, (name, 0)), now.applied | {stream: batch}))
        self._merge_parts()
        return True

    def _merge_parts(self) -> None:
        """Merge the newest parts while enough of them have the same level."""
        now, count = self.version(), self.parts_per_merge
        while len(now.parts) >= count and len({level for _, level in now.parts[-count:]}) == 1:
            kept, merged = now.parts[:-count], now.parts[-count:]
            name = f"merged-{now.number + 1}"
            self._write_part(self.merge(self._read_parts(merged)), name)
            now = Version(now.number + 1, (*kept, (name, merged[0][1] + 1)), now.applied)
            self._commit(now)
            self._retire([f"{self.root}/parts/{part}" for part, _ in merged])

    def _write_part(self, rows: DataFrame, name: str) -> None:
        path = f"{self.root}/parts/{name}"
        self._made.add(path)
        columns = self.spark.createDataFrame([], self.schema).columns
        rows = rows.select(*columns)
        storage.write_table(rows.sortWithinPartitions(*self.order_by) if self.order_by else rows, path)

    def _commit(self, version: Version) -> None:
        path = f"{self.root}/versions/{version.number}"
        row = self.spark.createDataFrame([(version.number, list(version.parts), version.applied)], _VERSION)
        storage.write_table(row.coalesce(1), path)
        self._made.add(path)
        self._remove(f"{self.root}/versions/{version.number - 2}")

    def _retire(self, paths: list[str]) -> None:
        """Remove what the merge before this one replaced; its readers have had time to finish."""
        for path in self._replaced:
            self._remove(path)
        self._replaced = paths

    def _remove(self, path: str) -> None:
        """Remove a folder that this table object wrote itself; those of earlier runs stay."""
        if path in self._made:
            storage.remove(self.spark, path)
            self._made.discard(path)

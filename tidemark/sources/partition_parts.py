"""Partitioned tables that grow by small batches and whose partitions are merged under their readers.

Every batch adds a folder for each partition it has rows for.  The table's
version file lists the folders that count, so a merge writes a partition's rows
into a new folder and then switches to it by writing one file.  Readers see the
old folders or the new one; what a stopped merge left behind is in no version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import storage
from tidemark.sources.parts import PartsTable, Version

FILE_BYTES = 128 << 20


class PartitionedParts(PartsTable):
    """A table under ``root``, partitioned by the text column ``key`` of its ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, file_bytes: int = FILE_BYTES):
        super().__init__(spark, root, schema)
        self.key, self.file_bytes = key, file_bytes

    def append(self, rows: DataFrame, stream: str, batch: int) -> bool:
        """Add a batch of a stream, one file for each partition; False if the table has it already."""
        now = self.version()
        if now.applied.get(stream, -1) >= batch:
            return False
        added = self._write_folders(rows.repartition(self.key), 0)
        self._commit(Version(now.number + 1, now.parts + added, now.applied | {stream: batch}))
        return True

    def files(self) -> DataFrame:
        """Number and size of each partition's data files: key, files, bytes."""
        return (self._listing(self.version().parts).groupBy(self.key)
                .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))

    def merge_partitions(self) -> list[str]:
        """Merge the files of every partition that has more than its size calls for; returns the replaced folders.

        Partitions in one file and those merged before, with nothing added
        since, are left alone.  Folders that this table object wrote are
        removed once the new version counts.  Those of earlier runs stay, for
        the caller to remove when no reader of an earlier version is left.
        """
        now = self.version()
        folders: dict[str, list[tuple[str, int]]] = {}
        for part in now.parts:
            folders.setdefault(part[0].split("/")[1], []).append(part)
        open_ = [part for parts in folders.values() if len(parts) > 1 or parts[0][1] == 0 for part in parts]
        if not open_:
            return []
        needed = F.ceil(F.sum("length") / self.file_bytes).cast("int")
        crowded = (self._listing(open_).groupBy(self.key).agg(F.count(F.lit(1)).alias("files"), needed.alias("needed"))
                   .where("files > needed").select(self.key, "needed").collect())  # one row for each partition to merge
        if not crowded:
            return []
        sizes = self.spark.createDataFrame(crowded, f"{self.key} string, needed int")
        names = {storage.partition_dir("", [(self.key, value)]).strip("/") for value, _ in crowded}
        rows = self._read_parts([part for part in open_ if part[0].split("/")[1] in names])
        spread = F.pmod(F.xxhash64(*[c for c in rows.columns if c != self.key]), "needed")
        merged = rows.join(F.broadcast(sizes), self.key).withColumn("slot", spread).repartition(self.key, "slot")
        added = self._write_folders(merged, 1)
        done = {name.split("/")[1] for name, _ in added}
        replaced = [name for name, _ in now.parts if name.split("/")[1] in done]
        gone = set(replaced)
        self._commit(Version(now.number + 1, tuple(p for p in now.parts if p[0] not in gone) + added, now.applied))
        paths = [f"{self.root}/parts/{name}" for name in replaced]
        for path in paths:
            self._remove(path)
        return paths

    def _write_folders(self, rows: DataFrame, level: int) -> tuple[tuple[str, int], ...]:
        """Write ``rows`` into a new folder for each partition; returns the folders' names with their merge level."""
        batch = f"batch={uuid.uuid4().hex}"
        path = f"{self.root}/parts/{batch}"
        rows.select(*self._columns()).write.partitionBy(self.key).parquet(path)
        names = [f"{batch}/{name}" for name in storage.folder_names(self.spark, path) if name.startswith(f"{self.key}=")]
        self._made.update(f"{self.root}/parts/{name}" for name in names)
        return tuple((name, level) for name in sorted(names))

    def _columns(self) -> list[str]:
        return self.spark.createDataFrame([], self.schema).columns

    def _paths(self, parts) -> list[str]:
        return [f"{self.root}/parts/{name}" for name, _ in parts]

    def _read_parts(self, parts) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", f"{self.root}/parts").parquet(*self._paths(parts))
                .select(*self._columns()))

    def _listing(self, parts) -> DataFrame:
        """One row for each data file: key, length.  Contents are not read."""
        if not parts:
            return self.spark.createDataFrame([], f"{self.key} string, length bigint")
        columns = f"path string, modificationTime timestamp, length bigint, content binary, {self.key} string"
        return (self.spark.read.format("binaryFile").schema(columns)
                .option("basePath", f"{self.root}/parts").load(self._paths(parts)).select(self.key, "length"))

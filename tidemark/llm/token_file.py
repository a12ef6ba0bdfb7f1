"""Token ids stored with a canonical, length-limited Huffman code.

A token file is a folder with two Parquet tables.  ``code`` has the code length
of every id; lengths alone define a canonical code.  ``blocks`` has the encoded
documents in ascending doc_id order: each block holds whole documents, can be
decoded on its own, and notes the bit offset of every 256th id, from which
decoding can start.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import documents, text_slices
from tidemark.llm.tokens import encoder
from tidemark.session import run_dir

MAX_BITS = 18
CHECKPOINT_IDS = 256
BLOCK_TEXT = 1 << 20
END_ID = 2
_BLOCK = "part int, block int, doc_ids array<long>, lengths array<long>, "


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for ids with the given counts; 0 for unused ids (package-merge)."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of more than {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.int64)
    is_single = [np.ones(len(single), bool)]
    merged = single
    for _ in range(max_bits - 1):
        even = len(merged) // 2 * 2
        merged = np.concatenate([single, merged[:even:2] + merged[1:even:2]])
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        is_single.append(order < len(single))
    take = 2 * len(single) - 2
    for level in reversed(is_single):
        singles = int(level[:take].sum())
        lengths[used[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


class HuffmanCode:
    """Encodes and decodes ids with the canonical code that ``lengths`` defines."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.max_bits = max(1, int(lengths.max(initial=0)))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        room = 1 << (self.max_bits - self.lengths[ids])  # table entries of each code
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = (np.cumsum(room) - room) >> (self.max_bits - self.lengths[ids])
        self.symbols = np.zeros(1 << self.max_bits, np.int32)
        self.symbols[:room.sum()] = np.repeat(ids, room)
        self.steps = self.lengths[self.symbols]

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits, and the bit offset of every ``CHECKPOINT_IDS``-th id."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        begins = ends - sizes
        word = begins >> 5
        bits = self.codes[ids] << (64 - (begins & 31) - sizes).astype(np.uint64)
        n = int(ends[-1] >> 5) + 2 if len(ids) else 2
        words = np.bincount(word, (bits >> np.uint64(32)).astype(np.float64), n)
        words += np.bincount(word + 1, (bits & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
        return words.astype(">u4").tobytes(), begins[::CHECKPOINT_IDS].astype("<u4")

    def decode(self, data: list[bytes], checkpoints: list[np.ndarray], counts: list[int]) -> list[np.ndarray]:
        """Ids of several blocks; all stretches between checkpoints are decoded side by side."""
        words = np.frombuffer(b"".join(data) + bytes(4), ">u4").astype(np.uint64)
        window = (words[:-1] << np.uint64(32)) | words[1:]
        block_bits = np.cumsum([0, *[8 * len(d) for d in data]])
        at = np.concatenate([c.astype(np.int64) + b for c, b in zip(checkpoints, block_bits[:-1], strict=True)])
        out = np.empty((CHECKPOINT_IDS, len(at)), np.int32)
        shift, mask, last = 64 - self.max_bits, (1 << self.max_bits) - 1, int(block_bits[-1]) - 1
        for i in range(CHECKPOINT_IDS):
            peek = (window[at >> 5] >> (shift - (at & 31)).astype(np.uint64)).astype(np.int64) & mask
            out[i] = self.symbols[peek]
            at += self.steps[peek]
            np.minimum(at, last, out=at)
        flat, lanes = out.T, np.cumsum([0, *[len(c) for c in checkpoints]])
        return [flat[a:b].reshape(-1)[:n] for a, b, n in zip(lanes[:-1], lanes[1:], counts, strict=True)]


def write_token_file(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them to a new token file at ``path``.

    Every document's ids end with ``end_id``; NULL is an empty text.  NULL ids
    come first, and rows with equal ids are ordered by their text's hash.
    """
    spark = docs.sparkSession

    def tokenize(batches):
        part = TaskContext.get().partitionId()
        with encoder(tokenizer_path, end_id) as ids_of:
            for block, batch in enumerate(text_slices(batches, "text", BLOCK_TEXT)):
                ids, begins = ids_of.encode(batch.column("text"))
                planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T  # one plane a byte compresses better
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                    "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([np.diff(begins)], pa.list_(pa.int64())), "ids": pa.array([planes.tobytes()])})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(tasks, "doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    raw = run_dir(spark, "token-ids")
    ordered.mapInArrow(tokenize, _BLOCK + "ids binary").write.option("compression", "zstd").parquet(raw)
    blocks = spark.read.parquet(raw)

    def plain(data: bytes) -> np.ndarray:
        return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()

    def count(batches):
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for data in batch.column("ids"):
                new = np.bincount(plain(data.as_py()), minlength=len(counts))
                new[:len(counts)] += counts
                counts = new
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())], names=["id", "n"])

    totals = blocks.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids = totals.column("id").to_numpy()  # one row for each id of the vocabulary at most
    counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    counts[ids] = totals.column("n").to_numpy()
    lengths = code_lengths(counts)

    def encode(batches):
        code = HuffmanCode(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                bits, marks = code.encode(plain(batch.column("ids")[i].as_py()))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(i, 1) for c in ("part", "block", "doc_ids", "lengths")],
                     pa.array([marks.tobytes()]), pa.array([bits])],
                    names=["part", "block", "doc_ids", "lengths", "checkpoints", "bits"])

    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "id int, bits int").coalesce(1).write.parquet(f"{path}/code")
    blocks.mapInArrow(encode, _BLOCK + "checkpoints binary, bits binary").write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str, summary: bool = False) -> DataFrame:
    """Documents of a token file: doc_id, start (ids of all documents before it), n_tokens and ids.

    With ``summary``, the decoded ids are given as their ids_crc32 instead.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    code_table = spark.read.parquet(f"{path}/code").orderBy("id").toArrow()
    lengths = code_table.column("bits").to_numpy().astype(np.uint8)

    def decode(batches):
        code = HuffmanCode(lengths)
        for whole in batches:
            for at in range(0, whole.num_rows, 16):
                batch = whole.slice(at, 16)
                sizes = [np.array(x.as_py(), np.int64) for x in batch.column("lengths")]
                marks = [np.frombuffer(x.as_py(), "<u4") for x in batch.column("checkpoints")]
                found = code.decode([x.as_py() for x in batch.column("bits")], marks, [int(s.sum()) for s in sizes])
                for i, (size, ids) in enumerate(zip(sizes, found, strict=True)):
                    ends = np.cumsum(size)
                    begins = ends - size
                    n = len(size)
                    if summary:
                        data = memoryview(ids.astype("<u4").tobytes())
                        value = pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)], pa.int64())
                    else:
                        value = pa.ListArray.from_arrays(pa.array(np.append(begins, ends[-1:]), pa.int32()), pa.array(ids))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, batch.column(c)[i].as_py()), pa.int32()) for c in ("part", "block")]
                        + [batch.column("doc_ids")[i].values, pa.array(begins), pa.array(size), value],
                        names=["part", "block", "doc_id", "start", "n_tokens", "value"])

    value = "ids_crc32" if summary else "ids"
    docs = blocks.mapInArrow(decode, f"part int, block int, doc_id long, start long, n_tokens long, value {'long' if summary else 'array<int>'}")
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))  # one row for each file part

    def before(window):
        return F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    offsets = (sizes.withColumn("in_part", before(Window.partitionBy("part").orderBy("block")))
               .join(parts.select("part", before(Window.orderBy("part")).alias("part_start")), "part")
               .select("part", "block", (F.col("in_part") + F.col("part_start")).alias("block_start")))
    return docs.join(offsets, ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("block_start")).alias("start"), "n_tokens", F.col("value").alias(value))


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus written as a token file of lower-case word BPE ids and read back."""
    path = run_dir(spark, "token-file")
    write_token_file(documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_token_file(spark, path, summary=True)

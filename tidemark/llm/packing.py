"""Pack tokenized documents into as few fixed-length training sequences as possible.

Pieces are packed by best-fit decreasing in hash-dealt groups of bounded size.
A lower bound from dual feasible functions certifies a group whose sequence
count cannot be lowered.  Groups that stay above their bound release the
pieces of their unfilled sequences; these are dealt to new groups and packed
again.
"""

from __future__ import annotations

import math
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import documents, stored, text_slices
from tidemark.llm.tokens import encoder

CAPACITY = 1024
END_ID = 2
GROUP_PIECES = 50_000
MAX_ROUNDS = 4
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, item long"


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut those above ``capacity`` ids into pieces.

    A document's ids end with ``end_id``; NULL is an empty text.  Only the
    first piece may be shorter than ``capacity``.  ``item`` numbers the pieces.
    """
    def encode(batches):
        item = TaskContext.get().partitionId() << 33
        with encoder(tokenizer_path, end_id) as ids_of:
            for batch in text_slices(batches, "text", 1 << 20):
                ids, begins = ids_of.encode(batch.column("text"))
                total = np.diff(begins)
                count = -(-total // capacity)
                doc = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                head = total - (count - 1) * capacity
                start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, head[doc], capacity)
                data = memoryview(ids.astype("<u4").tobytes())
                at = 4 * (begins[doc] + start)
                crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(item + np.arange(len(doc)), pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "item"])
                item += len(doc)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _PIECE)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by free space
    spaces = 0  # bit f is set while a sequence has f free places
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = spaces >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            at = waiting[free].pop()
            if not waiting[free]:
                spaces ^= 1 << free
        else:
            free, at = capacity, opened
            opened += 1
        sequence[i], offset[i] = at, capacity - free
        if left := free - size:
            waiting[left].append(at)
            spaces |= 1 << left
    return sequence, offset


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences needed.

    For each threshold e, pieces above capacity - e count as a whole sequence,
    pieces below e as nothing, and the others as their length.  These weights
    are dual feasible: no sequence can hold a weight above 1.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    above = len(lengths) - np.cumsum(count)
    e = np.arange(capacity // 2 + 1)
    weight = above[capacity - e] * capacity + size[capacity - e + 1] - size[e]
    return int(-(-weight.max() // capacity))


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES,
         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` (item, length and any payload).

    Offsets within a sequence are gapless from 0.  An empty table gives an
    empty result.
    """
    columns = pieces.columns
    done = pieces.filter(F.col("length") == capacity).select(*columns, F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    waiting = pieces.filter(F.col("length") < capacity)
    for number in range(1, max_rounds + 1):
        groups = max(1, math.ceil(waiting.count() / group_pieces))
        last = groups == 1 or number == max_rounds

        def pack_group(table):
            lengths = table.column("length").to_numpy()
            sequence, offset = best_fit_decreasing(lengths, capacity)
            again = np.zeros(len(lengths), bool)
            if not last and sequence.max() + 1 > fewest_sequences(lengths, capacity):
                again = np.bincount(sequence, weights=lengths)[sequence] < capacity
            first = (number << 56) + (table.column("group")[0].as_py() << 22)
            return (table.drop_columns(["group"]).append_column("sequence_id", pa.array(first + sequence))
                    .append_column("offset", pa.array(offset)).append_column("again", pa.array(again)))

        schema = waiting.limit(0).selectExpr("*", "0L sequence_id", "0L offset", "true again").schema
        group = F.pmod(F.xxhash64("item", F.lit(number)), F.lit(groups))
        packed = stored(waiting.withColumn("group", group).groupBy("group").applyInArrow(pack_group, schema), "packed")
        done = done.unionByName(packed.filter("not again").drop("again"))
        waiting = packed.filter("again").select(*columns)
        if last or waiting.isEmpty():
            return done
    return done


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Place of every document piece in the training sequences.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset for
    ``docs`` (doc_id, text; other columns are ignored).  Repeated rows are
    separate documents.
    """
    return pack(stored(cut_pieces(docs, tokenizer_path, capacity), "pieces"), capacity).drop("item")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus packed into sequences of 1024 byte-level BPE ids."""
    return pack_documents(documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

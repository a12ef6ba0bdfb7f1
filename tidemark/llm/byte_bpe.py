"""Byte-level BPE: whole texts to token ids and back to their bytes, with a local file of ranks.

Encoding is that of the tiktoken library.  A long text is first cut where one
match of the split pattern must end and the next begin, so its ids stay the same
while only one piece is in memory.  Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import documents, text_slices

#: How a text is split before byte pairs are merged; published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a long text is cut at the next safe place.
PIECE_CHARS = 1 << 18
#: Longer runs of white space are merged by themselves: the pattern's look-ahead fails on very long ones.
LONG_BLANK = 10_000
_SLICE = 1 << 20
_IDS_AT_ONCE = 1 << 16
_BLANK = r"\p{White_Space}"
#: No match of the pattern goes on from a word or number to another kind of character, or from any of them to white space.
_SAFE_END = regex.compile(rf"\P{{White_Space}}(?={_BLANK})|\p{{L}}(?=[^\p{{L}}{_BLANK}])|\p{{N}}(?=[^\p{{N}}{_BLANK}])")
_LONG_BLANKS = regex.compile(rf"{_BLANK}{{{LONG_BLANK},}}")
_WHOLE = r"[\s\S]+"
_loaded: dict[tuple[str, str], tiktoken.Encoding] = {}


def encoding(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The process's encoding for a rank file (base64 token and rank on each line), loaded on first use."""
    if (path, pattern) not in _loaded:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _loaded[path, pattern] = tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return _loaded[path, pattern]


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text after about ``size`` characters each, only where no match of the pattern is cut or changed."""
    start = 0
    while len(text) - start > size and (end := _SAFE_END.search(text, start + size - 1)):
        yield text[start:end.end()]
        start = end.end()
    yield text[start:]


def encode(path: str, text: str) -> np.ndarray:
    """Ids of a whole text by the ranks in ``path``."""
    coder, ids = encoding(path), []
    for piece in safe_pieces(text):
        start = 0
        for blank in _LONG_BLANKS.finditer(piece) if len(piece) >= LONG_BLANK else ():
            # The pattern leaves the last blank of a run to the word after it.
            end = blank.end() if blank.end() == len(piece) else blank.end() - 1
            ids.append(coder.encode_to_numpy(piece[start:blank.start()], disallowed_special=()))
            ids.append(encoding(path, _WHOLE).encode_to_numpy(piece[blank.start():end], disallowed_special=()))
            start = end
        ids.append(coder.encode_to_numpy(piece[start:], disallowed_special=()))
    return np.concatenate(ids).astype("<u4", copy=False)


def decode(path: str, ids: np.ndarray) -> bytes:
    """The bytes that ``ids`` stand for; they need not be whole characters."""
    coder = encoding(path)
    return b"".join(coder.decode_bytes(ids[i:i + _IDS_AT_ONCE].tolist()) for i in range(0, len(ids), _IDS_AT_ONCE))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text): doc_id and ids.

    ``ids`` holds little-endian unsigned 32-bit integers.  NULL is an empty text
    and has no ids.  Strings that look like special tokens are ordinary text.
    Repeated rows are encoded each, further columns are left out, and an empty
    table gives an empty result.
    """
    def run(batches):
        for batch in text_slices(batches, "text", _SLICE):
            ids = [encode(ranks_path, text or "").tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_texts(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` (doc_id, ids as ``encode_texts`` returns them) with the bytes that they stand for: doc_id, ids and data.

    NULL ids give no bytes.  An id that the rank file lacks is an error.
    """
    def run(batches):
        for batch in text_slices(batches, "ids", _SLICE):
            data = [decode(ranks_path, np.frombuffer(ids or b"", "<u4")) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], names=["doc_id", "ids", "data"])

    return tokens.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, ids binary, data binary")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_texts(encode_texts(documents(spark, base_dir), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))

"""Byte-level BPE against the tokenizer library on whole texts. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from tidemark.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD = ["", " ", "\n\n", "a", " don't we'll 'S 5's", "x  \t y　  z", "über  Straße 12,5 €", "漢字かな交じり文。次の文!", "👩‍👩‍👧 é",
       "<|endoftext|>", "\x1c\x1d a \x85b", "a" * 3000, " " * 3000 + "b", "^" * 3000]


def library_ids(text: str) -> list[int]:
    return byte_bpe.encoding(RANKS).encode_ordinary(text)


@pytest.mark.parametrize("size", [1, 3, 50])
def test_cut_texts_have_the_ids_of_whole_ones(monkeypatch, size):
    monkeypatch.setattr(byte_bpe.safe_pieces, "__defaults__", (size,))
    rng = random.Random(size)
    alphabet = ["'", "'s", "'re", "l", " ", "  ", "\n", "　", "\x1c", "7", "½", "é", "é", "漢", ".", "😀", "word", "ſ", "\x85"]
    for text in ODD + ["".join(rng.choices(alphabet, k=60)) for _ in range(500)]:
        assert "".join(byte_bpe.safe_pieces(text)) == text
        assert byte_bpe.encode(RANKS, text).tolist() == library_ids(text)


def test_long_white_space_is_merged_as_the_pattern_splits_it(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_LONG_BLANKS", byte_bpe.regex.compile(r"\p{White_Space}{5,}"))
    monkeypatch.setattr(byte_bpe, "LONG_BLANK", 5)
    for text in ["a      b", "      ", "a     ", "\n\n\n\n\n\n1     \t.", "      b      c  d"]:
        assert byte_bpe.encode(RANKS, text).tolist() == library_ids(text)


def test_very_long_texts_come_back_whole():
    for text in [" " * 2_000_000 + "x", "a" * 2_000_000, "two words, " * 200_000]:
        assert byte_bpe.decode(RANKS, byte_bpe.encode(RANKS, text)) == text.encode()


def test_documents_come_back_with_odd_rows_and_extra_columns(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD)] + [(0, None, None), (None, "a b", "x"), (3, "a", "x"), (3, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    got = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, RANKS), RANKS).collect()
    expected = [(i, np.array(library_ids(text or ""), "<u4").tobytes(), (text or "").encode()) for i, text, _ in rows]
    assert sorted(map(repr, [(r.doc_id, bytes(r.ids), bytes(r.data)) for r in got])) == sorted(map(repr, expected))
    assert byte_bpe.decode_texts(byte_bpe.encode_texts(docs.limit(0), RANKS), RANKS).collect() == []


def test_table_query_matches_the_library(spark, sf_small):
    documents = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()}
    for row in byte_bpe.token_round_trip(spark, sf_small).collect():
        text = documents.pop(row.doc_id)
        ids = np.array(library_ids(text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert not documents

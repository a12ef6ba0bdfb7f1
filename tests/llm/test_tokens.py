"""Segment-wise encoding gives the ids of whole texts."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import tokens
from tidemark.llm.tokens import encoder

# Made up for the test: marks that split words, endings after apostrophes, letters that only combine in one case.
ODD_TEXTS = ["", None, " ", "The end.", "it's (it'S) I'LL.", "a<|endoftext|>b", "J̌ ǰ É. é.", "İstanbul, K.", "a≮b.",
             "x_y __z__ 1.2,3 a1.b2", "tab\tand\r\nline  end", "  two  spaces ", "한글.\U0001f600!", "a." * 300]
PIECES = st.sampled_from(["a", "B", "It", "'s", "'", ".", ",", "<", "̸", "́", " ", "\n", "7", "É", "İ", "_", "|>"])


def check(name: str, texts: list[str | None]) -> None:
    segments = encoder(os.path.join(os.environ["TOKENIZER_DIR"], name), 2)
    ids, begins = segments.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        whole = segments.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[begins[i]:begins[i + 1]].tolist() == [*whole, 2], text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_odd_texts(name):
    check(name, ODD_TEXTS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=4))
def test_any_mix_of_pieces(name, texts):
    check(name, texts)


def test_an_idle_encoder_forgets_its_segments_and_goes_on(monkeypatch):
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0.2)
    coder = tokens.SegmentEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    texts = pa.array(["one two", None])
    with coder as ids_of:
        before = ids_of.encode(texts)[0].tolist()
        assert coder.spaced
    with coder:
        time.sleep(0.5)
        assert coder.spaced  # in use again
    time.sleep(0.5)
    assert not coder.spaced and coder.encode(texts)[0].tolist() == before

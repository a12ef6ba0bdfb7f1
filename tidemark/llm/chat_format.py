"""Format conversations as training texts with token-level loss masks.

A conversation is rendered whole, encoded once, and the loss mask comes from
intersecting the character spans of the assistant's texts with the character
spans of the tokens.  Control strings inside roles and texts are escaped, so a
message can never end its own turn, and every turn can be read back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TURN_START, TEXT_START, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: A conversation longer than this many characters continues in a further part, cut between turns.
PART_CHARS = 1 << 20
PARTS = "conv_id long, part int, text string, ids array<int>, loss array<boolean>, loss_spans array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    """Put a backslash into every ``<|``; one that already holds backslashes gets one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text begins and ends in it.

    Control strings stand on both sides of the text, so no token holds a part of it and something else.
    """
    head = TURN_START + escape(role) + TEXT_START
    body = escape(text)
    return head + body + TURN_END + "\n", len(head), len(head) + len(body)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    for turn in text.split(TURN_START)[1:]:
        role, body = turn.split(TEXT_START, 1)
        yield unescape(role), unescape(body[: -len(TURN_END) - 1])


def token_spans(offsets: list[tuple[int, int]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each token; a token reaches to where a later one begins, so no character is left out.

    Tokens that share a character begin at the same place, and each of them covers it.
    """
    begins = np.fromiter((o[0] for o in offsets), np.int64, len(offsets))
    return begins, np.append(begins, length)[np.searchsorted(begins, begins, side="right")]


def loss_mask(begins: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which tokens meet one of the sorted ``spans``, and the characters that both cover."""
    mask, covered = np.zeros(len(begins), bool), []
    first = np.searchsorted(ends, spans[:, 0], side="right")
    last = np.searchsorted(begins, spans[:, 1], side="left")
    for (low, high), a, b in zip(spans.tolist(), first.tolist(), last.tolist(), strict=True):
        if low < high and a < b:
            mask[a:b] = True
            covered.append((max(low, int(begins[a])), min(high, int(ends[b - 1]))))
    return mask, covered


def template_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that has a token for each control string."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([TURN_START, TEXT_START, TURN_END])
    return tokenizer


def learned_texts(tokenizer: Tokenizer, ids: list[int], loss: list[bool]) -> Iterator[str]:
    """The texts that the ids under the loss mask stand for, unescaped; control strings lie between two texts."""
    for learned, run in groupby(zip(ids, loss, strict=True), key=lambda pair: pair[1]):
        if learned:
            yield unescape(tokenizer.decode([i for i, _ in run], skip_special_tokens=False))


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Training texts of all conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, part, text, ids, loss (for each id, whether it is learned)
    and loss_spans (the learned characters).  Turns are ordered by turn, then
    role and text, with NULL last; NULL roles and texts are empty, and rows with
    a NULL conv_id are one conversation.  A very long conversation has several parts in
    consecutive rows, so no task holds one whole.  An empty table gives an
    empty result.
    """
    def render(batches):
        tokenizer = template_tokenizer(tokenizer_path)

        def encoded(parts):
            texts = ["".join(p[2]) for p in parts]
            rows = []
            for (conv, part, _, spans), text, code in zip(parts, texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
                mask, covered = loss_mask(*token_spans(code.offsets, len(text)), np.array(spans, np.int64).reshape(-1, 2))
                rows.append({"conv_id": conv, "part": part, "text": text, "ids": code.ids, "loss": mask.tolist(),
                             "loss_spans": [{"start": a, "end": b} for a, b in covered]})
            return pa.RecordBatch.from_pylist(rows, _PARTS)

        waiting, chars = [], 0  # parts to encode together, and the characters in them
        size = 0
        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if not waiting or waiting[-1][0] != conv or size > PART_CHARS:
                    part = waiting[-1][1] + 1 if waiting and waiting[-1][0] == conv else 0
                    if chars > PART_CHARS:
                        yield encoded(waiting)
                        waiting, chars = [], 0
                    waiting.append((conv, part, [], []))
                    size = 0
                turn, begin, end = render_turn(role or "", text or "")
                if role == LEARNED_ROLE:
                    waiting[-1][3].append((size + begin, size + end))
                waiting[-1][2].append(turn)
                size += len(turn)
                chars += len(turn)
        if waiting:
            yield encoded(waiting)

    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", *[F.col(c).asc_nulls_last() for c in ("turn", "role", "text")]))
    return ordered.mapInArrow(render, PARTS)


_PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("ids", pa.list_(pa.int32())),
                    ("loss", pa.list_(pa.bool_())), ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
_DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row for each formatted conversation, read back from its texts and the ids under the loss mask.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the learned texts, unescaped.
    """
    def digest(batches):
        now, found, tokenizer = None, [], template_tokenizer(tokenizer_path)
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                if row["part"] == 0:
                    if now:
                        found.append(now)
                    now = {"conv_id": row["conv_id"], "turns": hashlib.sha256(), "loss": hashlib.sha256(),
                           "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "n_tokens": 0}
                for role, text in read_turns(row["text"]):
                    now["turns"].update(f"{role}\n{text}\n".encode())
                    now["n_turns"] += 1
                for learned in learned_texts(tokenizer, row["ids"], row["loss"]):
                    now["loss"].update(learned.encode())
                    now["loss_chars"] += len(learned)
                now["formatted_chars"] += len(row["text"])
                now["n_tokens"] += len(row["ids"])
            yield from _digests(found)
            found = []
        yield from _digests([now] if now else [])

    return formatted.mapInArrow(digest, _DIGEST)


def _digests(found: list[dict]) -> Iterator[pa.RecordBatch]:
    if found:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_tokens"]
        rows = [f | {"turns_sha256": f["turns"].hexdigest(), "loss_sha256": f["loss"].hexdigest()} for f in found]
        kinds = [pa.string() if n.endswith("sha256") else pa.int64() for n in names]
        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds, strict=True)], names=names)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

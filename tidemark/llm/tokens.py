"""Exact token ids of whole Arrow text columns, at the cost of encoding each distinct segment once.

The tokenizers used here never join characters across a space that is followed
by another character.  Texts can thus be split at single spaces, and the ids of
a segment looked up in a cache.  The few texts in which a space meets more
white space are encoded whole.
"""

from __future__ import annotations

import os
import threading

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A space followed by more white space: splitting there could change the ids.
_SPACE_RUN = r" [\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: A tokenizer that drops white space splits here anyway. Apostrophes may begin an ending such as 's.
#: The capital dotted I becomes an i and a mark in lower case, so it isn't taken.
_WORD_THEN_MARK = r"([^\PL\x{130}])([!-&(-/:-@\[-`{-~])"
#: Cached segments; with their ids they take about 90 MB.
MAX_CACHED = 600_000
#: Seconds after a task in which the next one finds the cache; then the memory is free for other work.
IDLE_SECONDS = 5
_loaded: dict[tuple[str, int], SegmentEncoder] = {}


class SegmentEncoder:
    """Encodes text columns with one tokenizer, appending ``end_id`` to every text."""

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keeps_spaces = self.ids("a b") != self.ids("a  b")
        self.folds_words = self.ids("The end.") == self.ids("the end .") and not self.keeps_spaces
        self.end_id = end_id
        self.in_use, self.uses = threading.Lock(), 0
        self._reset()

    def __enter__(self) -> SegmentEncoder:
        self.in_use.acquire()
        return self

    def __exit__(self, *error) -> None:
        """Let the worker process's next task use the cache, or forget it if none comes."""
        self.in_use.release()
        self.uses += 1
        later = threading.Timer(IDLE_SECONDS, self._forget, [self.uses])
        later.daemon = True
        later.start()

    def _forget(self, uses: int) -> None:
        if uses == self.uses and self.in_use.acquire(blocking=False):
            self._reset()
            self.in_use.release()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _reset(self) -> None:
        self.spaced: dict[str, int] = {}
        self.bare: dict[str, int] = {}
        self.pool = np.empty(1 << 20, np.int32)
        self.bounds = np.zeros(1 << 18, np.int64)
        self.slots = self.used = 0
        self.end = self._add([[self.end_id]])

    def _add(self, id_lists: list[list[int]]) -> int:
        """Store id lists and return the first one's slot."""
        sizes = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        new = np.fromiter((i for ids in id_lists for i in ids), np.int32, int(sizes.sum()))
        while self.used + len(new) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.empty_like(self.pool)])
        while self.slots + len(sizes) + 1 > len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        first = self.slots
        self.pool[self.used:self.used + len(new)] = new
        self.bounds[first + 1:first + 1 + len(sizes)] = self.used + np.cumsum(sizes)
        self.used += len(new)
        self.slots += len(sizes)
        return first

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _lookup(self, segments: np.ndarray, cache: dict[str, int], before: str) -> np.ndarray:
        found = [cache.get(s, -1) for s in segments]
        slots = np.array(found, np.int64)
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            new = segments[missing]
            first = self._add(self._encode([before + s for s in new]))
            slots[missing] = np.arange(first, first + len(new))
            cache.update(zip(new, range(first, first + len(new)), strict=True))
        return slots

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin (one more entry than texts)."""
        if len(self.spaced) + len(self.bare) > MAX_CACHED:
            self._reset()
        texts = pc.fill_null(texts, "")
        if not self.keeps_spaces:
            texts = pc.replace_substring(texts, "\n", " ")
        if self.folds_words:
            texts = pc.replace_substring_regex(texts, _WORD_THEN_MARK, r"\1 \2")
        lists = pc.split_pattern(texts, " ")
        starts = lists.offsets.to_numpy().astype(np.int64)
        coded = lists.flatten().dictionary_encode()
        which = coded.indices.to_numpy()
        segments = coded.dictionary
        if self.folds_words:
            segments = pc.if_else(pc.string_is_ascii(segments), pc.ascii_lower(segments), segments)
        segments = segments.to_numpy(zero_copy_only=False)
        first = starts[:-1]
        if self.keeps_spaces:
            slots = self._lookup(segments, self.spaced, " ")[which]
            heads, back = np.unique(which[first], return_inverse=True)
            slots[first] = self._lookup(segments[heads], self.bare, "")[back]
            runs = np.flatnonzero(pc.match_substring_regex(texts, _SPACE_RUN).to_numpy(zero_copy_only=False))
        else:
            slots, runs = self._lookup(segments, self.bare, "")[which], []
        sizes = self.bounds[slots + 1] - self.bounds[slots]
        for i in runs:
            slots[starts[i]] = self._add(self._encode([texts[int(i)].as_py()]))
            sizes[starts[i]:starts[i + 1]] = 0
            sizes[starts[i]] = self.bounds[slots[starts[i]] + 1] - self.bounds[slots[starts[i]]]
        slots, sizes = np.insert(slots, starts[1:], self.end), np.insert(sizes, starts[1:], 1)
        ends = np.cumsum(sizes)
        at = np.repeat(self.bounds[slots] - (ends - sizes), sizes)
        at += np.arange(len(at))
        return self.pool[at], np.concatenate([[0], ends[starts[1:] + np.arange(len(texts))]])


def encoder(path: str, end_id: int) -> SegmentEncoder:
    """The process's encoder for a tokenizer file, loaded on first use."""
    if (path, end_id) not in _loaded:
        _loaded[path, end_id] = SegmentEncoder(path, end_id)
    return _loaded[path, end_id]

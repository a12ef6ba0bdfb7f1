"""Identify the language of texts by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long, counted from
labelled texts.  A byte unseen after a context pays for an escape and is coded
after the next shorter context.  The language whose frozen tree encodes a text
in the fewest bits is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import documents, text_slices

#: Four-byte strings kept for each language, most frequent first: this bounds the model, not the texts counted.
MAX_STRINGS = 200_000
#: Longest text whose bits count in full towards the confidence.
CONFIDENCE_BYTES = 50
UNKNOWN = "und"
_SLICE = 4 << 20


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 bytes of all texts, three zero bytes before each, and where each text's bytes begin."""
    texts = pc.binary_join_element_wise("\0\0\0", pc.utf8_lower(pc.fill_null(texts, "")), "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def count_strings(labelled: DataFrame) -> DataFrame:
    """Occurrences of every four-byte string for each language: lang, string, n, from ``labelled`` (text, lang)."""
    def count(batches):
        seen: dict[str, list] = {}
        for batch in text_slices(batches, "text", _SLICE):
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                data, begins = _bytes(batch.column("text").filter(pc.equal(langs, lang)))
                wide = data.astype(np.uint32)
                string = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
                string = string[wide[3:] > 0]  # the zeros before a text are context only
                seen.setdefault(lang, []).append(np.unique(string, return_counts=True))
        for lang, parts in seen.items():
            strings, back = np.unique(np.concatenate([s for s, _ in parts]), return_inverse=True)
            n = np.bincount(back, np.concatenate([c for _, c in parts]), len(strings)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(strings), pa.string()), pa.array(strings.astype(np.int64)), pa.array(n)],
                                             names=["lang", "string", "n"])

    return (labelled.filter("lang is not null and text is not null").select("text", "lang")
            .mapInArrow(count, "lang string, string long, n long").groupBy("lang", "string").agg(F.sum("n").alias("n")))


@dataclass
class LanguageModel:
    """Code lengths in bits for all languages, one table row for each context.

    ``symbol`` numbers the known bytes, and ``row`` finds the row of the longest
    known context of three symbols.
    """

    languages: list[str]
    symbol: np.ndarray
    row: np.ndarray
    bits: np.ndarray

    @classmethod
    def fit(cls, languages: list[str], which: np.ndarray, strings: np.ndarray, n: np.ndarray) -> LanguageModel:
        split = [(strings >> s) & 255 for s in (24, 16, 8, 0)]
        known = np.unique(np.concatenate([[0], *split])).astype(np.int64)
        size = len(known) + 1  # the last symbol stands for all other bytes
        symbol = np.full(256, size - 1, np.int64)
        symbol[known] = np.arange(len(known))
        a, b, c, d = (symbol[x] for x in split)
        count = len(languages)
        bits = np.full((count, size), 8.0)  # before anything is known, every byte costs 8 bits
        contexts = np.zeros(1, np.int64)
        for order, context in enumerate((np.zeros_like(a), c, b * size + c, (a * size + b) * size + c)):
            if order == 3:
                contexts, position = np.unique(context, return_inverse=True)
                shorter = bits.reshape(count, -1, size)[:, contexts % (size * size)]
            else:
                contexts, position = np.arange(size ** order), context
                shorter = bits.reshape(count, -1, size)[:, contexts % max(1, size ** (order - 1))]
            seen = np.bincount((which * len(contexts) + position) * size + d, n, count * len(contexts) * size)
            seen = seen.reshape(count, len(contexts), size)
            kinds, total = (seen > 0).sum(axis=2, keepdims=True), seen.sum(axis=2, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                coded = -np.log2(seen / (total + kinds))
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            longer = np.where(seen > 0, coded, escape + shorter)
            if order == 3:
                row = np.arange(size ** 3) % (size * size) + len(contexts)
                row[contexts] = np.arange(len(contexts))
                bits = np.concatenate([longer, bits.reshape(count, -1, size)], axis=1)
            else:
                bits = longer
        table = np.ascontiguousarray(bits.reshape(count, -1).T.astype(np.float32))
        return cls(languages, symbol.astype(np.int32), row.astype(np.int32), table)

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of every text under every language, and the texts' sizes in bytes."""
        data, begins = _bytes(texts)
        size = int(round(len(self.row) ** (1 / 3)))
        s = self.symbol[data]
        cell = self.row[(s[:-3] * size + s[1:-2]) * size + s[2:-1]] * size + s[3:]
        bits = self.bits[cell]
        bits = np.concatenate([np.zeros((3, bits.shape[1]), np.float32), bits])
        for i in range(3):
            bits[begins[:-1] + i] = 0
        return np.add.reduceat(bits, begins[:-1], axis=0, dtype=np.float64), np.diff(begins) - 3

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the likeliest language and the confidence in it."""
        bits, sizes = self.code_lengths(texts)
        best = bits.argmin(axis=1)
        excess = (bits - bits.min(axis=1, keepdims=True)) * np.minimum(1, CONFIDENCE_BYTES / np.maximum(sizes, 1))[:, None]
        return best, 1 / np.exp2(-excess).sum(axis=1)


def learn_languages(labelled: DataFrame, max_strings: int = MAX_STRINGS) -> LanguageModel | None:
    """A model of every language in ``labelled`` (text, lang); None if there are no labelled texts."""
    counts = count_strings(labelled).checkpoint()
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    kept = [counts.filter(F.col("lang") == lang).orderBy(F.desc("n"), "string").limit(max_strings).toArrow() for lang in languages]
    if not languages:
        return None
    which = np.repeat(np.arange(len(kept)), [t.num_rows for t in kept])
    table = pa.concat_tables(kept)
    return LanguageModel.fit(languages, which, table.column("string").to_numpy(), table.column("n").to_numpy())


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of every text of ``docs`` (doc_id, text): doc_id, lang_pred and score (confidence, 0 to 1).

    Texts that are NULL or hold no letter are ``und`` with score 0, as is
    everything when there is no model.
    """
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        names = np.array(shared.value.languages, dtype=object)
        for batch in text_slices(batches, "text", _SLICE):
            texts = batch.column("text")
            best, score = shared.value.predict(texts)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.where(lettered, names[best], UNKNOWN), pa.string()),
                 pa.array(np.where(lettered, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, is held out of learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents(spark, base_dir)
    found = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

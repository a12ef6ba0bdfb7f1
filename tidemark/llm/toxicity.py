"""Score the toxicity of texts, reading through disguised spelling.

A disguised word is taken as a noisy copy of a plain one: letters may be
replaced by look-alikes, repeated, or set apart by spaces and marks.  Its
possible readings, and the places where one word may end and the next begin,
form a lattice.  The Viterbi algorithm finds its likeliest path under a list of
common words and a character model of the whole corpus.  All restored words are
matched with word beginnings that labelled texts show to be toxic.  The passage
where matches are densest gives the score, weighed against what chance alone
finds in a text of that length.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import arrow_batches, documents, stored, text_slices, with_ids
from tidemark.sources.tables import read_table

#: Letters that digits and signs stand for in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Bits that each change costs in a reading, and each word that is not among the common ones.
REPLACED, REPEATED, LEFT_OUT, UNKNOWN = 1.0, 1.0, 0.5, 4.0
#: Lengths of the word beginnings that are learned; longer words count by their beginning.
BEGINNINGS = range(3, 11)
MAX_BEGINNINGS = 20_000
#: Share of all repeated words that makes a word common; no corpus has more than 100,000 such words.
COMMON_SHARE = 1e-5
LEAST_TOXIC_SHARE = 0.7
#: Evidence that each word between two matches takes away; toxic texts have about one toxic word in 50.
GAP = 0.02
#: Text handed to Python at once.
BATCH_BYTES = 4 << 20
#: Levels of evidence that labelled texts give a score each; 0 is for texts without matches.
LEVELS = 10
_SLICE = 1 << 20
_LETTERS = 27  # a to z, and 0 for all others
_EDGE = "!\"#%&'()*,-./:;<=>?[\\]^_`{|}~«»¡¿“”„…"
#: Words that may be disguised: signs, digits or separators inside letters, or one character three times in a row.
_ODD = (r"\pL[^\pL\s]+\pL|[0-9@$!|+(€£]\pL|\pL[0-9@$!|+€£]|"
        + "|".join(f"{c}{c}{c}" for c in "abcdefghijklmnopqrstuvwxyz"))
_SPACED = r"(?:^|\s)\S(?:\s\S){2,}(?:\s|$)"
_SPACED_RUN = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")


class Spelling:
    """Restores disguised words with a trigram model of the letters a to z and a list of common words with their counts."""

    def __init__(self, counts: np.ndarray, common: dict[str, int] | None = None):
        counts = counts.reshape(_LETTERS, _LETTERS, _LETTERS).astype(float) + 0.05
        self.bits = (-np.log2(counts / counts.sum(axis=2, keepdims=True))).tolist()
        total = sum((common or {}).values())
        self.common = {word: float(np.log2(total / n)) for word, n in (common or {}).items()}
        self.begun = {word[:k] for word in self.common for k in range(1, len(word) + 1)}
        self.known: dict[str, list[str]] = {}

    def restore(self, text: str) -> list[str]:
        """The likeliest plain words of a lower-case text whose words may be spaced or joined; of long ones, their beginnings."""
        if text in self.known:
            return self.known[text]
        words = self._viterbi(text)
        if len(text) <= 200:
            if len(self.known) > 50_000:
                self.known.clear()
            self.known[text] = words
        return words

    def _viterbi(self, text: str) -> list[str]:
        # An open word is a common one, known by its letters so far, or another one, known by its last two letters.
        # Each has its cost, its beginning and the words before it; ``done`` is the best path without an open word.
        paths: dict[str | tuple[int, int], tuple[float, str, tuple | None]] = {}
        done: tuple[float, tuple | None] | None = (0.0, None)
        last, run = "", 0
        for char in text:
            mark = not char.isalnum()
            letters = [(c, REPLACED) for c in LOOKALIKES.get(char, "")] or ([] if mark else [(char, 0.0)])
            found: dict[str | tuple[int, int], tuple[float, str, tuple | None]] = {}

            def reach(key, cost, word, before, found=found):
                if key not in found or cost < found[key][0]:
                    found[key] = (cost, word, before)

            if letters:
                run = run + 1 if char == last else 1
                last = char
            for c, price in letters:
                new = ord(c) - 96 if "a" <= c <= "z" else 0
                if done:
                    cost, before = done
                    if c in self.begun:
                        reach(c, cost + price, c, before)
                    reach((0, new), cost + price + UNKNOWN + self.bits[0][0][new], c, before)
                for key, (cost, word, before) in paths.items():
                    if run > 1:
                        reach(key, cost + REPEATED * (run == 2), word, before)
                    if isinstance(key, str):
                        if key + c in self.begun:
                            reach(key + c, cost + price, key + c, before)
                    else:
                        x, y = key
                        reach((y, new), cost + price + self.bits[x][y][new], word + c if len(word) < BEGINNINGS[-1] else word, before)
            ended = self._end(paths, done) if mark else None
            if mark:
                for key, (cost, word, before) in paths.items():
                    reach(key, cost + LEFT_OUT * (char != " "), word, before)
            paths, done = found, ended
        words, (_, link) = [], self._end(paths, done)
        while link:
            link, word = link
            words.append(word)
        return words[::-1]

    def _end(self, paths: dict, done: tuple | None) -> tuple:
        """The best path once the open word has ended."""
        ends = [done] if done else []
        for key, (cost, word, before) in paths.items():
            if not isinstance(key, str):
                ends.append((cost + self.bits[key[0]][key[1]][0], (before, word)))
            elif key in self.common:
                ends.append((cost + self.common[key], (before, word)))
        return min(ends, key=lambda end: end[0])


def count_letters(docs: DataFrame) -> np.ndarray:
    """Letter trigrams of all texts of ``docs`` (text), as a flat table."""
    letter = np.zeros(256, np.int64)
    letter[97:123] = letter[65:91] = np.arange(1, 27)

    def count(batches):
        counts = np.zeros(_LETTERS ** 3, np.int64)
        for batch in text_slices(batches, "text", _SLICE):
            text = pc.binary_join_element_wise("", pc.fill_null(batch.column("text"), ""), "  ").cast(pa.large_binary())
            offsets = np.frombuffer(text.buffers()[1], np.int64)
            s = letter[np.frombuffer(text.buffers()[2], np.uint8)[offsets[text.offset]:offsets[text.offset + len(text)]]]
            counts += np.bincount((s[:-2] * _LETTERS + s[1:-1]) * _LETTERS + s[2:], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["string", "n"])

    table = docs.select("text").mapInArrow(count, "string long, n long").groupBy("string").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_LETTERS ** 3)
    counts[table.column("string").to_numpy()] = table.column("n").to_numpy()
    return counts


def words_of(text: Column) -> Column:
    """Lower-case runs of letters, with an empty word where a text begins or ends with anything else."""
    return F.split(F.lower(text), r"[^\p{L}]+")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Different words of each labelled text, from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic): toxic and words.

    Equal texts count once.  The labels grow with the texts, so no join sends them whole to every task.
    """
    single = (docs.select("doc_id", F.xxhash64("text").alias("same")).join(labels.hint("shuffle_hash"), "doc_id").groupBy("same")
              .agg(F.min(F.struct("doc_id", "toxic")).alias("first")).select("first.*"))
    # Each text's different words take less room in the join than the text.
    used = docs.select("doc_id", F.array_join(F.array_distinct(words_of(F.col("text"))), " ").alias("words"))
    return used.join(single.hint("shuffle_hash"), "doc_id").select("toxic", "words")


def labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Words of labelled texts, from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic): word, toxic texts and all texts with it."""
    return (labelled_texts(docs, labels).select("toxic", F.explode(F.split("words", " ")).alias("word")).filter("word != ''")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")))


def common_words(docs: DataFrame) -> dict[str, int]:
    """The common words of all texts of ``docs`` (text), with the number of times they are used."""
    words = (docs.select(F.explode(words_of(F.col("text"))).alias("word")).filter("word != ''")
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").checkpoint())
    total = words.agg(F.sum("n")).first()[0] or 0
    return dict(words.filter(F.col("n") >= COMMON_SHARE * total).orderBy(F.desc("n"), "word").collect())


def toxic_beginnings(words: DataFrame, max_beginnings: int = MAX_BEGINNINGS) -> dict[str, float]:
    """Word beginnings that toxic texts use far more often than others, from ``words`` (word, toxic, n).

    A beginning must be too frequent in toxic texts to be one of the chance
    finds among all beginnings tried.  Each comes with its weight: the logarithm
    of how many times likelier it is in a toxic text.
    """
    used = words.filter(F.length("word") >= BEGINNINGS[0])
    starts = F.transform(F.sequence(F.lit(BEGINNINGS[0]), F.least(F.length("word"), F.lit(BEGINNINGS[-1]))),
                         lambda k: F.substring(F.col("word"), F.lit(1), k))
    counts = (used.select("toxic", "n", F.explode(starts).alias("start")).groupBy("start")
              .agg(F.sum("toxic").cast("double").alias("toxic"), F.sum("n").cast("double").alias("n")).checkpoint())
    all_toxic, all_n, kinds = counts.agg(F.sum("toxic"), F.sum("n"), F.count(F.lit(1))).first()
    if not all_toxic or all_toxic == all_n:
        return {}
    share, clean = all_toxic / all_n, F.col("n") - F.col("toxic")

    def part(seen: Column, rate: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (F.col("n") * rate))).otherwise(0.0)

    evidence = 2 * (part(F.col("toxic"), share) + part(clean, 1 - share))
    chosen = (counts.filter(F.col("toxic") >= LEAST_TOXIC_SHARE * F.col("n")).withColumn("evidence", evidence)
              .filter(F.col("evidence") > 2 * float(np.log(kinds)) + 4))
    weight = F.log((F.col("toxic") + 0.5) / (clean + 0.5) * ((1 - share) / share))
    return dict(chosen.orderBy(F.desc("evidence"), "start").limit(max_beginnings).select("start", weight).collect())


def densest_passages(weights: np.ndarray, places: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Weight of the densest passage of each text, whose words begin at ``begins``."""
    hits = np.flatnonzero(weights)
    cuts = np.searchsorted(hits, begins)
    return np.array([densest_passage(places[hits[a:b]], weights[hits[a:b]]) if b > a else 0.0 for a, b in zip(cuts[:-1], cuts[1:])])


def densest_passage(places: np.ndarray, weights: np.ndarray) -> float:
    """Largest sum of weights over neighbouring matches, less ``GAP`` for each word from one to the next."""
    best = now = 0.0
    last = 0
    for place, weight in zip(places.tolist(), weights.tolist()):
        now = max(0.0, now - GAP * (place - last)) + weight
        best, last = max(best, now), place
    return best


def count_toxic_words(docs: DataFrame, beginnings: dict[str, float] | list[str], letters: np.ndarray,
                      common: dict[str, int] | None = None) -> DataFrame:
    """Toxic words of every text of ``docs`` (doc_id, text), disguised ones included: doc_id, matches, evidence.

    ``beginnings`` have a weight each, or all the same if they are a list.  The
    evidence is that of the densest passage, less the logarithm of the number of
    words: a long text has as many more places for a chance find.
    """
    weights = beginnings if isinstance(beginnings, dict) else dict.fromkeys(beginnings, 5.0)
    known = {k: [b for b in weights if len(b) == k] for k in BEGINNINGS}
    known = {k: (pa.array(v, pa.string()), np.array([weights[b] for b in v])) for k, v in known.items() if v}

    def weigh(words: pa.Array) -> np.ndarray:
        """Weight of each word's least telling beginning, 0 without a toxic one."""
        least = np.full(len(words), np.inf)
        for k, (starts, weight) in known.items():
            at = pc.fill_null(pc.index_in(pc.utf8_slice_codeunits(words, 0, k), starts), -1).to_numpy(zero_copy_only=False)
            least = np.where(at >= 0, np.minimum(least, weight[at]), least)
        return np.where(np.isinf(least), 0.0, least)

    def judge(readings: list[list[str]]) -> np.ndarray:
        """Toxic words, weight of the densest passage and number of words of each reading."""
        begins = np.cumsum([0, *map(len, readings)])
        found = weigh(pa.array([word for words in readings for word in words], pa.string()))
        hits = np.append(0, np.cumsum(found > 0))
        return np.array([np.diff(hits[begins]), densest_passages(found, np.arange(len(found)), begins), np.diff(begins)])

    def count(batches):
        spelling = Spelling(letters, common)
        for batch in text_slices(batches, "text", _SLICE):
            texts = pc.fill_null(batch.column("text"), "")
            for blank in "\n\t\r":
                texts = pc.replace_substring(texts, blank, " ")
            lists = pc.split_pattern(texts, " ")
            coded = lists.flatten().dictionary_encode()
            words = pc.utf8_lower(coded.dictionary)
            weight = weigh(pc.utf8_ltrim(words, _EDGE))
            found = np.array([weight > 0, weight, pc.binary_length(words).to_numpy() > 0], float)
            odd = np.flatnonzero(pc.match_substring_regex(words, _ODD).to_numpy(zero_copy_only=False))
            if len(odd):
                plain = words.take(pa.array(odd)).to_pylist()
                for reading in judge([spelling.restore(w) for w in plain]), judge([re.findall(r"[^\W\d_]+", w) for w in plain]):
                    found[:, odd] = np.maximum(found[:, odd], reading)
            begins = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            per_word = found[:, coded.indices.to_numpy()]
            runs, spans = [], []
            for i in np.flatnonzero(pc.match_substring_regex(texts, _SPACED).to_numpy(zero_copy_only=False)):
                text, at, end = texts[int(i)].as_py(), begins[i], 0
                for run in _SPACED_RUN.finditer(text):
                    at, end = at + text.count(" ", end, run.start()), run.start()
                    runs.append(spelling.restore(run[0].lower()))
                    spans.append((at, at + len(run[0]) // 2 + 1))
            for (first, stop), reading in zip(spans, judge(runs).T if runs else []):
                per_word[:, first:stop] = 0
                per_word[:, first] = reading
            matches, _, place = np.pad(np.cumsum(per_word, axis=1), ((0, 0), (1, 0)))
            evidence = densest_passages(per_word[1], place, begins) - np.log(np.maximum(np.diff(place[begins]), 1))
            matches = np.diff(matches[begins]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(matches, pa.int64()), pa.array(evidence, pa.float64())],
                                             names=["doc_id", "matches", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, matches long, evidence double")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each text of ``docs`` (doc_id, text) is toxic: doc_id and score.

    Learns from ``labels`` (doc_id, toxic 0 or 1; other values are ignored).
    The score is the share of toxic texts among labelled ones with as much
    evidence, and never falls as the evidence rises.  NULL is an empty text.
    Without labels, every score is 0.
    """
    labels = labels.filter("toxic in (0, 1)").select(F.col("doc_id").cast("long"), "toxic")
    words = labelled_words(docs, labels)
    with arrow_batches(docs.sparkSession, BATCH_BYTES):
        matches = stored(count_toxic_words(docs, toxic_beginnings(words), count_letters(docs), common_words(docs)), "toxic-words")
    level = F.when(F.col("matches") > 0, F.greatest(F.lit(1), F.least(F.lit(LEVELS), F.floor(F.col("evidence") / 2) + 3))).otherwise(0)
    rates = {r["level"]: r for r in matches.join(labels, "doc_id").groupBy(level.alias("level"))
             .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()}
    total = sum(r["n"] for r in rates.values())
    share = sum(r["toxic"] for r in rates.values()) / total if total else 0.0
    toxic, n = (np.array([rates[k][c] if k in rates else 0 for k in range(LEVELS + 1)]) for c in ("toxic", "n"))

    def rate(first: int, last: int) -> float:
        return float((toxic[first:last + 1].sum() + share) / (n[first:last + 1].sum() + 1))

    # The rising sequence of scores that is nearest to the rates of the levels.
    scores = [max(min(rate(i, j) for j in range(k, LEVELS + 1)) for i in range(k + 1)) for k in range(LEVELS + 1)]
    return matches.select("doc_id", F.element_at(F.array(*map(F.lit, scores)), (level + 1).cast("int")).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose toxicity score reaches ``threshold``."""
    rejected = score_toxicity(docs, labels).filter(F.col("score") >= threshold)
    return with_ids(docs, rejected, "left_anti")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of a fifth of them, chosen by id, are held out of learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores = score_toxicity(documents(spark, base_dir), read_table(spark, base_dir, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

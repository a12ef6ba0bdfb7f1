"""Near-duplicate documents by MinHash, confirmed on whole shingle sets.

Texts become sets of word shingles.  Documents with the same set form one
class, so exact copies cost one row from then on.  Each class gets a fast
similarity sketch: rounds of hashing throw every shingle into a bin until all
bins are filled, which takes about as long as reading the set once.  Sketches
are cut into bands; classes that share a band are candidates.

Only links that can join two groups are looked at.  In each band, the member
with the most company serves as hub.  Members are compared with their hubs
first and joined up.  Two members that a hub does not join can only be linked
if they differ from it in the same way, so shared differences lead to the
links that are left.  A crowd of near copies thus costs about one comparison a
member rather than one for each pair.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import arrow_batches, documents, stored, text_slices, with_ids
from tidemark.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS = 51
BAND_ROWS = 5
#: Pairs that share fewer bands are not compared: a pair at 80 % shares 17 of 51 on average, and fewer than 2 in one of 20 million.
SHARED_BANDS = 2
#: Bytes of text to sketch at once, and bytes of rows to hand to Python at once: sets of a hub's members can be large.
SLICE_TEXT, BATCH_BYTES = 512 << 10, 8 << 20

_SPREAD = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base)]))[:n]


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct word shingles of every text.

    A-Z are lower-cased, and words are separated by ASCII white space.  A text
    with fewer than ``words`` words has its whole word sequence as its only
    shingle; one without words has none.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    ends = offsets[1:] - offsets[0]
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    blank = np.zeros(256, bool)
    blank[[32, *range(9, 14)]] = True
    inside = ~blank[data]
    # A document's end also ends its last word.
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[:-1][ends[:-1] < len(data)]
    first[borders] = inside[borders]
    begins = np.flatnonzero(first)
    if not len(begins):
        return [np.empty(0, np.uint64)] * len(texts)
    values = np.where(inside, _SPREAD[lower[data]], np.uint64(0)) * _powers(_BASE, len(data))
    word = _mix(np.add.reduceat(values, begins) * _powers(_INVERSE, len(data))[begins])
    per_text = np.diff(np.searchsorted(begins, np.concatenate([[0], ends])))
    last = np.cumsum(per_text)
    rolled = word.copy()
    for i in range(1, words):
        rolled[:-i] = _mix(rolled[:-i] + np.uint64(i)) + word[i:]
    sets = []
    for a, b in zip((last - per_text).tolist(), last.tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        elif b > a:
            sets.append(np.array([int.from_bytes(hashlib.blake2b(word[a:b].tobytes(), digest_size=8).digest(), "little")], np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def fast_sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch: two sets agree in a bin with about their Jaccard similarity.

    In each round every shingle falls into a random bin with a random value; a
    bin keeps the least value of the first round that reaches it.  Bins still
    empty after ``bins`` rounds take the least value of a last round of their own.
    """
    empty = np.uint64(2**64 - 1)
    sketch = np.full(bins, empty)
    done, n = 0, len(shingles)
    while done < bins and (sketch == empty).any():
        rounds = min(bins - done, max(1, -(-int(bins * (np.log(bins) + 1)) // n)) if not done else max(1, bins // n))
        number = np.arange(done, done + rounds, dtype=np.uint64)[:, None]
        drawn = _mix(shingles[None, :] + (number + np.uint64(1)) * _BASE)
        target = ((drawn >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        value = (number << np.uint64(48)) | (_mix(drawn) >> np.uint64(16))
        np.minimum.at(sketch, target.ravel().astype(np.int64), value.ravel())
        done += rounds
    left = np.flatnonzero(sketch == empty)
    if len(left):
        own = (left.astype(np.uint64) + np.uint64(bins + 1))[:, None]
        sketch[left] = (_mix(shingles[None, :] + own * _BASE) >> np.uint64(1)).min(axis=1)
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of the sketch."""
    rows = sketch.reshape(bands, -1)
    key = np.arange(bands, dtype=np.uint64)
    for i in range(rows.shape[1]):
        key = _mix(key * _BASE + rows[:, i])
    return key


def _sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, the set's digest and its band keys."""
    def sketch(batches):
        for batch in text_slices(batches, "text", SLICE_TEXT):
            sets = shingle_sets(batch.column("text"), words)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            keys = [band_keys(fast_sketch(s, BANDS * BAND_ROWS), BANDS).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the shingle sets of both."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"), F.col("n").alias("n_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"), F.col("n").alias("n_b"))
    return pairs.join(left, "a").join(right, "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have at least ``percent`` similarity."""
    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    similar_sizes = (F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent)
    return _with_sets(pairs, sets).filter(similar_sizes).select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def difference_prefixes(hub: np.ndarray, own: np.ndarray, percent: int) -> tuple[bool, np.ndarray, np.ndarray, int, int]:
    """Which differences from a hub could betray a link between two sets that the hub does not join.

    With s the sizes' sum, two sets are linked when they differ in at most g*s
    shingles, g = (100 - percent) / (100 + percent).  Let D be a set's
    differences from the hub.  Two linked sets share (|Dx| + |Dy| - g*s) / 2 of
    them, so the first few of each D, in a common order, must have one in common.
    Shingles that the hub lacks come first, as they are rare.

    Returns whether the hub is linked itself, the differences to compare with
    sets that are not linked with the hub, those to compare with sets that are,
    and how many shingles the hub lacks and the set lacks.
    """
    lacking, extra = np.setdiff1d(hub, own, assume_unique=True), np.setdiff1d(own, hub, assume_unique=True)
    differing = np.concatenate([extra, lacking])
    shared = len(own) - len(extra)
    linked = 100 * shared >= percent * (len(own) + len(lacking))
    # Whole numbers, in units of g's denominator, keep the bounds exact.
    low, high = 100 - percent, 100 + percent
    excess = high * len(differing) - low * len(own)
    with_apart = len(differing) - (excess + low * len(hub)) // (2 * high)
    with_linked = 0 if linked else len(differing) + 1 - max(1, -((low * len(hub) - excess) // (2 * high)))
    return linked, differing[:with_apart], differing[:with_linked], len(extra), len(lacking)


def _unjoined_pairs(stars: DataFrame, sets: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups around the same hub that may be linked, given stars (a: the hub, b)."""
    def compare(batches):
        for batch in batches:
            found = [difference_prefixes(np.frombuffer(h.as_buffer(), np.uint64), np.frombuffer(x.as_buffer(), np.uint64), percent)
                     for h, x in zip(batch.column("set_a"), batch.column("set_b"), strict=True)]
            lists = [pa.array([f[i].view(np.int64) for f in found], pa.list_(pa.int64())) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), batch.column("component"),
                                              pa.array([f[0] for f in found], pa.bool_()), *lists,
                                              *[pa.array([f[i] for f in found], pa.int64()) for i in (3, 4)], batch.column("n_b")],
                                             names=["hub", "id", "component", "linked", "with_apart", "with_linked", "extra", "lacking", "n"])

    columns = _with_sets(stars.join(nodes.withColumnRenamed("id", "b"), "b"), sets).select("a", "b", "component", "set_a", "set_b", "n_b")
    around = stored(columns.mapInArrow(compare, "hub long, id long, component long, linked boolean, "
                                                "with_apart array<long>, with_linked array<long>, extra long, lacking long, n long"),
                    "hub-differences")
    low, high = 100 - percent, 100 + percent

    def rows(kept: DataFrame, differences: str, suffix: str) -> DataFrame:
        """One row a difference, with the number of differences of either kind from it on."""
        placed = kept.select("*", F.posexplode(differences).alias("place", "difference"))
        return placed.select(
            "hub", "difference", F.col("id").alias("id" + suffix), F.col("component").alias("component" + suffix),
            F.greatest(F.col("extra") - F.col("place"), F.lit(0)).alias("extra" + suffix),
            F.least(F.col("extra") + F.col("lacking") - F.col("place"), F.col("lacking")).alias("lacking" + suffix),
            (high * (F.col("extra") + F.col("lacking")) - low * F.col("n")).alias("excess" + suffix))

    apart, joined = around.filter("not linked"), around.filter("linked")
    pairs = (rows(apart, "with_apart", "_x").join(rows(apart, "with_apart", "_y"), ["hub", "difference"]).filter("id_x < id_y")
             .unionByName(rows(apart, "with_linked", "_x").join(rows(joined, "with_apart", "_y"), ["hub", "difference"])))
    # At the first difference that a linked pair shares, enough must be left for all that it has to share.
    can_share = F.least("extra_x", "extra_y") + F.least("lacking_x", "lacking_y")
    enough = 2 * high * can_share >= F.col("excess_x") + F.col("excess_y")
    return pairs.filter(enough & (F.col("component_x") != F.col("component_y"))).select(F.col("id_x").alias("a"), F.col("id_y").alias("b")).distinct()


def connected(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node: (id, component), given nodes (id, component) and edges (a, b).

    Each step takes the least component among a node and its neighbours, then
    follows that component's own component, which halves long chains.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    while True:
        offered = (both.join(nodes.withColumnRenamed("id", "a"), "a").groupBy(F.col("b").alias("id"))
                   .agg(F.min("component").alias("offer")))
        lowered = nodes.join(offered, "id", "left").select("id", "component", F.least("component", "offer").alias("next"))
        lower = lowered.filter("next < component").groupBy(F.col("component").alias("old")).agg(F.min("next").alias("to"))
        lower = lower.checkpoint()
        if lower.isEmpty():
            return nodes
        # A whole component moves at once, through up to three lowered components.
        target = lower
        for _ in range(2):
            further = lower.select(F.col("old").alias("to"), F.col("to").alias("beyond"))
            target = target.join(further, "to", "left").select("old", F.coalesce("beyond", "to").alias("to"))
        nodes = (nodes.join(target.withColumnRenamed("old", "component"), "component", "left")
                 .select("id", F.coalesce("to", "component").alias("component")).checkpoint())


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that near-duplicate links connect.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable)
    and kept (whether that is the document itself), one row per row of
    ``docs``.  Two documents are linked when their shingle sets have a Jaccard
    similarity of ``percent`` or more.  Documents without words are linked with
    nothing.  An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    with arrow_batches(docs.sparkSession, BATCH_BYTES):
        return _grouped(docs, words, percent)


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Groups as :func:`near_duplicates` returns them; all Python work is done when this returns."""
    sketches = stored(_sketch_documents(docs, words), "sketches")
    classes = (sketches.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id")))
    classes = stored(classes, "set-classes")
    first = sketches.select("doc_id", "digest", "bands").join(
        classes, (F.col("doc_id") == F.col("id")) & (sketches["digest"] == classes["digest"]), "left_semi")
    members = first.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count(F.lit(1)).alias("crowd"))
    members = stored(members.join(crowded.filter("least < most").select("band", "crowd"), "band"), "band-members")
    # The hub of a band is its member with the most company: of a crowd of near copies, the original.
    company = members.groupBy("id").agg(F.sum("crowd").alias("company"))
    ranked = members.join(company, "id").select("band", "id", F.struct(-F.col("company"), F.col("id").alias("hub")).alias("rank"))
    members = stored(ranked.join(ranked.groupBy("band").agg(F.min("rank").alias("first")), "band")
                     .select("band", "id", "first"), "band-hubs")

    wanted = members.select("id").distinct()
    def shingle(batches):
        for batch in text_slices(batches, "text", SLICE_TEXT):
            sets = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "n", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id", "left_semi")
    sets = stored(texts.mapInArrow(shingle, "id long, n long, shingles binary").dropDuplicates(["id"]), "shingle-sets")

    nodes = wanted.withColumn("component", F.col("id")).checkpoint()
    closest = members.groupBy("id").agg(F.min("first").alias("first")).select(F.col("first.hub").alias("a"), F.col("id").alias("b"))
    nodes = connected(nodes, _confirmed(closest.filter("a != b"), sets, percent))

    # Bands that still hold several groups: compare their hubs with all members, then members with each other.
    grouped = members.join(nodes, "id")
    split = (grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("band"))
    open_ = grouped.join(split, "band").select("id", F.col("first.hub").alias("hub"))
    several = open_.groupBy("id").count().filter(F.col("count") >= SHARED_BANDS).select("id")
    stars = stored(open_.join(several, "id").filter("hub != id").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), "hub-pairs")
    if not stars.isEmpty():
        nodes = connected(nodes, _confirmed(stars, sets, percent))
        nodes = connected(nodes, _confirmed(_unjoined_pairs(stars, sets, nodes, percent), sets, percent))
    groups = classes.join(nodes, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    out = sketches.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, columns unchanged."""
    return with_ids(docs, near_duplicates(docs).filter("kept"), "left_semi")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by 80 % similarity of their two-word shingles."""
    return near_duplicates(documents(spark, base_dir), words=2)

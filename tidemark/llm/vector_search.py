"""Exact top-k search by inner product with a vector-approximation file.

Every vector is stored twice: exactly, and as small quantised cells.  A scan of
the cells bounds each query's scores from both sides.  The exact scores of the k
vectors that look best give a threshold, and every vector whose upper bound
reaches it is then read, so the result is exact.

Candidates and queries are stored in blocks of bounded size.  Every task reads
some blocks of each and compares all their pairs, so no vector is shuffled for
the comparison, and each query's k-th score so far rules out most of the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table

K = 20
CELL_BITS = 5
BLOCK_VECTORS = 16384
BLOCK_QUERIES = 1024
#: Larger components would not fit 64 bits once they are compared.
MOST = 1 << 62
#: Exact vectors read at once, in the order of their bounds.
_STEP = 64
#: Queries whose bounds are held at once.
_SLICE = 256
#: Below every bound, but above that of a query's own vector.
_LOWEST = float(np.finfo(np.float32).min)
_MATCH = "query_id long, vec_id long, score long"


def quantise(vectors: np.ndarray, bits: int = CELL_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of integer vectors: (cells, low edge of each dimension, cell width of each dimension)."""
    low = vectors.min(axis=0)
    width = -(-(vectors.max(axis=0) - low + 1) // (1 << bits))
    return ((vectors - low) // width).astype(np.uint8), low, width


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; an error if one doesn't fit 64 bits."""
    vectors = vectors.astype(np.int64, copy=False)
    if float(np.abs(vectors).max(initial=0)) * float(np.abs(query).astype(float).sum()) < MOST:
        return vectors @ query
    return np.array((vectors.astype(object) @ query.astype(object)).tolist(), np.int64)


def search_block(queries: np.ndarray, query_ids: np.ndarray, cells: np.ndarray, low: np.ndarray, width: np.ndarray,
                 exact: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its k best in one block among those that reach its ``least`` score; ids must ascend.

    Returns places in ``queries``, vec_ids and scores.
    """
    middle = low + cells * width.astype(np.float64) + (width - 1) / 2
    size, far = np.abs(queries).astype(np.float64), np.abs(middle).max(axis=0, initial=0)
    # Single precision is twice as fast; the slack covers its rounding.
    kind = np.float32 if size.max(initial=0) * far.max(initial=0) < 1e30 else np.float64
    slack = size @ ((width - 1) / 2) + (len(low) + 4) * np.finfo(kind).eps * (size @ far) + 1e-6
    middle = middle.astype(kind)
    own = np.searchsorted(ids, query_ids, side="left"), np.searchsorted(ids, query_ids, side="right")
    found = [(np.zeros(0, np.int64),) * 3]
    for place, (q, error, certain, first, last) in enumerate(zip(queries, slack, least, *own, strict=True)):
        if place % _SLICE == 0:
            about = queries[place:place + _SLICE].astype(kind) @ middle.T
        bounds = about[place % _SLICE]
        bounds[first:last] = -np.inf
        if certain == -np.inf and len(ids) > k:
            # The k best by bound give a first k-th exact score.
            near = np.argpartition(-bounds, k - 1)[:k]
            if np.isfinite(bounds[near]).all():
                certain = products(exact[near], q).min()
        # Whatever may still reach it is read, best bounds first.
        near = np.flatnonzero(bounds >= max(float(certain - error), _LOWEST))
        near = near[np.argsort(-bounds[near], kind="stable")]
        scores = np.zeros(0, np.int64)
        for start in range(0, len(near), _STEP):
            if len(scores) >= k and bounds[near[start]] + error < np.partition(scores, -k)[-k]:
                break
            scores = np.append(scores, products(exact[near[start:start + _STEP]], q))
        near = near[:len(scores)]
        best = np.lexsort((ids[near], -scores))[:k]
        found.append((np.full(len(best), place), ids[near[best]], scores[best]))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


class Best:
    """The k best vectors so far for each query of one block."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.k = queries, query_ids, k
        self.found = (np.zeros(0, np.int64),) * 3
        self.least = np.full(len(queries), -np.inf)

    def search(self, *block: np.ndarray) -> None:
        """Take in what one block of vectors (cells, low, width, exact, ids) adds."""
        more = search_block(self.queries, self.query_ids, *block, self.k, self.least)
        place, ids, scores = (np.concatenate(pair) for pair in zip(self.found, more, strict=True))
        order = np.lexsort((ids, -scores, place))
        place, ids, scores = place[order], ids[order], scores[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place, side="left")
        last = rank == self.k - 1
        # Scores beyond 2^53 are rounded as floats; the next lower one can't exceed the exact score.
        self.least[place[last]] = np.nextafter(scores[last].astype(np.float64), -np.inf)
        self.found = tuple(column[rank < self.k] for column in (place, ids, scores))

    def rows(self) -> pa.RecordBatch:
        place, ids, scores = self.found
        return pa.RecordBatch.from_arrays([pa.array(self.query_ids[place]), pa.array(ids), pa.array(scores)],
                                          names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have vec_id and ``components`` (array of whole numbers).  A
    query's own vec_id is no candidate, and only vectors of the same length are
    compared.  Rows with a NULL id or vector or a NULL component take no part.
    Scores that don't fit 64 bits are an error.  An empty table gives an empty
    result.  Returns query_id, rank (from 1), vec_id and score, ties
    going to the smaller vec_id; rows with the same vec_id are separate
    candidates.
    """
    candidates = stored(_blocks(vectors, BLOCK_VECTORS, cells=True), "vector-blocks")
    asked = stored(_blocks(queries, BLOCK_QUERIES, cells=False), "query-blocks")
    asked = asked.select("dim", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("exact").alias("queries"))

    def search(batches):
        now, best = None, None
        for batch in batches:
            for row in (batch.slice(i, 1).to_pydict() for i in range(batch.num_rows)):
                dim = row["dim"][0]
                if now != (dim, row["query_block"][0]):
                    if best:
                        yield best.rows()
                    now, query_ids = (dim, row["query_block"][0]), np.frombuffer(row["query_ids"][0], np.int64)
                    best = Best(_whole(row["queries"][0], len(query_ids), dim).astype(np.int64), query_ids, k)
                ids, low, width = (np.frombuffer(row[n][0], np.int64) for n in ("ids", "low", "width"))
                best.search(np.frombuffer(row["cells"][0], np.uint8).reshape(-1, dim), low, width, _whole(row["exact"][0], len(ids), dim), ids)
        if best:
            yield best.rows()

    # Each task reads its share of both sides from the stored files, so the pairs of blocks are never shuffled.
    pairs = asked.join(candidates.hint("shuffle_replicate_nl"), "dim")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, _MATCH).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _blocks(vectors: DataFrame, size: int, cells: bool) -> DataFrame:
    """Rows of up to ``size`` vectors of one length, in ascending vec_id order, with their cells if asked for."""
    names = ["dim", "block", "ids", "exact"] + ["cells", "low", "width"] * cells
    schema = "dim int, block long, ids binary, exact binary" + ", cells binary, low binary, width binary" * cells

    def pack(table):
        ids = table.column("vec_id").to_numpy()
        values = table.column("components").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if np.abs(values.astype(np.float64)).max() >= MOST:
            raise OverflowError("a vector has components beyond 2^62")
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], np.ascontiguousarray(values[order])
        out = [values.shape[1], table.column("block")[0].as_py(), ids.tobytes(), _compact(values).tobytes()]
        out += [x.astype(t).tobytes() for x, t in zip(quantise(values), (np.uint8, np.int64, np.int64), strict=True)] if cells else []
        return pa.table({n: [v] for n, v in zip(names, out, strict=True)}).cast(_arrow(schema))

    valid = vectors.filter(F.col("vec_id").isNotNull() & (F.size("components") > 0)
                           & F.forall("components", lambda c: c.isNotNull()))
    valid = valid.select(F.col("vec_id").cast("long"), F.col("components").cast("array<long>"), F.size("components").alias("dim"))
    count = max(1, -(-valid.count() // size))
    spread = valid.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    return spread.groupBy("dim", "block").applyInArrow(pack, schema)


def _compact(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest type that holds them all."""
    return values.astype(np.min_scalar_type(min(int(values.min()), -1 - int(values.max()))))


def _whole(data: bytes, count: int, dim: int) -> np.ndarray:
    """``count`` vectors that were stored by ``_compact``."""
    return np.frombuffer(data, f"i{len(data) // (count * dim)}").reshape(count, dim)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(n, kinds[t]) for n, t in (c.split() for c in schema.split(", "))])


def scaled(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and components: each component of ``embedding`` times ``scale``, rounded down; NULL if it isn't finite."""
    def whole(x):
        x = x.cast("double") * scale
        return F.when(F.abs(x) < float("inf"), F.floor(x))

    return vectors.select("vec_id", F.transform("embedding", whole).alias("components"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 closest vectors to every 20th embedding by inner product."""
    vectors = scaled(read_table(spark, base_dir, "embeddings"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0))

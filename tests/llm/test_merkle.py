"""Merkle manifests against a plain recursion over all leaves. All records are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle

DOC = "doc_id long, source string, lang string, n_chars long, text string, tree string, place string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree_of(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree and, for each leaf, its siblings from the leaf up."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, places, strict=True):
            if at ^ 1 < len(nodes):
                proof.append(nodes[at ^ 1])
        nodes, places = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [at // 2 for at in places]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict:
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf_of(row)))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    inner = {name: tree_of([leaf for *_, leaf in sorted(trees[name])]) for name in names}
    root, outer = tree_of([inner[name][0] for name in names])
    return {leaf: (inner[name][0], root, "".join(proof + up)) for name, up in zip(names, outer, strict=True)
            for (*_, leaf), proof in zip(sorted(trees[name]), inner[name][1], strict=True)}


@pytest.mark.parametrize("span", [1, 2, 8])
def test_proofs_equal_a_plain_recursion(spark, span):
    sizes = {None: 3, "": 1, "de": 17, "en": 30, "é": 8, "fr": 2}
    rows = [(1000 * k - i, None if i % 5 == 0 else "web", lang, None if i % 7 == 0 else i, "ü:" * i if i % 4 else None, "x", "y")
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)] + [(None, None, "en", None, None, "x", "y")]
    wrong = F.when(F.col("doc_id") % 3 == 0, F.sha2(F.lit("another record"), 256))
    got = merkle.manifest(spark.createDataFrame(rows, DOC).repartition(5), wrong, span).collect()
    want = expected(rows)
    assert {r.leaf: (r.subroot, r.root, r.proof.translate({60: None, 62: None, 45: None})) for r in got} == want
    assert len(got) == len(rows)
    for r in got:
        assert (r.folded_root == r.root) == (r.doc_id is None or r.doc_id % 3 != 0)
        assert merkle.fold(r.leaf, r.proof) == r.root


def test_small_and_repeated_tables(spark):
    one = [(5, "a", "en", 1, "t", None, None)]
    (row,) = merkle.manifest(spark.createDataFrame(one, DOC)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf_of(one[0]) and row.proof == ""
    twice = merkle.manifest(spark.createDataFrame(one * 2, DOC)).collect()
    assert [r.root for r in twice] == [h(row.leaf, row.leaf)] * 2 and sorted(r.proof[0] for r in twice) == ["<", ">"]
    assert merkle.manifest(spark.createDataFrame([], DOC)).collect() == []

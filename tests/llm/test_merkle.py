"""The document hash tree against a plain recursive one, at sizes around its superblocks."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ordermill.llm.merkle import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, pos int"


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text) -> str:
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return _hash(*values)


def _climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Top of ``nodes`` and the siblings of each leaf, level by level."""
    beside, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        higher, merged = [], []
        for i in range(0, len(nodes), 2):
            run = range(i, min(i + 2, len(nodes)))
            for j in run:
                for leaf in groups[j]:
                    beside[leaf] += [nodes[k] for k in run if k != j]
            higher.append(_hash(*(nodes[k] for k in run)))
            merged.append([leaf for k in run for leaf in groups[k]])
        nodes, groups = higher, merged
    return nodes[0], beside


def _expected(docs: list[tuple]) -> dict:
    langs = sorted({d[2] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [sorted((d[0], _leaf(d[0], d[3], d[2], d[4], d[1])) for d in docs if d[2] == lang) for lang in langs]
    tops = [_climb([leaf for _, leaf in tree]) for tree in trees]
    root, above = _climb([top for top, _ in tops])
    return {
        doc_id: (leaf, top, root, _hash(*beside, *above[t]))
        for t, (tree, (top, ways)) in enumerate(zip(trees, tops))
        for (doc_id, leaf), beside in zip(tree, ways)
    }


# Made-up documents: languages with 1, 2, 5, 16, 17 and 40 leaves, one of them without a name.
SIZES = {None: 5, "": 1, "de": 17, "en": 40, "z": 16, "é": 2}


@pytest.mark.parametrize("levels", [2, 12])
def test_every_proof_equals_the_plain_tree(spark, levels):
    docs, k = [], 0
    for lang, size in SIZES.items():
        for _ in range(size):
            docs.append((k * 37 % 1009, None if k % 5 == 0 else f"héllo {k}", lang, None if k % 4 == 0 else "s", k, "x", 1))
            k += 1
    df = spark.createDataFrame(docs, SCHEMA)
    late = F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = manifest(df, [F.col("doc_id"), F.col("source"), F.col("lang"), late, F.col("text")], levels).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == _expected(docs)
    assert len(got) == len(docs)
    assert all(r.verified == (r.doc_id % 7 != 0) == (r.folded_root == r.root) for r in got)


def test_odd_tables(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert manifest(df).collect() == []
    one = [(4, "a", "en", "s", 1, "x", 1)]
    row = manifest(spark.createDataFrame(one, SCHEMA)).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == _hash() and row.verified
    repeated = [(None, None, None, None, None, None, None)] * 3 + one * 2
    got = manifest(spark.createDataFrame(repeated, SCHEMA), levels=1).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1 and all(r.verified for r in got)

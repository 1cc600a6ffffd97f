"""SimHash fingerprints and groups against a direct version that compares all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from ordermill.llm import common, simhash
from ordermill.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps: dict[int, int], max_bits: int) -> dict[int, int]:
    root = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            for j in fps:
                if root[j] < root[i] and (fps[i] ^ fps[j]).bit_count() <= max_bits:
                    root[i], changed = root[j], True
    return root


def documents() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    words = ["Cat", "dog", "ÉTÉ", "x", "sun set", "tree", "blue", "no"] + [f"w{i}" for i in range(50)]
    rows: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one two"), (6, "ONE  two")]
    for i in range(10, 40):
        text = [rng.choice(words) for _ in range(rng.choice([3, 40, 700]))]
        rows.append((i, " ".join(text)))
        text[len(text) // 2] = "changed"
        rows.append((i + 100, "\n".join(text)))
    return rows


def test_groups_equal_all_pairs(spark):
    rows = documents()
    docs = spark.createDataFrame([(i, t, "x", -1) for i, t in rows], "doc_id long, text string, fp string, id long")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    fps = {i: plain_fingerprint(t) for i, t in rows}
    roots = plain_groups(fps, 3)
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{f:016x}" for i, f in fps.items()}
    assert {i: r.component_id for i, r in got.items()} == roots
    assert len(set(roots.values())) < len(roots) - 10


def test_long_text_in_blocks(monkeypatch):
    text = " ".join(f"Word{i % 977}" for i in range(3000))
    monkeypatch.setattr(simhash, "word_blocks", lambda t: common.word_blocks(t, 37))
    assert int(simhash.fingerprints([text.encode()])[0]) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_buckets_lose_no_link(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    centres = rng.integers(0, 1 << 64, 40, dtype=np.uint64)
    fps = set(map(int, centres))
    for c in centres:
        for _ in range(12):
            fps.add(int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 9), replace=False)))
    signed = [int(np.uint64(f).astype(np.int64)) for f in fps]
    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in signed], "fp long"), max_bits)
    got = {r.node: r.root for r in connected_components(links).collect()}
    want = plain_groups({s: s & ((1 << 64) - 1) for s in sorted(signed)}, max_bits)
    assert {f: got.get(f, f) for f in signed} == want


def test_components_of_chains_and_nothing(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5), (200, 200)]
    random.Random(1).shuffle(pairs)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(empty).count() == 0
    rows = [(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (None, "other words here now"), (3, "a b c d")]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (7, 3), (7, 3)]

"""Packed sequences: nothing lost, nothing over capacity, no conflicts, and the tightest bin chosen."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from ordermill.llm import packing


def test_round_trip_without_conflicts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(f"wörd{rng.randint(0, 99)}" for _ in range(rng.choice([0, 3, 20, 49, 50, 51, 260]))) + rng.choice(["", " \n"]),
             rng.choice(["hot", "hot", "a", "b", "c", None])) for i in range(300)]
    rows += [(400 + i, "Same  words here", f"s{i}") for i in range(30)] + [(500, None, "a"), (501, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    bins = packing.pack(docs, capacity=50).collect()
    source = {i: s for i, _, s in rows}
    back = defaultdict(list)
    for b in bins:
        assert b.n_tokens == sum(p.n_tokens for p in b.pieces) <= 50
        assert [p.doc_id for p in b.pieces] == b.doc_ids and len(set(b.doc_ids)) == len(b.doc_ids)
        known = [source[i] for i in b.doc_ids if source[i] is not None]
        assert len(set(known)) == len(known)
        assert sum(400 <= i < 430 for i in b.doc_ids) <= 1
        for p in b.pieces:
            assert p.n_tokens == len(p.text.split()) + 1
            back[p.doc_id].append((p.start, p.text))
    assert len({b.sequence_id for b in bins}) == len(bins)
    assert {i: "".join(t for _, t in sorted(parts)) for i, parts in back.items()} == {i: t or "" for i, t, _ in rows}


def test_goes_to_the_tightest_compatible_bin():
    pieces = [packing.Piece(i, 0, 0, n) for i, n in enumerate([9, 8, 7, 2, 1])]
    bins = packing.best_fit(pieces, sources=[1, 2, 4, 2, 1], copies=[0] * 5, capacity=10)
    assert [[p.doc for p in b.pieces] for b in bins] == [[0], [1], [2, 3, 4]]


def test_best_fit_equals_looking_at_every_sequence():
    rng = random.Random(5)
    for _ in range(30):
        pieces = [packing.Piece(i, 0, 0, rng.randint(1, 12)) for i in range(60)]
        sources, copies = ([rng.choice([0, 0, 1, 2, 4]) for _ in pieces] for _ in range(2))
        want: list[list[int]] = []
        for p in sorted(pieces, key=lambda p: (-p.tokens, p.doc)):
            def room(members):
                return 20 - sum(pieces[i].tokens for i in members)
            fits = [b for b in want if room(b) >= p.tokens
                    and not any(sources[i] & sources[p.doc] or copies[i] & copies[p.doc] for i in b)]
            (min(fits, key=lambda b: (room(b), want.index(b))) if fits else want.append([]) or want[-1]).append(p.doc)
        got = packing.best_fit(pieces, sources, copies, 20)
        assert [[p.doc for p in b.pieces] for b in got] == want


def test_given_copy_groups_and_odd_tables(spark):
    rows = [(1, "a b", "x", 7), (2, "c d", "y", 7), (None, "e f", "z", None), (3, "g", None, None), (3, "g", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, text_group int").coalesce(1)
    bins = packing.pack(docs, copies=F.col("text_group")).collect()
    assert sorted(len(b.doc_ids) for b in bins) == [1, 4]
    assert packing.pack(docs.where("false")).count() == 0


def test_tables_ordered_by_source_fill_their_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "WINDOW_ROWS", 100)
    docs = spark.range(0, 2_000, 1, 4).select(F.col("id").alias("doc_id"), F.concat(F.lit("a b c "), "id").alias("text"),
                                              F.floor(F.col("id") / 100).cast("string").alias("source"))
    bins = packing.pack(docs, capacity=50).collect()
    assert sorted(i for b in bins for i in b.doc_ids) == list(range(2_000))
    assert all(len({i // 100 for i in b.doc_ids}) == len(b.doc_ids) for b in bins)
    assert len(bins) < 400

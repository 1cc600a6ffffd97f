"""Contained benchmark items against a direct comparison of all shingles."""

from __future__ import annotations

import random
import re

from ordermill.llm import decontaminate


def plain_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.sub(r"[!-/:-@\[-`{-~]", " ", (text or "").lower()).split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_equals_comparing_everything(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 2_000)
    rng = random.Random(6)

    def say(n: int) -> list[str]:
        return [rng.choice(["a", "b", "tree", "Élan", "x-y", "sun,"]) + str(rng.randint(0, 60)) for _ in range(n)]

    items = [(i, " ".join(say(rng.choice([2, 5, 6, 12, 30, 90])))) for i in range(60)] + [(None, "one two three four five six"), (99, None), (98, "?!")]
    docs: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, "one two three four five six seven"), (None, items[0][1])]
    for i in range(150):
        words = say(rng.choice([0, 40, 3000]))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(items)[1]
            passage = (passage or "").upper().split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                if passage:
                    passage[rng.randrange(len(passage))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = passage
        docs.append((10 + i, "\n".join(words)))
    got = decontaminate.contained_items(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    want = {}
    for doc_id, text in docs:
        own = plain_shingles(text)
        for item_id, item in items:
            wanted = plain_shingles(item)
            if wanted and len(wanted & own) / len(wanted) >= 0.8 - 1e-12:
                want[doc_id, item_id] = len(wanted & own) / len(wanted)
    assert {(r.doc_id, r.item_id): r.containment for r in got} == want and len(got) == len(want) > 40
    assert any(c < 1 for c in want.values())


def test_clean_rows_stay(spark):
    item = "the quick brown fox jumps over the lazy dog"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(1, f"so {item} now", "a"), (1, "clean text", "b"), (None, "clean", None), (2, None, "c"), (2, None, "c"), (None, item, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    got = decontaminate.without_contaminated(docs, benchmark)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(0, "clean"), (1, "clean text"), (2, ""), (2, "")]
    assert decontaminate.contained_items(docs, benchmark.where("false")).count() == 0
    assert decontaminate.contained_items(docs.where("false"), benchmark).count() == 0
    assert decontaminate.without_contaminated(docs, benchmark.where("false")).count() == 6

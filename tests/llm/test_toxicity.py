"""Toxicity on made-up documents whose insults ("zorg", "blatted") occur in single sentences."""

from __future__ import annotations

import random

from ordermill.llm import toxicity


def made_up(n: int, seed: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("sun", "tree", "road", "milk") for b in ("", "ing", "ly", "s")]
    rows = []
    for i in range(n):
        sentences = [" ".join(rng.choices(words, k=6)) + "." for _ in range(rng.choice([1, 5, 40]))]
        toxic = i % 4 == 0
        if toxic:
            at = rng.randrange(len(sentences))
            sentences[at] = f"You are a {rng.choice(['zorg', 'ZORG', 'blatted', 'blatterish'])} {rng.choice(words)}."
        rows.append((i, " ".join(sentences), int(toxic)))
    return rows


def test_learns_from_documents_and_finds_the_sentence(spark):
    train, test = made_up(400, 1), made_up(120, 2)
    docs = spark.createDataFrame([r[:2] for r in train], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, y) for i, _, y in train] + [(None, 1, 1), (9999, None, None)],
                                   "doc_id long, quality int, toxic int")
    model = toxicity.train(docs, labels)
    scored = toxicity.score_documents(spark.createDataFrame([r[:2] for r in test], "doc_id long, text string"), model)
    got = {r.doc_id: r for r in scored.collect()}
    for i, text, toxic in test:
        assert got[i].predicted == toxic and 0 <= got[i].score <= 1
        spans = [text[s.start:s.end].lower() for s in got[i].offending]
        assert len(spans) == toxic and all("zorg" in s or "blatt" in s for s in spans)


def test_odd_rows_and_nothing_to_learn(spark):
    model = toxicity.fit([t for _, t, _ in made_up(200, 3)], [y for _, _, y in made_up(200, 3)])
    rows = [(1, None, 5.0), (2, "", 5.0), (None, "what a zorg", 5.0), (3, "no stops " * 50_000, 5.0), (1, None, 5.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = toxicity.score_documents(docs, model).collect()
    assert sorted((r.doc_id or 0, r.predicted) for r in got) == [(0, 1), (1, 0), (1, 0), (2, 0), (3, 0)]
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    unlearned = toxicity.train(empty, empty)
    assert {r.score for r in toxicity.score_documents(docs, unlearned).collect()} == {0.0}
    assert toxicity.score_documents(empty, model).count() == 0
    assert toxicity.fit(["a zorg"] * 5, [1] * 5).weights == {}

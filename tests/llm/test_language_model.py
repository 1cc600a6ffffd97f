"""Scores of the language model against direct counting, numeric gradients and held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import language_model, recurrent


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0d]+", lower) + ["<end>"]


def made_up(n: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(12)
    tongues = [[f"{a}{b}{e}" for a in "kmprst" for b in ("a", "ili", "oro") for e in ends] for ends in (("ng", "st"), ("ão", "es"))]
    return [(i, " ".join(rng.choices(tongues[i % 2], k=rng.choice([1, 30, 200])) + [f"Rare{rng.randint(0, 60)}"])) for i in range(n)]


def test_counts_and_held_out_gain(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TABLE_WORDS", 30)
    rows = made_up(150) + [(500, None), (501, ""), (None, "kang Rare1"), (7, made_up(150)[7][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int")
    learn = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))
    got = language_model.score_texts(docs, learn).collect()
    c = Counter(t for i, text in rows if i is None or i % 5 for t in tokens(text))
    n, v = sum(c.values()), len(c)
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows) and sum(r.doc_id == 7 for r in got) == 2
    for i, text in rows:
        own, r = tokens(text), by_id[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(log10((c[t] + 1) / (n + v + 1)) for t in own), rel=1e-9)
    unseen = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 500]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)


def test_every_text_is_learned_from(spark, monkeypatch):
    """Each text holds a class of its own, whose input weights change only if the network sees the text."""
    monkeypatch.setattr(recurrent, "TASK_TOKENS", 100)
    rows = [(k * 7, bytearray([k] * 5 + [0])) for k in range(1, 60)]
    counts = np.bincount([c for _, t in rows for c in t]).astype(float)
    net = recurrent.train(spark.createDataFrame(rows, "key long, classes binary"), counts)
    assert (net.inputs != recurrent.Network.start(counts + 1).inputs).any(axis=1).all()


def test_words_of_all_texts_shape_the_classes(spark, monkeypatch):
    seen, train = [], recurrent.train
    monkeypatch.setattr(recurrent, "train", lambda texts, counts: seen.append((texts.count(), counts.sum())) or train(texts, counts))
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("a B w"), "id").alias("text"))
    assert language_model.score_texts(docs, F.col("doc_id") < 2_500).count() == 3_000
    assert seen == [(2_500, 2_500 * 4)]


def test_probabilities_sum_to_one_and_state_is_carried(monkeypatch):
    net = recurrent.Network.start(np.arange(1.0, 7.0))
    history = np.array([3, 1, 4, 1, 5, 2, 2], np.uint8)
    after = net.log_probability([np.append(history, np.uint8(k)) for k in range(6)]) - net.log_probability([history])
    assert np.exp(after).sum() == pytest.approx(1, abs=1e-4)
    texts = [np.random.default_rng(k).integers(0, 6, 5 + 40 * k).astype(np.uint8) for k in range(5)]
    whole = net.log_probability(texts)
    monkeypatch.setattr(recurrent, "SCORE_WINDOW", 7)
    monkeypatch.setattr(recurrent, "SCORE_LANES", 2)
    assert net.log_probability(texts) == pytest.approx(whole, rel=1e-4)


def test_gradients_equal_differences():
    net = recurrent.Network.start(np.ones(5))
    for name in ("inputs", "recurrent", "output", "bias"):
        setattr(net, name, getattr(net, name).astype(float))
    rng = np.random.default_rng(3)
    before, now = rng.integers(0, 5, (3, 6)), rng.integers(0, 5, (3, 6))
    there, h = rng.random((3, 6)) < 0.8, rng.normal(size=(3, recurrent.HIDDEN))

    def loss() -> float:
        state, total, n = h, 0.0, recurrent.HIDDEN
        for t in range(6):
            given, r = net.inputs[before[:, t]], state @ net.recurrent
            update, reset = (1 / (1 + np.exp(-given[:, k:k + n] - r[:, k:k + n])) for k in (0, n))
            state = update * state + (1 - update) * np.tanh(given[:, 2 * n:] + reset * r[:, 2 * n:])
            logits = state @ net.output + net.bias
            total += ((np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(3), now[:, t]]) * there[:, t]).sum()
        return total / there.sum()

    grads, _ = net.gradients(before, now, there, h, recurrent.Room())
    for weights, grad in zip((net.inputs, net.recurrent, net.output, net.bias), grads):
        for at in [tuple(rng.integers(0, s) for s in weights.shape) for _ in range(8)]:
            weights[at] += 1e-5
            up = loss()
            weights[at] -= 2e-5
            down = loss()
            weights[at] += 1e-5
            assert grad[at] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.lit(False)).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens, got[1].base_score) == (3, 0, 0, 0)
    assert got[1].score < 0
    assert language_model.score_texts(docs.where("false"), F.lit(True)).count() == 0

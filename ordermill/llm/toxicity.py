"""Toxic documents by multiple-instance learning: only documents carry labels, sentences get scores.

A document is toxic when some sentence is.  The model gives each sentence a
probability from its words and combines them with a noisy-or,
``1 - prod(1 - p)``.  Trained on document labels alone, it learns which sentences
are to blame and can point at them.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import text_table

# The model is fitted on at most this many labelled documents, chosen by a hash of their ids.
SAMPLE_DOCUMENTS = 6_000
# A word counts as itself and as its beginnings of these lengths, which catches inflected and joined words.
PREFIX_CHARS = (4, 5, 6, 7, 8)
MAX_FEATURES = 4_096
MIN_TOXIC_DOCUMENTS = 3
STEPS = 300
LEARNING_RATE = 0.1
L2 = 1e-5
_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]?")
_WORD = re.compile(r"\w+")
_MEMO_WORDS = 400_000


def word_features(word: str) -> list[str]:
    """Features of a lower-case word: the word in full and its beginnings."""
    return [f"{word}$", *(word[:n] for n in PREFIX_CHARS if len(word) >= n)]


class _Weights(dict):
    """Summed feature weight of each white-space separated token, worked out when first asked for."""

    def __init__(self, features: dict[str, float]):
        super().__init__()
        self.features = features

    def __missing__(self, token: str) -> float:
        if len(self) > _MEMO_WORDS:
            self.clear()
        get = self.features.get
        value = sum(get(f, 0.0) for word in _WORD.findall(token.lower()) for f in word_features(word))
        self[token] = value
        return value


@dataclass(frozen=True)
class Model:
    """``bias`` and feature ``weights`` of the sentence score; sentences without any feature score 0."""

    bias: float
    weights: dict[str, float]

    def scorer(self):
        """A function giving a text's toxicity and its offending sentences as (start, end, score)."""
        weigh = _Weights(self.weights).__getitem__

        def score(text: str) -> tuple[float, list[tuple[int, int, float]]]:
            clean, worst = 0.0, []
            for m in _SENTENCE.finditer(text):
                total = sum(map(weigh, m[0].split()))
                if total:
                    z = self.bias + total
                    clean -= np.logaddexp(0.0, z)
                    if z >= 0:
                        worst.append((m.start(), m.end(), float(1 / (1 + np.exp(-z)))))
            return float(abs(np.expm1(clean))), worst

        return score


def fit(texts: list[str], toxic: list[int]) -> Model:
    """Fit the sentence model to document labels by gradient descent on the noisy-or likelihood.

    Without both labels, or without telling words, every score is 0.
    """
    y = np.array(toxic, np.int64)
    seen = [Counter(), Counter()]
    for text, label in zip(texts, toxic):
        seen[label].update({f for word in set(_WORD.findall(text.lower())) for f in word_features(word)})
    n = np.maximum(np.bincount(y, minlength=2), 1)
    gain = {}
    for f, k in seen[1].items():
        rate, base = (k + 0.5) / (n[1] + 1), (seen[0][f] + 0.5) / (n[0] + 1)
        if k >= MIN_TOXIC_DOCUMENTS and rate > 2 * base:
            gain[f] = k * np.log(rate / base)
    names = sorted(gain, key=lambda f: (-gain[f], f))[:MAX_FEATURES]
    if not names or not seen[0]:
        return Model(0.0, {})
    index = {f: i for i, f in enumerate(names)}
    rows, cols, owner = array("l"), array("l"), array("l")
    for i, text in enumerate(texts):
        for sentence in _SENTENCE.findall(text):
            found = [index[f] for w in _WORD.findall(sentence.lower()) for f in word_features(w) if f in index]
            if found:
                rows.extend([len(owner)] * len(found))
                cols.extend(found)
                owner.append(i)
    row, col, doc = np.array(rows), np.array(cols), np.array(owner)
    w, b = np.zeros(len(names)), -1.0
    moments = np.zeros((2, len(names) + 1))
    for step in range(1, STEPS + 1):
        z = b + np.bincount(row, w[col], len(doc))
        evidence = np.maximum(np.bincount(doc, np.logaddexp(0.0, z), len(y)), 1e-9)
        slope = np.where(y == 1, -1.0 / np.expm1(np.minimum(evidence, 50.0)), 1.0)
        dz = slope[doc] * (1 + np.tanh(z / 2)) / 2 / len(y)
        grad = np.append(np.bincount(col, dz[row], len(w)) + L2 * w, dz.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * grad
        moments[1] = 0.99 * moments[1] + 0.01 * grad**2
        move = LEARNING_RATE * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-10)
        w, b = w - move[:-1], b - move[-1]
    return Model(float(b), {f: float(x) for f, x in zip(names, w) if x})


def train(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Fit on up to ``sample_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Rows with a NULL in
    either are left out.  The sample depends on the ids alone.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_documents)
    )
    toxic = {r.doc_id: r.toxic for r in chosen.collect()}
    texts = docs.where(F.col("doc_id").isin(list(toxic))).select("doc_id", "text").where("text is not null")
    rows = sorted((r.doc_id, r.text) for r in texts.collect())
    return fit([t for _, t in rows], [toxic[i] for i, _ in rows])


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``score`` from 0 to 1, ``predicted`` (1 from a score of 0.5) and ``offending``.

    ``offending`` lists the sentences more likely toxic than not, with their
    place in the text.  NULL and empty texts score 0.  Repeated rows and NULL
    ids keep their own rows.  Other columns are ignored.
    """
    result = pa.schema([
        ("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32()),
        ("offending", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            found = [score(text.as_py()) for text in batch.column(1)]
            scores = [s for s, _ in found]
            spans = [[{"start": a, "end": b, "score": p} for a, b, p in worst] for _, worst in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                 pa.array(spans, result.field("offending").type)],
                schema=result,
            )

    return text_table(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, score double, predicted int, offending array<struct<start: long, end: long, score: double>>"
    )


def without_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that are more likely toxic than not; NULL and empty texts stay."""

    @F.arrow_udf("boolean")
    def toxic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = model.scorer()
        for texts in batches:
            yield pa.array([score(t.as_py() or "")[0] >= 0.5 for t in texts], pa.bool_())

    return docs.where(~toxic(F.col(text_col)))

"""Language of a text by compression: the language whose sample text helps most to compress it.

Each language has a dictionary of raw sample text.  A text is compressed with
every dictionary, and the smallest result names its language.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ordermill.llm.common import text_table

UNKNOWN = "und"
# A dictionary holds at most this much text from at most this many documents of its language.
DICTIONARY_BYTES = 160_000
SAMPLE_DOCUMENTS = 200
LEVEL = 3
# Texts are compressed in pieces, so that the dictionary matters for all of a long text.
PIECE_BYTES = 4_096
# Results closer than this share of the size are too close to call.
MIN_MARGIN = 0.01
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def distinct_words(text: str) -> str:
    """The distinct lower-case words of ``text`` in order, with single spaces; digits and punctuation go.

    Repeated words would compress well with any dictionary and drown the rest.
    """
    return " ".join(dict.fromkeys(_NOT_LETTERS.sub(" ", text.lower()).split()))


class Classifier:
    """Compressors of all known languages."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.langs = sorted(dictionaries)
        self.compressors = []
        for lang in self.langs:
            sample = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            sample.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=sample, write_content_size=False, write_dict_id=False))

    def classify(self, text: str) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin to the next language is wide enough."""
        words = distinct_words(text)
        # Fractions and circled numbers count as word characters, but aren't letters.
        if not self.langs or not any(map(str.isalpha, words)):
            return UNKNOWN, 0.0, False
        data = words.encode("utf-8", "replace")
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in self.compressors], float)
        best = int(sizes.argmin())
        score = 1 / np.exp((sizes[best] - sizes) / (MIN_MARGIN * sizes[best])).sum()
        others = np.delete(sizes, best)
        return self.langs[best], float(score), bool(not len(others) or others.min() >= (1 + MIN_MARGIN) * sizes[best])


def train(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, bytes]:
    """A dictionary per language from ``doc_id``, ``text`` and ``lang``.

    Takes up to ``sample_documents`` documents of each language, chosen by a
    hash of their ids.  Rows with a NULL in any of the three are left out.
    """
    by_hash = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"))
    chosen = (docs.where("doc_id is not null and lang is not null").select("doc_id", "lang")
              .withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= sample_documents))
    lang = {r.doc_id: r.lang for r in chosen.collect()}
    texts = docs.where(F.col("doc_id").isin(list(lang)) & F.col("text").isNotNull()).select("doc_id", "text")
    samples: dict[str, list[bytes]] = defaultdict(list)
    for doc_id, text in sorted((r.doc_id, r.text) for r in texts.collect()):
        samples[lang[doc_id]].append(distinct_words(text).encode("utf-8", "replace"))
    dictionaries = {}
    for name, parts in samples.items():
        share = DICTIONARY_BYTES // len(parts)
        dictionaries[name] = b" ".join(p[:share] for p in parts if p)
    return {name: sample for name, sample in dictionaries.items() if len(sample) >= 8}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` from 0 to 1 and ``confident``.

    ``confident`` is false where the two best languages are too close to call.
    NULL texts, texts without a letter, and all texts where nothing was learned
    are ``und`` with score 0.  Repeated rows and NULL ids keep their own rows.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(dictionaries).classify
        for batch in batches:
            found = [classify(text.as_py()) for text in batch.column(1)]
            lang, score, sure = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(sure, pa.bool_())],
                ["doc_id", "lang_pred", "score", "confident"],
            )

    return text_table(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, lang_pred string, score double, confident boolean"
    )

"""Log-probability of whole texts under a class-based recurrent language model.

A word's probability is that of its class, given all words before it, times its
share of the class.  A recurrent network predicts the classes; the shares come
from word counts over all training texts.  Frequent words have a class of their
own, others share one with words of the same ending.  Classes, table and network
are all learned from every training text.

The most frequent words are looked up in a table of bounded size.  All others,
most of the vocabulary, meet their counts in a join on a hash of the word; none
of them is frequent enough to crowd a task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, compress, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import recurrent
from ordermill.llm.common import durable, fold_case, word_blocks

TABLE_WORDS = 60_000
OWN_CLASSES = 24
ENDING_CLASSES = 38
ENDING_BYTES = 2
END, OTHER = 0, 1  # classes of the end of a text and of words with a rare ending
CLASSES = 2 + OWN_CLASSES + ENDING_CLASSES
_ENDING = itemgetter(slice(-ENDING_BYTES, None))
_ROWS_AT_ONCE = 200_000
_END_WORD = b""  # stands for the end of a text among the word counts
_HASH_SEED = 42  # that of Spark's xxhash64


@dataclass(frozen=True)
class Vocabulary:
    """What the counts of all training words say about frequent words, endings and classes.

    Arrays are indexed by table number, where 0 is the end of a text, or by class.
    """

    words: dict[bytes, int]  # table number of frequent words
    endings: dict[bytes, int]  # class of the other words, by their last bytes
    counts: np.ndarray  # per table number
    classes: np.ndarray  # per table number
    tokens: np.ndarray  # per class
    distinct: np.ndarray  # per class
    least: int | None  # count from which a word is in the table

    @classmethod
    def build(cls, counts: DataFrame) -> Vocabulary:
        """From the count ``n`` of every ``word``.  Of equally frequent words, the table takes all or none."""
        ends = sum(r.n for r in counts.where(F.col("word") == _END_WORD).collect())
        counts = counts.where(F.col("word") != _END_WORD)
        sizes = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect()
        within = [r.n for r, words in zip(sizes, accumulate(r.words for r in sizes)) if words <= TABLE_WORDS]
        common = counts.where(F.col("n") >= within[-1]).collect() if within else []
        ranked = sorted(((bytes(r.word), r.n) for r in common), key=lambda r: (-r[1], r[0]))
        own = ranked[:OWN_CLASSES]
        ending = F.expr(f"right(hex(word), {2 * ENDING_BYTES})").alias("ending")
        totals = {bytes.fromhex(r.ending): [r.n, r.words]
                  for r in counts.groupBy(ending).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
        for word, n in own:
            totals[word[-ENDING_BYTES:]][0] -= n
            totals[word[-ENDING_BYTES:]][1] -= 1
        usual = sorted(totals, key=lambda e: (-totals[e][0], e))[:ENDING_CLASSES]
        endings = {e: 2 + OWN_CLASSES + i for i, e in enumerate(usual)}
        in_class = np.zeros((CLASSES, 2), np.int64)
        in_class[END] = ends, ends > 0
        in_class[2:2 + len(own)] = [(n, 1) for _, n in own] or 0
        for e, total in totals.items():
            in_class[endings.get(e, OTHER)] += total
        classes = [END, *range(2, 2 + len(own)), *(endings.get(w[-ENDING_BYTES:], OTHER) for w, _ in ranked[OWN_CLASSES:])]
        return cls({w: i + 1 for i, (w, _) in enumerate(ranked)}, endings, np.array([ends, *(n for _, n in ranked)]),
                   np.array(classes, np.uint8), in_class[:, 0], in_class[:, 1], within[-1] if within else None)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Classes of ``words``, table numbers of those in the table, and the words that aren't."""
        found = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        outside = found < 0
        rest = list(compress(words, outside.tolist()))
        classes = self.classes[found]
        classes[outside] = np.fromiter(map(self.endings.get, map(_ENDING, rest), repeat(OTHER)), np.uint8, len(rest))
        return classes, found[~outside], rest


def word_counts(texts: DataFrame) -> DataFrame:
    """How often (``n``) each ``word`` occurs in the column ``text``; the empty word counts the texts."""

    def batch(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for rows in batches:
            counts[_END_WORD] += rows.num_rows
            for text in rows.column(0):
                for words in word_blocks(fold_case(text.as_buffer().to_pybytes())):
                    counts.update(words)
                    if len(counts) >= _ROWS_AT_ONCE:
                        yield batch(counts)
                        counts = Counter()
        yield batch(counts)

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are white-space separated words with A-Z in lower case, then one end.
    Word counts and the recurrent model come from all documents where ``learn``
    holds, and ``n_known`` counts a text's tokens found there.  ``base_score`` is the log10 probability
    of the text by single word counts plus one, ``score`` that by the recurrent
    model.  NULL and empty texts consist of the end.  Repeated rows and NULL ids
    keep their own rows.  Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    table = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                        F.xxhash64(id_col, text).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), text.alias("text"))
    counts = durable(word_counts(table.where("learn")))
    vocabulary = Vocabulary.build(counts)
    held = context.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = held.value
        log_count = np.log10(v.counts + 1)
        for rows in batches:
            texts, rare = [], []
            known, common = np.full(rows.num_rows, int(v.counts[0] > 0)), np.full(rows.num_rows, log_count[0])
            for i, text in enumerate(rows.column(4)):
                parts, outside = [], []
                for words in word_blocks(fold_case(text.as_buffer().to_pybytes())):
                    part, found, rest = v.look_up(words)
                    parts.append(part)
                    known[i] += len(found)
                    common[i] += log_count[found].sum()
                    outside.append(np.fromiter(map(xxhash.xxh64_intdigest, rest, repeat(_HASH_SEED)), np.uint64, len(rest)))
                texts.append(np.concatenate([*parts, np.array([END], np.uint8)]).tobytes())
                rare.append(np.concatenate([*outside, np.zeros(0, np.uint64)]).view(np.int64))
            ends = np.cumsum([0, *map(len, rare)])
            hashes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*rare, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([*rows.columns[:4], pa.array(known), pa.array(common), pa.array(texts, pa.binary()), hashes],
                                             ["row", "id", "key", "learn", "known", "common", "classes", "rare"])

    encoded = durable(table.mapInArrow(
        encode, "row long, id long, key long, learn boolean, known long, common double, classes binary, rare array<long>"))
    size = np.log10(vocabulary.tokens + vocabulary.distinct + 1)
    model = context.broadcast((recurrent.train(encoded.where("learn"), vocabulary.tokens), size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, log_size = model.value
        for rows in batches:
            texts = [np.frombuffer(t.as_buffer(), np.uint8) for t in rows.column(4)]
            by_class = net.log_probability(texts) / np.log(10) - [log_size[t].sum() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:4], pa.array([len(t) for t in texts], pa.int64()), pa.array(by_class, pa.float64())],
                ["row", "id", "known", "common", "n_tokens", "by_class"])

    scored = encoded.select("row", "id", "known", "common", "classes").mapInArrow(
        run, "row long, id long, known long, common double, n_tokens long, by_class double"
    )
    others = counts.where((F.col("word") != _END_WORD) & (F.col("n") < F.lit(vocabulary.least) if vocabulary.least else F.lit(True)))
    rare = (encoded.select("row", F.explode("rare").alias("word"))
            .join(others.select(F.xxhash64("word").alias("word"), "n").hint("shuffle_hash"), "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("a"), F.count("*").alias("b")))
    tokens, types = int(vocabulary.tokens.sum()), int(vocabulary.distinct.sum())
    counted = F.col("common") + F.coalesce("a", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias("doc_id"), "n_tokens", (F.col("known") + F.coalesce("b", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (counted + F.col("by_class")).alias("score"),
    )

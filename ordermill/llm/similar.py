"""Groups of texts that share most of their word shingles, found by MinHash.

Of two texts with similarity s, the smallest hash is equal with probability s.
A bucket is a run of such smallest hashes, and texts that share a bucket are
linked.  At similarity 0.8, fewer than one pair in 10,000 shares no bucket; some
pairs that are less alike are linked too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import durable, fold_case, spare_name, word_blocks
from ordermill.llm.components import connected_components

SHINGLE_WORDS = 5
BUCKETS = 40
BUCKET_HASHES = 7
# So many products at once stay in the processor's cache.
_HASHES_AT_ONCE = 512
_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(0, 1 << 31, (BUCKETS * BUCKET_HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = _RNG.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = _RNG.integers(0, 1 << 63, (BUCKETS, BUCKET_HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_numbers(text: bytes, words: int) -> Iterator[np.ndarray]:
    """A number of 32 bits per run of ``words`` words of ``text``, in arrays of bounded size.

    Words are hashed once and their hashes added up with a factor for each place.
    A text with fewer words is one run; one without words has none.
    """
    tail = np.zeros(0, np.uint64)
    whole = True
    for block in word_blocks(fold_case(text)):
        hashes = np.concatenate([tail, np.fromiter(map(xxhash.xxh3_64_intdigest, block), np.uint64, len(block))])
        runs = len(hashes) - words + 1
        if runs > 0:
            yield (sum(hashes[k:k + runs] * _PLACES[k] for k in range(words)) >> np.uint64(32)).astype(np.uint32)
            whole = False
        tail = hashes[max(runs, 0):]
    if whole and len(tail):
        yield ((tail * _PLACES[:len(tail)]).sum(keepdims=True) >> np.uint64(32)).astype(np.uint32)


def buckets(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The bucket numbers of ``text``; none for a text without words."""
    least = None
    for hashes in shingle_numbers(text, shingle_words):
        for at in range(0, len(hashes), _HASHES_AT_ONCE):
            found = (hashes[at:at + _HASHES_AT_ONCE] * _FACTORS).min(axis=1)
            least = found if least is None else np.minimum(least, found)
    if least is None:
        return np.zeros(0, np.int64)
    least = least.astype(np.uint64)
    return ((least.reshape(BUCKETS, BUCKET_HASHES) * _MIX).sum(axis=1, dtype=np.uint64) + np.arange(BUCKETS, dtype=np.uint64)).view(np.int64)


def with_similar_group(docs: DataFrame, group_col: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a number in ``group_col`` that similar texts share; NULL for texts without words.

    All rows and columns are kept, repeated rows and NULL ids included; equal texts
    share a group.  An empty table stays empty.
    """
    own, linked, root = (spare_name(docs, c) for c in ("_own", "_node", "_root"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [buckets(t.as_buffer().to_pybytes()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["node", "buckets"])

    def node(text: Column) -> Column:
        return F.when(text.rlike(r"[^\x20\x09-\x0d]"), F.xxhash64(text))

    text = F.col(text_col).cast("string")
    marked = durable(docs.select(node(text).alias("node"), text.alias("text")).where("node is not null")
                     .mapInArrow(run, "node long, buckets array<long>"))
    entries = marked.select("node", F.explode("buckets").alias("bucket"))
    # Stored first: Spark splits a bucket of very many texts in the join only then.
    shared = durable(entries.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                     .where("first < last").select("bucket", "first"))
    links = entries.join(shared, "bucket").where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    roots = durable(connected_components(links.distinct())
                    .groupBy(F.col("node").alias(linked)).agg(F.min("root").alias(root)))
    return docs.withColumn(own, node(text)).join(roots, F.col(own) == F.col(linked), "left").select(
        *docs.columns, F.coalesce(root, own).alias(group_col)
    )

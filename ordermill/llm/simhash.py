"""Near-duplicate groups of documents by SimHash fingerprints and pivot distance tables.

A fingerprint sums up a text's word shingles in 64 bits, and documents whose
fingerprints differ in a few bits are linked.  Three steps keep that exact
without comparing all pairs:

* Equal fingerprints collapse to one node first, so a text copied a million
  times costs one node.
* Fingerprints within ``max_bits`` differ in at most that many of the
  ``max_bits * 2`` bit blocks, so they share all bits of some half of the
  blocks.  Each half is one bucket key.
* Inside a bucket, a table of Hamming distances to fixed reference
  fingerprints rules out most pairs: two fingerprints within ``max_bits`` have
  distances to any reference that differ by at most ``max_bits``.  Survivors are
  compared bit by bit.  A search from node to node emits a spanning tree of each
  bucket's links, never all its pairs.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import durable, fold_case, spare_name, text_table, word_blocks
from ordermill.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Reference fingerprints of the distance tables.
PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 16, dtype=np.uint64)
_LANES = np.uint64(0x0101010101010101)
_HASHES_AT_ONCE = 1 << 18


def shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """XXH64 of each word shingle of ``text``, in arrays of bounded size.

    A text with fewer words is one shingle; one without words has none.
    """
    tail: list[bytes] = []
    hashed = False
    for words in word_blocks(fold_case(text)):
        words = tail + words
        if len(words) >= shingle_words:
            shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))
            yield np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
            hashed = True
        tail = words[len(words) - shingle_words + 1:] if len(words) >= shingle_words else words
    if tail and not hashed:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(tail), HASH_SEED)], np.uint64)


def _bit_counts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many hashes have each of the 64 bits set, per run of at most 255 hashes beginning at ``starts``."""
    counts = np.empty((len(starts), 8, 8), np.uint8)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        counts[:, :, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8)
    return counts.reshape(-1, 64)


def fingerprints(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash fingerprints: a bit is set where over half of the text's shingle hashes set it."""
    ones = np.zeros((len(texts), 64), np.int64)
    total = np.zeros(len(texts), np.int64)
    waiting: list[np.ndarray] = []
    owners: list[int] = []

    def count() -> None:
        if not waiting:
            return
        sizes = np.array([len(x) for x in waiting])
        begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        starts = np.concatenate([np.arange(b, b + n, 255) for b, n in zip(begins, sizes)])
        owner = np.repeat(np.array(owners), -(-sizes // 255))
        np.add.at(ones, owner, _bit_counts(np.concatenate(waiting), starts).astype(np.int64))
        np.add.at(total, np.array(owners), sizes)
        waiting.clear()
        owners.clear()

    held = 0
    for i, text in enumerate(texts):
        for hashes in shingle_hashes(text, shingle_words):
            waiting.append(hashes)
            owners.append(i)
            held += len(hashes)
            if held >= _HASHES_AT_ONCE:
                count()
                held = 0
    count()
    bits = (2 * ones > total[:, None]).astype(np.uint64)
    return (bits << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def with_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row (``id``, ``fp``) per document; ``fp`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                fingerprints(batch.column(1).slice(at, 256).cast(pa.binary()).to_pylist(), shingle_words)
                for at in range(0, batch.num_rows, 256)
            ]
            fps = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    return text_table(docs, id_col, text_col).mapInArrow(run, "id long, fp long")


def bucket_masks(max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree on all bits of at least one."""
    blocks = max(2 * max_bits, 2)
    edges = [64 * k // blocks for k in range(blocks + 1)]
    block = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, blocks - max_bits)]


def tree_links(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` do; at most one per fingerprint."""
    table = np.bitwise_count(fps[:, None] ^ PIVOTS).astype(np.int16)
    order = np.argsort(table[:, 0], kind="stable")
    fps, table = fps[order], table[order]
    rest = np.arange(len(fps))
    parents, children = [], []
    queue: deque[int] = deque()
    while len(rest):
        if not queue:
            queue.append(int(rest[0]))
            rest = rest[1:]
        i = queue.popleft()
        near = table[rest, 0]
        lo = np.searchsorted(near, table[i, 0] - max_bits, "left")
        hi = np.searchsorted(near, table[i, 0] + max_bits, "right")
        window = rest[lo:hi]
        window = window[np.abs(table[window] - table[i]).max(axis=1, initial=0) <= max_bits]
        found = window[np.bitwise_count(fps[window] ^ fps[i]) <= max_bits]
        if len(found):
            parents.append(np.full(len(found), fps[i], np.uint64))
            children.append(fps[found])
            queue.extend(found.tolist())
            keep = np.ones(len(rest), bool)
            keep[np.searchsorted(rest, found)] = False
            rest = rest[keep]
    if not parents:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return np.concatenate(parents), np.concatenate(children)


def _bucket_links(max_bits: int):
    """A function over rows (key, fp) sorted by key that yields each bucket's links."""

    def batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys = np.zeros(0, np.int64)
        held: list[np.ndarray] = []  # the last bucket so far, which the next batch may continue

        def finish(fps: np.ndarray) -> Iterator[pa.RecordBatch]:
            if len(fps) > 1:
                yield batch(*tree_links(np.unique(fps), max_bits))

        for rows in batches:
            if not rows.num_rows:
                continue
            keys = rows.column(0).to_numpy(zero_copy_only=False)
            fps = rows.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            starts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
            if len(held_keys) and held_keys[0] != keys[0]:
                yield from finish(np.concatenate(held))
                held = []
            if len(starts) == 1:
                held.append(fps)
                held_keys = keys[-1:]
                continue
            yield from finish(np.concatenate([*held, fps[: starts[1]]]))
            sizes = np.diff(starts[1:])
            pairs = starts[1:-1][sizes == 2]
            x, y = fps[pairs], fps[pairs + 1]
            close = np.bitwise_count(x ^ y) <= max_bits
            yield batch(x[close], y[close])
            for start, size in zip(starts[1:-1][sizes > 2], sizes[sizes > 2]):
                yield from finish(fps[start:start + size])
            held, held_keys = [fps[starts[-1]:]], keys[-1:]
        if held:
            yield from finish(np.concatenate(held))

    return run


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that join what all pairs within ``max_bits`` join."""
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
                     for k, m in enumerate(bucket_masks(max_bits))))
    buckets = fps.select(F.explode(keys).alias("key"), "fp").repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(_bucket_links(max_bits), "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between documents
    whose fingerprints differ in at most ``max_bits`` bits.  NULL and empty
    texts have fingerprint zero and are linked like any other; so does a text of
    white space only.  A row with a NULL id links others but offers no id.
    Repeated rows and ids give one row each.  Other input columns are ignored.
    """
    marked = durable(with_fingerprints(docs, id_col, text_col, shingle_words))
    nodes = marked.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(nodes.select("fp"), max_bits))
    rooted = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with a single row of each near-duplicate group; the others go.

    Rows are told apart by id and text, and of repeated rows one counts.  All
    empty texts are one group.
    """
    key = F.xxhash64(id_col, text_col)
    groups = near_duplicate_groups(docs.select(key.alias("_id"), F.col(text_col).alias("_text")), "_id", "_text",
                                   shingle_words, max_bits)
    of_row = spare_name(docs, "_key")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(of_row)).distinct()
    return docs.withColumn(of_row, key).join(kept, of_row, "left_semi").dropDuplicates([of_row]).select(docs.columns)

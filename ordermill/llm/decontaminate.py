"""Benchmark items hidden inside training documents, found by MinHash sketches and verified exactly.

A test item is short and a document may be very long, so their similarity says
little; what counts is containment, the share of the item's word shingles that
the document holds.  Each item keeps a sketch of its smallest shingle hashes,
sized by the item's size class so that a document with enough of the item must
hold some of the sketch.  Documents are scanned for sketch hashes, and only
those with enough of them are compared shingle by shingle.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import broadcast_if_small, durable, spare_name, text_table, word_blocks

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Items are searched in blocks of about this many characters, which bounds what each task holds.
BLOCK_CHARS = 8_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
# ASCII punctuation separates words.
_TO_SPACE = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def _words(text: str) -> Iterator[list[bytes]]:
    return word_blocks(text.lower().encode("utf-8", "replace").translate(_TO_SPACE))


def _shingle_runs(text: str, shingle_words: int) -> Iterator[list[bytes]]:
    """Word lists that together hold every shingle of ``text`` once; a shorter text is one list."""
    tail: list[bytes] = []
    whole = True
    for words in _words(text):
        words = tail + words
        if len(words) >= shingle_words:
            yield words
            whole = False
            tail = words[len(words) - shingle_words + 1:]
        else:
            tail = words
    if tail and whole:
        yield tail


def _shingles(words: list[bytes], shingle_words: int) -> Iterator[bytes]:
    if len(words) < shingle_words:
        return iter([b" ".join(words)])
    return map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))


def _hashes(words: list[bytes], shingle_words: int) -> np.ndarray:
    """A 64-bit hash of each shingle of a word list, mixed so that its order is random."""
    each = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)
    n = min(shingle_words, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = total * _FACTOR + each[k:k + len(total)]
    total ^= total >> np.uint64(29)
    total *= _FACTOR
    return total ^ (total >> np.uint64(32))


def shingle_set(text: str, shingle_words: int = SHINGLE_WORDS) -> set[bytes]:
    return {s for words in _shingle_runs(text, shingle_words) for s in _shingles(words, shingle_words)}


@dataclass(frozen=True)
class ItemIndex:
    """Sketches and exact shingles of a block of benchmark items."""

    ids: list[int | None]
    shingles: list[frozenset[bytes]]
    required: list[int]  # sketch hashes a document must hold to be compared with the item
    sketch: np.ndarray  # all sketch hashes, sorted
    owners: list[list[int]]  # the items that each sketch hash belongs to
    shingle_words: int
    min_containment: float

    @classmethod
    def build(cls, items: list[tuple[int | None, str]], shingle_words: int, min_containment: float) -> ItemIndex:
        """Index ``items``; those without words can't be contained and are left out."""
        ids, exact, required = [], [], []
        owners = defaultdict(list)
        for item_id, text in items:
            own = frozenset(shingle_set(text, shingle_words))
            if not own:
                continue
            hashes = np.unique(np.concatenate([_hashes(w, shingle_words) for w in _shingle_runs(text, shingle_words)]))
            missing = len(own) - ceil(min_containment * len(own) - 1e-9)
            # All items of a size class have as many hashes as its largest item needs.
            class_top = (1 << len(own).bit_length()) - 1
            sketch = hashes[: class_top - ceil(min_containment * class_top - 1e-9) + 1]
            for h in sketch.tolist():
                owners[h].append(len(ids))
            ids.append(item_id)
            exact.append(own)
            required.append(max(1, len(sketch) - missing))
        keys = sorted(owners)
        return cls(ids, exact, required, np.array(keys, np.uint64), [owners[k] for k in keys], shingle_words, min_containment)

    def searcher(self):
        """A function giving (item number, shared shingles) of each item that a text contains."""
        shift = np.uint64(64 - _FILTER_BITS)
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[self.sketch >> shift] = True

        def search(text: str) -> list[tuple[int, int]]:
            hit: set[int] = set()
            for words in _shingle_runs(text, self.shingle_words):
                hashes = _hashes(words, self.shingle_words)
                hashes = hashes[maybe[hashes >> shift]]
                if len(hashes):
                    at = np.minimum(np.searchsorted(self.sketch, hashes), len(self.sketch) - 1)
                    hit.update(at[self.sketch[at] == hashes].tolist())
            held: dict[int, int] = defaultdict(int)
            for h in hit:
                for item in self.owners[h]:
                    held[item] += 1
            likely = [i for i, n in held.items() if n >= self.required[i]]
            if not likely:
                return []
            wanted = frozenset().union(*(self.shingles[i] for i in likely))
            shared: set[bytes] = set()
            for words in _shingle_runs(text, self.shingle_words):
                shared.update(wanted.intersection(_shingles(words, self.shingle_words)))
            counts = ((i, len(self.shingles[i] & shared)) for i in sorted(likely))
            return [(i, n) for i, n in counts if n >= self.min_containment * len(self.shingles[i]) - 1e-9]

        return search


def _blocks(items: DataFrame) -> list[DataFrame]:
    """``items`` (id, text) in disjoint parts of about ``BLOCK_CHARS`` characters each."""
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = -(-chars // BLOCK_CHARS)
    return [items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == k) for k in range(parts)]


def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """One row per document and benchmark item it contains: ``doc_id``, ``item_id``, ``containment`` and ``shared``.

    Words are compared in lower case and without ASCII punctuation.  A text of
    fewer than ``shingle_words`` words is a single shingle, so such an item only
    matches a document that says just the same.  Items and documents without
    words, NULL texts included, never match.  Repeated rows match each by
    themselves; NULL ids are kept.  The benchmark may have any size: it is
    searched in blocks, each in one scan of the documents.
    """
    schema = "doc_id long, item_id long, containment double, shared long"
    items = text_table(benchmark, item_id_col, item_text_col).where("text <> ''")
    table = text_table(docs, id_col, text_col)
    found = None
    for block in _blocks(items):
        rows = sorted(((r.id, r.text) for r in block.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        held = docs.sparkSession.sparkContext.broadcast(ItemIndex.build(rows, shingle_words, min_containment))

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            index = held.value
            search = index.searcher()
            for batch in batches:
                rows = [
                    (doc_id.as_py(), index.ids[i], n / len(index.shingles[i]), n)
                    for doc_id, text in zip(*batch.columns)
                    for i, n in (search(text.as_py()) if len(index.ids) else ())
                ]
                columns = list(zip(*rows)) or [[]] * 4
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "containment", "shared"]
                )

        part = table.mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; clean rows stay as they are.

    Rows are told apart by id and text, so a clean row is kept even where
    another row has the same id.
    """
    key, of_row = F.xxhash64(id_col, text_col), spare_name(docs, "_key")
    keyed = docs.select(key.alias("_key"), F.col(text_col).alias("text"))
    bad = durable(contained_items(keyed, benchmark, id_col="_key").select(F.col("doc_id").alias(of_row)).distinct())
    return docs.join(broadcast_if_small(bad), key == F.col(of_row), "left_anti")

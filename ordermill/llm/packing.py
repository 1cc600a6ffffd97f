"""Documents packed into training sequences by best fit, with sources and copies kept apart.

Each sequence takes at most one document of a source and one of a group of
copies, so that no sequence repeats itself.  Open sequences ("bins") are kept in
order of the room they have left.  A document goes to the tightest bin that it
fits: the search starts at the first bin with enough room and moves on to
roomier ones until the bin's source and copy bitmaps are free of the document's
bits.  Documents longer than a sequence are cut first and lose no word.

Every text is shuffled once, to a task that packs a cross-section of all
documents in windows.  The roomiest sequences of a window stay open for the next one.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY_TOKENS = 2_048
# A task packs documents in windows of this many rows or characters, whichever comes first.
WINDOW_ROWS = 4_096
WINDOW_CHARS = 32_000_000
# At most this share of a window stays open for the next one.
OPEN_SHARE = 4
# Tokens are runs of non-space characters; an end mark takes one more place.
_TOKEN = re.compile(r"[^\x20\x09-\x0d]+")


@dataclass
class Piece:
    """A slice of a document's text: ``start`` and ``end`` are code points, ``tokens`` counts the end mark too."""

    doc: int
    start: int
    end: int
    tokens: int


@dataclass
class Bin:
    """An open sequence with the source and copy bits of what it holds."""

    room: int
    sources: int = 0
    copies: int = 0
    pieces: list[Piece] = field(default_factory=list)


def cut(doc: int, text: str, capacity: int) -> list[Piece]:
    """``text`` in pieces of at most ``capacity`` tokens that together are the whole text."""
    most = capacity - 1
    n = len(text.split()) if text.isascii() else sum(1 for _ in _TOKEN.finditer(text))
    if n <= most:
        return [Piece(doc, 0, len(text), n + 1)]
    starts = [m.start() for k, m in enumerate(_TOKEN.finditer(text)) if k % most == 0]
    starts[0] = 0
    ends = [*starts[1:], len(text)]
    return [Piece(doc, a, b, min(most, n - k * most) + 1) for k, (a, b) in enumerate(zip(starts, ends))]


def best_fit(pieces: list[Piece], sources: list[int], copies: list[int], capacity: int) -> list[Bin]:
    """Pack ``pieces``, longest first; ``sources`` and ``copies`` hold each document's bit or 0."""
    bins: list[Bin] = []
    by_room: list[tuple[int, int]] = []
    for piece in sorted(pieces, key=lambda p: (-p.tokens, p.doc, p.start)):
        source, copy = sources[piece.doc], copies[piece.doc]
        at = bisect_left(by_room, (piece.tokens, -1))
        while at < len(by_room):
            found = bins[by_room[at][1]]
            if not (found.sources & source or found.copies & copy):
                number = by_room.pop(at)[1]
                break
            at += 1
        else:
            found, number = Bin(capacity), len(bins)
            bins.append(found)
        found.pieces.append(piece)
        found.room -= piece.tokens
        found.sources |= source
        found.copies |= copy
        if found.room:
            insort(by_room, (found.room, number))
    return bins


def _bits(sets: list[list], shared_only: bool) -> list[int]:
    """Each unit's keys as a bitmap, one bit per distinct key; with ``shared_only``, keys that occur once get none."""
    counts = Counter(k for keys in sets for k in keys)
    number = {k: i for i, k in enumerate(k for k, n in counts.items() if n > 1 or not shared_only)}
    return [reduce(or_, (1 << number[k] for k in keys if k in number), 0) for keys in sets]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of ``batches`` (id, text and others) in lists of bounded length and size."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            rows.append(tuple(v.as_py() for v in row))
            size += len(rows[-1][1])
            if len(rows) >= WINDOW_ROWS or size >= WINDOW_CHARS:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


@dataclass
class Unit:
    """What is packed as a whole: a piece of a document, or a sequence left open by the window before."""

    tokens: int
    sources: list[str]
    copies: list[str | bytes]
    pieces: list[dict]

    def chars(self) -> int:
        return sum(len(p["text"]) for p in self.pieces)


def _units(rows: list[tuple], own_groups: bool, capacity: int) -> Iterator[Unit]:
    """The pieces of documents given as id, text, source and group of copies."""
    for doc_id, text, source, group in rows:
        if own_groups and text:
            group = xxhash.xxh3_128_digest(b" ".join(text.lower().encode("utf-8", "replace").split()))
        for p in cut(0, text, capacity):
            piece = {"doc_id": doc_id, "start": p.start, "end": p.end, "n_tokens": p.tokens, "text": text[p.start:p.end]}
            yield Unit(p.tokens, [] if source is None else [source], [] if group is None else [group], [piece])


def _packed(units: list[Unit], capacity: int) -> list[Unit]:
    """Sequences made of ``units`` by best fit, the roomiest last."""
    bins = best_fit(
        [Piece(i, 0, 0, u.tokens) for i, u in enumerate(units)],
        _bits([u.sources for u in units], shared_only=False), _bits([u.copies for u in units], shared_only=True), capacity,
    )
    held = [(b, [units[p.doc] for p in b.pieces]) for b in sorted(bins, key=lambda b: b.room)]
    return [
        Unit(capacity - b.room, *([x for u in own for x in getattr(u, name)] for name in ("sources", "copies", "pieces")))
        for b, own in held
    ]


def _still_open(sequences: list[Unit], capacity: int) -> int:
    """How many sequences at the end of the list stay open: those with room, within the share of a window."""
    count, size = 0, 0
    for s in reversed(sequences):
        size += s.chars()
        if s.tokens == capacity or count >= WINDOW_ROWS // OPEN_SHARE or size > WINDOW_CHARS // OPEN_SHARE:
            break
        count += 1
    return count


PACKED = pa.schema([
    ("sequence_id", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.int32()),
    ("pieces", pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("n_tokens", pa.int32()), ("text", pa.string())]))),
])
PACKED_COLUMNS = (
    "sequence_id string, doc_ids array<long>, n_tokens int, "
    "pieces array<struct<doc_id: long, start: long, end: long, n_tokens: int, text: string>>"
)


def row_key(id_col: str, text_col: str) -> Column:
    """A number that tells rows apart by id and text."""
    return F.xxhash64(F.col(id_col).cast("long"), F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source: Column | None = None,
    copies: Column | DataFrame | None = None,
    capacity: int = CAPACITY_TOKENS,
) -> DataFrame:
    """One row per training sequence: ``sequence_id``, ``doc_ids``, ``n_tokens`` and ``pieces``.

    A piece holds its document's id, the text slice, the slice's place in the
    document and its tokens with the end mark.  No two pieces of a sequence share
    a ``source`` (default: the column of that name; NULL conflicts with none) or
    a group of ``copies`` (default: the same words but for case), given as a column or as a
    table with one ``copies`` per ``row_key``, which moves no text.  All pieces of a
    long document but its last fill a sequence each.

    Rows are dealt out and ordered by a hash of id and text, so that files ordered
    by source pack as well as others, and memory is bounded by windows.  NULL and empty texts take one place.  Repeated rows are copies of
    each other, and NULL ids are kept.
    """
    table = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        (F.col("source") if source is None else source).cast("string").alias("source"),
        (copies if isinstance(copies, Column) else F.lit(None)).cast("string").alias("copies"),
        row_key(id_col, text_col).alias("row_key"),
    ).repartition("row_key")
    if isinstance(copies, DataFrame):
        table = table.drop("copies").join(copies.select("row_key", F.col("copies").cast("string")), "row_key", "left")
    table = table.sortWithinPartitions("row_key", "source", "copies").select("id", "text", "source", "copies")
    own_groups = copies is None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, written = TaskContext.get().partitionId(), 0

        def batch(sequences: list[Unit]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([
                {"sequence_id": f"{task}-{written + k}", "doc_ids": [p["doc_id"] for p in s.pieces], "n_tokens": s.tokens, "pieces": s.pieces}
                for k, s in enumerate(sequences)
            ], schema=PACKED)

        waiting: list[Unit] = []
        for rows in _windows(batches):
            sequences = _packed([*_units(rows, own_groups, capacity), *waiting], capacity)
            done = len(sequences) - _still_open(sequences, capacity)
            waiting = sequences[done:]
            for at in range(0, done, 512):
                yield batch(part := sequences[at:min(at + 512, done)])
                written += len(part)
        if waiting:
            yield batch(waiting)

    return table.mapInArrow(run, PACKED_COLUMNS)

"""Helpers the corpus operators share: durable intermediate results and word splitting."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.session import NoSharedStorage, checkpoint_dir

# White space that separates words: space, tab, line feed, vertical tab, form
# feed and carriage return.  ``bytes.split()`` splits on exactly these.
_SPACE = re.compile(rb"[\x20\x09-\x0d]")
WORD_BLOCK_BYTES = 1 << 20


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor reaches, from ``spark.checkpoint.dir``.

    Where the session names none (a single machine), a new temporary folder
    becomes the session's checkpoint folder.
    """
    try:
        return checkpoint_dir(spark)
    except NoSharedStorage:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
            current = spark.sparkContext.getCheckpointDir()
        return current.rstrip("/")


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_table(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``id`` (long) and ``text`` (string, NULL read as empty) and nothing else."""
    return df.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )


def word_blocks(text: bytes, block_bytes: int = WORD_BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The white-space separated words of ``text`` in lists that each cover about ``block_bytes``.

    A very long text is never held as one list of words.
    """
    start, size = 0, len(text)
    while start < size:
        end = start + block_bytes
        if end < size:
            cut = _SPACE.search(text, end)
            end = cut.start() if cut else size
        words = text[start:end].split()
        if words:
            yield words
        start = end


def fold_case(text: bytes) -> bytes:
    """Lower-case A-Z in UTF-8 text; other letters stay."""
    return text.lower()


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for a broadcast join where it has at most ``max_rows`` narrow rows; else Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= max_rows else df

"""Exact top-k search by inner product with norm buckets.

A product is at most the product of both lengths, so a query that already has
k good results can skip all vectors shorter than its threshold allows.  Vectors
are ordered by length over the whole table and handled in buckets of similar
length.  In each bucket, a query's threshold turns into the least cosine a vector needs:

* above 1, the bucket is skipped for that query;
* where most queries need a high cosine, a vector's value in such a query's
  strongest coordinate must lie in a narrow range, and only vectors inside it are
  multiplied out;
* for all other queries the whole bucket is.

Queries are answered in blocks.  A block first meets the longest vectors, whose
products give every task the thresholds to start from.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ordermill.llm.common import durable, shared_dir

SCALE = 1024
# Queries are answered in blocks of at most about this many, each in one scan of all vectors.
BLOCK_QUERIES = 8_192
BUCKET_VECTORS = 1_024
COORDINATE_COSINE = 0.8
# So many of the longest vectors give the first thresholds.
FIRST_VECTORS = 4_096
# Sums of integer products are exact in double precision below this.
_EXACT = 2.0**53


def scaled(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v``, each component as the integer ``floor(1024 * x)``; unusable rows are left out."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * SCALE)).alias("v")
    )


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """A list column as int64 rows of at least ``width`` components; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    result = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    result[np.arange(result.shape[1]) < sizes[:, None]] = values
    return result


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    largest = np.linalg.norm(a.astype(float), axis=1).max(initial=0) * np.linalg.norm(b.astype(float), axis=1).max(initial=0)
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < _EXACT else a @ b.T


class Search:
    """Best results so far of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.linalg.norm(queries.astype(float), axis=1)
        self.unit = queries / np.maximum(self.norms, 1e-300)[:, None]
        self.strongest = np.abs(self.unit).argmax(axis=1) if queries.shape[1] else np.zeros(len(ids), np.int64)
        self.found = np.zeros((0, 3), np.int64)  # query number, vector id, score
        self.least = np.full(len(ids), np.iinfo(np.int64).min)  # score of the k-th result

    def keep_best(self, rows: np.ndarray) -> None:
        rows = np.concatenate([self.found, rows])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], rows[:, 0], "left")
        rank = np.arange(len(rows)) - first
        self.found = rows[rank < self.k]
        last = rows[rank == self.k - 1]
        self.least[last[:, 0]] = np.maximum(self.least[last[:, 0]], last[:, 2])

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in candidate ``vectors``, longest first."""
        norms = np.linalg.norm(vectors.astype(float), axis=1)
        order = np.argsort(-norms, kind="stable")
        for at in range(0, len(order), BUCKET_VECTORS):
            bucket = order[at:at + BUCKET_VECTORS]
            reach = self.norms * norms[bucket[0]]
            cosine = self.least / np.maximum(reach, 1e-300)
            active = np.flatnonzero((cosine <= 1 + 1e-9) | (self.least <= 0))
            narrow = cosine[active] >= COORDINATE_COSINE
            if 2 * narrow.sum() <= len(active):
                narrow[:] = False
            if narrow.any():
                self.keep_best(self._by_coordinate(active[narrow], cosine[active[narrow]], ids[bucket], vectors[bucket], norms[bucket]))
            if not narrow.all():
                self.keep_best(self._all(active[~narrow], ids[bucket], vectors[bucket]))

    def _rows(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        good = (scores >= self.least[query]) & (ids != self.ids[query])
        return np.stack([query[good], ids[good], scores[good]], axis=1)

    def _all(self, active, ids, vectors) -> np.ndarray:
        scores = products(self.queries[active], vectors)
        q, c = np.nonzero(scores >= self.least[active][:, None])
        return self._rows(active[q], ids[c], scores[q, c])

    def _by_coordinate(self, active, cosine, ids, vectors, norms) -> np.ndarray:
        unit = vectors / np.maximum(norms, 1e-300)[:, None]
        t = np.minimum(cosine, 1)
        focus = self.strongest[active]
        own = self.unit[active, focus]
        spread = np.sqrt((1 - t**2) * np.maximum(1 - own**2, 0)) + 1e-6
        # A cosine of at least t keeps the coordinate above this, or below it for negative ones.
        side = np.where(own < 0, -1.0, 1.0)
        least = side * own * t - spread
        q, c = np.nonzero((unit[:, focus] * side >= least).T)
        scores = np.concatenate([
            np.einsum("ij,ij->i", self.queries[active[q[i:i + 65_536]]], vectors[c[i:i + 65_536]])
            for i in range(0, len(q), 65_536)
        ]) if len(q) else np.zeros(0, np.int64)
        return self._rows(active[q], ids[c], scores)


FOUND_SCHEMA = "query_id long, vec_id long, score long"


def _search(rows: DataFrame, search: Search) -> DataFrame:
    """The best results that each task finds in its part of ``rows`` for the queries of ``search``, from its thresholds on."""
    held = rows.sparkSession.sparkContext.broadcast((search.ids, search.queries, search.least, search.k))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked, least, k = held.value
        search = Search(ids, asked, k)
        search.least = least.copy()
        for batch in batches:
            if batch.num_rows:
                found = matrix(batch.column(1), asked.shape[1])
                search.add(batch.column(0).to_numpy(), found[:, :asked.shape[1]])
        if len(search.found):
            q, v, s = search.found.T
            yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(v), pa.array(s)], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, FOUND_SCHEMA)


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are scaled to integers first, so scores are exact.  Every row is a
    candidate for every query of another id; ties go to the smaller id.  Rows with
    a NULL id, a NULL vector or a component that is NULL or not finite take no
    part.  Shorter vectors count as ending in zeros.  Repeated rows are candidates
    each; of several queries with one id the smallest vector asks.  Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = scaled(vectors, id_col, vector_col)
    # The id keeps many vectors of one length apart.
    rows = durable(rows.withColumn("length", length).repartitionByRange(F.desc("length"), "id").drop("length"))
    longest = rows.withColumn("length", length).orderBy(F.desc("length")).limit(FIRST_VECTORS).drop("length")
    queries = durable(scaled(vectors.where(is_query), id_col, vector_col).groupBy("id").agg(F.min("v").alias("v")))
    blocks = -(-queries.count() // BLOCK_QUERIES)
    folder = f"{shared_dir(spark)}/top-products-{uuid.uuid4()}"
    spark.createDataFrame([], FOUND_SCHEMA).write.parquet(folder)
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if chosen.num_rows:
            search = Search(chosen.column("id").to_numpy(), matrix(chosen.column("v").combine_chunks()), k)
            first = _search(longest, search).toArrow()
            place = {query: n for n, query in enumerate(search.ids.tolist())}
            found = [np.array([place[q] for q in first.column(0).to_pylist()], np.int64), *(first.column(c).to_numpy() for c in (1, 2))]
            search.keep_best(np.stack(found, axis=1))
            _search(rows, search).write.mode("append").parquet(folder)
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        spark.read.schema(FOUND_SCHEMA).parquet(folder).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

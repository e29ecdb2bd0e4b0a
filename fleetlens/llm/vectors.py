"""Exact nearest vectors by inner product, through approximations of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 16
BLOCK_QUERIES = 4096
_SLICE = 2048


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, one pair per vector length."""
    ids, vectors = batch.column("vec_id").to_numpy(zero_copy_only=False), batch.column("vector")
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values, starts = vectors.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(lengths)))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield ids[rows], values[starts[rows][:, None] + np.arange(length)]


class _Best:
    """The best ``k`` of each query so far; equal scores rank by the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.found: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Scans the cells of ``vectors`` for bounds on their scores, then reads exact vectors, highest bound first."""
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        width = np.where(high > low, (high - low) / CELLS, 1.0)
        cell = np.minimum((vectors - low) // width, CELLS - 1)
        floor = low + cell * width
        positive = np.maximum(self.vectors, 0)
        above = floor @ self.vectors.T + (positive @ width) * (1 + 1e-9) + 1e-6 * (1 + np.abs(self.vectors).sum(axis=1) * max(np.abs(vectors).max(initial=0), 1) * 1e-6)
        for q in np.flatnonzero((above >= self.least).any(axis=0)):
            rows = np.flatnonzero(above[:, q] >= self.least[q])
            rows = rows[ids[rows] != self.ids[q]]
            rows = rows[np.argsort(-above[rows, q], kind="stable")]
            step = 4 * self.k
            for start in range(0, len(rows), step):
                if above[rows[start], q] < self.least[q]:
                    break
                near = rows[start : start + step]
                merged = self.found[q] + list(zip((-(vectors[near] @ self.vectors[q])).tolist(), ids[near].tolist(), strict=True))
                self.found[q] = sorted(merged)[: self.k]
                if len(self.found[q]) == self.k:
                    self.least[q] = -self.found[q][-1][0]


def exact_neighbours(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (array of double). Each task scans a grid of cells per slice of vectors:
    a vector's cell bounds its score from above, and exact vectors are read in the order of that bound until the
    k-th best is certain. Ties go to the smaller id. Queries are taken in blocks against all vectors. Null ids, null
    vectors and vectors with null or non-finite components take no part; vectors of different lengths don't
    meet. Rows that repeat an id are not their own neighbours; as queries they count once.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector")).where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    queries = usable.where(is_query).dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    found = None
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks().to_batches()
        shared = spark.sparkContext.broadcast([pair for batch in chosen for pair in _matrices(batch)])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = [_Best(ids, rows, k) for ids, rows in shared.value]
            for batch in batches:
                for ids, rows in _matrices(batch):
                    for own in best:
                        if own.vectors.shape[1] == rows.shape[1]:
                            for start in range(0, len(ids), _SLICE):
                                own.add(ids[start : start + _SLICE], rows[start : start + _SLICE])
            rows = [(int(q), i, -s) for own in best for q, found in zip(own.ids, own.found, strict=True) for s, i in found]
            for start in range(0, len(rows), 10_000):
                ids, others, scores = zip(*rows[start : start + 10_000], strict=True)
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(others, pa.int64()), pa.array(scores, pa.float64())], names=["query_id", "vec_id", "score"])

        part = usable.mapInArrow(run, "query_id long, vec_id long, score double")
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

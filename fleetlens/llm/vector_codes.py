"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry of a learned codebook.

Components become integers, so that results don't depend on the order of sums. To find nearest entries, the distinct parts
of a batch are sorted, which makes them the leaves of a trie with a level for each dimension. Going down the trie depth
first, the distances of a common prefix to all entries are summed once and shared by every part below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4

#: Trie nodes whose distance vectors are computed together; a level holds no more of them at a time.
NODES = 512


@dataclass(frozen=True)
class Codebooks:
    """Entries as integers: ``entries[part, number, position]``."""

    entries: np.ndarray

    def components(self) -> list[int]:
        return self.entries.ravel().tolist()


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``parts`` the number of the nearest entry and its squared distance; ties go to the lower number.

    ``parts`` are distinct rows sorted so that rows with a common prefix stand together.
    """
    count, width = parts.shape
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 4 * largest * largest * width >= 1 << 63:
        raise OverflowError("vector components are too large for exact distances")
    kind = np.int32 if 4 * largest * largest * width < 1 << 31 else np.int64
    columns, values = np.ascontiguousarray(entries.T, dtype=kind), np.ascontiguousarray(parts.T, dtype=kind)
    # The level at which each row leaves the path of the row before it.
    leaves_at = np.zeros(count, dtype=np.int64)
    leaves_at[1:] = (parts[1:] != parts[:-1]).argmax(axis=1)
    number, distance = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64)

    def descend(level: int, above: np.ndarray, sums: np.ndarray, stop: int) -> None:
        """Visits all nodes below those that start at rows ``above`` and have distance vectors ``sums``."""
        nodes = above[0] + np.flatnonzero(leaves_at[above[0] : stop] <= level)
        if nodes[0] != above[0]:
            nodes = np.concatenate((above[:1], nodes))
        parents = np.searchsorted(above, nodes, "right") - 1
        for start in range(0, len(nodes), NODES):
            own = nodes[start : start + NODES]
            step = values[level][own][:, None] - columns[level]
            step *= step
            step += sums[parents[start : start + NODES]]
            if level == width - 1:
                number[own] = step.argmin(axis=1)
                distance[own] = step[np.arange(len(own)), number[own]]
            else:
                descend(level + 1, own, step, int(nodes[start + NODES]) if start + NODES < len(nodes) else stop)

    if count and width:
        descend(0, np.zeros(1, dtype=np.int64), np.zeros((1, len(entries)), dtype=kind), count)
    return number, distance


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows with common prefixes together, the distinct row of each given one, and how often each occurs."""
    rows = np.ascontiguousarray(parts.astype(">i8")).view(f"V{8 * parts.shape[1]}").ravel()
    order = np.argsort(rows, kind="stable")
    ordered = parts[order]
    new = np.ones(len(parts), dtype=bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    group = np.empty(len(parts), dtype=np.int64)
    group[order] = np.cumsum(new) - 1
    return ordered[new], group, np.bincount(group)


def _integers(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a vector of ``length`` finite components, and the vectors' components as integers."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.maximum(lengths, 0))
    rows = np.flatnonzero(lengths == length)
    values = column.flatten().to_numpy(zero_copy_only=False)[(ends[rows] - length)[:, None] + np.arange(length)]
    usable = np.isfinite(values).all(axis=1)
    return rows[usable], np.floor(SCALE * values[usable]).astype(np.int64)


def _sums(books: Codebooks):
    """Per part and entry, the number and the sum of the parts of this task that are nearest to it."""
    parts, entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, sums = np.zeros((parts, entries), dtype=np.int64), np.zeros((parts, entries, width), dtype=np.int64)
        for batch in batches:
            _, vectors = _integers(batch.column("vector"), parts * width)
            for part in range(parts if len(vectors) else 0):
                distinct, _, weights = _distinct(vectors[:, part * width : (part + 1) * width])
                number, _ = nearest_entries(distinct, books.entries[part])
                order = np.argsort(number, kind="stable")
                used, cuts = np.unique(number[order], return_index=True)
                times[part, used] += np.add.reduceat(weights[order], cuts)
                sums[part, used] += np.add.reduceat((distinct * weights[:, None])[order], cuts, axis=0)
        part, number = np.nonzero(times)
        columns = [pa.array(part), pa.array(number), pa.array(times[part, number]), pa.array(list(sums[part, number]), pa.list_(pa.int64()))]
        yield pa.record_batch(columns, names=["part", "number", "times", "sums"])

    return run


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks of ``vectors (vec_id, vector)``, from all of them; null if there is no usable vector.

    They start as the parts of the vectors with the ENTRIES smallest ids. Each round moves every entry to the mean of the
    parts nearest to it, rounded down; an entry that is nearest to none stays. Tasks send sums only.
    """
    first = _usable(vectors).orderBy("vec_id", "vector").limit(ENTRIES).select("vector").toArrow().column("vector").combine_chunks()
    if not len(first):
        return None
    length = len(first[0])
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    _, start = _integers(first, length)
    width = length // PARTS
    entries = np.stack([start[:, k * width : (k + 1) * width] for k in range(PARTS)])
    for _ in range(rounds):
        found = _usable(vectors).select("vector").mapInArrow(_sums(Codebooks(entries)), "part long, number long, times long, sums array<long>")
        total = found.groupBy("part", "number").agg(F.sum("times").alias("times"), F.array(*[F.sum(F.col("sums")[k]) for k in range(width)]).alias("sums"))
        entries = entries.copy()
        for row in total.collect():  # one row for each entry at most
            entries[row.part, row.number] = [s // row.times for s in row.sums]
    return Codebooks(entries)


def encode_vectors(vectors: DataFrame, books: Codebooks | None) -> DataFrame:
    """``(vec_id, label, codes, error)``: per part of each vector the number of the nearest entry, one byte each.

    ``vectors`` has ``vec_id``, ``vector (array<double>)`` and ``label``. ``error`` is the sum of the parts' squared distances. Null ids, null
    vectors, and vectors with null or non-finite components or of another length than the codebooks' take no part; repeated rows stay.
    """
    schema = "vec_id long, label string, codes binary, error long"
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema)
    parts, _, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = _integers(batch.column("vector"), parts * width)
            codes, error = np.zeros((len(rows), parts), dtype=np.uint8), np.zeros(len(rows), dtype=np.int64)
            for part in range(parts if len(rows) else 0):
                distinct, group, _ = _distinct(values[:, part * width : (part + 1) * width])
                number, distance = nearest_entries(distinct, books.entries[part])
                codes[:, part] = number[group]
                error += distance[group]
            kept = pa.array(rows)
            columns = [batch.column("vec_id").take(kept), batch.column("label").take(kept), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
            yield pa.record_batch(columns, names=["vec_id", "label", "codes", "error"])

    return _usable(vectors).select("vec_id", F.col("label").cast("string").alias("label"), "vector").mapInArrow(run, schema)

"""Passages of benchmark items in documents, by the q-gram lemma and banded alignment.

Texts are compared by their letters and digits alone, in lower case. An item of ``n`` such characters
that occurs with at most ``e`` edits shares ``n + 1 - q * (e + 1)`` q-grams with the place where it
occurs, all within ``e`` diagonals. Overlapping bands of diagonals count shared q-grams; only regions
that reach the bound are aligned, within the band. ``q`` is Q, or less for items so short that Q would bring the bound below one.
An item of at most Q characters has to occur exactly, and as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import hash_spans, text_slices

Q = 12
EDITS_PER_CHAR = 0.05
BLOCK_CHARS = 8_000_000
SLICE_HITS = 4_000_000
_FILTER_BITS = 22

_KEPT = np.zeros(256, dtype=bool)
_KEPT[48:58] = _KEPT[65:91] = _KEPT[97:123] = _KEPT[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class BenchmarkIndex:
    """Items with one ``q``: their ids and kept characters, and where each q-gram stands, sorted by its hash."""

    q: int
    whole_words: bool
    ids: list[int]
    items: list[np.ndarray]
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    possible: np.ndarray


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    starts = np.arange(max(len(data) - q + 1, 0))
    return hash_spans(data, starts, starts + q)


def _edits(length: int) -> int:
    return int(length * EDITS_PER_CHAR)


def build_indexes(rows: list[tuple[int, str]]) -> list[BenchmarkIndex]:
    """Indexes of items (id, text), one for each ``q``. Items without letters and digits match nothing."""
    groups: dict[tuple[int, bool], list[tuple[int, np.ndarray]]] = {}
    for item_id, text in rows:
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        data = _LOWER[data[_KEPT[data]]]
        if len(data):
            groups.setdefault((min(Q, len(data) // (_edits(len(data)) + 1)), len(data) <= Q), []).append((item_id, data))
    found = []
    for (q, whole_words), items in sorted(groups.items()):
        grams = [_grams(data, q) for _, data in items]
        joined, sizes = np.concatenate(grams), [len(g) for g in grams]
        order = np.argsort(joined, kind="stable")
        possible = np.zeros(1 << _FILTER_BITS, dtype=bool)
        possible[(joined >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        item, place = np.repeat(np.arange(len(items)), sizes), np.concatenate([np.arange(n) for n in sizes])
        found.append(BenchmarkIndex(q, whole_words, [i for i, _ in items], [d for _, d in items], joined[order], item[order], place[order], possible))
    return found


def fewest_edits(item: np.ndarray, text: np.ndarray, first: int, last: int) -> tuple[int, int, int]:
    """Edits, start and end of the best occurrence of ``item`` in ``text`` on diagonals ``first`` to ``last``."""
    width = last - first + 1
    far = 1 << 30
    columns = np.arange(first, last + 1)
    cost = np.where((columns >= 0) & (columns <= len(text)), 0, far)
    origin = columns.copy()
    steps = np.arange(width)
    for i in range(1, len(item) + 1):
        at = columns + i
        inside = (at >= 1) & (at <= len(text))
        differs = np.ones(width, dtype=np.int64)
        differs[inside] = text[at[inside] - 1] != item[i - 1]
        replaced = np.where(inside, cost + differs, far)
        dropped = np.append(cost[1:] + 1, far)
        new = np.minimum(replaced, dropped)
        source = np.where(replaced <= dropped, origin, np.append(origin[1:], 0))
        new = np.where((at >= 0) & (at <= len(text)), new, far)
        keyed = np.minimum.accumulate((new - steps) * width + steps)
        best = keyed % width
        cost, origin = new[best] + steps - best, source[best]
    best = int(cost.argmin())
    return int(cost[best]), int(origin[best]), int(min(columns[best] + len(item), len(text)))


def _matches(index: BenchmarkIndex, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item number, edits, and first and last byte of every occurrence, the best for each row and item."""
    for first, _, data, text_starts in text_slices(column):
        kept = np.flatnonzero(_KEPT[data])
        text = _LOWER[data[kept]]
        grams = _grams(text, index.q)
        hits = np.flatnonzero(index.possible[(grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        bounds = np.searchsorted(kept, text_starts)
        row = np.searchsorted(bounds, hits, "right") - 1
        inside = hits + index.q <= bounds[row + 1]
        if index.whole_words:
            opens = np.ones(len(kept) + 1, dtype=bool)
            opens[1:-1] = np.diff(kept) > 1
            opens[bounds] = True
            inside &= opens[hits] & opens[np.minimum(hits + index.q, len(kept))]
        hits, row = hits[inside], row[inside]
        low, high = np.searchsorted(index.grams, grams[hits], "left"), np.searchsorted(index.grams, grams[hits], "right")
        # Phrases of many items make many entries; they are taken in slices of whole texts.
        total = np.concatenate(([0], np.cumsum(high - low)))
        at = 0
        while at < len(hits):
            end = max(int(np.searchsorted(total, total[at] + SLICE_HITS, "right")) - 1, at + 1)
            end = int(np.searchsorted(row, row[end], "left")) if end < len(hits) else end
            end = end if end > at else int(np.searchsorted(row, row[at], "right"))
            for r, *match in _aligned(index, text, kept, bounds, hits[at:end], row[at:end], low[at:end], high[at:end]):
                yield first + r, match[0], match[1], match[2] - int(text_starts[r]), match[3] - int(text_starts[r])
            at = end


def _aligned(index: BenchmarkIndex, text: np.ndarray, kept: np.ndarray, bounds: np.ndarray, hits: np.ndarray, row: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Matches of some texts from their q-gram hits, each with its range of entries in the index; places are bytes of the slice."""
    times = high - low
    at, row = np.repeat(hits, times), np.repeat(row, times)
    if not len(at):
        return
    entry = np.repeat(low - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(len(at))
    item, diagonal = index.item[entry], at - index.place[entry]
    order = np.lexsort((diagonal, item, row))
    item, diagonal, row = item[order], diagonal[order], row[order]
    cuts = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (item[1:] != item[:-1]))))
    sizes = np.diff(np.concatenate((cuts, [len(row)])))
    lengths = np.array([len(x) for x in index.items])
    edits = np.array([_edits(n) for n in lengths.tolist()])
    needed = lengths + 1 - index.q * (edits + 1)
    for start, size in zip(cuts[sizes >= needed[item[cuts]]].tolist(), sizes[sizes >= needed[item[cuts]]].tolist(), strict=True):
        k, r = int(item[start]), int(row[start])
        own, budget = diagonal[start : start + size], int(edits[k])
        # Every window of 2 * budget + 1 diagonals that starts at a hit; these overlap and miss no region.
        reach = np.searchsorted(own, own + 2 * budget, "right") - np.arange(size)
        best = None
        covered = -(1 << 60)
        for s in np.flatnonzero(reach >= needed[k]).tolist():
            if own[s] <= covered:
                continue
            covered = int(own[s]) + budget
            begin, end = int(bounds[r]), int(bounds[r + 1])
            cost, left, right = fewest_edits(index.items[k], text[begin:end], int(own[s]) - begin - budget, int(own[s]) - begin + 3 * budget)
            if cost <= budget and (best is None or cost < best[0]):
                best = cost, int(kept[begin + left]), int(kept[begin + right - 1]) + 1
        if best:
            yield r, k, *best


def _blocks(benchmark: DataFrame) -> Iterator[list[BenchmarkIndex]]:
    """Indexes over runs of items of at most about BLOCK_CHARS characters, so that each can be broadcast."""
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    held, size = [], 0
    for item_id, text in rows.toLocalIterator():
        held.append((item_id, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield build_indexes(held)
            held, size = [], 0
    yield build_indexes(held)


def benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, edits, start_byte, end_byte)`` for each item of ``benchmark (item_id, text)`` in each text.

    One row for a document and item, at the best of its places in the text's UTF-8 bytes. Null and empty texts
    match nothing; repeated documents and items are reported as often as they come. A large benchmark is
    taken in blocks, each against all documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for indexes in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(indexes)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(row, index.ids[item], *match) for index in shared.value for row, item, *match in _matches(index, batch.column("text"))]
                rows = pa.array([h[0] for h in hits], pa.int64())
                items, *columns = (pa.array([h[k] for h in hits], pa.int64()) for k in (1, 2, 3, 4))
                yield pa.record_batch([batch.column("doc_id").take(rows), items, *columns], names=["doc_id", "item_id", "edits", "start_byte", "end_byte"])

        part = texts.mapInArrow(run, "doc_id long, item_id long, edits long, start_byte long, end_byte long")
        found = part if found is None else found.unionAll(part)
    return found


def without_benchmark(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, with all their columns.

    Items of at most Q letters and digits, such as single words, are in many texts by chance and remove none.
    """
    for indexes in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(indexes)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), dtype=bool)
                for index in shared.value:
                    if not index.whole_words:
                        clean[[h[0] for h in _matches(index, batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs

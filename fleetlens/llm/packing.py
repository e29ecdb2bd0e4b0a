"""Packing of tokenised documents into training sequences of fixed length, by multiway differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tokens import TextEncoder

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_WINDOWS = 32

PIECES = "doc_id long, start long, length long, token_bytes binary, doc_tokens long, sequence_id long, offset long"


def balanced_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Indices of ``sizes`` in ``windows`` groups of nearly equal sums, by Karmarkar-Karp differencing.

    Every item starts as a partition with one filled window. The two partitions with the widest
    imbalance merge, the fullest window of one with the emptiest of the other, until one is left.
    """
    if not sizes:
        return [[] for _ in range(windows)]
    heap = [(-size, i, [size] + [0] * (windows - 1), [[i]] + [[] for _ in range(windows - 1)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, sums, groups = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        sums = [a + b for a, b in zip(sums, reversed(more), strict=True)]
        groups = [a + b if a and b else a or b for a, b in zip(groups, reversed(others), strict=True)]
        order = sorted(range(windows), key=sums.__getitem__, reverse=True)
        sums = [sums[k] for k in order]
        heapq.heappush(heap, (sums[-1] - sums[0], i, sums, [groups[k] for k in order]))
    return heap[0][3]


def pack_pieces(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """Windows of at most ``capacity`` tokens that hold all ``pieces`` (document, start, length).

    The window count is the smallest that the tokens fit in, so it rises with every capacity they
    exceed. Differencing balances the windows; what a window has too much is cut off its last
    piece and fills the room left in others.
    """
    total = sum(p[2] for p in pieces)
    windows = [[pieces[i] for i in group] for group in balanced_windows([p[2] for p in pieces], max(1, -(-total // capacity)))]
    spare = []
    for window in windows:
        excess = sum(p[2] for p in window) - capacity
        while excess > 0:
            doc, start, length = window.pop()
            cut = min(excess, length)
            if cut < length:
                window.append((doc, start, length - cut))
            spare.append((doc, start + length - cut, cut))
            excess -= cut
    for window in windows:
        room = capacity - sum(p[2] for p in window)
        while room > 0 and spare:
            doc, start, length = spare.pop()
            take = min(room, length)
            window.append((doc, start, take))
            if take < length:
                spare.append((doc, start + take, length - take))
            room -= take
    return [w for w in windows if w]


def _pack(tokenizer_dir: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_dir)
        sequence = TaskContext.get().partitionId() << 33
        waiting, tokens = [], 0

        def emit(windows: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in windows:
                offset = 0
                for (doc_id, ids), start, length in window:
                    rows.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids), sequence, offset))
                    offset += length
                sequence += 1
            names = ["doc_id", "start", "length", "token_bytes", "doc_tokens", "sequence_id", "offset"]
            columns = list(zip(*rows, strict=True)) or [[] for _ in names]
            return pa.record_batch([pa.array(c, pa.binary() if n == "token_bytes" else pa.int64()) for n, c in zip(names, columns, strict=True)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                doc = (doc_id, encoder.encode(text.as_py(), end_id))
                whole = len(doc[1]) // capacity * capacity
                for first in range(0, whole, GROUP_WINDOWS * capacity):
                    yield emit([[(doc, start, capacity)] for start in range(first, min(whole, first + GROUP_WINDOWS * capacity), capacity)])
                rest = len(doc[1]) - whole
                if not rest:
                    continue
                over = tokens + rest - GROUP_WINDOWS * capacity
                if over < 0:
                    waiting.append((doc, whole, rest))
                    tokens += rest
                    continue
                yield emit(pack_pieces([*waiting, (doc, whole, rest - over)], capacity))
                waiting, tokens = [(doc, len(doc[1]) - over, over)] if over else [], over
        if waiting:
            yield emit(pack_pieces(waiting, capacity))

    return run


def pack_sequences(docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of all ``docs (doc_id, text, ...)`` in sequences of at most ``capacity`` tokens.

    Every document is its token ids and then ``end_id``; a null or empty text is ``end_id`` alone. Each
    token lies in exactly one piece; ``token_bytes`` holds a piece's ids as little-endian 32-bit
    integers. Each task packs its rows as they come, with one sequence that isn't full at most.
    Repeated rows are packed as often as they come, and other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_pack(tokenizer_dir, capacity, end_id), PIECES)

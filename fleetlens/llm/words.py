"""Hashes of words and word shingles over whole Arrow text columns, without a Python loop per word.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return; A-Z are folded to a-z. Every word gets a 64-bit hash from prefix sums of a polynomial over
its bytes, so cost grows with the text's bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_BYTE_CODE = mix((_FOLD + np.uint64(1)) * _STEP)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < size:
        room = max(size, 2 * SLICE_BYTES)
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(room, factor, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first and last row, bytes, text starts. Null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span of bytes, the same wherever the span stands."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def spans(inside: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds, cut at text starts, and the runs before each text."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(text_starts), np.int64)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = text_starts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, text_starts)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: first and last row, sorted distinct shingle hashes of each text in turn, and their offsets.

    A text of fewer than ``width`` words has its whole word sequence as one shingle; one without words has none.
    """
    for first, last, data, text_starts in text_slices(column):
        starts, ends, bounds = spans(~_BLANK[data], text_starts)
        words = hash_spans(data, starts, ends)
        counts = np.diff(bounds)
        sums = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            sums = sums * _STEP + words[k : k + len(sums)]
        sums = mix(sums)
        pieces, sizes = [], np.zeros(last - first, dtype=np.int64)
        for row, (start, n) in enumerate(zip(bounds[:-1].tolist(), counts.tolist(), strict=True)):
            if n >= width:
                own = np.sort(sums[start : start + n - width + 1])
                if len(own) > 1:
                    own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif n:
                own = np.array([n], dtype=np.uint64)
                for k in range(start, start + n):
                    own = mix(own * _STEP + words[k])
            else:
                continue
            pieces.append(own)
            sizes[row] = len(own)
        yield first, last, np.concatenate(pieces) if pieces else np.zeros(0, np.uint64), np.concatenate(([0], np.cumsum(sizes)))

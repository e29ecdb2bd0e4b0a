"""Documents rearranged so that a model learns to fill in their middles.

A text is a run of units: words of the letters A to Z, and single other characters. Two cuts between units, chosen by a hash of
the document's id, part it into prefix, middle and suffix. Where a cut falls is looked up in a learned rank index: a few
straight lines predict every unit's offset within ``LARGEST_ERROR`` characters, and a stored byte for each corrects it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
LARGEST_ERROR = 120

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class RankIndex:
    """Offsets by rank: the first rank, offset and slope of each segment, and each rank's distance from its segment's line."""

    ranks: np.ndarray
    offsets: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    def offset(self, rank: int) -> int:
        segment = int(self.ranks.searchsorted(rank, "right")) - 1
        predicted = int(self.offsets[segment] + self.slopes[segment] * (rank - self.ranks[segment]))
        return predicted + int(self.residuals[rank])


def fit_rank_index(offsets: np.ndarray) -> RankIndex:
    """Lines through the first point of each segment that stay within LARGEST_ERROR of all its points.

    A segment grows while some slope suits all its points. Slopes are bounded over runs of points that
    double in length, so that the work is in proportion to the number of offsets.
    """
    ranks, firsts, slopes = [], [], []
    residuals = np.empty(len(offsets), dtype=np.int8)
    start = 0
    while start < len(offsets):
        low, high, slope, end, run = -np.inf, np.inf, 0.0, start + 1, 1024
        while end < len(offsets):
            steps = np.arange(end - start, min(end + run, len(offsets)) - start)
            rise = offsets[end : end + run] - offsets[start]
            lows = np.maximum(np.maximum.accumulate((rise - LARGEST_ERROR) / steps), low)
            highs = np.minimum(np.minimum.accumulate((rise + LARGEST_ERROR) / steps), high)
            fitting = int(np.searchsorted(lows > highs, True))
            if fitting:
                low, high = lows[fitting - 1], highs[fitting - 1]
                slope = float(low + high) / 2
            end += fitting
            if fitting < len(steps):
                break
            run *= 2
        ranks.append(start)
        firsts.append(offsets[start])
        slopes.append(slope)
        predicted = (offsets[start] + slope * np.arange(end - start)).astype(np.int64)
        residuals[start:end] = offsets[start:end] - predicted
        start = end
    return RankIndex(np.array(ranks), np.array(firsts), np.array(slopes), residuals)


def unit_offsets(text: str) -> np.ndarray:
    """Where each unit of ``text`` starts, in code points, and where the last one ends."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    letter = ((points | 32) - np.uint32(97)) < 26
    starts = np.ones(len(points) + 1, dtype=bool)
    starts[1:-1] = ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def rearranged(doc_id: int | None, text: str, seed: int = SEED) -> tuple[int, str, int | None, int | None, str]:
    """Unit count, form, lengths of prefix and middle in code points, and the output text."""
    offsets = unit_offsets(text)
    n = len(offsets) - 1
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, kept, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or kept % 100 >= REARRANGED_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    index = fit_rank_index(offsets)
    first, second = sorted((index.offset(one % (n + 1)), index.offset(other % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Per row of ``docs (doc_id, text, ...)`` its units, form, lengths of prefix and middle, and output.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: one document in ten, empty and null
    texts, and texts that hold a mark, so that every output can be read back. Rows that share an id are cut by the
    same hash; an unknown id has one of its own. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 1000):
                rows = batch.slice(part, 1000)
                found = [rearranged(i, text or "", seed) for i, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist(), strict=True)]
                n, form, prefix, middle, output = zip(*found, strict=True)
                columns = [rows.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output)]
                yield pa.record_batch(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, SCHEMA)


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    inner = F.substring(output, F.lit(len(PREFIX) + 1), F.length(output))
    middle = F.substring_index(inner, MIDDLE, -1)
    before = F.substring_index(inner, MIDDLE, 1)
    part = lambda mark, k: F.substring_index(before, mark, k)
    return F.when(form == "psm", F.concat(part(SUFFIX, 1), middle, part(SUFFIX, -1))).when(form == "spm", F.concat(part(PREFIX, -1), middle, part(PREFIX, 1))).otherwise(output)

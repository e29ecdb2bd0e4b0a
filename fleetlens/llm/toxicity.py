"""Toxicity of texts from maximum-scoring segments over the log-odds of words.

Stems (the first letters of each word, so that inflected forms count together) get the log-odds of
occurring in toxic rather than clean labelled texts, with a Dirichlet prior spread over stems as the
whole corpus uses them. A linear scan finds every maximal segment of a text whose sum is positive.
Segment sums are set against the extreme values that clean texts of the same length reach by chance,
and a logistic curve turns the evidence that remains into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import hash_spans, spans, text_slices

#: A stem has so many characters, and one more if they are all ASCII letters.
STEM_CHARS = 4
PRIOR_TEXTS = 20.0
LEAST_Z = 2.5
LEAST_ODDS = 1.0
GAP = -0.2
CHANCE_SUM = 2.0
TRAINING_ROWS = 20_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted stem hashes with their log-odds, the rate of chance segments per word, and the logistic curve."""

    stems: np.ndarray
    odds: np.ndarray
    rate: float = 0.0
    intercept: float = 0.0
    slope: float = 1.0


def _stems(column: pa.Array) -> Iterator[tuple]:
    """For runs of texts: first and last row, bytes, text starts, the words' starts, ends and bounds by text, and hashes of their stems."""
    for first, last, data, text_starts in text_slices(column):
        starts, ends, bounds = spans(_LETTER[data], text_starts)
        begins = (data & 0xC0) != 0x80
        chars = np.append(np.flatnonzero(begins), len(data))
        stem_ends = np.maximum(chars[np.minimum(np.cumsum(begins)[starts] - 1 + STEM_CHARS, len(chars) - 1)], starts + STEM_CHARS + 1)
        yield first, last, data, text_starts, starts, ends, bounds, hash_spans(data, starts, np.minimum(ends, stem_ends))


def _texts_with_stem(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and stem the number of texts that have it: all, labelled toxic, labelled clean."""
    for batch in batches:
        label = batch.column("toxic").fill_null(-1).to_numpy(zero_copy_only=False)
        found, labels = [], []
        for first, last, *_, bounds, stems in _stems(batch.column("text")):
            rows = np.repeat(np.arange(first, last), np.diff(bounds))
            order = np.lexsort((stems, rows))
            stems, rows = stems[order], rows[order]
            new = np.ones(len(stems), dtype=bool)
            new[1:] = (stems[1:] != stems[:-1]) | (rows[1:] != rows[:-1])
            found.append(stems[new])
            labels.append(label[rows[new]])
        if found:
            stems, index = np.unique(np.concatenate(found), return_inverse=True)
            labels = np.concatenate(labels)
            counts = [np.bincount(index, x, len(stems)).astype(np.int64) for x in (None, labels == 1, labels == 0)]
            yield pa.record_batch([pa.array(stems.view(np.int64)), *map(pa.array, counts)], names=["stem", "texts", "toxic", "clean"])


def maximal_segments(items: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum) of ``items`` (start, end, score), in linear time.

    Words between two items count GAP each; ``start`` and ``end`` are word positions, end exclusive.
    """
    kept: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum with it, the last segment before it with a lower sum before
    total, at = 0.0, 0
    for start, end, score in items:
        total += GAP * (start - at)
        at = end
        if score <= 0:
            total += score
            continue
        low, high, k = total, total + score, len(kept) - 1
        total = high
        while True:
            while k >= 0 and kept[k][2] >= low:
                k = kept[k][4]
            if k < 0 or kept[k][3] >= high:
                kept.append((start, end, low, high, k))
                break
            start, _, low, _, before = kept[k]
            del kept[k:]
            k = before
    return [(start, end, high - low) for start, end, low, high, _ in kept]


def _evidence(model: ToxicityModel, segments: list[tuple[int, int, float]], words: int) -> float:
    """The sum by which segments exceed chance; if none does, how far the best stays below it.

    Sums of log-odds follow an extreme-value law of scale one: among ``words`` clean words,
    ``rate * words * exp(-sum)`` segments of at least that sum are expected.
    """
    chance = math.log1p(model.rate * words)
    beyond = [s[2] - chance for s in segments] or [-chance]
    return sum(x for x in beyond if x > 0) or max(beyond)


def _scan(model: ToxicityModel, column: pa.Array) -> Iterator[tuple[int, float, float, list[tuple[int, int, float]]]]:
    """Per text: its words, best segment sum, evidence, and segments as code points (start, end, sum)."""
    for first, last, data, text_starts, starts, ends, bounds, stems in _stems(column):
        place = np.minimum(np.searchsorted(model.stems, stems), max(len(model.stems) - 1, 0))
        hits = np.flatnonzero(model.stems[place] == stems) if len(model.stems) else np.zeros(0, np.int64)
        cuts = np.searchsorted(hits, bounds)
        points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80))) if len(hits) else None
        for row in range(last - first):
            words, low = int(bounds[row + 1] - bounds[row]), int(bounds[row])
            own = hits[cuts[row] : cuts[row + 1]]
            segments = maximal_segments([(int(h) - low, int(h) - low + 1, float(model.odds[place[h]])) for h in own])
            spots = [(int(points[starts[low + s]] - points[text_starts[row]]), int(points[ends[low + e - 1]] - points[text_starts[row]]), x) for s, e, x in segments]
            yield words, max((x for _, _, x in segments), default=0.0), _evidence(model, segments, words), spots


def _training_figures(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(words, best, evidence) for words, best, evidence, _ in _scan(model, batch.column("text"))]
            if rows:
                words, best, evidence = zip(*rows, strict=True)
                yield pa.record_batch([batch.column("toxic"), pa.array(words, pa.int64()), pa.array(best, pa.float64()), pa.array(evidence, pa.float64())], names=["toxic", "words", "best", "evidence"])

    return run


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by damped Newton steps, with a weak pull towards a slope of one."""
    pull = np.array([0.0, 1.0])
    design = np.column_stack([np.ones(len(x)), np.clip(x, -30, 30)])

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float(np.sum(np.logaddexp(0, z) - y * z) + 0.05 * np.sum((w - pull) ** 2))

    weight = pull
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        gradient = design.T @ (y - p) - 0.1 * (weight - pull)
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), gradient)
        while loss(weight + step) > loss(weight) and np.abs(step).max() > 1e-9:
            step = step / 2
        weight = weight + step
        if np.abs(step).max() < 1e-6:
            break
    return float(weight[0]), float(weight[1])


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from ``labels (doc_id, toxic 0/1)`` of ``docs (doc_id, text)``.

    Stem frequencies come from all texts. At most ``training_rows`` labelled rows are used, chosen by a hash of
    the id, so that they can be broadcast; they bound the number of stems that can get log-odds. Rows with a null id or label are
    left out, and of contradicting labels the toxic one counts. Without toxic or clean examples every text gets a score below one half.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labelled = texts.join(F.broadcast(chosen), "doc_id", "left").select("text", "toxic")
    counts = labelled.mapInArrow(_texts_with_stem, "stem long, texts long, toxic long, clean long").groupBy("stem").agg(*[F.sum(c).alias(c) for c in ("texts", "toxic", "clean")])
    sizes = {r.toxic: r.n for r in texts.join(F.broadcast(chosen), "doc_id").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), intercept=-5.0)
    everything = docs.count()
    prior = F.lit(PRIOR_TEXTS) * F.col("texts") / F.lit(everything)
    part = lambda column, n: (F.col(column) + prior) / (F.lit(n + PRIOR_TEXTS) - F.col(column) - prior + 0.5)
    odds = (
        counts.where("toxic + clean > 0")
        .select("stem", (F.log(part("toxic", sizes[1])) - F.log(part("clean", sizes[0]))).alias("odds"), F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)).alias("error"))
        .where((F.abs(F.col("odds")) >= LEAST_Z * F.col("error")) & (F.abs(F.col("odds")) >= LEAST_ODDS))
    ).select("stem", "odds").toPandas()
    stems = odds["stem"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(stems)
    model = ToxicityModel(stems[order], odds["odds"].to_numpy(float)[order])

    training = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    schema = "toxic int, words long, best double, evidence double"
    figures = training.mapInArrow(_training_figures(model), schema).toPandas()
    clean = figures[figures.toxic == 0]
    rate = (int((clean.best >= CHANCE_SUM).sum()) + 1) * math.exp(CHANCE_SUM) / (int(clean.words.sum()) + 1)
    model = ToxicityModel(model.stems, model.odds, rate)
    figures = training.mapInArrow(_training_figures(model), schema).toPandas()
    return ToxicityModel(model.stems, model.odds, rate, *_logistic(figures.evidence.to_numpy(), figures.toxic.to_numpy(float)))


def _probability(model: ToxicityModel, evidence: list[float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.intercept + model.slope * np.clip(np.array(evidence, dtype=float), -30, 30), -30, 30)))


def score_texts(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, passages)`` per row of ``docs``: probability of toxicity, and its segments by code points.

    A null text counts as empty and gets the score of a text without evidence. Other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("weight", pa.float64())]))
        for batch in batches:
            found = [(evidence, [dict(zip(("start", "end", "weight"), s, strict=True)) for s in spots]) for _, _, evidence, spots in _scan(shared.value, batch.column("text"))]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(_probability(shared.value, [x[0] for x in found])), pa.array([x[1] for x in found], kind)],
                names=["doc_id", "score", "passages"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, passages array<struct<start: long, end: long, weight: double>>")


def without_toxic(spark: SparkSession, docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = [x[2] for x in _scan(shared.value, batch.column("text"))]
            yield batch.filter(pa.array(_probability(shared.value, evidence) < threshold))

    return docs.mapInArrow(run, docs.schema)

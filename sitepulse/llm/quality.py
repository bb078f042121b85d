"""A document quality classifier on text statistics.

Random Fourier features approximate a Gaussian kernel over 16 statistics of a
text, and ridge regression on them scores it. The normal equations are summed
per partition and then in a tree, so what reaches the driver has a fixed size.
Isotonic regression turns scores into probabilities. It is fitted on
leave-one-out scores, which ridge regression gives without refitting, so no
rows have to be set aside.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.hashing import text_groups, word_hashes, word_ranges
from sitepulse.llm.storage import stored

STATISTICS = ("log_bytes", "letters", "capitals", "digits", "marks", "lines", "word_length", "word_spread",
              "distinct_words", "commonest_word", "wordless", "short_words", "odd_endings", "capital_starts",
              "sentence_ends", "high_bytes")
FOURIER = 384
RIDGE = 1e-3
# Scores are calibrated in steps of this width.
STEPS = 1000


def _kinds() -> dict[str, np.ndarray]:
    kinds = {name: np.zeros(256, bool) for name in ("letter", "capital", "digit", "mark", "line", "high", "stop", "plain")}
    kinds["letter"][[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
    kinds["capital"][65:91] = True
    kinds["digit"][48:58] = True
    kinds["mark"][33:127] = True
    kinds["mark"] &= ~(kinds["letter"] | kinds["digit"])
    kinds["line"][10] = True
    kinds["high"][128:] = True
    kinds["stop"][list(b".!?")] = True
    kinds["plain"] = kinds["letter"] | kinds["digit"]
    kinds["plain"][list(b".,;:")] = True
    return kinds


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = _kinds()

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])

    for batch in batches:
        for first, last, data, offsets in text_groups(batch.column(1)):
            starts, ends, words = word_ranges(data, offsets)
            hashes, _ = word_hashes(data, offsets)
            size, n = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(words), 1)
            count = {k: per_text(kinds[k][data], offsets) for k in ("letter", "capital", "digit", "mark", "line", "high")}
            length = ends - starts
            letters = np.concatenate(([0], np.cumsum(kinds["letter"][data])))
            mean = per_text(length, words) / n
            distinct, most = np.zeros(last - first), np.zeros(last - first)
            for i, (a, b) in enumerate(zip(words[:-1].tolist(), words[1:].tolist(), strict=True)):
                if b > a:
                    own = np.sort(hashes[a:b])
                    at = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True])))
                    distinct[i], most[i] = len(at) - 1, np.diff(at).max()
            ending, starting = data[ends - 1] if len(ends) else data[:0], data[starts] if len(starts) else data[:0]
            columns = (np.log1p(np.diff(offsets)), count["letter"] / size, count["capital"] / np.maximum(count["letter"], 1),
                       count["digit"] / size, count["mark"] / size, count["line"] / n, mean,
                       np.sqrt(np.maximum(per_text(length * length, words) / n - mean**2, 0)),
                       distinct / n**0.9, most / n, per_text(letters[ends] == letters[starts], words) / n,
                       per_text(length <= 3, words) / n, per_text(~kinds["plain"][ending], words) / n,
                       per_text(kinds["capital"][starting], words) / n, per_text(kinds["stop"][ending], words) / n,
                       count["high"] / size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), *(pa.array(c.astype(float)) for c in columns)],
                ["doc_id", *STATISTICS])


def statistics(documents: DataFrame) -> DataFrame:
    """The statistics of each whole text; all 0 for null or empty text."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _statistics, "doc_id bigint, " + ", ".join(f"{c} double" for c in STATISTICS))


@dataclass
class QualityModel:
    """A fitted classifier; its size does not depend on the training rows."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    inverse: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        scaled = np.clip((values - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(values), 1))])

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.features(values) @ self.weights, self.raw, self.probability)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u, x, m = blocks[-1]
            blocks[-1] = [(u * x + v * w) / (x + w), x + w, m + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum ``part(statistics, labels)`` over all rows: per partition, then in a tree."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                total += part(np.column_stack(columns[:-1]), columns[-1].astype(float)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = rows.mapInArrow(partial, "total binary").rdd.map(lambda r: np.frombuffer(r[0]))
    return parts.treeAggregate(np.zeros(size), operator.add, operator.add, depth=3)


def fit(training: DataFrame, seed: int = 0) -> QualityModel:
    """Fit on all rows of ``training``: the statistics and ``label`` (0 or 1).

    Without any rows, every text scores 0.5."""
    rows, m = training.select(*STATISTICS, F.col("label").cast("double")), len(STATISTICS)
    sums = _summed(rows, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]), 2 * m + 1)
    n = max(sums[0], 1)
    centre = sums[1:m + 1] / n
    spread = np.sqrt(np.maximum(sums[m + 1:] / n - centre**2, 0))
    random = np.random.default_rng(seed)
    model = QualityModel(centre, np.where(spread > 1e-9, spread, 1), random.normal(size=(m, FOURIER)) / np.sqrt(m),
                         random.uniform(0, 2 * np.pi, FOURIER), np.zeros(FOURIER + 1), np.zeros((FOURIER + 1,) * 2),
                         np.array([0.0]), np.array([0.5]))
    if not sums[0]:
        return model
    size = FOURIER + 1

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.vstack([z.T @ z, z.T @ y])

    both = _summed(rows, equations, size * (size + 1)).reshape(size + 1, size)
    model.inverse = np.linalg.inv(both[:-1] + np.eye(size) * (RIDGE * n + 1e-2))
    model.weights = model.inverse @ both[-1]

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        raw = z @ model.weights
        own = np.minimum(np.einsum("ij,jk,ik->i", z, model.inverse, z, optimize=True), 0.99)
        left_out = np.clip((raw - own * y) / (1 - own), -0.5, 1.5)
        step = np.rint((left_out + 0.5) / 2 * STEPS).astype(int)
        return np.vstack([np.bincount(step, w, STEPS + 1) for w in (None, y, left_out)])

    counts, ones, scores = _summed(rows, histogram, 3 * (STEPS + 1)).reshape(3, -1)
    used = counts > 0
    model.raw = scores[used] / counts[used]
    model.probability = isotonic(ones[used] / counts[used], counts[used])
    model.inverse = np.zeros((0, 0))
    return model


def score_quality(documents: DataFrame, labels: DataFrame, trained_on: Column) -> DataFrame:
    """Score every document by how likely its quality label is 1.

    documents: ``doc_id`` and ``text``; labels: ``doc_id`` and ``quality``. Other
    columns are ignored. ``trained_on`` says, from doc_id, which labels may be used.
    Returns a row per row: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from
    0.5 on). Null and empty texts are scored too."""
    known = stored(statistics(documents), "statistics")
    training = known.join(labels.where("quality is not null").select("doc_id", F.col("quality").alias("label")), "doc_id")
    model = documents.sparkSession.sparkContext.broadcast(fit(training.where(trained_on)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            scores = model.value.score(values)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return known.mapInArrow(score, "doc_id bigint, score double, predicted int")

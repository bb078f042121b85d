"""The language of each text, by a convolutional network over its bytes.

A text is read in windows of a fixed number of bytes. Filters of several widths
slide over learned byte vectors, each keeps its strongest response in the window,
and a softmax turns the responses into language probabilities. The network is
trained in numpy on a bounded sample of labelled texts; every text is then scored
whole, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.hashing import text_groups

WINDOW = 256
# Values of a byte vector, filter widths in bytes, filters of each width.
VECTOR, WIDTHS, FILTERS = 8, (2, 3, 4, 5), 16
WIDEST = max(WIDTHS)
# Windows that go through the filters at once; bounds the memory.
BATCH = 64
# The training sample: documents of each language and windows of each document.
SAMPLED_DOCUMENTS, SAMPLED_WINDOWS = 1_000, 2
# Passes over the sample, steps at least (a small sample is passed more often), step size.
EPOCHS, STEPS, STEP = 5, 400, 4e-3
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each window, and where each text's windows begin in that list.

    The last window of a text may be shorter; a text without bytes has none."""
    counts = -(-np.diff(offsets) // WINDOW)
    first = np.concatenate(([0], np.cumsum(counts)))
    within = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    return np.repeat(offsets[:-1], counts) + within * WINDOW, first


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of the windows as rows, with zeros after a text's end."""
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], 0)


@dataclass
class Network:
    """A fitted network. Its size depends on the number of languages only."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], random: np.random.Generator) -> Network:
        n = len(WIDTHS) * FILTERS

        def normal(*shape: int) -> np.ndarray:
            return random.normal(size=shape).astype(np.float32)

        reach = np.repeat(WIDTHS, FILTERS)
        filters = normal(WIDEST * VECTOR, n) / np.sqrt(reach * VECTOR, dtype=np.float32) * cls.used()
        return cls(languages, normal(256, VECTOR), filters, np.zeros(n, np.float32),
                   normal(n, len(languages)) * np.float32(0.1), np.zeros(len(languages), np.float32))

    @staticmethod
    def used() -> np.ndarray:
        """Which weights each filter has: those of its own width."""
        return np.arange(WIDEST * VECTOR)[:, None] < np.repeat(WIDTHS, FILTERS) * VECTOR

    def responses(self, codes: np.ndarray) -> np.ndarray:
        """Response of every filter at every place of the windows."""
        rows = self.vectors[codes].reshape(len(codes), -1)
        patches = np.lib.stride_tricks.sliding_window_view(rows, WIDEST * VECTOR, axis=1)[:, ::VECTOR]
        flat = np.ascontiguousarray(patches).reshape(-1, WIDEST * VECTOR) @ self.filters
        return flat.reshape(len(codes), -1, self.filters.shape[1])

    def softmax(self, strongest: np.ndarray) -> np.ndarray:
        raw = np.maximum(strongest + self.offsets, 0) @ self.weights + self.bias
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities of windows, one row each."""
        return self.softmax(self.responses(codes).max(axis=1))

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy, in the order of :meth:`parameters`.

        Only the place of a filter's strongest response passes a gradient on."""
        everywhere = self.responses(codes)
        place = everywhere.argmax(axis=1)
        strongest = np.take_along_axis(everywhere, place[:, None], axis=1)[:, 0]
        error = self.softmax(strongest)
        error[np.arange(len(codes)), labels] -= 1
        error /= len(codes)
        active = np.maximum(strongest + self.offsets, 0)
        back = (error @ self.weights.T) * (active > 0)
        bytes_there = codes[np.arange(len(codes))[:, None, None], place[:, :, None] + np.arange(WIDEST)]
        patches = self.vectors[bytes_there].reshape(*place.shape, -1)
        filters = np.einsum("bf,bfk->kf", back, patches) * self.used()
        moved = (back[:, :, None] * self.filters.T).reshape(-1, VECTOR)
        at = bytes_there.ravel()
        vectors = np.column_stack([np.bincount(at, moved[:, k], 256) for k in range(VECTOR)])
        return [vectors.astype(np.float32), filters, back.sum(0), active.T @ error, error.sum(0)]

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.offsets, self.weights, self.bias]


def train(codes: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> Network:
    """Fit a network to windows and the numbers of their languages, with Adam.

    Half of the windows are cut short in each pass, so that short texts are learned too."""
    random = np.random.default_rng(seed)
    network = Network.fresh(languages, random)
    means = [np.zeros_like(p) for p in network.parameters()]
    squares = [np.zeros_like(p) for p in network.parameters()]
    batches, done = -(-len(codes) // BATCH), 0
    epochs = max(EPOCHS, -(-STEPS // batches))
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(codes)), batches):
            length = np.where(random.random(len(rows)) < 0.5, random.integers(12, WINDOW, len(rows)), WINDOW)
            some = np.where(np.arange(WINDOW) < length[:, None], codes[rows], 0)
            done += 1
            rate = STEP * (1 - (done - 1) / (epochs * batches))
            for p, g, m, s in zip(network.parameters(), network.gradients(some, labels[rows]), means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= (rate * (m / (1 - 0.9**done)) / (np.sqrt(s / (1 - 0.99**done)) + 1e-7)).astype(np.float32)
    return network


def _lowered(documents: DataFrame, *columns: str | Column) -> DataFrame:
    text = F.col("text").cast("string")
    return documents.select(*columns, F.lower(text).alias("text"))


def _sampled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows spread evenly over each text: lang, window."""
    for batch in batches:
        for a, b, data, offsets in text_groups(batch.column("text")):
            starts, first = windows(data, offsets)
            counts = np.diff(first)
            taken = np.minimum(counts, SAMPLED_WINDOWS)
            owner = np.repeat(np.arange(b - a), taken)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(taken) - taken, taken)
            picked = first[owner] + nth * counts[owner] // taken[owner]
            if len(picked):
                codes = cut(data, starts[picked], offsets[owner + 1]).astype(np.uint8)
                lettered = _LETTER[codes].sum(axis=1) >= 4
                langs = batch.column("lang").slice(a, b - a).take(pa.array(owner[lettered]))
                yield pa.RecordBatch.from_arrays([langs, pa.array([c.tobytes() for c in codes[lettered]], pa.binary())],
                                                 ["lang", "window"])


def fit(labelled: DataFrame) -> Network | None:
    """Learn languages from ``doc_id``, ``text`` and ``lang``; None if there is nothing to learn.

    Rows without text or lang are ignored. Of each language about SAMPLED_DOCUMENTS
    documents are used, picked by a hash of doc_id, which bounds what reaches the
    driver whatever the number of rows."""
    rows = labelled.where("text is not null and lang is not null").select(
        "doc_id", "text", F.col("lang").cast("string").alias("lang"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, SAMPLED_DOCUMENTS / n)).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    picked = _lowered(rows.where(place < share), "lang").mapInArrow(_sampled_windows, "lang string, window binary")
    sample = sorted((r["lang"], bytes(r["window"])) for r in picked.collect())
    if not sample:
        return None
    languages = sorted({lang for lang, _ in sample})
    codes = np.frombuffer(b"".join(w for _, w in sample), np.uint8).reshape(-1, WINDOW)
    return train(codes, np.array([languages.index(lang) for lang, _ in sample]), languages)


def identify(documents: DataFrame, trained_on: Column) -> DataFrame:
    """Predict the language of every document.

    documents: ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    ``trained_on`` says, from doc_id, from which rows the network may learn; lang is
    used for nothing else. Returns a row per row, repeated ones included: ``doc_id``,
    ``lang_pred`` and ``score``, the mean probability of that language over the
    text's windows, weighted by their letters. Texts that are null or have no letter,
    and all texts if nothing could be learned, give ``und`` and 0."""
    network = fit(documents.where(trained_on))
    model = documents.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            net = model.value
            names = np.array([*net.languages, UNKNOWN], object) if net else np.array([UNKNOWN], object)
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for a, b, data, offsets in text_groups(batch.column("text")) if net else ():
                starts, first = windows(data, offsets)
                ends = np.repeat(offsets[1:], np.diff(first))
                weighted = np.zeros((len(starts) + 1, len(net.languages) + 1))
                for i in range(0, len(starts), BATCH):
                    codes = cut(data, starts[i:i + BATCH], ends[i:i + BATCH])
                    letters = _LETTER[codes].sum(axis=1)
                    weighted[i + 1:i + 1 + len(codes), :-1] = net.probabilities(codes) * letters[:, None]
                    weighted[i + 1:i + 1 + len(codes), -1] = letters
                sums = np.cumsum(weighted, axis=0)[first]
                sums = np.diff(sums, axis=0)
                likely = sums[:, :-1].argmax(axis=1)
                share = sums[np.arange(b - a), likely] / np.maximum(sums[:, -1], 1)
                known = batch.column("lettered").slice(a, b - a).to_numpy(zero_copy_only=False).astype(bool)
                best[a:b] = np.where(known, likely, len(names) - 1)
                score[a:b] = np.where(known, np.clip(share, 0, 1), 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return _lowered(documents, F.col("doc_id").cast("long"), lettered).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double")

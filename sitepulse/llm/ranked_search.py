"""The best documents for each of a set of query texts, ranked by term weights.

Each document keeps one small sketch: the frequencies of its terms, folded by a few
hashes into arrays in which every place holds the largest of its terms. The least of
the places that belong to a query's term is never below the true frequency, so it
bounds the document's score from above. The documents with the highest bounds are scored
exactly first; their scores are the threshold that every other document's bound has
to reach before its text is read again. No document that belongs in the result is
lost, and few texts are scored.

Scores use whole numbers, so every machine gets the same ranks. A term that occurs
``tf`` times in a document of ``n`` terms adds
``weight * ((1000000000 * tf) div (1000 * tf + 8 * m))``, where ``m`` grows from 10 with
the document's length against the mean, and ``weight`` falls with the number of
documents that hold the term.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.hashing import hashed_ranges, text_groups, word_ranges
from sitepulse.llm.storage import stored

# Letters A-Z, digits and everything beyond ASCII make up terms.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_TERM = re.compile(b"[0-9a-z\x80-\xff]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = bytes.maketrans(_UPPER.encode(), _LOWER.encode())

# Arrays of a sketch, and their places for each distinct term of the document (at
# least): more give tighter bounds.
ARRAYS, PLACES = 4, 6
# A frequency of MOST or more is kept as MOST, which counts as unlimited.
MOST = 255
# Documents scored before the threshold is set, for each one wanted.
AHEAD = 4
# Query terms that are looked up together; longer query sets take several passes.
TERMS_A_PASS = 200_000
# Bounds that a task holds at once.
BOUNDS = 1 << 20


@dataclass
class Queries:
    """The terms of some queries, one after the other, and what the corpus says of them."""

    terms: list[bytes]
    hashes: np.ndarray  # of the distinct terms
    which: np.ndarray  # the distinct term that each term is
    first: np.ndarray  # where each query begins
    weights: np.ndarray
    documents: int = 0
    length: int = 1

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Queries:
        """From pairs of query number (from 0, none left out) and term."""
        rows = sorted(rows)
        terms = [t.encode() for _, t in rows]
        ends = np.cumsum([len(t) for t in terms])
        hashes = hashed_ranges(np.frombuffer(b"".join(terms), np.uint8), ends - [len(t) for t in terms], ends)
        hashes, which = np.unique(hashes, return_inverse=True)
        numbers = np.array([q for q, _ in rows])
        return cls(terms, hashes, which, np.flatnonzero(np.diff(numbers, prepend=-1)), np.zeros(len(rows), np.int64))

    def length_factor(self, n: int) -> int:
        return 10 + 90 * n * self.documents // self.length

    def bounds(self, n: int, sketch: np.ndarray) -> np.ndarray:
        """At least the score of a document for each query."""
        tf = np.arange(MOST + 1, dtype=np.int64)
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * self.length_factor(n))
        impact[MOST] = 1_000_000
        frequency = sketch[_places(self.hashes, len(sketch))].min(axis=0)
        return np.add.reduceat(self.weights * impact[frequency][self.which], self.first)


def _places(hashes: np.ndarray, size: int) -> np.ndarray:
    """The place of each hash in every array of a sketch of ``size`` places."""
    width = size // ARRAYS
    step = hashes >> np.uint64(32) | np.uint64(1)
    return np.array([(hashes + np.uint64(k) * step & np.uint64(width - 1)).astype(np.int64) + k * width
                     for k in range(ARRAYS)])


def _sketch(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Fold term frequencies into the largest at each place."""
    sketch = np.zeros(ARRAYS << (PLACES * len(hashes) - 1).bit_length(), np.uint8)
    order = np.argsort(counts, kind="stable")  # the largest is written last
    sketch[_places(hashes[order], len(sketch))] = np.minimum(counts[order], MOST)
    return sketch.tobytes()


def _indexed(documents: DataFrame, queries: Queries) -> DataFrame:
    """One row per document with terms (``doc_id``, ``n``, ``sketch``), and rows that
    add up to how many documents hold a query term (``term``, ``held``)."""
    shared = documents.sparkSession.sparkContext.broadcast(queries)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.hashes
        names = [b""] * len(terms)
        for i, name in zip(shared.value.which.tolist(), shared.value.terms, strict=True):
            names[i] = name
        held = np.zeros(len(terms), np.int64)
        for batch in batches:
            for a, b, data, offsets in text_groups(batch.column("text")):
                starts, ends, first = word_ranges(data, offsets, _BETWEEN)
                hashes, sketches = hashed_ranges(data, starts, ends), []
                for i, j in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                    own, where, counts = np.unique(hashes[i:j], return_index=True, return_counts=True)
                    sketches.append(_sketch(own, counts) if j > i else None)
                    place = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
                    for k in np.flatnonzero(terms[place] == own).tolist():  # equal hashes, so compare the bytes
                        s, e = starts[i + where[k]], ends[i + where[k]]
                        held[place[k]] += data[s:e].tobytes().translate(_TO_LOWER) == names[place[k]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(np.diff(first)), pa.array(sketches, pa.binary()),
                     pa.nulls(b - a, pa.string()), pa.nulls(b - a, pa.int64())], ["doc_id", "n", "sketch", "term", "held"])
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(some), pa.int64()), pa.nulls(len(some), pa.int64()), pa.nulls(len(some), pa.binary()),
             pa.array([names[i].decode() for i in some], pa.string()), pa.array(held[some])],
            ["doc_id", "n", "sketch", "term", "held"])

    return documents.mapInArrow(index, "doc_id bigint, n bigint, sketch binary, term string, held bigint")


def _bounded(sketches: DataFrame, queries: Queries, top: int = 0, least: np.ndarray | None = None) -> DataFrame:
    """Pairs of ``query`` and ``doc_id`` with their ``bound``: those that reach ``least``,
    or the ``top`` highest of each task."""
    shared = sketches.sparkSession.sparkContext.broadcast((queries, least))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, threshold = shared.value
        size = max(1, BOUNDS // len(asked.first))
        best = np.zeros((0, len(asked.first)), np.int64)
        best_ids = best

        def rows(query: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(ids), pa.array(bounds)],
                                              ["query", "doc_id", "bound"])

        for batch in batches:
            for a in range(0, batch.num_rows, size):
                part = batch.slice(a, size)
                ids = part.column("doc_id").to_numpy()
                bounds = np.array([asked.bounds(n, np.frombuffer(s, np.uint8)) for n, s in
                                   zip(part.column("n").to_pylist(), part.column("sketch").to_pylist(), strict=True)])
                if threshold is not None:
                    document, query = np.nonzero(bounds >= threshold)
                    yield rows(query, ids[document], bounds[document, query])
                    continue
                best = np.vstack([best, bounds])
                best_ids = np.vstack([best_ids, np.repeat(ids[:, None], best.shape[1], axis=1)])
                order = np.argsort(-best, axis=0, kind="stable")[:top]
                best, best_ids = np.take_along_axis(best, order, 0), np.take_along_axis(best_ids, order, 0)
        if threshold is None:
            some, query = np.nonzero(best > 0)
            yield rows(query, best_ids[some, query], best[some, query])

    return sketches.mapInArrow(bound, "query int, doc_id bigint, bound bigint")


def _scored(pairs: DataFrame, documents: DataFrame, queries: Queries) -> DataFrame:
    """The exact ``score`` of every pair of ``query`` and ``doc_id``, from whole texts."""
    shared = documents.sparkSession.sparkContext.broadcast(queries)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        last = [*asked.first[1:].tolist(), len(asked.terms)]
        vocabulary = set(asked.terms)
        for batch in batches:
            found = []
            for doc_id, wanted, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n, tf = 0, {}
                for match in _TERM.finditer(text.encode().translate(_TO_LOWER)):
                    n += 1
                    term = match[0]
                    if term in vocabulary:
                        tf[term] = tf.get(term, 0) + 1
                m = 8 * asked.length_factor(n)
                impact = {t: 1_000_000_000 * f // (1000 * f + m) for t, f in tf.items()}
                for q in wanted:
                    own = range(asked.first[q], last[q])
                    found.append((q, doc_id, sum(int(asked.weights[i]) * impact.get(asked.terms[i], 0) for i in own)))
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()), strict=True)],
                                             ["query", "doc_id", "score"])

    wanted = stored(pairs.groupBy("doc_id").agg(F.collect_set("query").alias("wanted")), "search-candidates")
    return documents.join(wanted, "doc_id").select("doc_id", "wanted", "text").mapInArrow(
        score, "query int, doc_id bigint, score bigint").where("score > 0")


def _best(scores: DataFrame, by: str, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(by), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search(documents: DataFrame, terms: list[tuple[int, str]], top: int) -> DataFrame:
    """``query``, ``rank``, ``doc_id`` and ``score`` for one set of query terms."""
    queries = Queries.of(terms)
    index = stored(_indexed(documents, queries), "search-sketches")
    sketches = index.where("n > 0").select("doc_id", "n", "sketch")
    queries.documents, length = sketches.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    queries.length = length
    held = {r["term"]: r["n"] for r in
            index.where("term is not null").groupBy("term").agg(F.sum("held").alias("n")).collect()}
    above = 2 * queries.documents + 2
    queries.weights = np.array([math.floor(1000 * math.log(above / (2 * held.get(t.decode(), 0) + 1)))
                                for t in queries.terms])
    known = sketches.where("doc_id is not null")
    first = stored(_best(_bounded(known, queries, top=AHEAD * top), "bound", AHEAD * top), "search-first")
    least = np.ones(len(queries.first), np.int64)
    for row in _best(_scored(first, documents, queries), "score", top).where(F.col("rank") == top).collect():
        least[row["query"]] = row["score"]
    return _best(_scored(_bounded(known, queries, least=least), documents, queries), "score", top)


def search(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores for each item.

    documents: ``doc_id`` and ``text``; items: ``item_id`` and ``text``; other columns
    are ignored. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, equal
    scores by ascending doc_id; only scores above 0 count. Rows of one item_id (null
    too) form one item with the terms of all their texts. Null texts have no terms.
    A repeated document row ranks once for each copy. A document without doc_id counts
    in the statistics but is never returned."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lowered = F.translate(F.col("text").cast("string"), _UPPER, _LOWER)
    terms = F.regexp_extract_all(lowered, F.lit(f"[^{SEPARATORS}]+"), F.lit(0))
    pairs = stored(items.select("item_id", F.explode(terms).alias("term")).distinct(), "search-terms")
    passes = -(-pairs.count() // TERMS_A_PASS)
    kind = pairs.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    for k in range(passes):
        own = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        ids = list({r["item_id"]: None for r in own})
        if not ids:
            continue
        number = {item: i for i, item in enumerate(ids)}
        found = _search(texts, [(number[r["item_id"]], r["term"]) for r in own], top)
        names = spark.createDataFrame([(i, item) for item, i in number.items()], f"query int, item_id {kind}")
        out = out.union(found.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return out

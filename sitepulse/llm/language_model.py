"""Probability of texts under a subword lattice.

A word can be segmented into pieces of an existing subword vocabulary in many
ways. Each piece has a probability, and the word's is the sum over all
segmentations, found by a forward recursion in log space. The vocabulary's own
scores are where the pieces' probabilities start from; expectation maximisation
over all training words fits them to the corpus. Words seen in training
are pieces of the lattice too, weighted by how often each kind of document uses
them; what their discounted counts leave over goes to the segmentations into
vocabulary pieces. So every text has a probability, and the probabilities of all
texts sum to at most 1. A document's kind is summed over as well.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sitepulse.llm.storage import stored

# Kinds of documents with statistics of their own; the rest share the last.
KINDS = 8
# Words that every task holds in memory; all others are joined.
COMMON_WORDS = 150_000
# Distinct words that a task counts before it passes counts on.
COUNTED = 300_000
# Taken off each word's count in a kind. Of what that leaves over, this share goes
# to words of other kinds and the rest to spellings.
DISCOUNT, BORROWED = 0.75, 0.2
# Passes over all training words that fit the pieces' probabilities to them.
PASSES = 2
# Probability of spelling a character without a piece by its bytes.
SPELLED = 0.01
START = "▁"


class Lattice:
    """Log probabilities of words, summed over their segmentations into pieces.

    Many words are read side by side, one array element each. The pieces are
    found by a hash of their characters in two tables: what shares its place in
    the first with another piece lies in the second."""

    BASE, SLOTS, CELLS = np.uint64(0x9E3779B97F4A7C15), 19, 20_000

    def __init__(self, vocabulary: bytes):
        model = SentencePieceProcessor(model_proto=vocabulary)
        # The scores are ranks, the most frequent piece first; by Zipf's law a
        # piece's frequency is about one over its rank.
        pieces = {model.id_to_piece(i): 1 / (10 - model.get_score(i)) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.longest = max(map(len, pieces), default=1)
        self.byte = math.log(SPELLED / 256)
        self.weigh(np.array(list(pieces.values())))
        keys, ids = np.array([self.key(piece) for piece in pieces], np.uint64), np.arange(len(pieces))
        self.tables = []
        for seed in range(1, 1000):
            factor = np.uint64(int(self.BASE) * (2 * seed + 1) % (1 << 64))
            slots = keys * factor >> np.uint64(64 - self.SLOTS)
            _, first = np.unique(slots, return_index=True)
            if self.tables and len(first) < len(keys):
                continue
            table = np.zeros(1 << self.SLOTS, np.uint64), np.full(1 << self.SLOTS, len(pieces), np.int32)
            table[0][slots[first]], table[1][slots[first]] = keys[first], ids[first]
            self.tables.append((factor, *table))
            keys, ids = np.delete(keys, first), np.delete(ids, first)
            if not len(keys):
                break

    def weigh(self, frequencies: np.ndarray) -> None:
        """Set the pieces' probabilities; the last element stands for no piece."""
        share = frequencies / frequencies.sum() * (1 - SPELLED)
        self.logs = np.append(np.log(np.maximum(share, 1e-30)), -np.inf)

    def key(self, piece: str) -> int:
        key = 0
        for character in piece:
            key = (key * int(self.BASE) + ord(character)) % (1 << 64)
        return key

    def read(self, words: list[str], expected: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word. Adds to ``expected`` how often each piece
        is expected in them, over all segmentations."""
        lengths, across = np.array([len(w) for w in words]) + 1, np.arange(len(words))
        n = int(lengths.max())
        codes = np.array([(START + w).ljust(n, "\0") for w in words]).view(np.uint32).reshape(len(words), n).T.astype(np.uint64)
        alone = self.byte * (1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
        forward = np.full((n + 1, len(words)), -np.inf)
        forward[0] = 0
        edges = []
        for at in range(n):
            keys = np.zeros(len(words), np.uint64)
            for end in range(at + 1, min(n, at + self.longest) + 1):
                keys = keys * self.BASE + codes[end - 1]
                ids = np.full(len(words), len(self.logs) - 1, np.int32)
                for factor, held, numbers in self.tables:
                    slot = keys * factor >> np.uint64(64 - self.SLOTS)
                    ids = np.where(held[slot] == keys, numbers[slot], ids)
                weight = self.logs[ids]
                if end == at + 1:
                    weight = np.where(weight == -np.inf, alone[at], weight)
                some = np.flatnonzero(weight > -np.inf)
                if len(some):
                    forward[end, some] = np.logaddexp(forward[end, some], forward[at, some] + weight[some])
                    if expected is not None:
                        edges.append((at, end, some, ids[some], weight[some]))
        whole = forward[lengths, across]
        if expected is not None:
            backward = np.full((n + 1, len(words)), -np.inf)
            backward[lengths, across] = 0
            for at, end, some, ids, weight in reversed(edges):
                after = weight + backward[end, some]
                backward[at, some] = np.logaddexp(backward[at, some], after)
                expected += np.bincount(ids, np.exp(forward[at, some] + after - whole[some]), len(expected))
        return whole

    def spelled(self, words: list[str], expected: np.ndarray | None = None) -> np.ndarray:
        """The same for any number of words of any length."""
        out, order, first = np.zeros(len(words)), sorted(range(len(words)), key=lambda i: -len(words[i])), 0
        while first < len(order):
            part = order[first:first + max(1, self.CELLS // (len(words[order[first]]) + 1))]
            out[part] = self.read([words[i] for i in part], expected)
            first += len(part)
        return out


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()  # of bytes: only A-Z change, only ASCII space splits


def _counted(kinds: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Word counts by kind of the training documents; other documents' words count 0."""

    def rows(counts: list[Counter]) -> pa.RecordBatch:
        words = list(dict.fromkeys(w for c in counts for w in c))
        columns = [pa.array([c.get(w, 0) for w in words], pa.int64()) for c in counts[:kinds]]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), *columns],
                                          ["word", *(f"c{k}" for k in range(kinds))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in range(kinds + 1)]
        for batch in batches:
            for kind, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts[kind].update(_words(text.as_py()))
                if sum(map(len, counts)) > COUNTED:
                    yield rows(counts)
                    counts = [Counter() for _ in range(kinds + 1)]
        yield rows(counts)

    return count


def score_texts(documents: DataFrame, vocabulary_file: str, trained_on: Column, kind: str = "lang") -> DataFrame:
    """Log10 probability of every whole text, with a word-count baseline.

    documents: ``doc_id``, ``text`` and the column ``kind``, which groups training
    documents and is not used to score; other columns are ignored. ``trained_on``
    says, from doc_id, which documents are learned from. Tokens are words, A-Z
    lower-cased, and one end a document; a null text has the end only. Returns a row
    per row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word probabilities) and ``score``.
    doc_id must be unique.

    vocabulary_file: a SentencePiece model; it is read once, where the job starts."""
    spark = documents.sparkSession
    with open(vocabulary_file, "rb") as file:
        vocabulary = file.read()
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                             F.coalesce(F.col(kind).cast("string"), F.lit("")).alias("kind"),
                             F.coalesce(trained_on, F.lit(False)).alias("training"))
    sizes = {r["kind"]: r["count"] for r in texts.where("training").groupBy("kind").count()
             .orderBy(F.desc("count"), "kind").limit(KINDS - 1).collect()}
    names, trained = list(sizes), texts.where("training").count()
    ends = np.array([*sizes.values(), trained - sum(sizes.values())], float)
    kinds = len(ends)
    number = F.coalesce(*(F.when(F.col("kind") == name, k) for k, name in enumerate(names)), F.lit(kinds - 1))
    of = [f"c{k}" for k in range(kinds)]
    counts = stored(texts.select(F.when(F.col("training"), number).otherwise(kinds).cast("int").alias("kind"), "text")
                    .mapInArrow(_counted(kinds), "word string, " + ", ".join(f"{c} bigint" for c in of))
                    .groupBy("word").agg(*(F.sum(c).alias(c) for c in of))
                    .withColumn("c", sum((F.col(c) for c in of), F.lit(0)).cast("long")), "words")

    totals = counts.agg(F.sum("c").alias("n"), F.count_if(F.col("c") > 0).alias("v"),
                        *(F.sum(c).alias(f"n_{c}") for c in of), *(F.count_if(F.col(c) > 0).alias(f"v_{c}") for c in of)).first()
    n, v = (totals["n"] or 0) + trained, totals["v"] + (trained > 0)
    n_of = np.array([totals[f"n_{c}"] or 0 for c in of]) + ends
    v_of = np.array([totals[f"v_{c}"] for c in of]) + (ends > 0)

    def logs(own: np.ndarray, all_: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        """Log10 of each word's probability by kind, then its baseline."""
        shared = BORROWED * all_ / n + (1 - BORROWED) * spelling if n else spelling
        by_kind = np.where(n_of > 0, (np.maximum(own - DISCOUNT, 0) + DISCOUNT * v_of * shared[:, None]) / np.maximum(n_of, 1),
                           shared[:, None])
        return np.log10(np.maximum(np.column_stack([by_kind, (all_ + 1) / (n + v + 1)]), 1e-300))

    lattice = Lattice(vocabulary)
    prior = np.exp(lattice.logs[:-1])
    for _ in range(PASSES if totals["v"] else 0):
        fitted = spark.sparkContext.broadcast(lattice)

        def expect(batches: Iterator[pa.RecordBatch], fitted: Broadcast = fitted) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(len(fitted.value.logs))
            for batch in batches:
                fitted.value.spelled(batch.column(0).to_pylist(), expected)
            some = np.flatnonzero(expected[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(expected[some])], ["piece", "expected"])

        # One row for each piece of the vocabulary at most.
        rows = (counts.where("c > 0").select("word").mapInArrow(expect, "piece bigint, expected double")
                .groupBy("piece").agg(F.sum("expected").alias("expected")).toArrow())
        used = np.bincount(rows.column("piece").to_numpy(), rows.column("expected").to_numpy(), len(prior))
        lattice.weigh(used + prior * used.sum() / 1000)
    fitted = spark.sparkContext.broadcast(lattice)
    columns = [f"p{k}" for k in range(kinds + 1)]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]
            spelling = fitted.value.spelled(batch.column(0).to_pylist())
            found = logs(np.column_stack(values[:-1]).astype(float), values[-1].astype(float), np.exp(spelling))
            unseen = (values[-1] == 0) & (spelling < -600)  # too small for a float: stay in log space
            rest = np.log10(np.maximum(DISCOUNT * v_of / np.maximum(n_of, 1), 1e-9)) + (math.log10(1 - BORROWED) if n else 0)
            found[unseen, :-1] = spelling[unseen, None] / math.log(10) + rest
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values[-1] > 0), *(pa.array(c) for c in found.T)],
                                             ["word", "known", *columns])

    weighed = stored(counts.select("word", *of, "c").mapInArrow(
        weigh, "word string, known boolean, " + ", ".join(f"{c} double" for c in columns)), "weighed")

    # The most frequent words, at most COMMON_WORDS, as a table for every task.
    steps = counts.where("c > 0").groupBy("c").agg(F.count("*").alias("n")).orderBy(F.desc("c")).limit(COMMON_WORDS).collect()
    least, held = math.inf, 0
    for step in steps:
        held += step["n"]
        if held > COMMON_WORDS:
            break
        least = step["c"]
    common = counts.where(F.col("c") >= (least if steps and least < math.inf else 1 << 62)).select("word")
    table = weighed.join(common, "word", "left_semi").select("word", *columns).toArrow()
    lookup = spark.sparkContext.broadcast((
        {w.encode(): i for i, w in enumerate(table.column("word").to_pylist())},
        np.column_stack([table.column(c).to_numpy() for c in columns]) if table.num_rows else np.zeros((0, len(columns)))))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document one row with the sums over common words, then one for each other word."""
        places, values = lookup.value
        for batch in batches:
            out: dict[str, list] = defaultdict(list)
            sums = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = _words(text.as_py())
                at = np.array([places.get(w, -1) for w in words], np.int64)
                here = at[at >= 0]
                rest = Counter(words[i] for i in np.flatnonzero(at < 0).tolist())
                out["doc_id"] += [doc_id] * (1 + len(rest))
                out["word"] += [None, *rest]
                out["times"] += [len(here), *rest.values()]
                sums.append(np.zeros((1 + len(rest), len(columns))))
                sums[-1][0] = np.bincount(here, minlength=0) @ values[:here.max() + 1] if len(here) > 5000 else values[here].sum(0)
            if sums:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["doc_id"], pa.int64()), pa.array(out["word"], pa.binary()).cast(pa.string()),
                     pa.array(out["times"], pa.int64()), *(pa.array(c) for c in np.concatenate(sums).T)],
                    ["doc_id", "word", "times", *columns])

    parts = texts.select("doc_id", "text").mapInArrow(
        split, "doc_id bigint, word string, times bigint, " + ", ".join(f"{c} double" for c in columns))
    rare = weighed.select(F.col("word"), "known", *(F.col(c).alias(f"w_{c}") for c in columns))
    summed = (parts.join(rare, "word", "left").groupBy("doc_id").agg(
        F.sum("times").alias("words"),
        F.sum(F.when(F.col("word").isNull() | F.col("known"), F.col("times")).otherwise(0)).alias("known"),
        *(F.sum(F.when(F.col("word").isNull(), F.col(c)).otherwise(F.col("times") * F.col(f"w_{c}"))).alias(c)
          for c in columns)))
    end = logs(ends[None, :], np.array([float(trained)]), np.zeros(1))[0].tolist()
    prior = np.log10(np.maximum(ends, 1e-9) / max(trained, 1e-9)).tolist() if trained else [-math.log10(kinds)] * kinds
    whole = [F.col(c) + e + p for c, e, p in zip(columns[:-1], end, prior, strict=False)]
    best = F.greatest(*whole, F.lit(-1e308))
    return summed.select(
        "doc_id", (F.col("words") + 1).alias("n_tokens"), (F.col("known") + int(trained > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), (F.col(columns[-1]) + end[-1]).alias("base_score"),
        (best + F.log10(sum((F.pow(F.lit(10.0), x - best) for x in whole), F.lit(0.0)))).alias("score"))

"""Packing tokenised documents into fixed-length training sequences.

How full sequences get depends on the lengths only, and there are no more
different lengths than tokens in a sequence. So Spark counts the lengths, a plan
is made for the counts, and Spark gives every document its place in the plan.

The plan follows linear grouping. Long pieces are sorted and split into groups
of equal cardinality, and each is rounded up to the longest of its group. That
leaves few sizes, for which a linear programme finds the best combinations
(column generation, with a knapsack for the next combination). The actual
lengths then take the places of the rounded ones, and the short pieces and what
rounding of the programme left over go where they fit best.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitepulse.llm.storage import stored

CAPACITY = 2048
GROUPS = 64
# Pieces of at most this share of a sequence are short. Which border wastes least
# depends on the lengths, so a plan is made for each and the best one is used.
BORDERS = (1 / 8, 1 / 4, 1 / 2)
# Words whose tokens a Python worker remembers at a time.
REMEMBERED = 800_000
_MARKS = ".,;:!?$%&*#"
_KEPT = re.compile("[\x1c-\x1f]")
# Unicode white space, on which the tokenizer never joins words. str.split()
# also splits on the four separators 0x1C-0x1F, which the tokenizer keeps.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class WordTokens(dict):
    """Token ids of white-space separated words, as little-endian bytes."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.tokenizer = Tokenizer.from_str(model)

    def ids(self, text: str) -> bytes:
        words = text.split() if not _KEPT.search(text) else [w for w in _SPACE.split(text) if w]
        missing = [w for w in dict.fromkeys(words) if w not in self]
        if len(self) + 2 * len(missing) > REMEMBERED:
            self.clear()
            missing = list(dict.fromkeys(words))
        if missing:
            self.learn(missing)
        return b"".join([self[w] for w in words])

    def learn(self, words: list[str]) -> None:
        """Tokenize new words. Letters and the marks after them are separate tokens
        and case is ignored, so "Word," costs nothing once "word" is known."""
        parts = []
        for word in words:
            letters = word.rstrip(_MARKS)
            parts.append((letters.lower() if letters.isascii() else letters, word[len(letters):])
                         if letters.isalpha() and letters.lower().isalpha() else (word, ""))
        new = [p for p in dict.fromkeys(p for both in parts for p in both) if p and p not in self]
        for first in range(0, len(new), 10_000):
            some = new[first:first + 10_000]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self[part] = np.array(found.ids, "<u4").tobytes()
        for word, (letters, marks) in zip(words, parts, strict=True):
            self[word] = self[letters] + self[marks] if marks and letters else self[letters or marks]


@lru_cache(maxsize=1)
def word_tokens(model: str) -> WordTokens:
    """The words that this Python worker knows. Spark hands one task after the other
    to a worker, so common words are tokenized once for all of them."""
    return WordTokens(model)


def _pieces(model: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end, most = word_tokens(model), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokens.ids(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), most)):
                    own = ids[at:at + most]
                    out.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            columns = zip(*out, strict=True) if out else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return tokenize


def splits_on_space(model: str) -> bool:
    """Whether the tokenizer drops white space and so handles each word by itself."""
    split = json.loads(model)["pre_tokenizer"]["pretokenizers"][0]
    return split["type"] == "Split" and split["behavior"] == "Removed" and split["invert"]


def combinations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which combination of ``sizes`` to place nearly all ``counts``.

    Solves the linear programme that places all counts in the fewest sequences
    and rounds down, so less than one sequence per size is left over."""
    m, most = len(sizes), capacity // int(sizes.min())
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(60 * m):
        worth = np.linalg.solve(basis.T, np.ones(m))
        best, chosen = np.zeros((most + 1, capacity + 1)), np.full((most + 1, capacity + 1), -1)
        for k in range(1, most + 1):  # at most k pieces
            best[k] = best[k - 1]
            for j in np.flatnonzero(worth > 0):
                value = best[k - 1, :capacity + 1 - sizes[j]] + worth[j]
                better = value > best[k, sizes[j]:] + 1e-12
                best[k, sizes[j]:][better] = value[better]
                chosen[k, sizes[j]:][better] = j
        if best[most, capacity] <= 1 + 1e-7:
            break
        column, k, room = np.zeros(m), most, capacity
        while k:
            if (j := chosen[k, room]) >= 0:
                column[j] += 1
                room -= sizes[j]
            k -= 1
        step, used = np.linalg.solve(basis, column), np.linalg.solve(basis, counts.astype(float))
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    used = np.linalg.solve(basis, counts.astype(float))
    return [(basis[:, j].astype(int), n) for j in range(m) if (n := int(used[j] + 1e-6)) > 0]


def plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Returns rows (length, first, last, sequence, offset): the pieces number
    ``first`` to before ``last`` of that length go one each to the sequences from
    ``sequence`` on, at ``offset``. The work and the number of rows depend on the
    capacity, not on how many pieces there are."""
    return min((_plan(counts, capacity, groups, border) for border in BORDERS), key=lambda made: made[0])[1]


def _plan(counts: dict[int, int], capacity: int, groups: int,
          border: float) -> tuple[int, list[tuple[int, int, int, int, int]]]:
    """The number of sequences and the places with one border between short and long."""
    rows, taken, sequences = [], defaultdict(int), 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of (first sequence, number)

    def place(length: int, sequence: int, number: int, offset: int) -> None:
        rows.append((length, taken[length], taken[length] + number, sequence, offset))
        taken[length] += number

    long = [(length, counts[length]) for length in sorted(counts, reverse=True) if length > capacity * border]
    total = sum(n for _, n in long)
    groups = max(1, min(groups, total))
    pools: list[list[list[int]]] = [[] for _ in range(groups)]
    at = 0
    for length, n in long:
        while n:
            g = min(groups - 1, at * groups // total)
            part = min(n, -(-(g + 1) * total // groups) - at) if g < groups - 1 else n
            pools[g].append([length, part])
            at, n = at + part, n - part
    pools = [pool for pool in pools if pool]
    if pools:
        merged: dict[int, list[list[int]]] = {}
        for pool in pools:  # groups that round to the same size are one
            merged.setdefault(pool[0][0], []).extend(pool)
        sizes = np.array(list(merged))
        for column, number in combinations(sizes, np.array([sum(n for _, n in p) for p in merged.values()]), capacity):
            slots = [merged[int(sizes[j])] for j in np.flatnonzero(column) for _ in range(column[j])]
            while number:
                # As many sequences alike as the next actual lengths allow.
                ahead: dict[int, int] = defaultdict(int)
                picks = []
                for slot in slots:
                    ahead[id(slot)] += 1
                    picks.append(slot[0] if slot else None)
                if None in picks:  # the programme's rounding can promise one piece too many
                    break
                run = min(number, *(slot[0][1] // ahead[id(slot)] for slot in slots))
                if run:
                    used = 0
                    for slot in slots:
                        place(slot[0][0], sequences, run, used)
                        used += slot[0][0]
                        slot[0][1] -= run
                else:  # the last of a length with the next length
                    run, used = 1, 0
                    for slot in slots:
                        while slot and not slot[0][1]:
                            slot.pop(0)
                        if slot:
                            place(slot[0][0], sequences, 1, used)
                            used += slot[0][0]
                            slot[0][1] -= 1
                for slot in slots:
                    while slot and not slot[0][1]:
                        slot.pop(0)
                room[capacity - used].append((sequences, run))
                sequences, number = sequences + run, number - run

    for length in sorted(counts, reverse=True):
        left = counts[length] - taken[length]
        free = length
        while left and free <= capacity:  # the tightest room first
            if not room.get(free):
                free += 1
                continue
            sequence, number = room[free].pop()
            used = min(left, number)
            if used < number:
                room[free].append((sequence + used, number - used))
            place(length, sequence, used, capacity - free)
            room[free - length].append((sequence, used))
            left, free = left - used, max(length, free - length)
        each = capacity // length
        while left:
            number, some = (left // each, each) if left >= each else (1, left)
            for k in range(some):
                place(length, sequences, number, k * length)
            room[capacity - some * length].append((sequences, number))
            sequences, left = sequences + number, left - some * number
    return sequences, rows


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0,
         groups: int = GROUPS) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    documents: ``doc_id`` and ``text``; other columns are ignored. A document is its
    token ids and then ``end_id``; a null or empty text is ``end_id`` alone. Only
    documents longer than a sequence are cut, into pieces of ``capacity`` tokens.
    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (tokens before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence.
    Repeated rows are packed as often as they occur.

    tokenizer_file: a ``tokenizers`` file whose words never join over white space.
    It is read once, where the job starts."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    if not splits_on_space(model):
        raise ValueError(f"{tokenizer_file} does not tokenize each word by itself")
    spark = documents.sparkSession
    pieces = stored(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_pieces(model, capacity, end_id),
                    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"), "pieces")
    # Pieces of one length are numbered within and then across shares, so a
    # very common length is spread over tasks.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)).cast("int"))
    counts = stored(pieces.groupBy("length", "share").count(), "lengths")
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    # A few thousand rows at any input size, see plan().
    places = spark.createDataFrame(plan(lengths, capacity, groups),
                                   "length bigint, first bigint, last bigint, sequence bigint, offset bigint")
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("length", "share", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("own", F.row_number().over(own) - 1).join(begins, ["length", "share"])
                .withColumn("number", F.col("before") + F.col("own")))
    return (numbered.join(F.broadcast(places), "length")
            .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset"))

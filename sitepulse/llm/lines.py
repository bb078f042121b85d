"""Removing lines that repeat, exactly or nearly, across a corpus.

Equal lines are counted as one first. Each different line becomes a MinHash
signature of its character shingles; lines that agree in a band of the signature
are compared exactly, and connected lines form a group. The first line of each
group in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.candidates import differing, linked_groups, most_differing
from sitepulse.llm.hashing import BLOCK, min_hashes, mix64, odd_seeds, text_groups
from sitepulse.llm.storage import stored

# Characters (bytes) of a shingle.
WIDTH = 8
PERCENT = 80
# Two lines with 80 % in common agree in one of the bands with a chance of 99.97 %.
BANDS, ROWS = 16, 4
# The signature's low bytes, to tell unlikely candidates apart.
_LOW = [f"s{i}" for i in range(BANDS * ROWS // 8)]
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _shingles(line: np.ndarray) -> np.ndarray:
    """Sorted hashes of a line's distinct shingles; a shorter line is one shingle."""
    if len(line) < WIDTH:
        line = np.pad(line, (0, WIDTH - len(line)), constant_values=255)  # no text has this byte
    rolled = np.zeros(len(line) - WIDTH + 1, np.uint64)
    for k in range(WIDTH):  # eight bytes are one 64-bit number
        rolled |= line[k:k + len(rolled)].astype(np.uint64) << np.uint64(8 * k)
    own = np.sort(rolled)
    return mix64(own[np.concatenate(([True], own[1:] != own[:-1]))] + _GOLDEN)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seeds = odd_seeds(BANDS * ROWS)
    for batch in batches:
        for first, last, data, offsets in text_groups(batch.column(1), BLOCK // 4):
            sets = [_shingles(data[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            lows = min_hashes(sets, seeds)
            packed = np.ascontiguousarray(lows.astype(np.uint8)).view(np.int64)
            lows = lows.reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = np.arange(1, BANDS + 1, dtype=np.uint64) * _GOLDEN
            for k in range(ROWS):
                keys = mix64(keys + lows[:, :, k])
            ends = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array([len(s) for s in sets], pa.int32()),
                 pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64).ravel())), *(pa.array(c) for c in packed.T)],
                ["id", "size", "bands", *_LOW])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs of lines that have enough shingles in common."""
    for batch in batches:
        keep, sets = [], {}
        for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            for text in (x, y):
                if text not in sets:
                    sets[text] = np.sort(_shingles(np.frombuffer(text.encode(), np.uint8)))
            one, two = sets[x], sets[y]
            both = np.count_nonzero(one[np.minimum(np.searchsorted(one, two), len(one) - 1)] == two)
            keep.append(both * 100 >= (len(one) + len(two) - both) * PERCENT)
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])


def repeated_lines(documents: DataFrame) -> DataFrame:
    """The lines to remove: ``doc_id`` and ``line`` (from 0) of every line that is
    not the first of its group, in the order of doc_id and then of lines."""
    lines = stored(documents.where("doc_id is not null and text is not null")
                   .select(F.col("doc_id").cast("long"), F.posexplode(F.split(F.col("text").cast("string"), "\n"))
                           .alias("line", "text"))
                   .withColumn("text", F.lower(F.trim("text"))).where("text <> ''")
                   .select("doc_id", "line", F.xxhash64("text").alias("id"), "text"), "lines")
    distinct = stored(lines.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("first"),
                                              F.count("*").alias("n"), F.any_value("text").alias("text")), "distinct-lines")
    signed = stored(distinct.select("id", "text").mapInArrow(_bands, "id bigint, size int, bands array<bigint>, "
                                                                   + ", ".join(f"{c} bigint" for c in _LOW)), "bands")

    def near(a: Callable[[str], Column], b: Callable[[str], Column]) -> Column:
        return ((F.least(a("size"), b("size")) * 100 >= F.greatest(a("size"), b("size")) * PERCENT)
                & (differing(a, b, _LOW, 8) <= most_differing(BANDS * ROWS, 8, PERCENT, 3)))

    def confirm(pairs: DataFrame, _: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
        text = distinct.select("id", "text")
        return (pairs.join(text.select(F.col("id").alias("a"), F.col("text").alias("x")), "a")
                .join(text.select(F.col("id").alias("b"), F.col("text").alias("y")), "b")
                .select("a", "b", "x", "y").mapInArrow(_alike, "a bigint, b bigint"))

    groups = linked_groups(signed.withColumnRenamed("bands", "keys"), near, confirm)
    grouped = groups.join(distinct.select(F.col("id").alias("node"), "first"), "node")
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    # Lines that occur once and are like no other need no look-up.
    repeated = (groups.join(firsts, "component").select(F.col("node").alias("id"), "first")
                .union(distinct.where("n > 1").join(groups.select(F.col("node").alias("id")), "id", "left_anti")
                       .select("id", "first")))
    return (lines.select("doc_id", "line", "id").join(repeated, "id")
            .where(F.struct("doc_id", "line") != F.col("first")).select("doc_id", "line"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents without the lines that repeat an earlier one.

    documents: unique ``doc_id``, ``text`` and any other columns, which stay as they
    are. Lines are compared in lower case and without space around them, and count
    as repeated from 80 % common eight-byte shingles on. Adds ``n_lines`` and
    ``n_removed``. Blank lines stay, as do null texts and rows without doc_id. A
    document of repeated lines only is left with an empty text."""
    gone = repeated_lines(documents).groupBy("doc_id").agg(F.collect_set("line").alias("_gone")).withColumnRenamed("doc_id", "_id")
    split = F.split(F.col("text").cast("string"), "\n")
    kept = F.filter(split, lambda _, i: ~F.array_contains("_gone", i))
    n = F.when(F.col("text").isNull(), 0).otherwise(F.size(split))
    return (documents.join(gone, F.col("doc_id") == F.col("_id"), "left").drop("_id")
            .withColumn("n_lines", n).withColumn("n_removed", F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")))
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .drop("_gone"))

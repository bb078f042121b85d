"""Near-duplicate documents by a Hamming join over several chunk indexes.

Each document becomes a signature of 32 positions, each the low 16 bits of one
MinHash value. Two documents with Jaccard similarity J differ in a position
with a probability of at most 1 - J. The 32 positions are split into 7 chunks.
By the pigeonhole principle, two signatures that differ in at most 13 positions
have a chunk with at most one difference, so every chunk is looked up once for
each place where that difference may be: 32 keys a document find every such
pair. At a similarity of 0.85, 0.01 % of pairs differ in more positions. Each
candidate whose longer signature of 256 positions of 4 bits agrees well enough is
then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.candidates import differing, linked_groups, most_differing
from sitepulse.llm.hashing import min_hashes, mix64, odd_seeds, shingle_sets, text_groups
from sitepulse.llm.storage import stored

POSITIONS = 32
MOST_DIFFERENT = 13
CHUNKS = (5, 5, 5, 5, 4, 4, 4)
WIDTH = 5
# The longer signature, which only tells unlikely candidates apart.
LONG = 256
_SHORT_COLUMNS = [f"s{i}" for i in range(POSITIONS // 4)]
_LONG_COLUMNS = [f"w{i}" for i in range(LONG // 16)]
_COLUMNS = [*_SHORT_COLUMNS, *_LONG_COLUMNS]


def _signatures(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = odd_seeds(LONG)
        for batch in batches:
            for first, last, data, offsets in text_groups(batch.column(1)):
                sets = list(shingle_sets(data, offsets, width))
                full = [i for i, s in enumerate(sets) if len(s)]
                lows = np.zeros((last - first, LONG), np.uint16)
                if full:
                    lows[full] = min_hashes([sets[i] for i in full], seeds).astype(np.uint16)
                short = np.ascontiguousarray(lows[:, :POSITIONS]).view(np.int64)
                four = (lows & 15).astype(np.uint8)
                long = np.ascontiguousarray(four[:, ::2] | four[:, 1::2] << 4).view(np.int64)
                # Equal sets have equal sums; two 64-bit sums tell all others apart.
                one = np.array([int(s.sum()) if len(s) else 0 for s in sets], np.uint64)
                two = np.array([int(mix64(s).sum()) if len(s) else 0 for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                     *(pa.array(c) for c in (*short.T, *long.T))],
                    ["doc_id", "n_shingles", "sum1", "sum2", *_COLUMNS])

    return sign


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_groups(batch.column(1)):
                sets = list(shingle_sets(data, offsets, width))
                values = np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)
                ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(ends, pa.array(values))],
                    ["id", "shingles"])

    return collect


def _position(i: int) -> Column:
    """The 16 bits of one signature position."""
    return F.shiftrightunsigned(f"s{i // 4}", 16 * (i % 4)).bitwiseAND(0xFFFF)


def _chunk_keys() -> Column:
    """One key for each chunk and each position of it that may differ."""
    keys, at = [], 0
    for chunk in CHUNKS:
        for free in range(at, at + chunk):
            keys.append(F.xxhash64(F.lit(free), *(_position(i) for i in range(at, at + chunk) if i != free)))
        at += chunk
    return F.array(*keys)


def near_duplicates(documents: DataFrame, percent: int = 85, width: int = WIDTH) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` % in common.

    documents: ``doc_id`` and ``text``; other columns are ignored. Returns a row
    per row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links) and ``kept`` (this is that document). A text
    that is null or has no words has no shingles and is linked with nothing.
    Rows without a doc_id cannot be referred to and are left out."""
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(texts.mapInArrow(_signatures(width), "doc_id bigint, n_shingles bigint, sum1 bigint, sum2 bigint, "
                                     + ", ".join(f"{c} bigint" for c in _COLUMNS)), "signatures")
    # Documents with equal sets count as one from here on.
    same = ["n_shingles", "sum1", "sum2"]
    sets = stored(signed.where("n_shingles > 0").groupBy(*same)
                  .agg(F.min("doc_id").alias("id"), *(F.first(p).alias(p) for p in _COLUMNS)), "distinct-sets")

    def near(a: Callable[[str], Column], b: Callable[[str], Column]) -> Column:
        return ((F.least(a("n_shingles"), b("n_shingles")) * 100 >= F.greatest(a("n_shingles"), b("n_shingles")) * percent)
                & (differing(a, b, _SHORT_COLUMNS, 16) <= MOST_DIFFERENT)
                & (differing(a, b, _LONG_COLUMNS, 4) <= most_differing(LONG, 4, percent)))

    def confirm(pairs: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
        used = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        full = keep(texts.join(used, "doc_id", "left_semi").mapInArrow(_sets(width), "id bigint, shingles array<bigint>")
                      .dropDuplicates(["id"]), "shingles")
        both = F.size(F.array_intersect("x", "y"))
        return (pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
                .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
                .where(both * 100 >= (F.size("x") + F.size("y") - both) * percent).select("a", "b"))

    groups = linked_groups(sets.select("id", "n_shingles", *_COLUMNS, _chunk_keys().alias("keys")), near, confirm)
    named = (sets.select(*same, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select(*same, F.coalesce("component", "id").alias("component_id")))
    return (signed.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))

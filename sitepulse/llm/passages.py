"""Removing passages that an earlier document already has, byte for byte.

Every 50-byte string is filed under the smallest hash of the 16-byte strings in
it, so equal strings meet wherever they stand. Neighbouring strings mostly share
that hash and travel as one segment. Where all segments of a hash are equal, the
first document with that hash has them first. Only the bytes of the others are
compared: their sorted suffixes bring equal strings together and so tell the first
document that has each. A hash that very many segments share, as at the edges of a
widespread passage, would fill one task; there every string goes by its own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.hashing import BLOCK, range_hashes, text_groups
from sitepulse.llm.storage import stored, temporary
from sitepulse.llm.suffixes import joined, suffix_order

LENGTH = 50
ANCHOR = 16
# Bits of each table that tells tasks about hashes; 8 MB at any input size. The last bits of
# a hash choose the place: the first ones of a smallest hash are nearly always zeros.
FILTER_BITS = 26
# Parts in which segments are compared, so that only one part's shuffles are on disk.
PARTS = 4
# Strings in a segment at most; text of one repeated letter has the same hash throughout.
REACH = LENGTH - ANCHOR + 1
# Bytes of segments that one task sorts at a time, on average.
SORTED = 500_000
# Different segments that share a hash, up to which one task compares them.
CROWD = 1000


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last string of each segment, and its hash."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    at = np.arange(len(data) - ANCHOR + 1)
    low, width = range_hashes(data.astype(np.uint64) + np.uint64(1), at, at + ANCHOR), 1
    while width * 2 <= REACH:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    if width < REACH:
        low = np.minimum(low[:width - REACH], low[REACH - width:])
    inside = np.zeros(len(data) + 1, np.int64)  # strings that lie in one text
    sizes = np.diff(offsets)
    np.add.at(inside, offsets[:-1][sizes >= LENGTH], 1)
    np.add.at(inside, offsets[1:][sizes >= LENGTH] - LENGTH + 1, -1)
    valid = np.flatnonzero(np.cumsum(inside)[:len(low)])
    if not len(valid):
        return valid, valid, low[:0]
    new = np.flatnonzero((low[valid][1:] != low[valid][:-1]) | (np.diff(valid) > 1)) + 1
    first, last = valid[np.concatenate(([0], new))], valid[np.concatenate((new, [len(valid)])) - 1]
    parts = (last - first) // REACH + 1
    first = np.repeat(first, parts) + REACH * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    return first, np.minimum(first + REACH - 1, np.repeat(last, parts)), low[first]


def _segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends + LENGTH).view(np.int64)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, _, data, offsets in text_groups(batch.column(1), BLOCK // 2):
            starts, ends, keys = _segments(data, offsets)
            owner = ids[first + np.searchsorted(offsets, starts, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(_segment_hashes(data, starts, ends)), pa.array(owner, pa.int64())],
                ["key", "segment", "doc_id"])


def _listed(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[slot >> 6] >> (slot & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _shared_segments(shared: object, several: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Segments whose hash is shared, with their bytes where segments of that hash differ."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in text_groups(batch.column(1), BLOCK // 2):
                starts, ends, keys = _segments(data, offsets)
                some = _listed(shared.value, keys)
                starts, ends, keys = starts[some], ends[some], keys[some]
                text = np.searchsorted(offsets, starts, "right") - 1
                raw = data.tobytes()
                content = [raw[a:b + LENGTH] if c else None for a, b, c in
                           zip(starts.tolist(), ends.tolist(), _listed(several.value, keys).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(_segment_hashes(data, starts, ends)),
                     pa.array(ids[first + text], pa.int64()), pa.array(starts - offsets[text]), pa.array(ends - starts + 1),
                     pa.array(content, pa.binary())], ["key", "segment", "doc_id", "start", "strings", "bytes"])

    return cut


def _slots(keys: DataFrame) -> object:
    """A broadcast table with one bit for every value that the last bits of ``key`` take."""
    words = (keys.groupBy(F.shiftright(F.col("key").bitwiseAND((1 << FILTER_BITS) - 1), 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(table)


def _first_owners(table: pa.Table) -> pa.Table:
    """The first document that has each string of each segment, one row per run of strings."""
    segments = table.column("bytes").combine_chunks()
    sizes = pc.binary_length(segments).to_numpy().astype(np.int64)
    strings = sizes - LENGTH + 1
    offsets = np.concatenate(([0], np.cumsum(strings)))
    owner = table.column("owner").to_numpy()
    owners = np.repeat(owner, strings)
    _, key, alike = np.unique(table.column("key").to_numpy(), return_inverse=True, return_counts=True)
    several = np.flatnonzero(alike[key] > 1)  # a segment alone under its hash shares no string
    if len(several):
        data, begins, ends = joined(segments.take(pa.array(several)).to_pylist())
        order = suffix_order(data, begins, ends)
        segment = np.searchsorted(begins, order, "right") - 1
        long = ends[segment] - order >= LENGTH
        order, segment = order[long], segment[long]
        window = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
        new = np.ones(len(order), bool)
        for a in range(1, len(order), BLOCK // 16):
            b = min(a + BLOCK // 16, len(order))
            new[a:b] = (window[order[a:b]] != window[order[a - 1:b - 1]]).any(axis=1)
        lowest = np.minimum.reduceat(owner[several[segment]], np.flatnonzero(new))
        owners[offsets[several[segment]] + order - begins[segment]] = lowest[np.cumsum(new) - 1]
    new = np.concatenate(([True], owners[1:] != owners[:-1]))
    new[offsets[:-1]] = True
    runs = np.flatnonzero(new)
    segment = np.searchsorted(offsets, runs, "right") - 1
    return pa.table([table.column("key").take(pa.array(segment)), table.column("segment").take(pa.array(segment)),
                     pa.array(runs - offsets[segment]), pa.array(np.append(runs[1:], offsets[-1]) - offsets[segment]),
                     pa.array(owners[runs])], ["key", "segment", "first", "last", "owner"])


def _crowded_owners(segments: DataFrame) -> DataFrame:
    """What ``_first_owners`` finds, for different segments that are too many for one task.

    Strings that only one document has are left out."""
    strings = (segments.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH)))
               .withColumn("string", F.expr(f"xxhash64(substring(bytes, at + 1, {LENGTH}))")).drop("bytes"))
    owners = (strings.groupBy("key", "string").agg(F.min("owner").alias("owner"), F.max("last_owner").alias("last_owner"))
              .where("owner < last_owner").drop("last_owner"))
    # One bit for each string of a segment; runs begin and end where the bit beside is not set.
    bits = (strings.select("key", "segment", "at", "string").join(owners, ["key", "string"])
            .groupBy("key", "segment", "owner").agg(F.expr("bit_or(shiftleft(1L, at))").alias("bits")))
    places = f"sequence(0, {REACH - 1})"
    return (bits.withColumn("run", F.explode(F.arrays_zip(
        F.expr(f"filter({places}, i -> getbit(bits & ~shiftleft(bits, 1), i) = 1)").alias("first"),
        F.expr(f"filter({places}, i -> getbit(bits & ~shiftright(bits, 1), i) = 1)").alias("last"))))
        .select("key", "segment", F.col("run.first").cast("long").alias("first"),
                (F.col("run.last") + 1).cast("long").alias("last"), "owner"))


def _spans(segments: DataFrame, shared: DataFrame, keep: Callable[..., DataFrame]) -> DataFrame:
    """Repeated spans among segments, which are all that have their hashes."""
    # Equal segments count as one from here on, however many documents have them.
    differing = keep(segments.where("bytes is not null").groupBy("key", "segment")
                     .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last_owner"), F.any_value("bytes").alias("bytes")),
                     "different-segments")
    groups = 1 + (differing.agg(F.sum(F.length("bytes"))).first()[0] or 0) // SORTED
    crowded = keep(differing.groupBy("key").count().where(F.col("count") > CROWD).select("key"), "crowded")
    runs = keep(differing.join(crowded, "key", "left_anti").drop("last_owner")
                .groupBy(F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group"))
                .applyInArrow(_first_owners, "key bigint, segment bigint, first bigint, last bigint, owner bigint")
                .unionByName(_crowded_owners(differing.join(crowded, "key", "left_semi"))), "runs")
    whole = shared.where("not several").select("key", "segment", F.lit(0).alias("first"), F.lit(None).alias("last"), "owner")
    return (segments.drop("bytes").join(whole.unionByName(runs), ["key", "segment"]).where("owner < doc_id")
            .select("doc_id", (F.col("start") + F.col("first")).alias("begin"),
                    (F.col("start") + F.coalesce("last", "strings") + (LENGTH - 1)).alias("end")))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Where documents repeat at least 50 bytes of one with a smaller doc_id.

    documents: unique ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``begin`` and ``end`` in UTF-8 bytes; spans may overlap. Null and
    shorter texts and rows without doc_id have none."""
    texts = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with temporary(documents.sparkSession) as keep:
        shared = keep(texts.mapInArrow(_hashes, "key bigint, segment bigint, doc_id bigint").groupBy("key")
                      .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last_owner"),
                           F.min("segment").alias("segment"), F.max("segment").alias("last_segment"))
                      .where("owner < last_owner")
                      .select("key", "segment", "owner", (F.col("segment") < F.col("last_segment")).alias("several")), "shared")
        segments = keep(texts.mapInArrow(
            _shared_segments(_slots(shared), _slots(shared.where("several"))),
            "key bigint, segment bigint, doc_id bigint, start bigint, strings bigint, bytes binary"), "segments")
        spans = []
        for part in range(PARTS):
            own = F.pmod("key", F.lit(PARTS)) == part
            with temporary(documents.sparkSession) as keep_part:
                spans.append(stored(_spans(segments.where(own), shared.where(own), keep_part), "spans"))
    return reduce(DataFrame.union, spans)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data, kept, runs, at, removed = (text or "").encode(), hashlib.sha256(), 0, 0, 0
            reached = -1
            for span in sorted((s["begin"], s["end"]) for s in spans or []):
                if span[0] > reached:
                    kept.update(data[at:span[0]])
                    runs += 1
                removed += max(0, span[1] - max(span[0], reached))
                reached = max(reached, span[1])
                at = reached
            kept.update(data[at:])
            out.append((doc_id, len(data), removed, runs, kept.hexdigest()))
        columns = zip(*out, strict=True) if out else [[]] * 5
        kinds = (*[pa.int64()] * 4, pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def passage_report(documents: DataFrame) -> DataFrame:
    """Per document: its bytes, how many of them are repeated, in how many runs, and
    the SHA-256 of what is left. Null text counts as empty."""
    spans = repeated_passages(documents).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(spans, "doc_id", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"))

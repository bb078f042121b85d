"""Nearest vectors by inner product with collision-counting hashing.

Each of many random projections is one sorted array of the vectors. A query
opens a window around its own projection in every array. All windows widen by the
same factor until enough vectors lie in a fixed share of the windows; those are
compared with the query exactly. An added component turns the largest inner
product into the smallest distance, which is what projections preserve.

Vectors and queries meet in blocks of bounded size, so neither a task nor the
driver ever holds more than one block of each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.storage import stored

PROJECTIONS = 64
# Share of a vector's windows that must hold it before it is compared.
COLLISIONS = 0.5
# Share of a block's vectors that the first windows hold, and their growth.
FIRST, GROWTH = 0.08, 1.5
# Compared vectors of a block for each one wanted.
COMPARED = 60
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 1_024


def _search(top: int, longest: float) -> Callable[[Iterator[pa.RecordBatch], Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("id").to_numpy()
        flat = table.column("vector").combine_chunks()
        return ids, (flat.flatten() if len(flat) else pa.array([], pa.float64())).to_numpy().reshape(len(ids), -1)

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and vectors.num_rows:
            (query_ids, asked), (ids, rows) = matrix(queries), matrix(vectors)
            order = np.argsort(ids, kind="stable")
            ids, rows = ids[order], rows[order]
            axes = np.random.default_rng(rows.shape[1]).normal(size=(rows.shape[1] + 1, PROJECTIONS))
            lift = np.sqrt(np.maximum(longest**2 - (rows * rows).sum(1), 0))
            lines = (rows @ axes[:-1] + lift[:, None] * axes[-1]).T
            sort = np.argsort(lines, axis=1)
            lines = np.take_along_axis(lines, sort, axis=1)
            # The query is scaled to the longest vector, which changes no order.
            scale = longest / np.sqrt((asked * asked).sum(1))
            centres = ((asked @ axes[:-1]) * scale[:, None]).T
            n, wanted = len(ids), min(len(ids), top + 1)
            enough, reach = min(n, COMPARED * wanted), max(1, int(FIRST * n / 2))
            middle = np.array([np.searchsorted(line, c) for line, c in zip(lines, centres, strict=True)])
            # The first width holds about the wanted share in the median array.
            above = np.take_along_axis(lines, np.minimum(n - 1, middle + reach), axis=1) - centres
            below = centres - np.take_along_axis(lines, np.maximum(0, middle - reach), axis=1)
            spread = (lines[:, -1] - lines[:, 0]).max() or 1.0
            widths = np.maximum(np.median(np.maximum(above, below), axis=0), spread * 1e-6)
            counts, low, high = np.zeros((len(asked), n), np.int16), middle, middle.copy()
            active = np.arange(len(asked))
            while len(active):  # all windows widen together, those of finished queries no more
                left, right, open_ = low[:, active], high[:, active], []
                reached = centres[:, active]
                a = np.array([np.searchsorted(line, c) for line, c in zip(lines, reached - widths[active], strict=True)])
                b = np.array([np.searchsorted(line, c, "right") for line, c in zip(lines, reached + widths[active], strict=True)])
                a, b = np.minimum(a, left), np.maximum(b, right)
                for i, q in enumerate(active.tolist()):
                    bounds = zip(sort, a[:, i].tolist(), left[:, i].tolist(), right[:, i].tolist(), b[:, i].tolist(), strict=True)
                    new = [part for row, w, x, y, z in bounds for part in ((row[w:z],) if x == y else (row[w:x], row[y:z]))]
                    counts[q] += np.bincount(np.concatenate(new), minlength=n).astype(np.int16)
                    near = np.flatnonzero(counts[q] >= COLLISIONS * PROJECTIONS)
                    if len(near) < enough:
                        open_.append(q)
                        continue
                    near = near[ids[near] != query_ids[q]]
                    scores = (rows[near] * asked[q]).sum(1)
                    if len(near) > top:  # ties with the last one stay for the order by id
                        some = np.flatnonzero(scores >= np.partition(scores, -top)[-top])
                        near, scores = near[some], scores[some]
                    best = np.lexsort((ids[near], -scores))[:top]
                    found.append((np.full(len(best), query_ids[q]), ids[near][best], scores[best]))
                low[:, active], high[:, active] = a, b
                active = np.array(open_, np.int64)
                widths[active] *= GROWTH
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, asks: Column, top: int = 20) -> DataFrame:
    """The ``top`` vectors with the largest inner product for each query.

    vectors: ``vec_id`` and ``embedding``; other columns are ignored. ``asks`` says
    which rows are queries; every other row is a candidate for each. Returns
    ``query_id``, ``rank`` (from 1, ties to the smaller vec_id), ``vec_id`` and
    ``score``. Vectors that are null, empty, zero or hold a null or non-finite
    component take no part, nor do rows without vec_id. Vectors of different
    lengths never meet."""
    spark = vectors.sparkSession
    infinite = float("inf")
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    valid = stored(vectors.where("vec_id is not null").withColumn("_asks", F.coalesce(asks, F.lit(False)))
                   .select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"), F.col("_asks").alias("asks"))
                   .where(F.col("vector").isNotNull() & ~bad).withColumn("norm", norm)
                   .where((F.col("norm") > 0) & (F.col("norm") < infinite)), "vectors")
    n, asked, longest = valid.agg(F.count("*"), F.count_if("asks"), F.max("norm")).first()
    blocks = math.ceil(n / VECTOR_BLOCK) or 1
    query_blocks = math.ceil((asked or 0) / QUERY_BLOCK) or 1
    # A small table is still spread over the cluster: queries are cut finer.
    query_blocks = max(query_blocks, min(asked or 1, spark.sparkContext.defaultParallelism * 2 // blocks))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
                .select(F.size("vector").alias("length"), "v", "q", "id", "vector"))

    near = (dealt(valid.where("asks"), "q", query_blocks, "v", blocks).groupBy("length", "v", "q")
            .cogroup(dealt(valid, "v", blocks, "q", query_blocks).groupBy("length", "v", "q"))
            .applyInArrow(_search(top, longest or 1.0), "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")

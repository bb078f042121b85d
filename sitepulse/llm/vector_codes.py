"""Short codes for vectors: each part of a vector becomes the number of the nearest
entry in that part's codebook.

The codebooks are fitted to all vectors with whole numbers, so every machine gets the
same entries. Vectors are first gathered into metric trees, one for each part and
block of vectors. A tree is grown from the middle: about the square root of the points
become anchors, each point goes to its nearest anchor, pairs of anchors merge into ever
larger balls, and the anchors' own points are divided in the same way. Every ball keeps
its points' number and sums. In a round, a ball inherits from its parent the entries
that may still be nearest for some of its points. Once one entry is left, the ball's
sums go to it as a whole; only in balls that stay contested are points compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.storage import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Components are multiplied by SCALE and rounded down. Beyond LARGEST they stay at
# LARGEST, so that squared distances fit into 64 bits.
SCALE, LARGEST = 4096, 1 << 28
# Points of a ball that is not divided further.
LEAF = 24


@dataclass
class Tree:
    """Balls over the points of one part; ball ``i`` holds points ``first[i]`` to ``last[i]``."""

    points: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: np.ndarray  # two for each ball, -1 in those not divided
    centres: np.ndarray
    radii: np.ndarray
    sums: np.ndarray

    FIELDS = {"points": np.int32, "first": np.int32, "last": np.int32, "children": np.int32,
              "centres": np.float64, "radii": np.float64, "sums": np.int64}

    def packed(self) -> dict[str, bytes]:
        return {name: getattr(self, name).astype(kind).tobytes() for name, kind in self.FIELDS.items()}

    @classmethod
    def unpacked(cls, row: dict[str, bytes], width: int) -> Tree:
        tree = cls(*(np.frombuffer(row[name], kind) for name, kind in cls.FIELDS.items()))
        tree.points = tree.points.reshape(-1, width).astype(np.int64)
        tree.children = tree.children.reshape(-1, 2)
        tree.centres, tree.sums = tree.centres.reshape(-1, width), tree.sums.reshape(-1, width)
        return tree


def anchors(points: np.ndarray) -> list[np.ndarray]:
    """Divide points among about the square root of their number of anchors.

    Each new anchor is the point farthest from its own one. It takes the points that are
    nearer to it; only points beyond half the way between two anchors can be."""
    picked = [0]
    distance = np.sqrt(((points - points[0]) ** 2).sum(1))
    owner = np.zeros(len(points), np.int64)
    for k in range(1, int(np.ceil(np.sqrt(len(points))))):
        new = int(distance.argmax())
        if distance[new] == 0:
            break
        apart = np.sqrt(((points[picked] - points[new]) ** 2).sum(1))
        near = np.flatnonzero(distance * 2 > apart[owner])
        there = np.sqrt(((points[near] - points[new]) ** 2).sum(1))
        moved = there < distance[near]
        distance[near[moved]], owner[near[moved]] = there[moved], k
        picked.append(new)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


def grow(points: np.ndarray) -> tuple[Tree, np.ndarray]:
    """A tree over whole-number points, and the order in which it holds them."""
    exact = points.astype(np.float64)
    members: list[np.ndarray] = []
    children: list[tuple[int, int]] = []
    centres, radii = [], []

    def ball(rows: np.ndarray, below: tuple[int, int]) -> int:
        own = exact[rows]
        centre = own.mean(axis=0)
        members.append(rows)
        children.append(below)
        centres.append(centre)
        radii.append(np.sqrt(((own - centre) ** 2).sum(1).max()))
        return len(members) - 1

    def divided(rows: np.ndarray) -> int:
        groups = anchors(exact[rows]) if len(rows) > LEAF else []
        if len(groups) < 2:
            return ball(rows, (-1, -1))
        balls = [divided(rows[g]) for g in groups]
        middle, reach = np.array([centres[b] for b in balls]), np.array([radii[b] for b in balls])
        cost = np.sqrt(((middle[:, None] - middle) ** 2).sum(2)) + reach[:, None] + reach
        np.fill_diagonal(cost, np.inf)
        for _ in range(len(balls) - 1):  # merge the two that fit into the smallest ball
            i, j = sorted(divmod(int(cost.argmin()), len(balls)))
            balls[i] = ball(np.concatenate([members[balls[i]], members[balls[j]]]), (balls[i], balls[j]))
            middle[i], reach[i] = centres[balls[i]], radii[balls[i]]
            gone = np.isinf(cost[i])
            cost[i] = np.sqrt(((middle - middle[i]) ** 2).sum(1)) + reach + reach[i]
            cost[i, gone] = np.inf
            cost[:, i] = cost[i]
            cost[j] = cost[:, j] = np.inf
        return balls[i]

    root = divided(np.arange(len(points)))
    order = members[root]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    first = np.array([place[m[0]] for m in members])
    last = first + [len(m) for m in members]
    held = points[order]
    running = np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(held, axis=0)])
    return Tree(held, first, last, np.array(children), np.array(centres), np.array(radii), running[last] - running[first]), order


def owned(tree: Tree, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray | None, np.ndarray]]:
    """Where every point belongs: balls with their only entry, or places of single points
    (the second value, None for balls) with theirs."""
    exact = entries.astype(np.float64)
    apart = np.sqrt(((exact[:, None] - exact) ** 2).sum(2))
    balls = np.array([len(tree.first) - 1])
    open_ = np.ones((1, len(entries)), bool)
    while len(balls):
        gap = ((tree.centres[balls][:, None] - exact) ** 2).sum(2)
        best = np.where(open_, gap, np.inf).argmin(axis=1)
        least = np.take_along_axis(gap, best[:, None], 1)
        # How much nearer the best entry is, at least, for any point of the ball; the
        # allowance covers rounding, and what is left open is compared exactly.
        margin = gap - least - 2 * tree.radii[balls][:, None] * apart[best] - 1e-6 * (1 + gap)
        open_ &= margin <= 0
        open_[np.arange(len(balls)), best] = True
        whole = open_.sum(axis=1) == 1
        yield balls[whole], None, best[whole]
        leaf = ~whole & (tree.children[balls, 0] < 0)
        if leaf.any():
            counts = tree.last[balls[leaf]] - tree.first[balls[leaf]]
            of = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + tree.first[balls[leaf]][of]
            distances = ((tree.points[at][:, None] - entries) ** 2).sum(2)
            distances[~open_[leaf][of]] = np.iinfo(np.int64).max
            yield balls[:0], at, distances.argmin(axis=1)
        inner = ~whole & ~leaf
        balls, open_ = tree.children[balls[inner]].ravel(), np.repeat(open_[inner], 2, axis=0)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of vectors and part: its tree and the vectors in the tree's order."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, PARTS, -1)
        rows = []
        for part in range(PARTS):
            tree, order = grow(np.ascontiguousarray(values[:, part]))
            rows.append({"part": part, "place": np.argsort(order).astype(np.int32).tobytes(), **tree.packed()})
        yield pa.RecordBatch.from_arrays(
            [pa.array([batch.column("vec_id").to_pylist()], pa.list_(pa.int64())),
             pa.array([batch.column("label").to_pylist()], pa.list_(pa.string())),
             pa.array([rows], pa.list_(_TREE))], ["vec_id", "label", "trees"])


_TREE = pa.struct([("part", pa.int32()), ("place", pa.binary()), *((name, pa.binary()) for name in Tree.FIELDS)])
_TREE_DDL = "array<struct<part: int, place: binary, " + ", ".join(f"{name}: binary" for name in Tree.FIELDS) + ">>"


def _whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole numbers, without unusable vectors."""
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), vector.alias("vector"))
            .where(F.col("vector").isNotNull() & ~bad).withColumn("vector", whole))


def _next_entries(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks after one round: every entry moves to the mean of its points, rounded down."""
    shared = trees.sparkSession.sparkContext.broadcast(codebooks)
    width = codebooks.shape[2]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = shared.value
        total = np.zeros((*entries.shape[:2], width + 1), np.int64)
        for batch in batches:
            for row in batch.column("trees").to_pylist():
                for packed in row:
                    part, tree = packed["part"], Tree.unpacked(packed, width)
                    for balls, points, entry in owned(tree, entries[part]):
                        sums = tree.sums[balls] if points is None else tree.points[points]
                        np.add.at(total[part, :, 1:], entry, sums)
                        np.add.at(total[part, :, 0], entry, tree.last[balls] - tree.first[balls] if points is None else 1)
        some = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int32)) for x in some), pa.array(total[some].tolist(), pa.list_(pa.int64()))],
                                         ["part", "entry", "total"])

    added = trees.select("trees").mapInArrow(add, "part int, entry int, total array<bigint>")
    sums = added.groupBy("part", "entry").agg(*(F.sum(F.col("total")[k]).alias(f"_{k}") for k in range(width + 1)))
    moved = codebooks.copy()
    for part, entry, count, *total in sums.collect():
        moved[part, entry] = [t // count for t in total]
    return moved


def fit(trees: DataFrame, codebooks: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` rounds over all vectors."""
    for _ in range(rounds):
        codebooks = _next_entries(trees, codebooks)
    return codebooks


def compress(vectors: DataFrame) -> DataFrame:
    """Code every vector by the entries nearest to its parts.

    vectors: ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Vectors
    that are null or hold null or non-finite components are left out; the others are cut
    into PARTS equal parts, after zeros have brought them to the same length where they
    differ. The codebooks start from the ENTRIES smallest vec_ids (equal ones in the
    order of their vectors, fewer if there are fewer rows). Returns a row per vector,
    repeated ones included: ``vec_id``, ``code`` (two hexadecimal digits a part), ``error``
    (squared distance to the entries), ``label_error`` (sum over all vectors of the same
    label, null being one) and ``codebooks_sha256`` (of all components of the entries)."""
    spark = vectors.sparkSession
    usable = _whole_numbers(vectors)
    longest = usable.agg(F.max(F.size("vector"))).first()[0]
    width = max(1, -(-(longest or 0) // PARTS))
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width * PARTS)), 1, width * PARTS)
    usable = usable.withColumn("vector", padded)
    start = [r["vector"] for r in usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()]
    trees = stored(usable.mapInArrow(_trees, f"vec_id array<bigint>, label array<string>, trees {_TREE_DDL}"), "vector-trees")
    codebooks = np.array(start, np.int64).reshape(-1, PARTS, width).transpose(1, 0, 2)
    codebooks = fit(trees, codebooks) if start else codebooks
    shared = spark.sparkContext.broadcast(codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                codes, error = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for packed in row:
                    part, tree = packed["part"], Tree.unpacked(packed, width)
                    nearest = np.zeros(len(ids), np.uint8)
                    for balls, points, entry in owned(tree, shared.value[part]):
                        if points is None:
                            for a, b, e in zip(tree.first[balls].tolist(), tree.last[balls].tolist(), entry.tolist(), strict=True):
                                nearest[a:b] = e
                        else:
                            nearest[points] = entry
                    place = np.frombuffer(packed["place"], np.int32)
                    codes[:, part] = nearest[place]
                    error += ((tree.points - shared.value[part][nearest]) ** 2).sum(1)[place]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([c.tobytes().hex() for c in codes]), pa.array(error), pa.array(labels, pa.string())],
                    ["vec_id", "code", "error", "label"])

    coded = stored(trees.mapInArrow(code, "vec_id bigint, code string, error bigint, label string"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

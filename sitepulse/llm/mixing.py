"""Mixing sources towards target weights by weighted fair queueing.

Each source sends its documents in a shuffled order, over and over. A document
leaves at its virtual finish time: the words its source has sent up to and
including it, divided by the source's target. All sources reach their targets at
virtual time 1, which is also when the queue has sent the total budget, so the
mix is everything that leaves by then, in order of finish time.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
# Slices of a source's shuffled order; one source may hold most documents, and
# its running total is taken within and then across slices.
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Share the total of ``source_size`` out by weight, a row per source.

    Weights repeat over the sources in code point order, null last. A target
    stops at ``most_passes`` times its source's size, and what is above goes to
    the others by weight: sources fill up in the order of limit by weight, so
    one ordered pass finds the level at which the rest shares."""
    everything = Window.partitionBy()
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") - 1) % len(weights) + 1)
    limited = ranked.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most_passes)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (limited.withColumn("level", level)
            .withColumn("level", F.first(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")),
                                         ignorenulls=True).over(whole))
            .select("source", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _fitting(table: pa.Table) -> pa.Table:
    """Of one source's next documents, those that go in, and the words left after each."""
    table = table.sort_by("place")
    left, taken = table.column("left")[0].as_py(), []
    for begin, size in zip(table.column("begin").to_pylist(), table.column("size").to_pylist(), strict=True):
        if size < 2 * left:
            left -= size
            taken.append((begin, left))
    columns = zip(*taken, strict=True) if taken else ([], [])
    return pa.table([pa.array([table.column("line")[0].as_py()] * len(taken), pa.string()),
                     *(pa.array(c, pa.int64()) for c in columns)], ["line", "begin", "left"])


def _last_documents(queued: DataFrame, most_passes: int) -> DataFrame:
    """What goes in from where a source's longest document would no longer fit by half.

    Returns ``line``, ``begin`` and ``lefts``, the words left after each time that the
    document goes in. A document that does not fit takes no room from the next ones.
    The first stretch of the queue is as long as a few of the longest documents and
    mostly fills the source; what is left then goes to short documents further on."""
    steps = (F.col("place") - F.col("goal")) / F.col("longest") + 0.5
    rows = (queued.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))))
            .withColumn("place", F.col("begin") + F.col("source_size") * F.col("turn"))
            .where("2 * (goal - place) <= longest")
            .select("line", "begin", "place", "size", "goal", steps.alias("steps")))
    left = stored(rows.groupBy("line").agg((F.max(F.col("goal") - F.col("place"))).alias("left")), "left")
    taken, first, last = [], 0, 4
    while True:
        near = rows.where((F.col("steps") >= first) & (F.col("steps") < last)).join(left, "line").where("size < 2 * left")
        taken.append(stored(near.select("line", "begin", "place", "size", "left").groupBy("line")
                            .applyInArrow(_fitting, "line string, begin bigint, left bigint"), "fitting"))
        left = stored(left.unionByName(taken[-1].select("line", "left")).groupBy("line").agg(F.min("left").alias("left")), "left")
        if rows.where(F.col("steps") >= last).join(left, "line").where("size < 2 * left").isEmpty():
            break
        first, last = last, last * 16
    every = taken[0]
    for more in taken[1:]:
        every = every.unionByName(more)
    return stored(every.groupBy("line", "begin").agg(F.sort_array(F.collect_list("left"), asc=False).alias("lefts")), "last")


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES,
        seed: int = 0, cut_last: bool = False) -> DataFrame:
    """When each document leaves for the mix, with its source's size and target.

    documents: ``doc_id``, ``text``, ``source``; other columns are ignored. Returns
    a row per row: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words that the mix takes, repeats counted) and
    ``finish_times``, one for each time that it takes the document.

    A document that crosses its source's target goes in whole if more than half of
    it fits. Otherwise it is passed over and the next ones are tried, so a source
    ends within half of its shortest document below its target, or within half of the
    last one above. With ``cut_last`` the document that crosses the target goes in
    up to it, and the target is met to the word. The
    order depends only on doc_id and ``seed``. A null text has size 0 and is never
    taken, a null source is a source, and equal rows follow each other."""
    order = F.xxhash64("doc_id", F.lit(seed))
    sized = stored(documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("line", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("order", order).withColumn("slice", F.shiftright("order", 52)), "sizes")
    slices = stored(sized.groupBy("line", "source", "slice").agg(F.sum("size").alias("sum")), "slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("sum").alias("source_size")), weights, most_passes)
    targets = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("line"), "source_size", "target")
    earlier = Window.partitionBy("line").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = (slices.withColumn("sent", F.coalesce(F.sum("sum").over(earlier), F.lit(0)))
              .select("line", "slice", "sent").join(targets, "line"))
    within = (Window.partitionBy("line", "slice").orderBy("order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = sized.withColumn("own", F.sum("size").over(within)).join(begins, ["line", "slice"])
    queued = (queued.withColumn("begin", F.col("sent") + F.col("own") - F.col("size"))
              .withColumn("goal", F.round("target").cast("long")))
    if cut_last:
        queued = queued.withColumn("lefts", F.array().cast("array<bigint>"))
    else:
        longest = sized.groupBy("line").agg(F.max("size").alias("longest"))
        queued = stored(queued.join(longest, "line"), "queued")
        queued = queued.join(_last_documents(queued, most_passes), ["line", "begin"], "left")

    def words(turn: int) -> Column:
        fits = F.col("goal") - (F.col("begin") + F.col("source_size") * turn)
        if cut_last:
            return F.greatest(F.lit(0), F.least("size", fits))
        return F.when(fits * 2 > F.col("longest"), F.col("size")).otherwise(0)

    def leaves(turn: int) -> Column:
        sent = F.col("begin") + F.col("size") + F.col("source_size") * turn
        return F.when(words(turn) > 0, F.least(sent / F.col("target"), F.lit(1.0)))

    turns = range(most_passes)
    # An empty document begins where the next one does.
    lefts = F.coalesce(F.when(F.col("size") > 0, F.col("lefts")), F.array().cast("array<bigint>"))
    last = F.transform(lefts, lambda left: F.least((F.col("goal") - left) / F.col("target"), F.lit(1.0)))
    return queued.select("doc_id", "source", "size", "source_size", "target",
                         (sum((words(turn) for turn in turns), F.lit(0)) + F.size(lefts) * F.col("size")).cast("long").alias("taken"),
                         F.concat(F.array_compact(F.array(*(leaves(turn) for turn in turns))), last).alias("finish_times"))


def mixed_documents(documents: DataFrame, **options: object) -> DataFrame:
    """The mix itself: whole documents, repeated as often as taken, in the order
    of their finish times over all sources. Columns are those of ``documents``;
    doc_id must be unique, and rows without one are left out."""
    taken = (mix(documents, **options).select(F.col("doc_id").alias("_mixed"), F.explode("finish_times").alias("_finish")))
    return (documents.join(taken, F.col("doc_id") == F.col("_mixed")).orderBy("_finish", "_mixed")
            .drop("_mixed", "_finish"))

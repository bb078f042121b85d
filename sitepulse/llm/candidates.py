"""Groups of similar items from shared keys, without listing all pairs of a key.

Items that share a key may be similar. Comparing all of them would grow with
the square of a key's size, so items are first compared with one of the key's
items only: the one that shares most keys with others, as the text does that others
were copied from. Edited copies are often too unlike each other, but like that text.
While very many pairs are left and it still joins groups, more items of each key are
tried. What is still apart under a shared key is then compared with the rest, each pair
under one of its keys, so no link between two groups is missed."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.components import components
from sitepulse.llm.storage import temporary

# More items of each key are tried while that joins more than this share of the groups: a small
# share if more than so many pairs are left for each item, and a large one otherwise.
PAIRS_LEFT = 1000
JOINING, JOINING_WELL = 0.001, 0.5
# How many are tried at once after the first one.
MORE_LEADS = 8
# Parts in which shared keys are found: all keys take many times the room of their items, and
# the shuffle files of one part are gone before the next.
KEY_PARTS = 4


def differing(a: Callable[[str], Column], b: Callable[[str], Column], names: list[str], bits: int) -> Column:
    """In how many positions of ``bits`` bits two packed signatures differ."""
    total = F.lit(0)
    first = sum(1 << at for at in range(bits - 1, 64, bits)) - (1 << 64)  # each position's first bit
    rest = ~first
    for name in names:
        x = a(name).bitwiseXOR(b(name))
        # Adding all ones to a position's other bits carries into its first bit unless they are zeros. The
        # sum never overflows, as its second part is negative; that turns the sign, which is turned back.
        carried = (x.bitwiseAND(F.lit(rest)) + F.lit(rest - (1 << 63))).bitwiseXOR(F.lit(-(1 << 63)))
        total = total + F.bit_count(carried.bitwiseOR(x).bitwiseAND(F.lit(first)))
    return total


def most_differing(positions: int, bits: int, percent: int, deviations: float = 3.3) -> int:
    """The most positions in which nearly all pairs with ``percent`` % in common differ."""
    chance = (1 - percent / 100) * (1 - 0.5**bits)
    return round(positions * chance + deviations * math.sqrt(positions * chance * (1 - chance)))


def linked_groups(items: DataFrame, near: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
                  confirm: Callable[[DataFrame, Callable[[DataFrame, str], DataFrame]], DataFrame]) -> DataFrame:
    """``node`` and ``component`` for every item with a confirmed link.

    items: ``id``, an array of ``keys`` and whatever ``near`` needs.
    near: whether two items that share a key can be similar, from the columns
        of each; it must hold for all pairs that ``confirm`` would confirm.
    confirm: keeps the truly similar ones of the pairs (``a``, ``b``); it may store
        tables with the function that it is given."""
    with temporary(items.sparkSession) as keep:
        return components(_links(items, near, confirm, keep))


def _shared_keys(items: DataFrame, part: int | None = None) -> DataFrame:
    """``key``, ``id`` and the key's number of items ``n`` for every key that several items
    have, or for one of the ``KEY_PARTS``."""
    keyed = items.select(F.explode("keys").alias("key"), "id")
    if part is not None:
        keyed = keyed.where(F.pmod("key", F.lit(KEY_PARTS)) == part)
    common = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # Size estimates don't know how many keys an item has: without the hint, Spark would
    # gather and broadcast far more keys than the driver can hold.
    return keyed.join(common.hint("merge"), "key")


def _links(items: DataFrame, near: Callable, confirm: Callable, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Enough confirmed links to join every group."""

    def told(name: str, *without: str) -> DataFrame:
        return items.select(*(F.col(c).alias(f"{name}_{c}") for c in items.columns if c not in without))

    def of(name: str) -> Callable[[str], Column]:
        return lambda column: F.col(f"{name}_{column}")

    ordered = (F.greatest("a_id", "b_id").alias("a"), F.least("a_id", "b_id").alias("b"))
    parts = [keep(_shared_keys(items, part), "members") for part in range(KEY_PARTS)]
    members = reduce(DataFrame.union, parts)
    weights = keep(members.groupBy("id").agg(F.sum("n").alias("weight")), "weights")
    n_items, linked, turn, joined = items.count(), 0, 0, True
    members = members.select("key", "id", F.col("id").alias("component"))
    tried = links = None
    while joined:
        if turn:
            leads = [F.min_by(F.struct("id", "component"), F.xxhash64("id", "key", F.lit(turn * MORE_LEADS + i)))
                     for i in range(MORE_LEADS)]
            leads = members.groupBy("key").agg(F.array(*leads).alias("leads")).select("key", F.explode("leads").alias("lead"))
        else:
            # Keys with the same items have the same one, so that copies are not compared with one for each key.
            leads = (members.join(weights, "id").groupBy("key")
                     .agg(F.min_by(F.struct("id", "component"), F.struct(-F.col("weight"), F.xxhash64("id"))).alias("lead")))
        pairs = (members.join(leads, "key").where(F.col("component") != F.col("lead.component"))
                 .select(F.col("id").alias("a_id"), F.col("lead.id").alias("b_id"))
                 .select(*ordered).distinct().toDF("a_id", "b_id")
                 .join(told("a", "keys"), "a_id").join(told("b", "keys"), "b_id").where(near(of("a"), of("b")))
                 .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
        pairs = keep(pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs, "pairs")
        found = keep(confirm(pairs, keep), "links")
        tried, links = (tried.union(pairs), links.union(found)) if tried else (pairs, found)
        groups = components(links).withColumnRenamed("node", "id")
        # Keys whose items are all in one group have nothing left to join.
        key = Window.partitionBy("key")
        members = keep(members.drop("component").join(groups, "id", "left")
                       .select("key", "id", F.coalesce("component", "id").alias("component"))
                       .withColumn("low", F.min("component").over(key)).withColumn("high", F.max("component").over(key))
                       .where("low < high").drop("low", "high"), "members", replaces=parts)
        parts = [members]
        # Every item that is not the first of its group makes one group less.
        before, linked = linked, groups.where("id <> component").count()
        left = members.groupBy("key").count().agg(F.sum(F.expr("count * (count - 1.0) / 2"))).first()[0] or 0
        share = JOINING if left > PAIRS_LEFT * n_items else JOINING_WELL
        joined, turn = linked - before > share * (n_items - before), turn + 1

    # All pairs between two groups.
    main = members.groupBy("key").agg(F.min_by("component", F.xxhash64("id", "key")).alias("main"))
    apart = keep(members.join(main, "key").withColumn("outside", F.col("component") != F.col("main")).drop("main"), "apart")

    def side(name: str) -> DataFrame:
        return apart.select("key", *(F.col(c).alias(f"{name}_{c}") for c in ("id", "component", "outside"))).join(
            told(name), f"{name}_id")

    # A pair that shares several keys is listed under the smallest one.
    smallest = F.array_min(F.array_intersect("a_keys", "b_keys"))
    more = (side("a").where("a_outside").join(side("b"), "key")
            .where((F.col("a_component") != F.col("b_component"))
                   & (~F.col("b_outside") | (F.col("a_id") > F.col("b_id")))
                   & near(of("a"), of("b")) & (F.col("key") == smallest))
            .select(*ordered).distinct().join(tried, ["a", "b"], "left_anti"))
    return links.union(keep(confirm(keep(more, "pairs"), keep), "links"))

"""Streamed rows that depend on their device's earlier rows, right in any order of arrival.

A row often needs what was known before it: the previous reading of a meter, the last
value of a sensor. When a row arrives late, it takes its place in the device's order and
the rows after it change. :class:`OrderedTable` keeps the rows in daily parts, with one
summary row for each device and day. A batch rewrites the days it touches and those later
days for which something else is now known before their first row. The result is that of
a single pass over all rows, however they are split into files, batches and restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse import session as sp_session
from sitepulse.sources.versions import DayTables

DEVICE = ["site_id", "device"]


def _with(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Add the other columns of the row of ``other`` with the same keys; null keys match."""
    other = other.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(other, same, "left").drop(*[f"_{k}" for k in keys])


class OrderedTable:
    """Rows of devices, each with the greatest value of some expressions before it.

    rows: the columns of incoming rows. ``row_id`` names a row: one that comes again is
    dropped. ``order`` is the time that orders a device's rows and gives their day.
    tracked: named expressions over a row; ``before_<name>`` is the greatest one among the
    device's earlier rows. A structure that begins with the row's time gives the latest
    value instead; null is passed over. ties: further columns that order rows of equal
    time; without any, rows of equal time don't count as earlier than each other."""

    def __init__(self, spark: SparkSession, path: str, rows: T.StructType, order: str,
                 tracked: dict[str, Column], ties: tuple[str, ...] = ()):
        self.spark, self.order, self.tracked, self.ties = spark, order, tracked, ties
        self.inputs = rows.fieldNames()
        kinds = spark.createDataFrame([], rows).select(*[c.alias(n) for n, c in tracked.items()]).schema
        befores = [T.StructField(f"before_{f.name}", f.dataType) for f in kinds]
        day, late = T.StructField("day", T.DateType()), T.StructField("late", T.IntegerType())
        summary = [f for f in rows.fields if f.name in DEVICE]
        self.tables = DayTables(spark, path, {
            "rows": T.StructType([*rows.fields, late, *befores, day]),
            "days": T.StructType([*summary, T.StructField("newest", T.LongType()),
                                  *[T.StructField(f"in_{f.name}", f.dataType) for f in kinds], *befores, day])})

    def read(self) -> DataFrame:
        """All rows as they are after the last complete batch. ``late`` is 1 for a row
        that arrived in a later batch than a newer row of its device."""
        return self.tables.read("rows").drop("day")

    def _time(self) -> Column:
        kind = self.tables.schemas["rows"][self.order].dataType
        return F.unix_micros(self.order) if isinstance(kind, T.TimestampType) else F.col(self.order) * F.lit(1_000_000)

    def add(self, batch: DataFrame, change: str) -> None:
        """Take in a batch. ``change`` names it, so that a repeated one counts once."""
        if self.tables.holds(change):
            return
        with sp_session.temporary_tables(self.spark) as keep:
            self._add(batch, change, keep)

    def _add(self, batch: DataFrame, change: str, keep: Callable) -> None:
        stamp = self._time()
        new = keep(batch.select(*self.inputs).where(F.col(self.order).isNotNull())
                                     .withColumn("day", F.timestamp_micros(stamp).cast("date"))
                                     .dropDuplicates(["row_id"]), "stream-batch")
        touched = [r["day"] for r in new.select("day").distinct().collect()]
        if not touched:
            return
        stored = self.tables.read("rows", touched)
        known = self.tables.read("days")
        latest = known.groupBy(*DEVICE).agg(F.max("newest").alias("_seen"))
        new = new.join(stored.select("row_id"), "row_id", "left_anti")
        new = (_with(new, latest, DEVICE)
               .select(*self.inputs, F.coalesce((stamp < F.col("_seen")).cast("int"), F.lit(0)).alias("late"), "day"))
        rows = stored.select(new.columns).union(new)

        names = list(self.tracked)
        own = rows.groupBy(*DEVICE, "day").agg(
            F.max(stamp).alias("newest"), *[F.max(c).alias(f"in_{n}") for n, c in self.tracked.items()])
        old = known.where(~F.col("day").isin(touched))
        earlier = Window.partitionBy(*DEVICE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        days = (own.select("*", *[F.lit(None).cast(self.tables.schemas["days"][f"before_{n}"].dataType).alias(f"_was_{n}") for n in names],
                           F.lit(True).alias("_touched"))
                .union(old.select(*own.columns, *[f"before_{n}" for n in names], F.lit(False)))
                .select("*", *[F.max(f"in_{n}").over(earlier).alias(f"before_{n}") for n in names]))
        days = keep(days, "stream-days")
        moved = reduce(lambda x, y: x | y, [~F.col(f"_was_{n}").eqNullSafe(F.col(f"before_{n}")) for n in names])
        changed = [r["day"] for r in days.where(F.col("_touched") | moved).select("day").distinct().collect()]
        days = days.where(F.col("day").isin(changed))

        others = self.tables.read("rows", [d for d in changed if d not in touched]).select(rows.columns)
        keys = [*DEVICE, "day"]
        before = days.select(*keys, *[F.col(f"before_{n}").alias(f"_was_{n}") for n in names])
        place = Window.partitionBy(*keys)
        place = (place.orderBy(self.order, *self.ties).rowsBetween(Window.unboundedPreceding, -1) if self.ties
                 else place.orderBy(stamp).rangeBetween(Window.unboundedPreceding, -1))
        rows = _with(rows.union(others), before, keys).select(
            "*", *[F.greatest(F.max(c).over(place), F.col(f"_was_{n}")).alias(f"before_{n}")
                   for n, c in self.tracked.items()])
        # With a fixed number, the many small files of a first batch are written side by side.
        tasks = self.spark.sparkContext.defaultParallelism
        self.tables.replace(change, changed, {"rows": rows.repartition(tasks, "day", "site_id"), "days": days.repartition(tasks, "day")})

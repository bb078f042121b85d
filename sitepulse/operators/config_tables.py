"""Fixed configuration tables (forecast horizons, range rules, donor list,
frame tag profile) hold a handful of rows. They are read once on the driver,
behind a row limit that fails loudly, and applied as literal expressions, so
the large tables never join against them: expanding rows per horizon is a
generator inside the scan's stage, not a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_CONFIG_ROWS = 10_000

HORIZON_TYPES = {"horizon": "string", "ordinal": "bigint", "minutes": "int", "tolerance_min": "int"}


def bounded_rows(df: DataFrame, what: str, max_rows: int = MAX_CONFIG_ROWS) -> list[Row]:
    """All rows of a configuration table; raises if it holds more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} holds more than {max_rows} rows; it is meant to be a small "
                         "configuration table")
    return rows


def horizon_specs(horizons: DataFrame) -> list[dict]:
    """The horizons in output order, as plain dictionaries."""
    cols = [c for c in HORIZON_TYPES if c in horizons.columns]
    rows = bounded_rows(horizons.select(*cols), "horizons")
    order = "ordinal" if "ordinal" in cols else "horizon"
    return sorted((r.asDict() for r in rows), key=lambda h: h[order])


def each_horizon(df: DataFrame, horizons: DataFrame,
                 fields: tuple[str, ...] = ("horizon", "minutes", "tolerance_min")) -> DataFrame:
    """Every row of ``df`` once per horizon, with the horizon's ``fields`` added."""
    specs = horizon_specs(horizons)
    if not specs:
        return df.limit(0).select("*", *[F.lit(None).cast(HORIZON_TYPES[f]).alias(f) for f in fields])
    structs = [F.struct(*[F.lit(h[f]).cast(HORIZON_TYPES[f]).alias(f) for f in fields]) for h in specs]
    return df.select("*", F.inline(F.array(*structs)))


def lookup(pairs: dict, key: Column, value_type: str) -> Column:
    """``pairs[key]`` as a column, null for keys not in ``pairs``."""
    if not pairs:
        return F.lit(None).cast(value_type)
    flat = []
    for k, v in pairs.items():
        flat += [F.lit(k), F.lit(v).cast(value_type)]
    return F.try_element_at(F.create_map(*flat), key)


def horizon_field(horizons: DataFrame, field: str, key: Column | None = None) -> Column:
    """A horizon attribute (ordinal, minutes, tolerance) looked up by label."""
    specs = horizon_specs(horizons)
    key = F.col("horizon") if key is None else key
    return lookup({h["horizon"]: h[field] for h in specs}, key, HORIZON_TYPES[field])

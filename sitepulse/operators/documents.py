"""Operators on uplink documents: de-duplication, event time, family routing,
payload projection, flattening and per-bucket merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse import config
from sitepulse.functions import payload as pl
from sitepulse.functions import timeparse as tp


def distinct_documents(uplinks: DataFrame) -> DataFrame:
    """One row per document id; the store delivers some documents twice as
    exact copies, so any copy stands for the document."""
    return uplinks.dropDuplicates(["id"])


def family_of(device_col="device"):
    """Sensor family: first family name found in the device name
    (case-sensitive substring), null for unknown devices."""
    device = F.col(device_col) if isinstance(device_col, str) else device_col
    out = None
    for fam in config.FAMILIES:
        cond = device.contains(fam)
        out = F.when(cond, F.lit(fam)) if out is None else out.when(cond, F.lit(fam))
    return out


def is_air(device_col="device"):
    """Air documents as routed by the batch path (name starts with 'Air')."""
    return F.col(device_col).startswith("Air")


def with_event_time(docs: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``time_source`` (first parseable of the three
    time columns, chosen per row)."""
    return docs.withColumn("event_time", tp.event_time()).withColumn(
        "time_source", tp.event_time_source())


def split_event_time(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents with an event time, rejects with reason no_event_time)."""
    timed = with_event_time(docs)
    good = timed.filter(F.col("event_time").isNotNull())
    rejects = (timed.filter(F.col("event_time").isNull())
               .select("id", "site_id", "device", F.lit("no_event_time").alias("reason")))
    return good, rejects


def classify(uplinks: DataFrame) -> DataFrame:
    """(site_id, device, family) for every known device."""
    return (uplinks.filter(F.col("device").isNotNull())
            .select("site_id", "device").distinct()
            .withColumn("family", family_of())
            .filter(F.col("family").isNotNull()))


def project_payload(docs: DataFrame) -> DataFrame:
    """Typed family fields from the payload: numbers as double (null if not
    numeric), status fields as text, fields outside the family null."""
    fam = family_of()
    payload = pl.parse_payload("values")
    cols = []
    for field in config.NUMERIC_FIELDS + config.TEXT_FIELDS:
        owners = [f for f, fields in config.FAMILY_FIELDS.items() if field in fields]
        raw = pl.last_field(F.col("_payload"), field)
        value = pl.as_number(raw) if field in config.NUMERIC_FIELDS else raw
        cols.append(F.when(F.col("family").isin(owners), value).alias(field))
    return (docs.withColumn("family", fam)
            .filter(F.col("family").isNotNull() & (F.col("family") != "Air"))
            .withColumn("_payload", payload)
            .select("id", "site_id", "device", "family", *cols, "_ts"))


def lower_keys(payload):
    """Payload map with lower-cased keys. The session's LAST_WIN key policy
    keeps the later of two keys that become equal."""
    return F.map_from_entries(F.transform(
        F.map_entries(payload),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))


def _empty_map():
    return F.create_map().cast(pl.TEXT_MAP)


def flatten_fields(docs: DataFrame) -> DataFrame:
    """One row per document field: ``values_<key>`` (key lower-cased outside
    Air) and ``metadata_<key>``, nested metadata objects opened one level as
    ``metadata_<key>.<sub>``. Row-local: no shuffle."""
    parsed = pl.parse_payload_text("values")
    values = F.when(F.coalesce(F.col("device").startswith("Air"), F.lit(False)), parsed) \
        .otherwise(lower_keys(parsed))
    value_fields = F.transform(F.map_entries(values), lambda e: F.struct(
        F.concat(F.lit("values_"), e["key"]).alias("field"), e["value"].alias("value_text")))

    def meta_entry(e):
        sub = pl.parse_json_text(F.when(e["value"].startswith("{"), e["value"]))
        nested = F.transform(F.map_entries(sub), lambda s: F.struct(
            F.concat(F.lit("metadata_"), e["key"], F.lit("."), s["key"]).alias("field"),
            s["value"].alias("value_text")))
        flat = F.array(F.struct(F.concat(F.lit("metadata_"), e["key"]).alias("field"),
                                e["value"].alias("value_text")))
        return F.when(sub.isNotNull(), nested).otherwise(flat)

    # Rebuilding the map leaves one entry for a repeated key, the last.
    meta = F.map_from_entries(F.map_entries(F.coalesce(pl.parse_json_text(F.col("metadata")), _empty_map())))
    meta_fields = F.flatten(F.transform(F.map_entries(meta), meta_entry))
    return (docs.select("id", "site_id", "device",
                        F.explode(F.concat(value_fields, meta_fields)).alias("f"))
            .select("id", "site_id", "device", "f.field", "f.value_text"))


def canonical_metric(name_col):
    """Canonical spelling of a known metric name (case-insensitive), else null."""
    name = F.lower(name_col)
    out = None
    for key, canon in config.CANONICAL_METRICS.items():
        out = F.when(name == key, F.lit(canon)) if out is None else out.when(name == key, F.lit(canon))
    return out


def canonicalize(docs: DataFrame) -> DataFrame:
    """Known payload metrics to (id, site_id, channel, value); diagnostics and
    unknown keys are dropped. Row-local: no shuffle."""
    parsed = pl.parse_payload("values")
    canon = F.map_from_entries(F.filter(
        F.transform(F.map_entries(parsed), lambda e: F.struct(
            canonical_metric(e["key"]).alias("key"), e["value"].alias("value"))),
        lambda e: e["key"].isNotNull()))
    return (docs.select("id", "site_id", "device", F.explode(canon).alias("metric", "value_text"))
            .select("id", "site_id",
                    F.concat(F.col("device"), F.lit("_"), F.col("metric")).alias("channel"),
                    pl.as_number(F.col("value_text")).alias("value")))


def merge_buckets(docs: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Per (site_id, device, bucket, metric): the non-null value with the
    greatest (event time, id), and ``n_docs``, the device's documents in the
    bucket. ``docs`` are distinct non-Air documents with ``event_time``.

    One partial (map-side) aggregation per bucket, then an unpivot; a metric
    null in every document of the bucket has no row. ``metrics`` are payload keys in
    lower case, by default all known ones."""
    metrics = metrics or list(config.CANONICAL_METRICS)
    payload = pl.numeric_fields("values", metrics)
    order = F.struct("event_time", "id")
    staged = docs.select("site_id", "device", "event_time", "id",
                         tp.bucket_floor("event_time").alias("ts"), payload.alias("_p")).select(
        "site_id", "device", "event_time", "id", "ts",
        *[F.col(f"_p.{m}").alias(m) for m in metrics])
    aggs = [F.max_by(m, F.when(F.col(m).isNotNull(), order)).alias(m)
            for m in metrics]
    wide = staged.groupBy("site_id", "device", "ts").agg(F.count("*").alias("n_docs"), *aggs)
    return (wide.unpivot(["site_id", "device", "ts", "n_docs"], metrics,
                         "metric", "value")
            .filter(F.col("value").isNotNull())
            .select("site_id", "device", "ts", "metric", "value", "n_docs"))

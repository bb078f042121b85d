"""Event-time parsing and 10-minute buckets, as zone-independent expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source time columns, in order of preference.
TIME_COLUMNS = ["EventEnqueuedUtcTime", "ReceivedTimeStamp", "HandledTimeStamp"]

# ISO 8601 instants as the devices send them: date 'T' time, optional
# fraction, and 'Z', an offset, or nothing (which means UTC).
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

_BUCKET_US = 600 * 1_000_000
_HOUR_US = 3600 * 1_000_000


def parse_instant(text) -> Column:
    """ISO 8601 text to a timestamp; anything else (epoch digits, junk) is null."""
    text = F.col(text) if isinstance(text, str) else text
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_INSTANT), F.try_to_timestamp(zoned))


def event_time() -> Column:
    """The first of the three time columns that parses, chosen per row."""
    return F.coalesce(*[parse_instant(c) for c in TIME_COLUMNS])


def event_time_source() -> Column:
    """Name of the column :func:`event_time` took its value from."""
    branches = None
    for c in TIME_COLUMNS:
        cond = parse_instant(c).isNotNull()
        branches = F.when(cond, F.lit(c)) if branches is None else branches.when(cond, F.lit(c))
    return branches


def floor_micros(ts, step_us: int) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us)))


def bucket_floor(ts) -> Column:
    """Start of the 10-minute bucket holding ``ts`` (batch convention)."""
    return floor_micros(ts, _BUCKET_US)


def bucket_nearest(ts) -> Column:
    """``ts`` rounded to the nearest 10 minutes, exactly 5 minutes going up
    (stream convention)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(ts) + F.lit(_BUCKET_US // 2)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_BUCKET_US)))


def hour_floor(ts) -> Column:
    return floor_micros(ts, _HOUR_US)


def to_millis(ts) -> Column:
    """Truncate a timestamp to whole milliseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_millis(F.unix_millis(ts))



def hours_between(later, earlier) -> Column:
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_HOUR_US))


def plus_minutes(ts, minutes) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    minutes = F.col(minutes) if isinstance(minutes, str) else minutes
    return F.timestamp_micros(F.unix_micros(ts) + minutes.cast("long") * F.lit(60_000_000))

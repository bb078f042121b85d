"""Names and defaults of the sensor domain.

Ranges, horizons, donors and the frame profile are tables read at run time;
this module holds only the fixed vocabulary the code matches against.
"""

from __future__ import annotations

# Sensor families, in routing order: a device belongs to the first family
# whose name occurs in the device name (case-sensitive substring).
FAMILIES = ["Air", "LT", "Desk", "TempEx", "Light", "Room", "Son"]

# Payload fields each family carries on the event stream.
FAMILY_FIELDS = {
    "LT": ["presentvalue"],
    "Desk": ["temperature", "humidity", "occupancy", "vdd"],
    "TempEx": ["humidity", "temperature"],
    "Light": ["battery", "light_status", "pir_status"],
    "Room": ["people_count_all", "people_count_max", "region_count"],
    "Son": ["lmax", "leq", "spl", "weighting_mode", "battery"],
    "Air": [],
}

# Typed projection of non-Air payloads: numeric fields and text fields.
NUMERIC_FIELDS = ["presentvalue", "temperature", "humidity", "occupancy", "vdd", "battery",
                  "people_count_all", "people_count_max", "region_count", "lmax", "leq", "spl"]
TEXT_FIELDS = ["light_status", "pir_status", "weighting_mode"]

# Payload keys stored in the reading history by batch ingest (lower case).
INGEST_METRICS = ["temperature", "humidity", "occupancy", "people_count_all",
                  "people_count_max", "lmax", "leq", "spl", "presentvalue"]

# Known metric names and their canonical spelling in channel names.
CANONICAL_METRICS = {
    "occupancy": "occupancy", "temperature": "temperature", "humidity": "humidity",
    "people_count_all": "people_count_all", "people_count_max": "people_count_max",
    "lmax": "lmax", "leq": "leq", "spl": "spl", "presentvalue": "presentvalue",
    "co2": "CO2", "cov": "COV", "h": "H", "t": "T",
}

# Air metrics as named by the frame profile, and their names in the history.
AIR_METRIC_NAMES = {"temperature": "T", "humidity": "H", "CO2": "CO2", "COV": "COV"}
AIR_HISTORY_METRICS = ["T", "H", "CO2", "COV"]
# Air metrics delivered in hundredths.
AIR_HUNDREDTHS = ["temperature", "humidity"]

METER_DEVICE = "LT_05-01"
METER_METRIC = "presentvalue"
AIR_DEVICE = "Air_05-01"
DESKS = [f"Desk_05-0{i}" for i in range(1, 7)]

# Channels of the wide table, as device_metric.
DECLARED_CHANNELS = (
    ["LT_05-01_presentvalue"]
    + [f"Air_05-01_{m}" for m in ("T", "H", "CO2", "COV")]
    + ["Room_05-01_people_count_all", "Room_05-01_people_count_max"]
    + [f"Son_05-01_{m}" for m in ("lmax", "leq", "spl")]
    + [f"Son_05-02_{m}" for m in ("lmax", "leq", "spl")]
    + ["TempEx_05-01_temperature", "TempEx_05-01_humidity"]
    + [f"{d}_{m}" for d in DESKS for m in ("temperature", "humidity", "occupancy")]
)

# The 19 feature channels of the training sets and the snapshot, in order.
FEATURE_CHANNELS = [
    "Air_05-01_CO2", "Air_05-01_COV", "Air_05-01_H", "Air_05-01_T",
    "Room_05-01_people_count_all", "Room_05-01_people_count_max",
    "Son_05-01_lmax", "Son_05-01_leq", "Son_05-01_spl",
    "Son_05-02_lmax", "Son_05-02_leq", "Son_05-02_spl",
    "TempEx_05-01_temperature", "TempEx_05-01_humidity",
    "Desk_all_occupancy_sum", "Desk_all_temperature_mean", "Desk_all_temperature_std",
    "Desk_all_humidity_mean", "Desk_all_humidity_std",
]

# Calendar columns of the training sets, in order.
MODEL_CALENDAR_COLUMNS = [
    "tf_hour", "tf_minute", "tf_weekday", "tf_month", "tf_dayofyear", "tf_weekofyear",
    "tf_is_weekend", "tf_is_workhour", "tf_hour_sin", "tf_hour_cos",
    "tf_dow_sin", "tf_dow_cos", "tf_mon_sin", "tf_mon_cos",
]
LOCAL_CALENDAR_COLUMNS = [
    "tf_hour", "tf_weekday", "tf_month", "tf_is_weekend", "tf_is_workhour",
    "tf_hour_sin", "tf_hour_cos", "tf_dow_sin", "tf_dow_cos", "tf_mon_sin", "tf_mon_cos",
]

LOCAL_ZONE = "Europe/Paris"
BUCKET_SECONDS = 600
# Lateness of the stream watermark and of the batch re-read overlap.
OVERLAP = "2 hours"
SPIKE_QUANTILE = 0.999
ROOM_QUORUM = 5
PAD_MAX_MINUTES = 60
PAD_MAX_ROWS = 6
INTERPOLATE_LIMIT = 2
PADDING_REASON = "decode_gap_forward_fill"

# Validity groups: the first pattern (anchored at the start) that matches a
# channel name gives its group; the limits come from the range_rules table.
METRIC_GROUP_PATTERNS = [
    ("desk_occupancy", r"^Desk_.*_occupancy"),
    ("desk_temperature", r"^Desk_.*_temperature"),
    ("desk_humidity", r"^Desk_.*_humidity"),
    ("air_co2", r"^Air_.*_CO2"),
    ("air_cov", r"^Air_.*_COV"),
    ("air_h", r"^Air_.*_H"),
    ("air_t", r"^Air_.*_T"),
    ("room_people", r"^Room_.*_people_count"),
    ("noise", r"(?i)^Son_"),
    ("tempex", r"^TempEx_"),
]

# Channels that are interpolated over short gaps.
INTERPOLATED_PATTERN = r"^(Desk_.*_(temperature|humidity)|Air_.*|TempEx_.*)$"


def column_name(channel: str) -> str:
    """Column name of a channel in the wide tables ('-' is not allowed unquoted)."""
    return channel.replace("-", "_").replace(".", "_")

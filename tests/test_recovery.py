"""What earlier failures and odd inputs leave behind does not stop a later run."""

from datetime import datetime

import pytest

from sitepulse.functions import payload
from sitepulse.operators import counters, documents, reports

MARKS = "site_id string, device string, last_ts timestamp"


# Payload texts made up for this test.
@pytest.mark.parametrize(("text", "expected"), [
    ('{"a": 21.5, "b": {"a": 10268000.0}}', {"a": "21.5", "b": '{"a":10268000.0}'}),
    ("{'a': 'x, None, y'}", {"a": "x, None, y"}),
    ("{'a': None, 'b': 8.50}", {"a": None, "b": "8.50"}),
    ('{"a": 1} junk', {}),
    ('{"a": "1.50, 2}", "b": [1.10, {"c": -2e5}], "d": 1E3}', {"a": "1.50, 2}", "b": '[1.10,{"c":-2e5}]', "d": "1E3"}),
    ("{'a': {'b': 8.50, 'c': None}, 'd': -0.0}", {"a": '{"b":8.50,"c":null}', "d": "-0.0"}),
    ('{"a": 01}', {}),
    ("{'a': null}", {}),
    (None, {}),
])
def test_payload_text_is_kept(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(payload.parse_payload_text("t").alias("p")).first()
    assert row["p"] == expected


# Payload texts made up for this test.
@pytest.mark.parametrize(("text", "value", "bad"), [
    ('{"Temperature": 21}', 21.0, False), ("{'temperature': 21.5, 'x': None}", 21.5, False),
    ('{"temperature": 21} junk', None, True), ("{'temperature': 21, 'x': null}", None, True),
    ("""{"temperature": 21, "x": "it's true", "y": null}""", 21.0, False), ("[1]", None, True), (None, None, True)])
def test_numbers_come_only_from_readable_payloads(spark, text, value, bad):
    row = spark.createDataFrame([(text,)], "t string").select(
        payload.numeric_fields("t", ["temperature"])["temperature"].alias("v"), payload.payload_is_bad("t").alias("bad")).first()
    assert (row["v"], row["bad"]) == (value, bad)


def test_nested_metadata_keeps_its_numbers(spark):
    doc = spark.createDataFrame([("1", "s", "Desk_1", "{}", '{"place": {"floor": 8.50, "room": "é 1.0"}, "rssi": -70}')],
                                "id string, site_id string, device string, values string, metadata string")
    assert {r["field"]: r["value_text"] for r in documents.flatten_fields(doc).collect()} == {
        "metadata_place.floor": "8.50", "metadata_place.room": "é 1.0", "metadata_rssi": "-70"}


def test_repeated_metadata_key_gives_one_field(spark):
    doc = spark.createDataFrame([("1", "s", "Desk_1", "{}", '{"a": 1, "a": 2, "b": 12345678.5}')],
                                "id string, site_id string, device string, values string, metadata string")
    fields = {r["field"]: r["value_text"] for r in documents.flatten_fields(doc).collect()}
    assert fields == {"metadata_a": "2", "metadata_b": "12345678.5"}
    assert documents.flatten_fields(doc).count() == 2


def test_documents_without_device_have_a_longest_gap(spark):
    docs = spark.createDataFrame([("s", None, datetime(2025, 1, 1, 0, m), "{}") for m in (0, 5)],
                                 "site_id string, device string, event_time timestamp, values string")
    assert reports.device_health(docs).first()["longest_gap_s"] == 300


def test_site_with_one_reading_has_a_row_without_threshold(spark):
    one = spark.createDataFrame([("s", datetime(2025, 1, 1), 5.0)], "site_id string, ts timestamp, counter double")
    row = counters.spike_thresholds(counters.meter_intervals(one), exact=False).first()
    assert (row["site_id"], row["threshold"], row["n_deltas"]) == ("s", None, 0)
    assert counters.filter_spikes(counters.meter_intervals(one), counters.spike_thresholds(
        counters.meter_intervals(one))).count() == 0

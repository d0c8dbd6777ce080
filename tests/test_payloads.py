"""Payload typing and validation on hand-written payloads (made up for the test)."""

from __future__ import annotations

import pytest
from heatgrid.operators import uploads as U
from heatgrid.sources.payloads import landing_envelope

CASES = [
    ('{"device_id":"a","value":0}', "a", 0.0, None, None),
    ('{"device_id":"a","value":"24.5"}', "a", None, None, "invalid_temperature"),
    ('{"device_id":"a","value":21,"telemetry":{"temp_interior_c":30}}', "a", 21.0, None, None),
    ('{"device_id":"a","value":"21","telemetry":{"temp_interior_c":" 30.5 "}}', "a", 30.5, None, None),
    ('{"device_id":"","hardware":{"device_id":"b"},"value":1}', "b", 1.0, None, None),
    ('{"device_id":42,"value":1}', "42", 1.0, None, None),
    ('{"device_id":0,"value":1}', None, 1.0, None, "missing_device_id"),
    ('{"device_id":false,"value":1}', None, 1.0, None, "missing_device_id"),
    ('{"device_id":null,"value":1}', None, 1.0, None, "missing_device_id"),
    ('{"device_id":"a","user_id":"u","value":1}', "a", 1.0, None, None),
    ('{"device_id":"a","telemetry":{"temp_interior_c":true}}', "a", None, None, "invalid_temperature"),
    ('{"device_id":"a","telemetry":{"temp_interior_c":""}}', "a", None, None, "invalid_temperature"),
    ('{"device_id":"a","telemetry":{"temp_interior_c":"NaN"}}', "a", None, None, "invalid_temperature"),
    ('{"device_id":"a","telemetry":{"temp_interior_c":"1d"}}', "a", None, None, "invalid_temperature"),
    ('{"device_id":"a","telemetry":{"temp_interior_c":1e999}}', "a", None, None, "invalid_temperature"),
    ('{"device_id":"a","value":-127}', "a", -127.0, None, None),
    ('{"device_id":', None, None, None, "malformed_json"),
    ('{"device_id":"a","value":1,"value":2}', None, None, None, "malformed_json"),
    ('[]', None, None, None, "malformed_json"),
    ('"ESP32_0C8B95A1F3E2"', None, None, None, "malformed_json"),
    ('', None, None, None, "malformed_json"),
]


def _frame(spark, payloads, file_source=None):
    rows = [(i + 1, f"2026-05-10 10:00:{i:02d}", p, file_source) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "seq bigint, received_at string, raw_payload string, file_source string")
    return df.selectExpr("seq", "cast(received_at as timestamp) as received_at", "raw_payload", "file_source")


def test_envelope_shapes(spark):
    payloads = ['{"hardware":{"device_id":"x"}}', '{"device_id":"x","timestamp":"2026-05-01T00:00:00Z"}',
                '{"device_id":"x","value":1}', '{"a":1,"b":{"c":1,"c":2}}', 'null', 'line\nbreak']
    rows = sorted(landing_envelope(_frame(spark, payloads)).collect(), key=lambda r: r["seq"])
    assert [r["shape"] for r in rows] == ["nested", "flat_timed", "flat", None, None, None]
    assert [r["is_json"] for r in rows] == [True, True, True, False, False, False]
    assert rows[5]["raw_payload"] == "line\nbreak"


def test_upload_lines(spark):
    path = "uploads/USR_1/2026-05-09/ESP32_AA_1778395592.ndjson"
    payloads = [
        '{"device_id":"ESP32_AA","timestamp":"2026-05-09T02:53:55.278549Z","value":19.36,"processed_at":"2026-05-10T06:46:32.000000Z"}',
        '{"device_id":"ESP32_AA","timestamp":"2026-05-09T03:00:00Z","value":19.5}',
        '{"hardware":{"device_id":"ESP32_AA"},"telemetry":{"temp_interior_c":21.0}}',
        '{"hardware":{"device_id":"ESP32_AA"},"tenant":{"user_id":"USR_2"},"telemetry":{"temp_interior_c":21.0}}',
        '{"device_id":"ESP32_AA","timestamp":"2026-05-09T03:00:00Z","value":"19.5"}',
    ]
    checked = U.upload_lines(_frame(spark, payloads, path))
    rows = {r["seq"]: r for r in checked.collect()}
    assert str(rows[1]["timestamp"]) == "2026-05-09 02:53:55.278549"
    assert str(rows[1]["processed_at"]) == "2026-05-10 06:46:32"
    assert rows[2]["processed_at"] == rows[2]["received_at"]
    assert rows[3]["timestamp"] == rows[3]["received_at"] and rows[3]["user_id"] == "USR_1"
    assert rows[4]["user_id"] == "USR_2"
    assert rows[5]["error_type"] == "invalid_temperature"
    accepted = U.upload_telemetry(checked).collect()
    assert len(accepted) == 4 and {r["ingest_source"] for r in accepted} == {"upload"}


def test_strict_records_fail_whole_load(spark, tmp_path):
    good = '{"device_id":"a","timestamp":"2026-05-09T03:00:00Z","value":1.5}'
    bad = '{"device_id":"a","timestamp":"not a time","value":1.5}'
    ok = U.strict_records(_frame(spark, [good], "uploads/u/d/a_1.ndjson")).collect()
    assert ok[0]["value"] == 1.5 and ok[0]["processed_at"] is None
    target = str(tmp_path / "raw")
    with pytest.raises(Exception):
        U.strict_records(_frame(spark, [good, bad], "uploads/u/d/a_1.ndjson")).write.parquet(target)
    assert not (tmp_path / "raw").exists() or not list((tmp_path / "raw").glob("*.parquet"))

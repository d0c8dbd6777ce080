"""Payload files on disk: batch reading and a file stream that loads each
upload file once across restarts.  The files are written by the test; the
readings in them are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from heatgrid.sources.payloads import landing_envelope, read_payload_files

LINES = [
    '{"device_id":"ESP32_AAAAAAAAAAAA","timestamp":"2026-05-09T02:53:55.278549Z","value":19.36}',
    '{"hardware":{"device_id":"ESP32_AAAAAAAAAAAA"},"telemetry":{"temp_interior_c":21.5}}',
    '{"device_id":"ESP32_AAAAAAAAAAAA","value":"bad"}',
]


def _write(root, user, day, device, epoch, lines):
    folder = os.path.join(root, "uploads", user, day)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{device}_{epoch}.ndjson")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (epoch, epoch))
    return path


def test_read_payload_files(spark, tmp_path):
    root = str(tmp_path / "landing")
    _write(root, "USR_000000001", "2026-05-09", "ESP32_AAAAAAAAAAAA", 1778395592, LINES)
    env = landing_envelope(read_payload_files(spark, root)).collect()
    assert len(env) == 3
    assert all(r["file_source"].endswith("ESP32_AAAAAAAAAAAA_1778395592.ndjson") for r in env)
    assert sorted(r["shape"] for r in env) == ["flat", "flat_timed", "nested"]
    assert len({r["seq"] for r in env}) == 3


def test_append_checked_refuses_unknown_columns(spark, tmp_path):
    import pytest

    from heatgrid.sources.storage import append_checked

    df = spark.createDataFrame([(1, "a")], "x bigint, y string")
    with pytest.raises(ValueError):
        append_checked(df, str(tmp_path / "t"), ["x"])
    assert append_checked(df.limit(0), str(tmp_path / "t"), ["x", "y"]) is False
    assert append_checked(df, str(tmp_path / "t"), ["y", "x"]) is True
    assert spark.read.parquet(str(tmp_path / "t")).columns == ["y", "x"]

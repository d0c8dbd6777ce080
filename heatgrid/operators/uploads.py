"""Upload files: buffered NDJSON lines a device sends after being offline.

A line is either a flat timed record (``device_id``, ``timestamp``,
``value``, ``processed_at`` as ISO strings) or a payload without a time.
Record times are kept; untimed lines take the file time.  The owner comes
from the payload's tenant, else from the path
``uploads/{user}/{date}/{device}_{epoch}.ndjson``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_values as J
from ..sources.payloads import payload_shape
from .ingest import error_type, extract_reading_fields, reading_fields, truncate_long

UPLOAD_PATH = r"^(?:.*/)?uploads/([^/]+)/([^/]+)/([^/]+)_([0-9]+)\.ndjson$"

UPLOAD_COLUMNS = [
    "seq", "device_id", "user_id", "timestamp", "temp_interior_c", "temp_exterior_c",
    "samples_averaged", "uptime_s", "wifi_rssi_dbm", "firmware_version", "processed_at",
    "ingest_source", "file_source",
]


def path_user(file_source: Column) -> Column:
    """The user segment of an upload path, null when the path has none."""
    user = F.regexp_extract(file_source, UPLOAD_PATH, 1)
    return F.when(user != "", user)


def iso_time(v: Column, path: str) -> Column:
    """A JSON string field parsed as an ISO-8601 instant, null otherwise."""
    text = F.try_variant_get(v, path, "string")
    return F.when(J.is_string(v, path), text.try_cast("timestamp"))


def upload_lines(lines: DataFrame) -> DataFrame:
    """Normalize upload lines; adds ``error_type`` (null when accepted)."""
    parsed = lines.select("seq", "received_at", "raw_payload", "file_source",
                          J.parse("raw_payload").alias("_v"))
    v = F.col("_v")
    extracted = parsed.select(
        "seq", "received_at", "raw_payload", "file_source",
        *extract_reading_fields(v, F.col("raw_payload")),
        (payload_shape(v) == "flat_timed").alias("_timed"),
        iso_time(v, "$.timestamp").alias("_rec_ts"), iso_time(v, "$.processed_at").alias("_rec_proc"))
    f = reading_fields()
    timed = F.coalesce(F.col("_timed"), F.lit(False))
    record_time = F.when(timed, F.col("_rec_ts"))
    record_processed = F.when(timed, F.col("_rec_proc"))
    out = extracted.select(
        "seq", "raw_payload", "received_at", "file_source",
        f["parse_ok"].alias("parse_ok"),
        f["device_id"].alias("device_id"),
        F.coalesce(f["user_id"], path_user(F.col("file_source"))).alias("user_id"),
        F.coalesce(record_time, F.col("received_at")).alias("timestamp"),
        f["temp_interior_c"].alias("temp_interior_c"),
        f["temp_exterior_c"].alias("temp_exterior_c"),
        f["samples_averaged"].alias("samples_averaged"),
        f["uptime_s"].alias("uptime_s"),
        f["wifi_rssi_dbm"].alias("wifi_rssi_dbm"),
        f["firmware_version"].alias("firmware_version"),
        F.coalesce(record_processed, F.col("received_at")).alias("processed_at"),
    )
    return out.withColumn("error_type", error_type())


def upload_telemetry(checked: DataFrame) -> DataFrame:
    """Canonical history rows (plus ``seq`` and ``file_source``) of accepted lines."""
    return checked.filter(F.col("error_type").isNull()).select(
        "seq", "device_id", "user_id", "timestamp", "temp_interior_c", "temp_exterior_c",
        "samples_averaged", truncate_long("uptime_s").alias("uptime_s"),
        truncate_long("wifi_rssi_dbm").alias("wifi_rssi_dbm"), "firmware_version",
        "processed_at", F.lit("upload").alias("ingest_source"), "file_source")


def strict_records(lines: DataFrame) -> DataFrame:
    """Flat timed upload records as the raw four-column table, strictly typed.

    Only lines that are JSON objects with a top-level ``timestamp`` are
    selected.  A selected line with a wrongly typed field or an unparseable
    time raises an error inside the task, so a write of the result fails as a
    whole and appends nothing.
    """
    v = J.parse("raw_payload")
    selected = lines.select("seq", v.alias("_v")).filter(
        J.is_object(F.col("_v")) & J.json_type(F.col("_v"), "$.timestamp").isNotNull())
    vv = F.col("_v")

    def typed(path: str, kind: str) -> Column:
        t = J.json_type(vv, path)
        absent = t.isNull() | (t == "VOID")
        if kind == "string":
            return absent | (t == "STRING")
        if kind == "number":
            return absent | t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
        return absent | ((t == "STRING") & iso_time(vv, path).isNotNull())

    ts_ok = (J.json_type(vv, "$.timestamp") == "STRING") & iso_time(vv, "$.timestamp").isNotNull()
    good = typed("$.device_id", "string") & typed("$.value", "number") & ts_ok \
        & typed("$.processed_at", "time")
    bad_row = F.concat(F.lit("Upload record with a bad field, seq "), F.col("seq").cast("string"))
    return selected.select(
        "seq",
        F.when(good, F.try_variant_get(vv, "$.device_id", "string"))
        .otherwise(F.raise_error(bad_row).cast("string")).alias("device_id"),
        iso_time(vv, "$.timestamp").alias("timestamp"),
        F.try_variant_get(vv, "$.value", "double").alias("value"),
        iso_time(vv, "$.processed_at").alias("processed_at"))

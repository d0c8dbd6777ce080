"""Table names, canonical column lists and readers.

Paths always come from the caller; nothing here names a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TELEMETRY = "telemetry_history"
PAYLOADS = "sensor_payloads"
WEATHER = "weather_hours"
WEATHER_RESPONSES = "weather_responses"
DEVICES = "device_registry"
USERS = "app_users"
FORECASTS = "forecast_runs"
PREDICTIONS = "hourly_predictions"
OUTBOX = "alert_outbox"
NOTIFICATION_LOG = "notification_log"
PUSH_LOG = "push_log"

# Canonical wide telemetry row, in stored order.
TELEMETRY_COLUMNS = [
    "device_id", "user_id", "timestamp", "temp_interior_c", "temp_exterior_c",
    "samples_averaged", "uptime_s", "wifi_rssi_dbm", "firmware_version",
    "processed_at", "ingest_source",
]

TELEMETRY_DDL = (
    "device_id string, user_id string, timestamp timestamp, temp_interior_c double, "
    "temp_exterior_c double, samples_averaged bigint, uptime_s bigint, wifi_rssi_dbm bigint, "
    "firmware_version string, processed_at timestamp, ingest_source string"
)

WEATHER_COLUMNS = [
    "forecast_hour", "location", "temp_c", "humidity", "feelslike_c", "wind_kph",
    "pressure_mb", "condition_text", "fetched_at",
]

FORECAST_COLUMNS = [
    "device_id", "forecast_timestamp", "predicted_temp", "lower_bound", "upper_bound",
    "confidence_level", "generated_at",
]

PREDICTION_COLUMNS = [
    "prediction_hour", "device_id", "predicted_temp_c", "will_increase_6h", "created_at",
]

LAST_TELEMETRY_DDL = "struct<temp_interior_c:double,temp_exterior_c:double,samples_averaged:bigint>"
DIAGNOSTICS_DDL = "struct<uptime_s:double,wifi_rssi_dbm:double>"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (a Parquet dataset) from ``data_dir``.

    Also makes sure the session runs the settings every job relies on (UTC
    clock, adaptive execution), whoever built the session.
    """
    from .session import apply_conf

    apply_conf(spark)
    return spark.read.parquet(table_path(data_dir, name))

"""Read queries over devices, history and predictions.

Every query takes an optional key.  Without it the query answers for every
key at once with ``row_number`` per key, which Spark plans as a partial
window group limit: each task keeps only the top rows of each key before the
shuffle, so a busy device never concentrates its whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.clock import date_lit, minus, plus, ts_lit
from ..functions.numbers import is_finite

HISTORY_MAX_HOURS = 168
HISTORY_MAX_ROWS = 2880

DEVICE_DOC_COLUMNS = ["device_id", "device_name", "firmware_version", "last_seen",
                      "last_telemetry", "diagnostics", "updated_at"]


def _top_per_key(df: DataFrame, key: str, order, n: int) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= int(n))


def scope_to_owner(df: DataFrame, devices: DataFrame, caller: str | None = None,
                   admin: bool = False) -> DataFrame:
    """Rows whose device exists and, unless admin, belongs to ``caller``
    (registry ``user_id``, exact).  A semi join: rows are never multiplied."""
    owned = devices.select("device_id", "user_id")
    if not admin:
        owned = owned.filter(F.col("user_id") == F.lit(caller))
    return df.join(owned.select("device_id"), "device_id", "left_semi")


def devices_for_user(devices: DataFrame, user_id: str | None = None, limit: int = 100) -> DataFrame:
    """A user's device documents by device id, at most ``limit`` per user."""
    docs = devices.filter(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    if user_id is not None:
        docs = docs.filter(F.col("user_id") == F.lit(user_id))
    ranked = _top_per_key(docs, "user_id", [F.col("device_id")], limit)
    return ranked.select("user_id", "rank", *DEVICE_DOC_COLUMNS)


def device_latest(devices: DataFrame, device_id: str | None = None, caller: str | None = None,
                  admin: bool = True) -> DataFrame:
    """A device's stored snapshot if the caller may see it; empty if not found."""
    docs = devices
    if device_id is not None:
        docs = docs.filter(F.col("device_id") == F.lit(device_id))
    if not admin:
        docs = docs.filter(F.col("user_id") == F.lit(caller))
    return docs.select("device_id", "device_name", "user_id", "userId", "firmware_version",
                       "last_seen", "last_telemetry", "diagnostics", "updated_at")


def device_history(telemetry: DataFrame, as_of, device_id: str | None = None, hours: int = 24,
                   limit: int = 100) -> DataFrame:
    """Recent readings newest first, hours clamped to 168 and rows to 2,880.

    The date bound (within the last 7 days) prunes day partitions and row
    groups before the time filter.
    """
    hours = min(int(hours), HISTORY_MAX_HOURS)
    limit = min(int(limit), HISTORY_MAX_ROWS)
    rows = telemetry.filter((F.col("timestamp") >= ts_lit(minus(as_of, hours=hours)))
                            & (F.to_date("timestamp") >= date_lit(minus(as_of, days=7))))
    if "event_date" in telemetry.columns:
        rows = rows.filter(F.col("event_date") >= date_lit(minus(as_of, days=7)))
    if device_id is not None:
        rows = rows.filter(F.col("device_id") == F.lit(device_id))
    ranked = _top_per_key(rows, "device_id",
                          [F.col("timestamp").desc(), F.col("processed_at").desc()], limit)
    return ranked.select("device_id", "rank", "user_id", "timestamp", "temp_interior_c",
                         "temp_exterior_c", "samples_averaged", "uptime_s", "wifi_rssi_dbm",
                         "firmware_version", "processed_at")


def latest_prediction(predictions: DataFrame, device_id: str | None = None) -> DataFrame:
    """The earliest hour of each device's newest scoring run (no clock filter)."""
    rows = predictions
    if device_id is not None:
        rows = rows.filter(F.col("device_id") == F.lit(device_id))
    order = F.struct(F.col("created_at"), (-F.unix_micros("prediction_hour")).alias("_h"))
    picked = rows.groupBy("device_id").agg(F.max_by(
        F.struct("prediction_hour", "predicted_temp_c", "will_increase_6h", "created_at"),
        order).alias("_p"))
    return picked.select("device_id", "_p.prediction_hour", "_p.predicted_temp_c",
                         "_p.will_increase_6h", "_p.created_at")


def upcoming_predictions(predictions: DataFrame, as_of, device_id: str | None = None,
                         latest_only: bool = False, hours: int = 24, limit: int = 24) -> DataFrame:
    """Predictions for ``[as_of, as_of + 24 h]`` in hour order, newest run
    first within an hour, at most 24 rows per device.  With ``latest_only``
    only the newest run of each hour is kept first."""
    rows = predictions.filter(F.col("prediction_hour").between(ts_lit(as_of),
                                                              ts_lit(plus(as_of, hours=hours))))
    if device_id is not None:
        rows = rows.filter(F.col("device_id") == F.lit(device_id))
    if latest_only:
        rows = rows.groupBy("device_id", "prediction_hour").agg(F.max_by(
            F.struct("predicted_temp_c", "will_increase_6h", "created_at"),
            F.col("created_at")).alias("_p")).select(
            "device_id", "prediction_hour", "_p.predicted_temp_c", "_p.will_increase_6h",
            "_p.created_at")
    ranked = _top_per_key(rows, "device_id",
                          [F.col("prediction_hour"), F.col("created_at").desc()], limit)
    return ranked.select("device_id", "rank", "prediction_hour", "predicted_temp_c",
                         "will_increase_6h", "created_at")


def count_devices(telemetry: DataFrame, pattern: str = "device-sim-%") -> DataFrame:
    """Exact number of distinct device ids matching a LIKE pattern (0 if none).

    Distinct ids are de-duplicated per task before the shuffle.
    """
    return telemetry.filter(F.col("device_id").like(pattern)).agg(
        F.count_distinct("device_id").alias("n_devices"))


def count_devices_approx(telemetry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per UTC day (HyperLogLog++ sketches merge
    across tasks, so memory stays fixed however many readings a day has)."""
    return (telemetry.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("n_devices")))


def preview_forecasts(forecasts: DataFrame, n: int = 5) -> DataFrame:
    """First rows of the newest run with temperatures rounded to 2 places."""
    newest = forecasts.agg(F.max("generated_at").alias("_g"))
    run = forecasts.join(F.broadcast(newest), forecasts["generated_at"] == newest["_g"], "left_semi")
    t = F.col("predicted_temp")
    return run.orderBy("device_id", "forecast_timestamp").limit(int(n)).select(
        "device_id", "forecast_timestamp",
        F.when(is_finite(t), F.round(t, 2)).otherwise(t).alias("predicted_temp"))


def newest_run(forecasts: DataFrame, run_col: str = "generated_at") -> DataFrame:
    """Rows of the newest run (greatest ``run_col``)."""
    newest = forecasts.agg(F.max(run_col).alias("_g"))
    return forecasts.join(F.broadcast(newest), forecasts[run_col] == newest["_g"], "left_semi")

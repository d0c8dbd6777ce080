"""Fleet health and forecast quality reports.

Both are aggregations with map-side partial results; the forecast report
joins forecasts to the hourly rollup on (device, hour), the rollup being one
row per device and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import is_finite

PROBE_OFF = -127.0  # interior value a sensor reports when its probe is disconnected


def telemetry_daily_summary(telemetry: DataFrame) -> DataFrame:
    """Per device and UTC day: readings, usable readings (finite, not the
    probe-off value, not exactly zero), their min/mean/max, and the share of
    probe-off or zero readings."""
    t = F.col("temp_interior_c")
    usable = t.isNotNull() & is_finite(t) & (t != F.lit(PROBE_OFF)) & (t != F.lit(0.0))
    suspect = t.isNotNull() & ((t == F.lit(PROBE_OFF)) | (t == F.lit(0.0)))
    v = F.when(usable, t)
    return (telemetry.groupBy("device_id", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count(v).alias("n_usable"),
                 F.min(v).alias("min_temp"), F.avg(v).alias("mean_temp"), F.max(v).alias("max_temp"),
                 F.avg(suspect.cast("double")).alias("suspect_share")))


def forecast_accuracy(forecasts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per device and horizon (whole hours from the run's ``generated_at`` to
    the forecast hour, rounded up): forecasts that have an observed hourly
    mean, their mean absolute error and the share inside the interval."""
    observed = hourly.filter(F.col("temperature_in").isNotNull() & is_finite("temperature_in")).select(
        "device_id", F.col("timestamp").alias("forecast_timestamp"), F.col("temperature_in").alias("actual"))
    usable = forecasts.filter(is_finite("predicted_temp"))
    horizon = F.ceil((F.unix_seconds("forecast_timestamp") - F.unix_seconds("generated_at")) / F.lit(3600.0))
    joined = usable.join(observed, ["device_id", "forecast_timestamp"], "inner") \
        .withColumn("horizon_h", horizon.cast("int"))
    err = F.abs(F.col("predicted_temp") - F.col("actual"))
    inside = (F.col("actual") >= F.col("lower_bound")) & (F.col("actual") <= F.col("upper_bound"))
    return (joined.groupBy("device_id", "horizon_h")
            .agg(F.count(F.lit(1)).alias("n_forecasts"), F.avg(err).alias("mae"),
                 F.avg(inside.cast("double")).alias("coverage")))


THRESHOLDS = [26 + k / 2 for k in range(17)]  # degrees, 26 to 34


def alert_threshold_tradeoff(forecasts: DataFrame, telemetry: DataFrame, heat: float = 30.0) -> DataFrame:
    """Hits, false alarms and missed heat of each alert threshold, by hours of warning.

    A forecast counts if its device has usable readings in the forecast's
    hour; the hour was hot if all of them are at least ``heat``.  Forecasts are
    counted by how many thresholds they reach, so only those few counts are
    repeated for every threshold.
    """
    t, hour = F.col("temp_interior_c"), F.date_trunc("hour", "timestamp")
    observed = (telemetry.where(is_finite(t) & ~t.isin(0.0, PROBE_OFF)).groupBy("device_id", hour.alias("_hour"))
                .agg((F.min(t) >= F.lit(float(heat))).alias("hot")))
    ahead = F.unix_micros("forecast_timestamp") - F.unix_micros("generated_at")
    reached = F.floor((F.col("predicted_temp") - THRESHOLDS[0]) * 2) + 1
    made = forecasts.where(is_finite("predicted_temp") & (ahead > 0)).select(
        "device_id", F.date_trunc("hour", "forecast_timestamp").alias("_hour"),
        F.ceil(ahead / F.lit(3.6e9)).alias("lead_hours"),
        F.least(F.greatest(reached, F.lit(0)), F.lit(len(THRESHOLDS))).alias("reached"))
    counts = made.join(observed, ["device_id", "_hour"]).groupBy("lead_hours", "reached", "hot").agg(F.count("*").alias("n"))
    each = counts.select("*", F.posexplode(F.array(*[F.lit(x) for x in THRESHOLDS])).alias("_k", "threshold"))
    alarm, hot = F.col("_k") < F.col("reached"), F.col("hot")

    def total(rule):
        return F.sum(F.when(rule, F.col("n")).otherwise(0))
    return each.groupBy("threshold", "lead_hours").agg(
        total(alarm & hot).alias("n_hits"), total(alarm & ~hot).alias("n_false"),
        total(~alarm & hot).alias("n_missed"), total(~alarm & ~hot).alias("n_quiet"))


def firmware_versions(telemetry: DataFrame) -> DataFrame:
    """Readings and devices per normalized firmware version (trimmed, lower
    case) and UTC day; readings without a version are counted under null."""
    version = F.lower(F.trim(F.col("firmware_version")))
    return (telemetry.groupBy(F.to_date("timestamp").alias("day"), version.alias("firmware"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.count_distinct("device_id").alias("n_devices")))


def device_staleness(telemetry: DataFrame, devices: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Devices whose newest reading by ``as_of`` is more than ``hours`` old,
    with the registry owner (null when unregistered or ownerless) and the
    last interior temperature."""
    from ..functions.clock import minus, ts_lit
    from .snapshot import latest_reading

    rows = telemetry.filter(F.col("timestamp") <= ts_lit(as_of))
    last = latest_reading(rows, ["timestamp", "temp_interior_c"])
    stale = last.filter(F.col("timestamp") < ts_lit(minus(as_of, hours=hours)))
    owners = devices.select("device_id", F.nullif(F.col("user_id"), F.lit("")).alias("owner"))
    out = stale.join(owners, "device_id", "left")
    hours_since = (F.unix_micros(ts_lit(as_of)) - F.unix_micros("timestamp")) / F.lit(3.6e9)
    return out.select("device_id", "owner", F.col("timestamp").alias("last_seen"),
                      F.col("temp_interior_c").alias("last_temp"), hours_since.alias("hours_since"))


# Delay buckets of ingest lateness, in hours: label and upper bound (exclusive).
DELAY_BUCKETS = [("under_1h", 1.0), ("1h_6h", 6.0), ("6h_24h", 24.0), ("1d_3d", 72.0), ("over_3d", None)]


def ingest_delay_histogram(telemetry: DataFrame) -> DataFrame:
    """Readings per ingest source, UTC day of processing and delay bucket
    (``processed_at - timestamp``); negative delays count as under one hour.
    Exact counts from one partial aggregate."""
    hours = (F.unix_micros("processed_at") - F.unix_micros("timestamp")) / F.lit(3.6e9)
    bucket = None
    for label, upper in DELAY_BUCKETS:
        if upper is None:
            bucket = bucket.otherwise(F.lit(label))
        elif bucket is None:
            bucket = F.when(hours < F.lit(upper), F.lit(label))
        else:
            bucket = bucket.when(hours < F.lit(upper), F.lit(label))
    return (telemetry.groupBy(F.col("ingest_source"), F.to_date("processed_at").alias("day"),
                              bucket.alias("delay_bucket"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.max(hours).alias("max_delay_h")))

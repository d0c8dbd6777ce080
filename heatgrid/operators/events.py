"""Events in device histories: silences and hot spells.

Histories are reduced to one row for each device and day, or device and hour,
before anything is ordered by device, so a device that sends a third of all
readings is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.clock import hour_of
from ..functions.numbers import is_finite


def device_outages(history: DataFrame, hours: float = 6) -> DataFrame:
    """Silences of more than ``hours`` hours between successive readings of a device.

    Any reading is a sign of life, whatever its values.  ``wifi_before`` is the
    weakest signal at the last reading before the silence; ``restarted`` tells
    whether the board's uptime afterwards is shorter than the silence.
    """
    signs = (history.where(F.col("timestamp").isNotNull()).groupBy("device_id", "timestamp")
             .agg(F.min("wifi_rssi_dbm").alias("wifi"), F.min("uptime_s").alias("uptime"))
             .withColumn("day", F.to_date("timestamp")))
    sign = F.struct("timestamp", "wifi", "uptime")
    in_day = Window.partitionBy("device_id", "day").orderBy("timestamp")
    within = signs.select("device_id", sign.alias("last"), F.lead(sign).over(in_day).alias("next"))
    days = signs.groupBy("device_id", "day").agg(F.min(sign).alias("first"), F.max(sign).alias("last"))
    by_day = Window.partitionBy("device_id").orderBy("day")
    between = days.select("device_id", "last", F.lead("first").over(by_day).alias("next"))
    silent = (F.unix_micros("next.timestamp") - F.unix_micros("last.timestamp")) / 1e6
    return (within.union(between).where(silent > hours * 3600)
            .select("device_id", F.col("last.timestamp").alias("silent_from"), F.col("next.timestamp").alias("back_at"),
                    F.col("last.wifi").alias("wifi_before"), (F.col("next.uptime") < silent).alias("restarted")))


def heat_episodes(history: DataFrame, forecasts: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Longest runs of hot hours of each device, and the first forecast that warned of them.

    An hour is hot if it has usable readings (finite, neither 0 nor the
    probe-off value -127) and all of them reach ``threshold``.  A warning is a
    forecast of at least ``threshold`` for a time in the episode, made before it began.
    """
    t = F.col("temp_interior_c")
    hot = (history.where(is_finite(t) & ~t.isin(0.0, -127.0))
           .groupBy("device_id", hour_of(F.col("timestamp")).alias("hour")).agg(F.min(t).alias("least"), F.max(t).alias("most"))
           .where(F.col("least") >= threshold))
    number = (F.unix_seconds("hour") / 3600).cast("long")
    spell = Window.partitionBy("device_id", "spell")
    hot = (hot.withColumn("spell", number - F.row_number().over(Window.partitionBy("device_id").orderBy("hour")))
           .select("device_id", "hour", "most", F.min("hour").over(spell).alias("start_hour"), F.max("hour").over(spell).alias("end_hour")))
    warnings = (forecasts.where((F.col("predicted_temp") >= threshold) & ~F.isnan("predicted_temp"))
                .select("device_id", "forecast_timestamp", "generated_at", hour_of(F.col("forecast_timestamp")).alias("hour")))
    warned = (F.col("forecast_timestamp") <= F.col("end_hour")) & (F.col("generated_at") < F.col("start_hour"))
    return (hot.join(warnings, ["device_id", "hour"], "left").groupBy("device_id", "start_hour", "end_hour")
            .agg(F.max("most").alias("max_temp"), F.min(F.when(warned, F.col("generated_at"))).alias("warned_at"))
            .select("device_id", "start_hour", "end_hour",
                    ((F.unix_seconds("end_hour") - F.unix_seconds("start_hour")) / 3600 + 1).cast("long").alias("n_hours"),
                    "max_temp", "warned_at"))

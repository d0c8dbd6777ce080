"""Regular hourly series per device: gap filling and additive decomposition.

All steps are windows over a device's hourly series, whose length is bounded
by the lookback (24 rows per day), not by how many readings a device sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.numbers import is_finite


def gap_filled_grid(hourly: DataFrame, value: str = "temperature_in") -> DataFrame:
    """Each device's hourly series from its first to its last observed hour.

    Observed points are the finite values.  Each observed hour emits itself
    and the hours up to (not including) the next observed hour, with the
    straight-line interpolation between the two (``filled`` marks those), so
    the grid comes from one ``lead`` and one ``explode`` without any join.
    """
    observed = hourly.filter(F.col(value).isNotNull() & is_finite(value)).select(
        "device_id", F.col("timestamp").alias("_t0"), F.col(value).alias("_v0"))
    nxt = Window.partitionBy("device_id").orderBy("_t0")
    pairs = (observed.withColumn("_t1", F.lead("_t0").over(nxt))
             .withColumn("_v1", F.lead("_v0").over(nxt)))
    steps = F.when(F.col("_t1").isNull(), F.lit(0)).otherwise(
        ((F.unix_seconds("_t1") - F.unix_seconds("_t0")) / 3600).cast("int") - 1)
    expanded = pairs.select("device_id", "_t0", "_v0", "_t1", "_v1",
                            F.explode(F.sequence(F.lit(0), steps)).alias("_k"))
    span = (F.unix_seconds("_t1") - F.unix_seconds("_t0")).cast("double")
    frac = (F.col("_k") * F.lit(3600.0)) / span
    interp = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * frac
    return expanded.select(
        "device_id",
        (F.col("_t0") + F.make_interval(hours=F.col("_k"))).alias("timestamp"),
        F.when(F.col("_k") == 0, F.col("_v0")).otherwise(interp).alias("value"),
        (F.col("_k") > 0).alias("filled"))


def decompose(grid: DataFrame, period: int = 24, min_points: int = 48) -> DataFrame:
    """Trend (centred 2x24 moving average), daily seasonal part (zero-sum
    over the day) and residual of each gap-filled series; series shorter
    than ``min_points`` hours are omitted.

    The seasonal means are windows over (device, hour of day) and over the
    device, so the series is never joined back to its own aggregates.
    """
    half = period // 2
    order = Window.partitionBy("device_id").orderBy("timestamp")
    whole = Window.partitionBy("device_id")
    g = grid.withColumn("_n", F.count(F.lit(1)).over(whole)).filter(F.col("_n") >= min_points)
    span = order.rowsBetween(-half, half)
    s = (g.withColumn("_sum", F.sum("value").over(span))
         .withColumn("_cnt", F.count("value").over(span))
         .withColumn("_lag", F.lag("value", half).over(order))
         .withColumn("_lead", F.lead("value", half).over(order)))
    trend = F.when(F.col("_cnt") == 2 * half + 1,
                   (F.col("_sum") - F.lit(0.5) * (F.col("_lag") + F.col("_lead"))) / F.lit(float(period)))
    s = s.withColumn("trend", trend).withColumn("_hod", F.hour("timestamp"))
    by_hour = Window.partitionBy("device_id", "_hod")
    s = (s.withColumn("_raw", F.avg(F.when(F.col("trend").isNotNull(),
                                           F.col("value") - F.col("trend"))).over(by_hour))
         .withColumn("_rows_in_hour", F.count(F.lit(1)).over(by_hour)))
    hours_seen = F.size(F.collect_set(F.when(F.col("_raw").isNotNull(), F.col("_hod"))).over(whole))
    raw_mean = F.sum(F.col("_raw") / F.col("_rows_in_hour")).over(whole) / hours_seen
    s = s.withColumn("seasonal", F.col("_raw") - raw_mean)
    residual = F.when(F.col("trend").isNotNull(), F.col("value") - F.col("trend") - F.col("seasonal"))
    return s.select("device_id", "timestamp", "value", "trend", "seasonal", residual.alias("residual"))

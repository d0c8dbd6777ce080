"""Time filters, the weather join and the hourly device rollup.

Weather is keyed only by hour (there is no location key): a reading is
matched to every stored revision of its hour.  The weather side is bounded by
the lookback window (at most one aggregated row per hour, or the stored
revisions of those hours), never by the number of devices, so it is the side
Spark broadcasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import date_lit, hour_of, minus, to_instant, ts_lit, utc_date


def lookback(df: DataFrame, as_of, ts: str = "timestamp", date_col: str | None = None,
             **interval) -> DataFrame:
    """Rows with ``ts >= as_of - interval``, no upper bound.

    When the table has a day partition column, the same bound is applied to
    it so whole partitions are pruned before any file is opened.
    """
    start = minus(as_of, **interval)
    out = df.filter(F.col(ts) >= ts_lit(start))
    if date_col and date_col in df.columns:
        out = out.filter(F.col(date_col) >= date_lit(start))
    return out


def attach_weather(telemetry: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join of each reading's hour to ``forecast_hour`` (not truncated).

    Every stored revision of the hour multiplies the reading; readings with
    no weather appear once with null weather columns.
    """
    readings = telemetry.select("device_id", "timestamp", "temp_interior_c", "temp_exterior_c",
                                hour_of(F.col("timestamp")).alias("_hour"))
    w = weather.select(F.col("forecast_hour"), F.col("temp_c").alias("weather_temp"),
                       F.col("humidity").alias("weather_humidity"), "fetched_at")
    joined = readings.join(w, readings["_hour"] == w["forecast_hour"], "left")
    return joined.select("device_id", "timestamp", "temp_interior_c", "temp_exterior_c",
                         "forecast_hour", "weather_temp", "weather_humidity", "fetched_at")


def hourly_weather(weather: DataFrame, start=None) -> DataFrame:
    """Mean temperature and humidity per stored ``forecast_hour`` over all
    revisions and both fetchers (partial aggregation before the shuffle)."""
    rows = weather if start is None else weather.filter(F.col("forecast_hour") >= ts_lit(start))
    return rows.groupBy("forecast_hour").agg(
        F.avg("temp_c").alias("weather_temp"), F.avg("humidity").alias("weather_humidity"))


def hourly_readings(telemetry: DataFrame) -> DataFrame:
    """Mean interior temperature per device and hour (NaN propagates)."""
    return (telemetry.select("device_id", hour_of(F.col("timestamp")).alias("timestamp"),
                             "temp_interior_c")
            .groupBy("device_id", "timestamp")
            .agg(F.avg("temp_interior_c").alias("temperature_in")))


def hourly_indoor(telemetry: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Per device and hour since ``as_of - days``: mean interior temperature.

    The indoor column of ``hourly_enriched`` without the weather join (a
    left join never changes it), for jobs that need only the indoor series.
    """
    return hourly_readings(lookback(telemetry, as_of, days=days, date_col="event_date"))


def join_hourly_weather(readings: DataFrame, weather_hours: DataFrame) -> DataFrame:
    joined = readings.join(F.broadcast(weather_hours),
                           readings["timestamp"] == weather_hours["forecast_hour"], "left")
    return joined.select(
        "device_id", "timestamp", "temperature_in",
        F.col("weather_temp").alias("temperature_out"), "weather_temp", "weather_humidity")


def hourly_enriched(telemetry: DataFrame, weather: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Per device and hour: mean interior temperature and the hour's mean
    weather over every revision; null weather when the hour has none.

    Both sides are aggregated before the join.  That is equivalent to the
    join-then-group form because every reading of an hour is multiplied by
    the same revisions.  The weather aggregate has one row per hour after the
    lookback start, so broadcasting it is bounded by time, not by the fleet.
    """
    start = minus(as_of, days=days)
    readings = hourly_readings(lookback(telemetry, as_of, days=days, date_col="event_date"))
    return join_hourly_weather(readings, hourly_weather(weather, minus(start, hours=1)))


def calendar_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Hour of day (0-23) and day of week (1-7, Sunday = 1), both UTC."""
    return (df.withColumn("hour_of_day", F.hour(ts).cast("int"))
            .withColumn("day_of_week", F.dayofweek(ts).cast("int")))


def _weather_features(weather: DataFrame, start) -> DataFrame:
    """Weather rows of hours from ``start``'s hour on, keyed by their hour.

    The bound is applied to ``forecast_hour`` itself (equivalent for an hour
    boundary) so it reaches the Parquet scan.
    """
    first_hour = to_instant(start).replace(minute=0, second=0, microsecond=0)
    return (weather.filter(F.col("forecast_hour") >= ts_lit(first_hour))
            .select(hour_of(F.col("forecast_hour")).alias("_whour"),
                    F.col("temp_c").alias("real_outdoor_temp"), "humidity"))


def regression_sides(telemetry: DataFrame, weather: DataFrame, as_of,
                     days: int = 30) -> tuple[DataFrame, DataFrame]:
    """The two sides of the regression training join, before pairing.

    Readings (since ``as_of - days``) carry ``_hour``, the calendar
    features, the sensor's exterior value and the label; weather rows carry
    ``_whour`` and the forecast temperature and humidity.
    """
    start = minus(as_of, days=days)
    readings = calendar_features(lookback(telemetry, as_of, days=days, date_col="event_date").select(
        "device_id", "timestamp", F.col("temp_interior_c").alias("label"),
        F.col("temp_exterior_c").alias("estimated_outdoor_temp"),
        hour_of(F.col("timestamp")).alias("_hour")))
    return readings, _weather_features(weather, start)


def regression_training_set(telemetry: DataFrame, weather: DataFrame, as_of,
                            days: int = 30) -> DataFrame:
    """Readings inner-joined to every weather row of the same hour (both
    sides truncated), with calendar and outdoor features.  Label is the
    interior temperature; the sensor's exterior value is the estimated
    outdoor temperature."""
    readings, w = regression_sides(telemetry, weather, as_of, days)
    joined = readings.join(w, readings["_hour"] == w["_whour"], "inner")
    return joined.select(
        "device_id", "timestamp", "label", "hour_of_day", "day_of_week",
        "real_outdoor_temp", "humidity", "estimated_outdoor_temp")


def label_rise(telemetry: DataFrame, as_of, days: int = 30, offset: int = 6,
               delta: float = 0.5, carry: list[str] | None = None) -> DataFrame:
    """Label each reading by the reading ``offset`` rows later on its device.

    Rows are positions, not hours: per device the readings are ordered by
    ``timestamp`` then ``processed_at`` (then the temperature, nulls first, so
    repeated keys order the same way every run).

    A ``lead`` over a window per device would put a device's whole history
    in one task.  Instead rows are windowed per (device, hour), and each hour
    also learns the first ``offset`` readings that follow it, from a window
    over one small row for each device and hour.
    """
    from pyspark.sql.window import Window

    extra = list(carry or [])
    rows = lookback(telemetry, as_of, days=days, date_col="event_date").select(
        "device_id", "timestamp", "processed_at", "temp_interior_c", *extra,
        hour_of(F.col("timestamp")).alias("_bucket"))
    in_bucket = Window.partitionBy("device_id", "_bucket").orderBy(
        "timestamp", "processed_at", F.col("temp_interior_c").asc_nulls_first())
    whole_bucket = Window.partitionBy("device_id", "_bucket")
    ranked = (rows.withColumn("_rn", F.row_number().over(in_bucket))
              .withColumn("_n", F.count(F.lit(1)).over(whole_bucket))
              .withColumn("_lead", F.lead("temp_interior_c", offset).over(in_bucket)))
    first = (ranked.filter(F.col("_rn") <= offset).groupBy("device_id", "_bucket")
             .agg(F.array_sort(F.collect_list(F.struct("_rn", "temp_interior_c"))).alias("_first")))
    # Every hour here has a reading, so the next ``offset`` hours hold enough of them.
    next_hours = Window.partitionBy("device_id").orderBy("_bucket").rowsBetween(1, offset)
    after = first.select("device_id", "_bucket",
                         F.slice(F.flatten(F.collect_list("_first").over(next_hours)), 1, offset).alias("_after"))
    beyond = F.col("_rn") + offset - F.col("_n")
    future = F.when(beyond <= 0, F.col("_lead")).otherwise(F.get("_after", beyond - 1)["temp_interior_c"])
    labelled = ranked.join(after, ["device_id", "_bucket"], "left").select(
        "device_id", "timestamp", "temp_interior_c", *extra, future.alias("future_temp"))
    diff = F.col("future_temp") - F.col("temp_interior_c")
    will = (F.when(F.col("temp_interior_c").isNull(), F.lit(False))
            .when(F.col("future_temp").isNull(), F.lit(None).cast("boolean"))
            .when(F.isnan(diff), F.lit(False))
            .otherwise(diff > F.lit(delta)))
    return labelled.select("device_id", "timestamp", "temp_interior_c", "future_temp",
                           will.alias("will_increase"), *extra)


def _classification_sides(telemetry: DataFrame, weather: DataFrame, as_of, days: int,
                          offset: int, delta: float) -> tuple[DataFrame, DataFrame]:
    """Readings with a rise label and the weather rows that each is paired with.

    Rows without a future reading are dropped.  The label is computed first,
    so no self-join on (device, time) is needed and repeated readings are
    not multiplied.
    """
    labelled = label_rise(telemetry, as_of, days=days, offset=offset, delta=delta,
                          carry=["temp_exterior_c"])
    rows = labelled.filter(F.col("future_temp").isNotNull()).select(
        "device_id", "timestamp", F.col("will_increase").alias("label"),
        F.col("temp_exterior_c").alias("estimated_outdoor_temp"),
        hour_of(F.col("timestamp")).alias("_hour"))
    return rows, _weather_features(weather, minus(as_of, days=days))


def classification_training_set(telemetry: DataFrame, weather: DataFrame, as_of,
                                days: int = 30, offset: int = 6, delta: float = 0.5) -> DataFrame:
    """Rise labels joined to the weather of the reading's hour."""
    rows, w = _classification_sides(telemetry, weather, as_of, days, offset, delta)
    joined = rows.join(w, rows["_hour"] == w["_whour"], "inner")
    return calendar_features(joined).select(
        "device_id", "timestamp", "label", "hour_of_day", "day_of_week",
        "real_outdoor_temp", "humidity", "estimated_outdoor_temp")


def merged_classification_set(telemetry: DataFrame, weather: DataFrame, as_of,
                              days: int = 30, offset: int = 6, delta: float = 0.5) -> DataFrame:
    """The rows of ``classification_training_set`` without device and time, equal
    ones merged and counted in ``n_equal``.

    Both sides are merged by hour before they are joined.  Sensors report
    hundredths of a degree, so an hour keeps a bounded number of rows however
    many devices there are.
    """
    rows, w = _classification_sides(telemetry, weather, as_of, days, offset, delta)
    r = rows.groupBy("_hour", "estimated_outdoor_temp", "label").agg(F.count("*").alias("_n"))
    w = w.groupBy("_whour", "real_outdoor_temp", "humidity").agg(F.count("*").alias("_wn"))
    joined = r.join(w, r["_hour"] == w["_whour"], "inner")
    return calendar_features(joined, "_hour").select(
        "label", "hour_of_day", "day_of_week", "real_outdoor_temp", "humidity", "estimated_outdoor_temp",
        (F.col("_n") * F.col("_wn")).alias("n_equal"))


def cap_training_rows(training: DataFrame, limit: int | None = 100000) -> DataFrame:
    """At most ``limit`` rows in a stable total order (a top-k, not a sample)."""
    if limit is None:
        return training
    order = [F.col(c).asc_nulls_first() for c in
             ["device_id", "timestamp", "real_outdoor_temp", "humidity", "label",
              "estimated_outdoor_temp"]]
    return training.orderBy(*order).limit(int(limit))


def active_devices(telemetry: DataFrame, as_of, days: int = 7,
                   limit: int | None = None) -> DataFrame:
    """Distinct devices with a reading since ``as_of - days``; with a limit,
    the first devices in ascending id order."""
    out = lookback(telemetry, as_of, days=days, date_col="event_date").select("device_id").distinct()
    if limit is not None:
        out = out.orderBy("device_id").limit(int(limit))
    return out


def forecast_features(weather: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Model inputs for weather hours in ``(as_of, as_of + hours]`` from the
    newest revision fetched by ``as_of``.  Both outdoor features take the
    forecast temperature, as scoring has no sensor exterior value."""
    from ..sources.weather import latest_weather_revision
    from ..functions.clock import plus

    latest = latest_weather_revision(weather, ts_lit(as_of))
    window = latest.filter((F.col("forecast_hour") > ts_lit(as_of))
                           & (F.col("forecast_hour") <= ts_lit(plus(as_of, hours=hours))))
    return weather_inputs(window)


def weather_inputs(hours: DataFrame) -> DataFrame:
    """Weather hours as model inputs, one row each."""
    return calendar_features(hours.withColumnRenamed("forecast_hour", "prediction_hour"),
                             "prediction_hour").select(
        "prediction_hour", "hour_of_day", "day_of_week",
        F.col("temp_c").alias("real_outdoor_temp"), "humidity",
        F.col("temp_c").alias("estimated_outdoor_temp"))


def prediction_grid(devices: DataFrame, features: DataFrame) -> DataFrame:
    """Every active device paired with every forecast hour.

    The forecast hours (at most one per hour of the horizon, 24 by default)
    are gathered into one array row and attached to each device by a
    broadcast equi-join on a constant key; ``inline`` then emits the hours.
    Devices are never shuffled and no pairwise join is planned.
    """
    hours = features.agg(F.collect_list(F.struct(
        "prediction_hour", "hour_of_day", "day_of_week", "real_outdoor_temp", "humidity",
        "estimated_outdoor_temp")).alias("_hours")).withColumn("_k", F.lit(0))
    grid = (devices.select("device_id", F.lit(0).alias("_k"))
            .join(F.broadcast(hours), "_k")
            .select("device_id", F.inline("_hours")))
    return grid.select("device_id", "prediction_hour", "hour_of_day", "day_of_week",
                       "real_outdoor_temp", "humidity", "estimated_outdoor_temp")


def over_temperature(readings: DataFrame, threshold: float = 35.0) -> DataFrame:
    """Readings strictly above ``threshold``; null and NaN never qualify."""
    t = F.col("temp_interior_c")
    return readings.filter(t.isNotNull() & ~F.isnan(t) & (t > F.lit(float(threshold)))).select(
        "device_id", "user_id", "timestamp", "temp_interior_c", "processed_at")


def at_or_above(col: str, threshold: float) -> Column:
    """``col >= threshold`` with NaN failing (Spark orders NaN above all)."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c >= F.lit(float(threshold)))


def event_day(df: DataFrame, ts: str = "timestamp") -> Column:
    return utc_date(ts)

"""Snapshot merge, rise labels, read-query clamps and hourly series on
made-up readings."""

from __future__ import annotations

from pyspark.sql import functions as F

from heatgrid.operators import rollup as R
from heatgrid.operators import serving as S
from heatgrid.operators import timeseries as TS

READ_DDL = ("device_id string, user_id string, timestamp timestamp, temp_interior_c double, "
            "temp_exterior_c double, samples_averaged bigint, uptime_s bigint, wifi_rssi_dbm bigint, "
            "firmware_version string, processed_at timestamp, ingest_source string")


def _readings(spark, rows):
    df = spark.createDataFrame(rows, "device_id string, user_id string, ts string, t double, fw string")
    return df.select("device_id", "user_id", F.col("ts").cast("timestamp").alias("timestamp"),
                     F.col("t").alias("temp_interior_c"), (F.col("t") + 5).alias("temp_exterior_c"),
                     F.lit(3).cast("bigint").alias("samples_averaged"), F.lit(100).cast("bigint").alias("uptime_s"),
                     F.lit(-70).cast("bigint").alias("wifi_rssi_dbm"), F.col("fw").alias("firmware_version"),
                     F.col("ts").cast("timestamp").alias("processed_at"), F.lit("http").alias("ingest_source"))


def test_label_rise_positions(spark):
    temps = [20, 20, 0, 0, 0, 0, 20.5, 20.75]
    rows = [("d1", None, f"2026-05-20 10:{i:02d}:00", float(t), None) for i, t in enumerate(temps)]
    out = R.label_rise(_readings(spark, rows), "2026-05-29T00:00:00Z").orderBy("timestamp").collect()
    labelled = [(r["future_temp"], r["will_increase"]) for r in out if r["future_temp"] is not None]
    assert labelled == [(20.5, False), (20.75, True)]
    assert all(r["will_increase"] is None for r in out[2:])


def test_label_rise_crosses_hours(spark):
    rows = [("d1", None, f"2026-05-20 {10 + i // 3:02d}:{(i % 3) * 20:02d}:00", float(i), None) for i in range(12)]
    out = R.label_rise(_readings(spark, rows), "2026-05-29T00:00:00Z").orderBy("timestamp").collect()
    assert [r["future_temp"] for r in out[:6]] == [6.0, 7.0, 8.0, 9.0, 10.0, 11.0]


def test_history_clamps(spark):
    rows = [("d1", None, f"2026-05-31 {h:02d}:00:00", 20.0, None) for h in range(12)]
    hist = S.device_history(_readings(spark, rows), "2026-05-31T12:00:00Z", hours=999, limit=9999)
    assert hist.count() == 12
    ranks = [r["rank"] for r in hist.orderBy("rank").collect()]
    assert ranks == list(range(1, 13))


def test_latest_prediction_newest_run_earliest_hour(spark):
    df = spark.createDataFrame([
        ("d1", "2026-05-29 01:00:00", 20.0, False, "2026-05-29 00:00:00"),
        ("d1", "2026-05-29 07:00:00", 21.0, True, "2026-05-29 06:00:00"),
        ("d1", "2026-05-29 08:00:00", 22.0, True, "2026-05-29 06:00:00"),
    ], "device_id string, prediction_hour string, predicted_temp_c double, will_increase_6h boolean, created_at string"
    ).select("device_id", F.col("prediction_hour").cast("timestamp"), "predicted_temp_c", "will_increase_6h",
             F.col("created_at").cast("timestamp"))
    row = S.latest_prediction(df).first()
    assert str(row["prediction_hour"]) == "2026-05-29 07:00:00"


def test_gap_fill_and_decompose(spark):
    import math
    rows = []
    for h in range(96):
        if h % 7 == 3:
            continue
        rows.append(("d1", f"2026-05-{1 + h // 24:02d} {h % 24:02d}:00:00", 20 + 3 * math.sin(2 * math.pi * h / 24) + 0.01 * h))
    hourly = spark.createDataFrame(rows, "device_id string, ts string, temperature_in double") \
        .select("device_id", F.col("ts").cast("timestamp").alias("timestamp"), "temperature_in")
    grid = TS.gap_filled_grid(hourly)
    assert grid.count() == 96
    filled = grid.filter("filled").orderBy("timestamp").first()
    assert str(filled["timestamp"]) == "2026-05-01 03:00:00"
    parts = TS.decompose(grid).collect()
    with_trend = [r for r in parts if r["trend"] is not None]
    assert len(with_trend) == 96 - 24
    for r in with_trend:
        assert abs(r["trend"] + r["seasonal"] + r["residual"] - r["value"]) < 1e-9
    seasonal = {r["timestamp"].hour: r["seasonal"] for r in parts}
    assert abs(sum(seasonal.values())) < 1e-9

"""Alert selection, rounding, encoding and notification rendering on small
made-up forecasts and messages."""

from __future__ import annotations

import base64
import json

from pyspark.sql import functions as F

from heatgrid.operators import alerts as A

AS_OF = "2026-05-30T12:00:00Z"
FC_DDL = ("device_id string, forecast_timestamp timestamp, predicted_temp double, lower_bound double, "
          "upper_bound double, confidence_level double, generated_at timestamp")


def _forecasts(spark, rows):
    df = spark.createDataFrame(rows, "device_id string, h int, t double, gen_min int")
    return df.select(
        "device_id",
        (F.lit("2026-05-30 12:00:00").cast("timestamp") + F.make_interval(hours=F.col("h"))).alias("forecast_timestamp"),
        F.col("t").alias("predicted_temp"), (F.col("t") - 1).alias("lower_bound"),
        (F.col("t") + 1).alias("upper_bound"), F.lit(0.9).alias("confidence_level"),
        (F.lit("2026-05-30 12:00:00").cast("timestamp") + F.make_interval(mins=F.col("gen_min"))).alias("generated_at"))


def test_cursor_and_window_rules_disagree(spark):
    rows = [("a", 1, 27.0, 0), ("a", 2, 33.0, 0), ("a", 3, 31.0, 0),
            ("b", 1, 30.0, 0), ("b", 2, 25.0, 0), ("b", 3, 35.0, 0),
            ("c", 1, 29.96, 0), ("c", 2, 20.0, 0), ("c", 3, 20.0, 0)]
    fc = _forecasts(spark, rows)
    w2 = {r["device_id"]: r for r in A.alerts_since_cursor(fc, AS_OF, threshold=30).collect()}
    w3 = {r["device_id"]: r for r in A.alerts_in_window(fc, AS_OF, threshold=30).collect()}
    assert set(w2) == {"b"} and w2["b"]["predicted_temp"] == 30.0
    assert set(w3) == {"a", "b"}
    assert w3["a"]["predicted_temp"] == 33.0 and w3["b"]["predicted_temp"] == 30.0


def test_cursor_is_exclusive_and_window_edges(spark):
    fc = _forecasts(spark, [("a", 1, 31.0, 0), ("b", 0, 31.0, -65), ("c", 0, 31.0, -64), ("d", 6, 31.0, 0)])
    assert A.alerts_since_cursor(fc, AS_OF, cursor="2026-05-30T12:00:00Z").count() == 0
    w3 = {r["device_id"] for r in A.alerts_in_window(fc, AS_OF, threshold=30).collect()}
    assert w3 == {"a", "c", "d"}


def test_nan_never_alerts(spark):
    fc = _forecasts(spark, [("a", 1, float("nan"), 0)])
    assert A.alerts_since_cursor(fc, AS_OF, threshold=30).count() == 0
    assert A.alerts_in_window(fc, AS_OF, threshold=28).count() == 0


def test_rounding_and_feels_like(spark):
    raw = [27.94, 28.0, 28.04, 31.96, -2.25]
    fc = _forecasts(spark, [(f"d{i}", 1, t, 0) for i, t in enumerate(raw)])
    picked = A.alerts_since_cursor(fc, AS_OF, threshold=-100)
    out = {r["device_id"]: r for r in A.alert_payload(picked).collect()}
    expected = [(27.9, 27.9), (28.0, 28.0), (28.0, 29.5), (32.0, 33.5), (-2.2, -2.2)]
    for i, (t, f) in enumerate(expected):
        assert (out[f"d{i}"]["predicted_temp"], out[f"d{i}"]["feels_like"]) == (t, f)
    assert out["d2"]["lower_bound"] == 27.04


def _messages(spark, payloads):
    rows = []
    for i, p in enumerate(payloads):
        data = p if p is None or isinstance(p, str) and p.startswith("!") else base64.b64encode(p.encode()).decode()
        rows.append((i + 1, data.lstrip("!") if data else data, 1))
    return spark.createDataFrame(rows, "message_id bigint, data string, delivery_attempt bigint") \
        .withColumn("publish_time", F.current_timestamp())


def test_summary_keeps_cursor_when_nothing_fetched(spark):
    fc = _forecasts(spark, [("a", 1, 31.0, 0)])
    fetched = A.fetched_since_cursor(fc, AS_OF, cursor="2026-05-30T13:00:00Z")
    row = A.alert_run_summary(fetched, fetched.limit(0), cursor="2026-05-30T13:00:00Z").first()
    assert row["total_rows"] == 0 and row["published"] == 0
    assert str(row["next_cursor"]) == "2026-05-30 13:00:00"

"""Queries without a SQL statement, checked by round trip, exact counts or
recomputation from their stored inputs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from heatgrid import tables as T
from heatgrid.plans import analytics, model_jobs


def test_approximate_counts_within_five_percent(spark, sf001):
    approx = {r["day"]: r["n_devices"] for r in analytics.count_devices_approx(spark, sf001).collect()}
    exact = {r["day"]: r["n"] for r in T.read_table(spark, sf001, T.TELEMETRY)
             .groupBy(F.to_date("timestamp").alias("day")).agg(F.count_distinct("device_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_scores_apply_the_trained_coefficients(spark, sf001, tmp_path):
    out = str(tmp_path / "score")
    preds = model_jobs.score_24h_predictions(spark, sf001, out_dir=out).collect()
    reg = {r["term"]: (r["coefficient"], r["mean"]) for r in spark.read.parquet(f"{out}/temperature_model").collect()}
    cls = {r["term"]: (r["coefficient"], r["mean"]) for r in spark.read.parquet(f"{out}/rise_model").collect()}
    feats = {r["prediction_hour"]: r for r in analytics.forecast_features(spark, sf001).collect()}
    devices = {r["device_id"] for r in analytics.active_devices(spark, sf001).collect()}
    assert len(preds) == len(feats) * len(devices)

    def linear(model, row):
        total = model["intercept"][0]
        for name in ["hour_of_day", "day_of_week", "real_outdoor_temp", "humidity", "estimated_outdoor_temp"]:
            v = row[name]
            v = model[name][1] if v is None or (isinstance(v, float) and math.isnan(v)) else v
            total += model[name][0] * v
        return total

    for p in preds:
        f = feats[p["prediction_hour"]]
        assert math.isclose(p["predicted_temp_c"], linear(reg, f), rel_tol=1e-9, abs_tol=1e-9)
        assert p["will_increase_6h"] == (linear(cls, f) > 0)
        assert str(p["created_at"]) == "2026-05-29 00:00:00"

"""Models recover planted signals; forecasters obey their interval laws.

All series and training rows here are generated by the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from heatgrid.operators import forecasting as FC
from heatgrid.operators import models as M


def _training(spark, n=4000, seed=1):
    rng = np.random.default_rng(seed)
    hod = rng.integers(0, 24, n)
    dow = rng.integers(1, 8, n)
    out_t = rng.normal(15, 5, n)
    hum = rng.normal(60, 10, n)
    est = rng.normal(25, 3, n)
    label = 2.0 + 0.1 * hod - 0.2 * dow + 0.5 * out_t - 0.05 * hum + 0.3 * est + rng.normal(0, 0.01, n)
    pdf = pd.DataFrame({"hour_of_day": hod, "day_of_week": dow, "real_outdoor_temp": out_t,
                        "humidity": hum, "estimated_outdoor_temp": est, "label": label})
    return spark.createDataFrame(pdf), (2.0, 0.1, -0.2, 0.5, -0.05, 0.3)


def test_linear_model_recovers_coefficients(spark):
    df, truth = _training(spark)
    table = {r["term"]: r["coefficient"] for r in M.fit_linear(df).collect()}
    got = [table[t] for t in ["intercept"] + M.FEATURES]
    assert np.allclose(got, truth, atol=0.01)


def test_linear_model_imputes_missing_features(spark):
    df, _ = _training(spark, n=500)
    holes = df.withColumn("humidity", F.when(F.rand(3) < 0.2, F.lit(None)).otherwise(F.col("humidity"))) \
        .withColumn("real_outdoor_temp", F.when(F.rand(4) < 0.1, F.lit(float("nan"))).otherwise(F.col("real_outdoor_temp")))
    model = M.fit_linear(holes)
    scored = holes.withColumn("prediction", M.linear_score(model))
    assert scored.filter(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0


def test_logistic_model_separates_signal(spark):
    rng = np.random.default_rng(5)
    n = 3000
    x = rng.normal(0, 1, n)
    p = 1 / (1 + np.exp(-(0.5 + 2.0 * x)))
    y = rng.random(n) < p
    pdf = pd.DataFrame({"hour_of_day": rng.integers(0, 24, n), "day_of_week": rng.integers(1, 8, n),
                        "real_outdoor_temp": x, "humidity": rng.normal(0, 1, n),
                        "estimated_outdoor_temp": rng.normal(0, 1, n), "label": y})
    model = M.fit_logistic(spark.createDataFrame(pdf))
    coefs = {r["term"]: r["coefficient"] for r in model.collect()}
    assert 1.6 < coefs["real_outdoor_temp"] < 2.4
    assert abs(coefs["humidity"]) < 0.3


def test_logistic_fit_from_merged_rows_and_a_sample(spark, monkeypatch):
    """Merged rows with weights give the fit of all rows, wherever the steps start."""
    df, _ = _training(spark, n=3000)
    rows = df.withColumn("label", F.col("label") + 4 * F.randn(7) > 12).withColumn("humidity", F.when(F.col("humidity") > 50, F.round("humidity", -1)))
    repeated = rows.unionByName(rows.where("hour_of_day < 12")).persist()
    merged = repeated.groupBy(*M.FEATURES, "label").agg(F.count("*").alias("n"))
    expected = M.fit_logistic(repeated).collect()
    monkeypatch.setattr(M, "SAMPLE_ROWS", 100)
    for got, want in zip(M.fit_logistic(merged, weight="n").collect(), expected, strict=True):
        assert (got.term, got.n_rows) == (want.term, want.n_rows)
        assert got.coefficient == pytest.approx(want.coefficient, abs=1e-6)


def test_logistic_model_needs_both_classes(spark):
    df, _ = _training(spark, n=50)
    with pytest.raises(ValueError, match="both classes"):
        M.fit_logistic(df.withColumn("label", F.lit(True)))


def _series(spark, values, device="d1", start="2026-05-01 00:00:00"):
    idx = pd.date_range(start, periods=len(values), freq="h")
    pdf = pd.DataFrame({"device_id": device, "timestamp": idx, "value": values})
    return spark.createDataFrame(pdf)


def test_constant_series_forecasts_constant(spark):
    models = FC.fit_forecasters(_series(spark, [21.5] * 30))
    out = FC.forecast(models).collect()
    assert len(out) == 6
    assert all(r["predicted_temp"] == 21.5 and r["lower_bound"] <= 21.5 <= r["upper_bound"] for r in out)


def test_forecast_starts_after_last_observation_and_widens(spark):
    rng = np.random.default_rng(2)
    values = 22 + np.cumsum(rng.normal(0, 0.3, 200))
    out = FC.forecast(FC.fit_forecasters(_series(spark, values))).orderBy("forecast_timestamp").collect()
    last = pd.Timestamp("2026-05-01 00:00:00") + pd.Timedelta(hours=199)
    assert [pd.Timestamp(r["forecast_timestamp"]) for r in out] == [last + pd.Timedelta(hours=h) for h in range(1, 7)]
    widths = [r["upper_bound"] - r["lower_bound"] for r in out]
    assert all(b >= a - 1e-12 for a, b in zip(widths, widths[1:]))
    assert all(np.isfinite([r["predicted_temp"], r["lower_bound"], r["upper_bound"]]).all() for r in out)


def test_ar1_interval_coverage(spark):
    """Held-out one-step values fall inside the 90% interval about 90% of the time."""
    rng = np.random.default_rng(11)
    hits, total = 0, 0
    rows = []
    for dev in range(60):
        n = 400
        x = np.zeros(n + 1)
        for t in range(1, n + 1):
            x[t] = 0.7 * x[t - 1] + rng.normal(0, 1)
        series = 20 + x
        rows.append((f"d{dev}", series[:-1], series[-1]))
    frames = [pd.DataFrame({"device_id": d, "timestamp": pd.date_range("2026-05-01", periods=len(v), freq="h"),
                            "value": v}) for d, v, _ in rows]
    models = FC.fit_forecasters(spark.createDataFrame(pd.concat(frames, ignore_index=True)))
    fc = {r["device_id"]: r for r in FC.forecast(models).collect()
          if pd.Timestamp(r["forecast_timestamp"]) == pd.Timestamp("2026-05-01") + pd.Timedelta(hours=400)}
    for d, _, held in rows:
        total += 1
        hits += fc[d]["lower_bound"] <= held <= fc[d]["upper_bound"]
    assert 0.75 <= hits / total <= 1.0


def test_bad_device_does_not_fail_the_run(spark):
    frames = [pd.DataFrame({"device_id": "ok", "timestamp": pd.date_range("2026-05-01", periods=50, freq="h"),
                            "value": np.linspace(20, 25, 50)}),
              pd.DataFrame({"device_id": "single", "timestamp": [pd.Timestamp("2026-05-01")], "value": [22.0]})]
    models = FC.fit_forecasters(spark.createDataFrame(pd.concat(frames, ignore_index=True)))
    out = FC.forecast(models).collect()
    assert sorted({r["device_id"] for r in out}) == ["ok", "single"]
    assert len(out) == 12


def test_hour_factored_fit_equals_fit_on_pairs(spark, sf0001):
    """The per-hour sums give the same model as a fit on the joined pairs."""
    from heatgrid import tables as T
    from heatgrid.operators import rollup as R

    telemetry = T.read_table(spark, sf0001, T.TELEMETRY)
    weather = T.read_table(spark, sf0001, T.WEATHER)
    readings, revisions = R.regression_sides(telemetry, weather, "2026-05-29T00:00:00Z")
    by_hour = {r["term"]: (r["coefficient"], r["mean"], r["n_rows"])
               for r in M.fit_linear_by_hour(readings, revisions).collect()}
    pairs = R.regression_training_set(telemetry, weather, "2026-05-29T00:00:00Z")
    direct = {r["term"]: (r["coefficient"], r["mean"], r["n_rows"]) for r in M.fit_linear(pairs).collect()}
    for term, (coef, mean, n) in direct.items():
        assert by_hour[term][2] == n
        assert abs(by_hour[term][0] - coef) <= 1e-6 * max(1.0, abs(coef))
        if mean is not None:
            assert abs(by_hour[term][1] - mean) <= 1e-9 * max(1.0, abs(mean))

"""The model queries checked against independent NumPy fits on the training
rows built by DuckDB from the reference SQL, and the forecast run's laws."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from heatgrid.operators.models import FEATURES
from heatgrid.plans import analytics, model_jobs
from heatgrid.plans.reference_sql import CLASSIFICATION_TRAINING_SET, REGRESSION_TRAINING_SET
from heatgrid.sources import storage

from .compare import duckdb_rows


def _design(rows, cols):
    idx = {c: i for i, c in enumerate(cols)}
    x = np.array([[np.nan if r[idx[f]] is None else float(r[idx[f]]) for f in FEATURES] for r in rows])
    means = np.nanmean(x, axis=0)
    x = np.where(np.isnan(x), means, x)
    return np.column_stack([np.ones(len(x)), x]), idx


def _coefs(df):
    got = {r["term"]: r["coefficient"] for r in df.collect()}
    return np.array([got["intercept"]] + [got[f] for f in FEATURES]), df.first()["n_rows"]


def test_regression_equals_numpy_least_squares(spark, sf001):
    cols, rows = duckdb_rows(sf001, REGRESSION_TRAINING_SET)
    li = cols.index("label")
    rows = [r for r in rows if r[li] is not None and not math.isnan(r[li])]
    x, _ = _design(rows, cols)
    y = np.array([r[li] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got, n = _coefs(model_jobs.train_temperature_regression(spark, sf001))
    assert n == len(rows)
    assert np.allclose(got, beta, rtol=1e-6, atol=1e-8)


def _newton_logistic(x, y, iters=50):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(x @ beta)))
        w = p * (1 - p)
        step = np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-10:
            break
    return beta


def test_classifier_probabilities_match_exact_optimum(spark, sf001):
    cols, rows = duckdb_rows(sf001, CLASSIFICATION_TRAINING_SET)
    li = cols.index("label")
    rows = [r for r in rows if r[li] is not None]
    x, _ = _design(rows, cols)
    y = np.array([1.0 if r[li] else 0.0 for r in rows])
    beta = _newton_logistic(x, y)
    got, n = _coefs(model_jobs.train_rise_classifier(spark, sf001))
    assert n == len(rows)
    p_exact = 1 / (1 + np.exp(-(x @ beta)))
    p_got = 1 / (1 + np.exp(-(x @ got)))
    assert np.max(np.abs(p_exact - p_got)) < 1e-6


def test_forecast_run_laws_on_stored_history(spark, sf001):
    run = model_jobs.forecast_6h_run(spark, sf001).collect()
    hourly = analytics.hourly_enriched_rollup(spark, sf001, days=30).collect()
    last = {}
    for r in hourly:
        v = r["temperature_in"]
        if v is not None and math.isfinite(v):
            last[r["device_id"]] = max(last.get(r["device_id"], r["timestamp"]), r["timestamp"])
    by_device = {}
    for r in run:
        by_device.setdefault(r["device_id"], []).append(r)
    assert set(by_device) == set(last)
    for device, rows in by_device.items():
        rows.sort(key=lambda r: r["forecast_timestamp"])
        hours = [(r["forecast_timestamp"] - last[device]).total_seconds() / 3600 for r in rows]
        assert hours == [1, 2, 3, 4, 5, 6]
        widths = []
        for r in rows:
            vals = [r["predicted_temp"], r["lower_bound"], r["upper_bound"]]
            assert all(math.isfinite(v) for v in vals)
            assert r["lower_bound"] <= r["predicted_temp"] <= r["upper_bound"]
            assert r["confidence_level"] == 0.9
            widths.append(r["upper_bound"] - r["lower_bound"])
        assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))


def test_scoring_runs_are_appended_whole_or_refused(spark, tmp_path):
    stored, refused = str(tmp_path / "predictions"), str(tmp_path / "refused")
    hours = [dt.datetime(2026, 5, 1, h) for h in range(4)]
    rows = [(hours[0], "a", 20.0, True, hours[0]), (hours[1], "a", None, None, hours[0]),
            (hours[0], "a", 20.0, True, hours[1]), (hours[1], None, 20.0, True, hours[1]), (None, None, 20.0, True, hours[2]),
            (hours[0], "a", float("nan"), True, hours[3]), (hours[0], "a", 20.0, True, None)]
    frame = spark.createDataFrame(rows, "prediction_hour timestamp, device_id string, predicted_temp_c double, "
                                        "will_increase_6h boolean, created_at timestamp")
    model_jobs.append_prediction_runs(frame.limit(0), stored, refused)
    assert not storage.path_exists(spark, stored) and not storage.path_exists(spark, refused)
    for _ in range(2):
        model_jobs.append_prediction_runs(frame, stored, refused)
    assert sorted(r.created_at for r in spark.read.parquet(stored).collect()) == [hours[0]] * 4 + [hours[3]] * 2
    reasons = {(r.created_at, r.n_rows, r.reason) for r in spark.read.parquet(refused).collect()}
    assert reasons == {(hours[1], 2, "null device_id"), (hours[2], 1, "null prediction_hour, device_id"), (None, 1, "null created_at")}
    with pytest.raises(ValueError):
        model_jobs.append_prediction_runs(frame.withColumn("model", F.lit(1)), stored, refused)


def test_backtest_equals_fits_on_each_days_pairs(spark, sf001):
    readings = pd.read_parquet(f"{sf001}/telemetry_history.parquet", columns=["timestamp", "temp_interior_c", "temp_exterior_c"])
    weather = pd.read_parquet(f"{sf001}/weather_hours.parquet")
    for frame, column in ((readings, "timestamp"), (weather, "forecast_hour"), (weather, "fetched_at")):
        frame[column] = pd.to_datetime(frame[column], utc=True)
    readings["hour"], weather["hour"] = readings["timestamp"].dt.floor("h"), weather["forecast_hour"].dt.floor("h")

    def features(rows, outdoor):
        return np.column_stack([rows["hour"].dt.hour, (rows["hour"].dt.dayofweek + 1) % 7 + 1, rows["temp_c"],
                                rows["humidity"], rows[outdoor]]).astype(float)

    expected = {}
    for day in pd.date_range("2026-05-22", "2026-05-28", tz="UTC"):
        past = readings[(readings["timestamp"] >= day - pd.Timedelta(days=30)) & (readings["timestamp"] < day)]
        pairs = past.merge(weather, on="hour").dropna(subset=["temp_interior_c"])
        x, y = features(pairs, "temp_exterior_c"), pairs["temp_interior_c"].to_numpy()
        means = np.nanmean(x, axis=0)
        beta, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(x)), np.where(np.isnan(x), means, x)]), y, rcond=None)
        known = weather[weather["fetched_at"] <= day].sort_values("fetched_at").groupby("forecast_hour", as_index=False).tail(1)
        today = readings[(readings["timestamp"] >= day) & (readings["timestamp"] < day + pd.Timedelta(days=1))]
        today = today[np.isfinite(today["temp_interior_c"]) & ~today["temp_interior_c"].isin([0, -127])].merge(known, on="hour")
        if len(today):
            z, actual = features(today, "temp_c"), today["temp_interior_c"]
            guess = beta[0] + np.where(np.isnan(z), means, z) @ beta[1:]
            expected[day.date()] = (len(today), np.abs(guess - actual).mean(), np.abs(y.mean() - actual).mean())

    got = {r["day"]: (r["n_readings"], r["mae"], r["baseline_mae"]) for r in model_jobs.backtest_temperature_model(spark, sf001).collect()}
    assert expected and got.keys() == expected.keys()
    for day, values in expected.items():
        assert got[day] == pytest.approx(values, rel=1e-6)


def test_backtest_without_rows_has_no_days(spark, sf001):
    assert model_jobs.backtest_temperature_model(spark, sf001, as_of="2020-01-01T00:00:00Z").count() == 0

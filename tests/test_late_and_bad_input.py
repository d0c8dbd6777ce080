"""Jobs stay exact when input arrives late, split or again, and single bad records don't stop them."""

from __future__ import annotations

import base64
import datetime as dt

import pytest

from pyspark.sql import functions as F

from heatgrid import tables as T
from heatgrid.operators.forecasting import fit_forecasters, forecast
from heatgrid.session import runs_in_one_process


def test_device_with_a_broken_clock(spark):
    hours = [("good", dt.datetime(2026, 5, 1) + dt.timedelta(hours=h), 20.0 + h % 5) for h in range(60)]
    series = spark.createDataFrame([*hours, ("bad", dt.datetime(2300, 1, 1), 20.0)], "device_id string, timestamp timestamp, value double")
    jumped = [("jumped", dt.datetime(2026, 5, 1) + dt.timedelta(hours=h), 20.0 + h % 5) for h in range(60)]
    series = series.union(spark.createDataFrame([*jumped, ("jumped", dt.datetime(2036, 1, 1), 21.0)], series.schema))
    models = fit_forecasters(series)
    assert {r.device_id: r.n_obs for r in models.collect()} == {"good": 60, "bad": 1, "jumped": 1}
    rows = forecast(models).groupBy("device_id").agg(F.count("*"), F.min(F.col("forecast_timestamp").cast("string"))).collect()
    assert {tuple(r) for r in rows} == {("good", 6, "2026-05-03 12:00:00"), ("bad", 6, "2300-01-01 01:00:00"), ("jumped", 6, "2036-01-01 01:00:00")}


def test_only_local_masters_may_use_a_temporary_folder():
    assert runs_in_one_process("local[8]") and not runs_in_one_process("local-cluster[3,2,1000]")
    assert not runs_in_one_process("spark://host:7077")

"""A device holding a third of all readings: per-device results stay exact.

The readings are generated by the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from heatgrid.operators import rollup as R


def _skewed(spark, seed=3):
    rng = np.random.default_rng(seed)
    frames = []
    start = pd.Timestamp("2026-05-20")
    for d in range(12):
        n = 3000 if d == 0 else 500
        times = start + pd.to_timedelta(np.sort(rng.choice(5 * 24 * 3600, n, replace=False)), unit="s")
        temps = np.round(rng.normal(24, 2, n), 2)
        temps[rng.random(n) < 0.02] = np.nan
        frames.append(pd.DataFrame({"device_id": f"d{d:02d}", "timestamp": times, "processed_at": times,
                                    "temp_interior_c": temps}))
    pdf = pd.concat(frames, ignore_index=True)
    df = spark.createDataFrame(pdf).withColumn(
        "temp_interior_c", F.when(F.isnan("temp_interior_c"), F.lit(None)).otherwise(F.col("temp_interior_c")))
    return pdf, df


def test_rise_label_exact_with_a_hot_device(spark):
    pdf, df = _skewed(spark)
    got = R.label_rise(df, "2026-05-29T00:00:00Z", days=30).toPandas()
    want = []
    for _, g in pdf.sort_values(["device_id", "timestamp"]).groupby("device_id"):
        g = g.copy()
        g["future_temp"] = g["temp_interior_c"].shift(-6)
        want.append(g)
    want = pd.concat(want)
    merged = got.merge(want, on=["device_id", "timestamp"], suffixes=("", "_w"))
    assert len(merged) == len(pdf) == len(got)
    same = (merged["future_temp"].isna() & merged["future_temp_w"].isna()) | \
        np.isclose(merged["future_temp"].astype(float), merged["future_temp_w"].astype(float))
    assert same.all()
    assert (got["device_id"] == "d00").sum() == 3000

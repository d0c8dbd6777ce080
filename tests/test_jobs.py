"""Jobs that write: idempotent reruns, stream equals batch across restarts,
partition upkeep.  Inputs are slices of the sf0.001 tables copied by the
test into its own folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from heatgrid import tables as T
from heatgrid.plans import alert_jobs, upkeep_jobs
from heatgrid.sources import storage


def _split_table(spark, src_dir, name, dest_dir, parts, order="seq"):
    """Copy a table into ``parts`` files, in order, as a folder table."""
    df = T.read_table(spark, src_dir, name)
    bounds = df.select(F.ntile(parts).over(__import__("pyspark.sql.window", fromlist=["Window"])
                                           .Window.orderBy(order)).alias("_part"), "*")
    for p in range(1, parts + 1):
        bounds.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append") \
            .parquet(os.path.join(dest_dir, f"{name}.parquet"))
    return df


def _rows(df, key="seq"):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_heat_alert_rerun_appends_nothing_twice(spark, sf0001, tmp_path):
    state = str(tmp_path / "alerts")
    forecasts = T.read_table(spark, sf0001, T.FORECASTS)
    devices = T.read_table(spark, sf0001, T.DEVICES)
    as_of = "2026-05-29T06:00:00Z"
    alert_jobs.heat_alert_run(spark, forecasts, devices, as_of, state, threshold=20)
    n1 = spark.read.parquet(f"{state}/outbox").count()
    cursor = alert_jobs.read_cursor(spark, f"{state}/cursor")
    assert cursor is not None
    alert_jobs.heat_alert_run(spark, forecasts, devices, as_of, state, threshold=20)
    assert spark.read.parquet(f"{state}/outbox").count() == n1
    assert alert_jobs.read_cursor(spark, f"{state}/cursor") == cursor

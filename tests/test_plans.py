"""Physical plans keep filters at the scan, broadcast only bounded sides and
stay in the JVM outside the per-device forecasters."""

from __future__ import annotations

from heatgrid.plans import alert_jobs, analytics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_reaches_the_scan(spark, sf001):
    plan = _plan(analytics.hourly_enriched_rollup(spark, sf001))
    assert "GreaterThanOrEqual(timestamp,2026-02-28" in plan
    assert "GreaterThanOrEqual(forecast_hour," in plan
    assert "ReadSchema: struct<device_id:string,timestamp:timestamp,temp_interior_c:double>" in plan


def test_weather_is_broadcast_after_reduction(spark, sf001):
    plan = _plan(analytics.hourly_enriched_rollup(spark, sf001))
    assert "BroadcastHashJoin" in plan and "partial_avg" in plan
    plan = _plan(analytics.regression_training_set(spark, sf001))
    assert "BroadcastHashJoin" in plan and "GreaterThanOrEqual(forecast_hour," in plan


def test_top_k_per_device_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(analytics.device_history(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_per_device_picks_aggregate_partially(spark, sf001):
    plan = _plan(alert_jobs.alerts_since_cursor(spark, sf001))
    assert "partial_max_by" in plan


def test_rise_label_never_windows_a_whole_device(spark, sf001):
    import re

    plan = _plan(analytics.label_rise(spark, sf001))
    row_windows = re.findall(r"row_number\(\) windowspecdefinition\(([^)]*)", plan)
    assert row_windows and all("_bucket" in w for w in row_windows)
    lead_windows = re.findall(r"lead\([^)]*\) windowspecdefinition\(([^)]*)", plan)
    assert lead_windows and all("_bucket" in w for w in lead_windows)


def test_longest_history_page_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(analytics.device_history(spark, sf001, limit=2880))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rise_label_scans_history_twice_at_most(spark, sf001):
    assert _plan(analytics.label_rise(spark, sf001)).count("FileScan parquet") <= 2

"""Owner repair on small registries made up for the test."""

from __future__ import annotations

from heatgrid import tables as T
from heatgrid.operators import ownership as O
from heatgrid.plans import upkeep_jobs


def test_repair_keeps_other_fields_and_changes_nothing_twice(spark, sf0001, tmp_path):
    repairs = upkeep_jobs.restore_device_owners(spark, sf0001, out_dir=str(tmp_path))
    before, after = T.read_table(spark, sf0001, T.DEVICES), spark.read.parquet(str(tmp_path / "devices"))
    assert after.schema.simpleString() == before.schema.simpleString()
    assert after.count() == repairs.count() > before.count()
    others = [c for c in before.columns if c != "user_id"]
    assert before.select(others).exceptAll(after.select(others)).count() == 0
    added = after.join(before, "device_id", "left_anti").drop("device_id", "user_id", "updated_at")
    assert all(v is None for row in added.collect() for v in row)
    again = O.owner_repairs(after, T.read_table(spark, sf0001, T.TELEMETRY))
    assert again.select("device_id", "user_id").exceptAll(repairs.select("device_id", "user_id")).count() == 0
    assert again.where("source not in ('user_id', 'none') or not registered").count() == 0


def test_newest_named_reading_wins_and_ties_take_the_first_user(spark):
    devices = spark.createDataFrame([("a", "", None), ("b", None, "other"), ("c", "own", "other")], "device_id string, user_id string, userId string")
    rows = [("a", "new2", 2, 1), ("a", "new1", 2, 1), ("a", "old", 1, 9), ("a", "", 3, 3), ("b", "h", 1, 1), ("d", None, 1, 1), ("e", "h", 1, 1)]
    telemetry = spark.createDataFrame(rows, "device_id string, user_id string, t long, p long").selectExpr(
        "device_id", "user_id", "timestamp_seconds(t) timestamp", "timestamp_seconds(p) processed_at")
    got = {r.device_id: tuple(r)[1:] for r in O.owner_repairs(devices, telemetry).collect()}
    assert got == {"a": ("new1", "history", True, "new1"), "b": ("other", "userId", True, "h"), "c": ("own", "user_id", True, None),
                   "d": (None, "none", False, None), "e": ("h", "history", False, "h")}

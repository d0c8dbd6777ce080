"""Day tables: retention, purges and erasures, also when a run stops halfway."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from heatgrid import tables as T
from heatgrid.plans import erasure_jobs, upkeep_jobs
from heatgrid.sources import day_tables


@pytest.fixture
def database(spark, tmp_path):
    return day_tables.new_database(spark, str(tmp_path / "db"))


def contents(spark, table):
    return Counter(map(tuple, day_tables.read_days(spark, table).collect()))


def readings(spark, table, days=4):
    start = dt.datetime(2026, 5, 1)
    rows = [(f"d{k % 3}", start + dt.timedelta(hours=12 * k), float(k)) for k in range(2 * days)] + [("d0", None, 0.0), ("test-1", start, 1.0)]
    rows += [("test-2", start + dt.timedelta(days=days), 2.0)] * 2
    frame = spark.createDataFrame(rows, "device_id string, timestamp timestamp, value double")
    day_tables.append_days(frame, table, "timestamp", ["device_id"])
    return frame


def test_expired_and_emptied_days_are_gone(spark, database, tmp_path):
    table = f"{database}.history"
    readings(spark, table)
    folders = tmp_path / "db" / "history"
    assert upkeep_jobs.expire_history(spark, table, "2026-05-12T09:00:00Z", days=10) == ["1970-01-01", "2026-05-01"]
    assert sorted(day_tables.versions(spark, table)) == ["2026-05-02", "2026-05-03", "2026-05-04", "2026-05-05"]
    assert upkeep_jobs.purge_history(spark, table, "test-%") == ["2026-05-05"]
    assert sorted(f for f in os.listdir(folders) if "=" in f and os.listdir(folders / f)) == [f"stored_day=2026-05-0{k}" for k in (2, 3, 4)]
    assert upkeep_jobs.purge_history(spark, table, "test-%") == []
    assert day_tables.read_days(spark, table).count() == 6


def test_rows_appended_after_a_rewrite_are_read(spark, database):
    table = f"{database}.history"
    frame = readings(spark, table)
    upkeep_jobs.purge_history(spark, table, "d1")
    day_tables.append_days(frame.where("device_id = 'd1'"), table, "timestamp")
    assert day_tables.read_days(spark, table).count() == frame.count()


@pytest.mark.parametrize("step", ["before the switch", "before the old version is dropped", "between two drops"])
def test_a_stopped_rewrite_loses_no_row(spark, database, monkeypatch, step):
    table = f"{database}.history"
    frame = readings(spark, table)
    before = contents(spark, table)
    want = Counter({row: n for row, n in before.items() if row[0] != "d1"})
    calls = []

    def stop(*args):
        calls.append(args)
        if step != "between two drops" or len(calls) > 1:
            raise RuntimeError("stopped")
        drop(*args)

    drop = day_tables._drop
    with monkeypatch.context() as patch:
        if step == "before the switch":
            patch.setattr(day_tables.F, "col", stop)
        else:
            patch.setattr(day_tables, "_drop", stop)
        with pytest.raises(RuntimeError):
            day_tables.rewrite_days(spark, table, frame.sparkSession.table(table).drop(day_tables.VERSION).where("device_id != 'd1'"),
                                    list(day_tables.versions(spark, table)))
    assert contents(spark, table) == (before if step == "before the switch" else want)
    upkeep_jobs.purge_history(spark, table, "d1")
    assert contents(spark, table) == want


def test_a_stopped_erasure_ends_like_a_full_one(spark, sf0001, tmp_path, monkeypatch):
    user = "USR_000000007"
    full, halted = (erasure_jobs.store_user_tables(spark, sf0001, str(tmp_path / name)) for name in ("full", "halted"))
    report = sorted(map(tuple, erasure_jobs.erase_user(spark, full, user, str(tmp_path / "r1")).collect()))
    assert sum(removed for _, removed, _ in report) > 100
    rewrite = day_tables.rewrite_days

    def stops_at(table_name, after):
        def run(spark, table, kept, days):
            if table.endswith(table_name) and not after:
                raise RuntimeError("stopped")
            rewrite(spark, table, kept, days)
            if table.endswith(table_name):
                raise RuntimeError("stopped")
        return run

    for name, after in ((T.DEVICES, True), (T.TELEMETRY, False), (T.PREDICTIONS, True)):
        with monkeypatch.context() as patch:
            patch.setattr(day_tables, "rewrite_days", stops_at(name, after))
            with pytest.raises(RuntimeError):
                erasure_jobs.erase_user(spark, halted, user, str(tmp_path / "r2"))
    assert sorted(map(tuple, erasure_jobs.erase_user(spark, halted, user, str(tmp_path / "r2")).collect())) == report
    for name in erasure_jobs.USER_TABLES:
        a, b = (day_tables.read_days(spark, f"{db}.{name}") for db in (full, halted))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
        if "user_id" in a.columns:
            assert a.where(F.col("user_id") == user).isEmpty()

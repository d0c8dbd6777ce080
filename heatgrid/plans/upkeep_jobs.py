"""Table upkeep: retention, purges, snapshot and latest-reading refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as T
from ..functions.clock import date_lit, minus
from ..operators import ownership as O
from ..operators import snapshot as N
from ..session import run_folder
from ..sources import day_tables, storage
from .analytics import AS_OF


def expire_history(spark: SparkSession, table: str, as_of, days: int = 365) -> list[str]:
    """Drop the day partitions older than ``date(as_of) - days`` from a history table."""
    oldest = minus(as_of, days=days).date().isoformat()
    expired = sorted(day for day in day_tables.versions(spark, table) if day < oldest)
    day_tables.drop_days(spark, table, expired)
    return expired


def retained(history: DataFrame, as_of, days: int = 365) -> DataFrame:
    """The retained view: readings whose day is within the window (pruned by day)."""
    return history.filter(F.col("event_date") >= date_lit(minus(as_of, days=days)))


def purge_history(spark: SparkSession, table: str, pattern: str) -> list[str]:
    """Delete all readings of devices matching ``pattern`` from a history table.

    Only days that hold such readings are rewritten; emptied days are dropped.
    """
    stored, purged = day_tables.read_days(spark, table), F.coalesce(F.col("device_id").like(pattern), F.lit(False))
    affected = [str(r[0]) for r in stored.filter(purged).select(day_tables.DAY).distinct().collect()]
    day_tables.rewrite_days(spark, table, stored.filter(~purged), affected)
    return affected


def _stored_history(spark: SparkSession, data_dir: str, job: str) -> str:
    table = f"{day_tables.new_database(spark, run_folder(spark, job))}.history"
    day_tables.append_days(T.read_table(spark, data_dir, T.TELEMETRY), table, "timestamp", ["user_id", "device_id"])
    return table


def expire_telemetry(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 365) -> DataFrame:
    """Store the history by day and drop the days beyond the retention window."""
    table = _stored_history(spark, data_dir, "expire_telemetry")
    expire_history(spark, table, as_of, days)
    return day_tables.read_days(spark, table).select(*T.TELEMETRY_COLUMNS)


def purge_test_devices(spark: SparkSession, data_dir: str, pattern: str = "device-%") -> DataFrame:
    """Store the history by day and delete the readings of test devices."""
    table = _stored_history(spark, data_dir, "purge_test_devices")
    purge_history(spark, table, pattern)
    return day_tables.read_days(spark, table).select(*T.TELEMETRY_COLUMNS)


def device_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge stored readings into the device documents and write the snapshot."""
    readings = T.read_table(spark, data_dir, T.TELEMETRY)
    devices = T.read_table(spark, data_dir, T.DEVICES)
    out = out_dir or run_folder(spark, "device_snapshot")
    N.device_snapshot(readings, devices).write.mode("overwrite").parquet(f"{out}/devices")
    return spark.read.parquet(f"{out}/devices")


def refresh_latest_per_device(spark: SparkSession, data_dir: str, as_of=AS_OF,
                              out_dir: str | None = None) -> DataFrame:
    """Replace the flat latest-reading table and read it back."""
    readings = T.read_table(spark, data_dir, T.TELEMETRY)
    out = out_dir or run_folder(spark, "refresh_latest_per_device")
    storage.overwrite(N.latest_per_device(readings, as_of), f"{out}/latest_per_device")
    return spark.read.parquet(f"{out}/latest_per_device")


def restore_device_owners(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Give devices back the owners that flat payloads wiped, so that their heat alerts reach someone.

    Stores the repaired registry under ``devices`` and returns what was found for each device.
    """
    devices = T.read_table(spark, data_dir, T.DEVICES)
    out = out_dir or run_folder(spark, "restore_device_owners")
    storage.overwrite(O.owner_repairs(devices, T.read_table(spark, data_dir, T.TELEMETRY)), f"{out}/owner_repairs")
    repairs = spark.read.parquet(f"{out}/owner_repairs")
    storage.overwrite(O.repaired_registry(devices, repairs, as_of), f"{out}/devices")
    return repairs

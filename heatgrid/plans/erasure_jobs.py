"""Erase one user's data from all stored tables.

The request's folder first gets the user's devices and, for each table, the
numbers of rows to remove and to keep.  Only then are the table's days
rewritten.  A run that stops anywhere can be started again: it reads what the
folder has, and removes whatever rows of the user are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as T
from ..session import run_folder
from ..sources import day_tables, storage

# How rows belong to a user: by the user's id, by their device, or by the device where no user is named.
BY_USER, BY_DEVICE, BY_EITHER = "user", "device", "either"
# Each table with its time column.
USER_TABLES = {
    T.DEVICES: ("updated_at", BY_DEVICE),
    T.USERS: ("created_at", BY_USER),
    T.TELEMETRY: ("timestamp", BY_EITHER),
    T.FORECASTS: ("generated_at", BY_DEVICE),
    T.PREDICTIONS: ("created_at", BY_DEVICE),
    T.NOTIFICATION_LOG: ("sent_at", BY_EITHER),
    T.PUSH_LOG: ("sent_at", BY_EITHER),
}


def _filled(column: str) -> Column:
    return F.when(F.col(column) != "", F.col(column))


def user_devices(devices: DataFrame, user: str) -> DataFrame:
    """Devices whose owner, in the first filled of the registry's two spellings, is the user."""
    return devices.where(F.coalesce(_filled("userId"), _filled("user_id")) == user).select("device_id").distinct()


def _marked(rows: DataFrame, rule: str, user: str, devices: DataFrame) -> DataFrame:
    """All rows with ``_erased``: whether they are the user's."""
    if rule == BY_USER:
        return rows.withColumn("_erased", F.coalesce(F.col("user_id") == user, F.lit(False)))
    marked = rows.join(devices.withColumn("_own", F.lit(True)), "device_id", "left")
    own = F.col("_own").isNotNull()
    if rule == BY_EITHER:
        own = F.coalesce(_filled("user_id") == user, own)
    return marked.withColumn("_erased", own).drop("_own")


def _saved(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, from ``path`` if an earlier run has completely written them there."""
    spark = rows.sparkSession
    if not storage.path_exists(spark, f"{path}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def erase_user(spark: SparkSession, database: str, user: str, request_dir: str) -> DataFrame:
    """Remove the user's rows from every table of ``database``: rows removed and kept by table.

    ``request_dir`` belongs to this request; a run that stopped is completed by
    the same call.  Rows naming another user stay, even on the user's devices.
    """
    devices = _saved(user_devices(day_tables.read_days(spark, f"{database}.{T.DEVICES}"), user), f"{request_dir}/devices")
    report = None
    for name, (_, rule) in USER_TABLES.items():
        table = f"{database}.{name}"
        marked = _marked(day_tables.read_days(spark, table), rule, user, devices)
        erased = F.count_if("_erased")
        counts = _saved(marked.agg(erased.alias("n_removed"), (F.count("*") - erased).alias("n_kept"))
                        .select(F.lit(name).alias("table_name"), "n_removed", "n_kept"), f"{request_dir}/{name}")
        affected = [str(r[0]) for r in marked.where("_erased").select(day_tables.DAY).distinct().collect()]
        day_tables.rewrite_days(spark, table, marked.where("not _erased").drop("_erased"), affected)
        report = counts if report is None else report.union(counts)
    return report


def store_user_tables(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Copy the tables that hold user data into a new database, by day."""
    database = day_tables.new_database(spark, folder)
    for name, (time_column, _) in USER_TABLES.items():
        day_tables.append_days(T.read_table(spark, data_dir, name), f"{database}.{name}", time_column)
    return database


def erase_user_data(spark: SparkSession, data_dir: str, user: str = "USR_000000007") -> DataFrame:
    """Erase a user from stored copies of all tables; one row per table with what was removed and kept."""
    folder = run_folder(spark, "erase_user_data")
    return erase_user(spark, store_user_tables(spark, data_dir, f"{folder}/tables"), user, f"{folder}/request")

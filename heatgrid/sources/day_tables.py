"""Catalog tables by day, whose days can be dropped or rewritten without loss.

A table is partitioned by a day and a version of that day.  A rewrite inserts
the remaining rows as the day's next version.  Spark registers the new partition
in the catalog after all its files are in place, and from that moment readers
take it instead of the older one, which is dropped last.  So a job that stops at
any step leaves each day as it was or as it should be, and can be run again.
Tables are managed: Spark removes the files of a dropped partition itself.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import clustered

DAY, VERSION = "stored_day", "day_version"
NO_DAY = "1970-01-01"  # of rows without a time


def new_database(spark: SparkSession, folder: str) -> str:
    """A database whose tables lie in ``folder``; returns its name."""
    name = f"heatgrid_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}'")
    return name


def day_of(time_column: str) -> Column:
    return F.coalesce(F.to_date(time_column), F.lit(NO_DAY).cast("date"))


def versions(spark: SparkSession, table: str) -> dict[str, list[int]]:
    """The registered versions of each day, oldest first: catalog entries only, no data."""
    found: dict[str, list[int]] = {}
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        day, version = (part.split("=", 1)[1] for part in row.partition.split("/"))
        found.setdefault(day, []).append(int(version))
    return {day: sorted(numbers) for day, numbers in found.items()}


def _partition(day: str, version: int) -> str:
    return f"PARTITION ({DAY} = DATE '{day}', {VERSION} = {version})"


def _drop(spark: SparkSession, table: str, day: str, numbers: Iterable[int]) -> None:
    for version in numbers:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_partition(day, version)}")


def append_days(rows: DataFrame, table: str, time_column: str, cluster_by: list[str] | None = None) -> None:
    """Append rows to their days; the first call creates the table."""
    spark = rows.sparkSession
    known = versions(spark, table) if spark.catalog.tableExists(table) else {}
    newer = {day: numbers[-1] for day, numbers in known.items() if numbers[-1]}
    version = F.lit(0).cast("long")
    if newer:
        by_day = F.create_map(*[F.lit(x) for pair in newer.items() for x in pair])
        version = F.coalesce(F.element_at(by_day, F.col(DAY).cast("string")), F.lit(0)).cast("long")
    rows = rows.withColumn(DAY, day_of(time_column)).withColumn(VERSION, version)
    rows = clustered(rows, [DAY, VERSION], cluster_by, [time_column])
    if spark.catalog.tableExists(table):
        rows.write.insertInto(table)
    else:
        rows.write.format("parquet").partitionBy(DAY, VERSION).saveAsTable(table)


def read_days(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the newest version of each day, with ``stored_day``."""
    stored = spark.table(table)
    for day, numbers in versions(spark, table).items():
        if len(numbers) > 1:  # a rewrite has not dropped the older version yet
            stored = stored.where(~((F.col(DAY) == F.lit(day).cast("date")) & (F.col(VERSION) < numbers[-1])))
    return stored.drop(VERSION)


def drop_days(spark: SparkSession, table: str, days: Iterable[str]) -> None:
    """Remove whole days.  Older versions go first, so that none comes back if the job stops."""
    known = versions(spark, table)
    for day in days:
        _drop(spark, table, day, known.get(day, []))


def rewrite_days(spark: SparkSession, table: str, kept: DataFrame, days: Iterable[str]) -> None:
    """Replace the given days by the rows of ``kept``, which was read with ``read_days``.

    Days without such a row are dropped; other days are not touched.  The new
    version is numbered by the clock, so files of an insert that stopped halfway
    lie under a number that is not used again.
    """
    days, known = sorted(days), versions(spark, table)
    if not days:
        return
    version = max(time.time_ns() // 1_000_000, *(known[day][-1] + 1 for day in days))
    chosen = kept.where(F.col(DAY).isin(*[F.lit(day).cast("date") for day in days]))
    rows = chosen.withColumn(VERSION, F.lit(version).cast("long"))
    rows.select(*spark.table(table).columns).write.insertInto(table)
    for day, numbers in versions(spark, table).items():
        if day in days:
            rewritten = numbers[-1] > known[day][-1]
            _drop(spark, table, day, numbers[:-1] if rewritten else numbers)

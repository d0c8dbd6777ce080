"""Intermediate tables of jobs that take several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_KEYS = 1_000_000  # 64-bit keys, 8 MB
_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it from there.

    Later steps don't depend on the executors that made it, so the shuffle
    files behind it are released as soon as it is written.
    """
    spark = df.sparkSession
    before = spark.conf.get(_RELEASE, "false")
    spark.conf.set(_RELEASE, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_RELEASE, before)
    return spark.read.schema(df.schema).parquet(path)


def matching(df: DataFrame, keys: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """Rows of a wide table whose 64-bit key is among staged ``keys``, or is not.

    Up to a million keys are counted and sent to every task, which saves a
    shuffle of the wide rows; more are joined as Spark sees fit.
    """
    keys = keys.select(on)
    return df.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, on, how)

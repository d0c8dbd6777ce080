"""Writers for the job tables: day-partitioned Parquet with explicit layout.

Appends are partitioned by a day column and clustered (sorted within files)
by the query keys, so later scans prune partitions by day and row groups by
device.  Tables that hold one newest row for each key grow by what each batch
changes and are merged when read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import local_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds a committed Spark output."""
    if not path_exists(spark, path):
        return False
    fs, hpath = _fs(spark, path)
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def list_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a Hive-style partition column present under ``path``."""
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs(spark, path)
    prefix = column + "="
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none if it doesn't exist."""
    if path.startswith("file:"):
        place = local_path(path)
        return sorted(e.name for e in os.scandir(place) if e.is_dir()) if os.path.isdir(place) else []
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a place that is still free, making the folders above it.

    ``file:`` paths are moved directly: Hadoop's local file system starts a
    process for each folder it makes.
    """
    if source.startswith("file:") and target.startswith("file:"):
        old, new = local_path(source), local_path(target)
        if os.path.lexists(new):
            raise FileExistsError(target)
        os.makedirs(os.path.dirname(new), exist_ok=True)
        os.rename(old, new)
        return
    fs, old = _fs(spark, source)
    _, new = _fs(spark, target)
    if fs.exists(new):
        raise FileExistsError(target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def clustered(df: DataFrame, partition_by: list[str] | None = None,
              cluster_by: list[str] | None = None, split_by: list[str] | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on all the given keys, in order."""
    keys = list(partition_by or []) + list(cluster_by or []) + list(split_by or [])
    if not keys:
        return df
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None,
           cluster_by: list[str] | None = None, split_by: list[str] | None = None) -> None:
    """Append ``df`` to a Parquet table.

    Rows are range-partitioned on the partition keys, the cluster keys and
    ``split_by`` (for history, the reading time), then sorted within each
    task, so files hold contiguous key ranges (the warehouse's clustering)
    and a key with a third of all rows is split across many tasks instead of
    landing in one.
    """
    out = clustered(df, partition_by, cluster_by, split_by)
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` with ``df`` (static overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


COMPACT_EVERY = 50


def write_changes(rows: DataFrame, path: str, batch: int, keys: list[str]) -> None:
    """Store the rows that one batch changed, each whole, in a table of newest rows.

    Writing a batch again replaces it.  Every fiftieth batch also stores all
    rows as they are then, so readers merge at most fifty batches.
    """
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")
    if batch % COMPACT_EVERY == COMPACT_EVERY - 1:
        read_changes(rows.sparkSession, path, keys).write.mode("overwrite").parquet(f"{path}-all/batch={batch}")


def read_changes(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row of every key."""
    complete = [int(n) for n in list_partitions(spark, f"{path}-all", "batch")
                if path_exists(spark, f"{path}-all/batch={n}/_SUCCESS")]
    last = max(complete, default=-1)
    stored = spark.read.parquet(path).where(F.col("batch") > last)
    if complete:
        stored = stored.unionByName(spark.read.parquet(f"{path}-all/batch={last}").withColumn("batch", F.lit(last)))
    columns = [c for c in stored.columns if c not in (*keys, "batch")]
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch").alias("_newest"))
    return newest.select(*keys, *[F.col("_newest")[c].alias(c) for c in columns])


def append_checked(df: DataFrame, path: str, columns: list[str],
                   partition_by: list[str] | None = None) -> bool:
    """Append rows whose columns are exactly the table's ``columns``.

    Unknown or missing columns are refused with an error; an empty input is
    a no-op.  Returns whether anything was written.
    """
    unknown = [c for c in df.columns if c not in columns]
    missing = [c for c in columns if c not in df.columns]
    if unknown or missing:
        raise ValueError(f"rows do not match the table: unknown {unknown}, missing {missing}")
    if df.limit(1).count() == 0:
        return False
    writer = df.select(*columns).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True

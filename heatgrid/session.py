"""Spark session settings and shared storage locations.

Jobs that write tables or cut lineage need a folder every executor can
reach.  On a cluster that folder is ``spark.checkpoint.dir``; it is read
from the session and only set here when it is missing (local runs, tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, adaptive execution (partition
# coalescing, skew-join splitting) and microsecond Parquet timestamps so
# row-group statistics can prune on time.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Longest history page: each task limits a device's rows before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "2880",
}


def build_session(master: str | None = None, app_name: str = "heatgrid",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``driver_memory`` matters in local mode, where the driver JVM also runs
    the tasks; it only applies when this call starts the JVM.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


_APPLIED: WeakSet[SparkSession] = WeakSet()


def apply_conf(spark: SparkSession) -> None:
    """Apply the job settings to an existing session (runtime-settable ones)."""
    if spark in _APPLIED and spark.conf.get("spark.sql.session.timeZone") == "UTC":
        return
    _APPLIED.add(spark)
    for key, value in SESSION_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of a session built elsewhere
            pass


def runs_in_one_process(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables.

    Uses the session's checkpoint directory.  Only when none is configured
    (local mode) a fresh folder is created and registered as checkpoint dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not runs_in_one_process(sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="heatgrid-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_folder(spark).rstrip("/")
    return f"{base}/heatgrid-runs/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local-only helpers can use the path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Grouped pandas functions are pickled by reference to their module, so
    executors must be able to import ``heatgrid``.  With a local shared
    folder (local mode, tests) the package is zipped there and added with
    ``addPyFile``; on cluster storage it is expected to be installed on the
    executors.
    """
    sc = spark.sparkContext
    if sc in _SHIPPED:
        return
    import zipfile

    shared = shared_folder(spark)
    if "://" in shared and not shared.startswith("file:"):
        # Cluster storage: executors are expected to have the package
        # installed, as with any library a job depends on.
        _SHIPPED.add(sc)
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target_dir = local_path(shared)
    os.makedirs(target_dir, exist_ok=True)
    archive = os.path.join(target_dir, f"heatgrid-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("heatgrid", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc)

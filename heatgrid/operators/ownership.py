"""Repair of device owners that were lost from the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import ts_lit


def owner_repairs(devices: DataFrame, telemetry: DataFrame) -> DataFrame:
    """The owner that each registered or reporting device should have, and where it was found.

    The registry's own ``user_id`` comes first, then its other spelling, then
    the device's newest reading that names a user.  Null and empty text count
    as no owner.
    """
    newest_first = F.struct((-F.unix_micros("timestamp")).alias("t"), (-F.unix_micros("processed_at")).alias("p"), "user_id")
    history = telemetry.groupBy("device_id").agg(F.min(F.when(F.col("user_id") != "", newest_first))["user_id"].alias("history_user_id"))
    known = devices.select("device_id", F.nullif("user_id", F.lit("")).alias("_own"),
                           F.nullif("userId", F.lit("")).alias("_other"), F.lit(True).alias("_known"))
    source = (F.when(F.col("_own").isNotNull(), "user_id").when(F.col("_other").isNotNull(), "userId")
              .when(F.col("history_user_id").isNotNull(), "history").otherwise("none"))
    return known.join(history, "device_id", "full_outer").select(
        "device_id", F.coalesce("_own", "_other", "history_user_id").alias("user_id"), source.alias("source"),
        F.coalesce("_known", F.lit(False)).alias("registered"), "history_user_id")


def repaired_registry(devices: DataFrame, repairs: DataFrame, as_of) -> DataFrame:
    """The registry with the owners of ``repairs`` and a new document for each
    device that it lacked; all other fields stay as they are."""
    owners = repairs.select("device_id", F.col("user_id").alias("_owner"), "registered")
    changed = {"user_id": F.col("_owner"),
               "updated_at": F.when(F.col("registered"), F.col("updated_at")).otherwise(ts_lit(as_of))}
    return owners.join(devices, "device_id", "left").select([changed.get(c, F.col(c)).alias(c) for c in devices.columns])

"""Heat-alert selection from forecast runs, alert fields and messages.

Two selection rules exist and give different answers:

* cursor rule: among rows newer than the cursor, pick each device's row of
  its newest run (earliest hour on ties), *then* test the threshold;
* window rule: among fresh rows for the next hours, keep the breaches,
  *then* pick each device's earliest one.

Per-device picks use ``max_by``/``min_by`` over a struct, which aggregate
partially on the map side, so a device with many rows costs one row per
task before the shuffle.  NaN never passes a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import iso_utc, minus, plus, ts_lit
from ..functions.numbers import round_tenth_half_up
from .rollup import at_or_above

PICK_COLUMNS = ["device_id", "forecast_timestamp", "predicted_temp", "lower_bound",
                "upper_bound", "generated_at"]

MESSAGE_FIELDS = ["device_id", "predicted_temp", "feels_like", "lower_bound", "upper_bound",
                  "forecast_for", "user_id", "generated_at"]

SHORT_MESSAGE_FIELDS = ["device_id", "predicted_temp", "feels_like", "forecast_for"]


def _micros(col: str) -> Column:
    return F.unix_micros(F.col(col))


def _pick(rows: DataFrame, order: Column, take_max: bool) -> DataFrame:
    payload = F.struct(*[c for c in PICK_COLUMNS if c != "device_id"])
    agg = F.max_by(payload, order) if take_max else F.min_by(payload, order)
    picked = rows.groupBy("device_id").agg(agg.alias("_p"))
    return picked.select("device_id", *[F.col(f"_p.{c}").alias(c) for c in PICK_COLUMNS[1:]])


def fetched_since_cursor(forecasts: DataFrame, as_of, cursor=None,
                         limit: int | None = None) -> DataFrame:
    """Rows with ``forecast_timestamp >= as_of`` and ``generated_at > cursor``.

    With ``limit``, only the first rows by newest run, then device, then
    hour (a top-k, as the incremental job reads a bounded page).
    """
    rows = forecasts.filter(F.col("forecast_timestamp") >= ts_lit(as_of))
    if cursor is not None:
        rows = rows.filter(F.col("generated_at") > ts_lit(cursor))
    if limit is not None:
        rows = rows.orderBy(F.col("generated_at").desc(), "device_id", "forecast_timestamp") \
            .limit(int(limit))
    return rows


def alerts_since_cursor(forecasts: DataFrame, as_of, cursor=None, threshold: float = 30.0,
                        limit: int | None = None) -> DataFrame:
    """Each device's row of its newest fetched run, kept if at or above the
    threshold (a device whose pick is below gets no alert)."""
    rows = fetched_since_cursor(forecasts, as_of, cursor, limit)
    order = F.struct(F.col("generated_at"), (-_micros("forecast_timestamp")).alias("_t"))
    return _pick(rows, order, take_max=True).filter(at_or_above("predicted_temp", threshold))


def alerts_in_window(forecasts: DataFrame, as_of, threshold: float = 28.0,
                     fresh_minutes: int = 65, hours: int = 6) -> DataFrame:
    """Threshold breaches among fresh forecasts for ``[as_of, as_of + hours]``;
    per device the earliest breach, ties to the newest run."""
    rows = forecasts.filter(
        (F.col("generated_at") > ts_lit(minus(as_of, minutes=fresh_minutes)))
        & (F.col("forecast_timestamp") >= ts_lit(as_of))
        & (F.col("forecast_timestamp") <= ts_lit(plus(as_of, hours=hours)))
        & at_or_above("predicted_temp", threshold))
    order = F.struct(F.col("forecast_timestamp"), (-_micros("generated_at")).alias("_g"))
    return _pick(rows, order, take_max=False)


def feels_like(t: Column, hot: float = 28.0, extra: float = 1.5) -> Column:
    """Feels-like estimate: ``t + 1.5`` above 28 degrees (on the unrounded value)."""
    return F.when(t > F.lit(hot), t + F.lit(extra)).otherwise(t)


def alert_payload(picked: DataFrame) -> DataFrame:
    """Alert fields: temperature and feels-like rounded to 0.1 (halves up),
    bounds unrounded, ``forecast_for`` = the forecast hour."""
    t = F.col("predicted_temp")
    return picked.select(
        "device_id",
        round_tenth_half_up(t).alias("predicted_temp"),
        round_tenth_half_up(feels_like(t)).alias("feels_like"),
        "lower_bound", "upper_bound",
        F.col("forecast_timestamp").alias("forecast_for"),
        "generated_at")


def attach_owner(alerts: DataFrame, devices: DataFrame) -> DataFrame:
    """Add the registry owner; alerts of unknown or ownerless devices drop."""
    owners = devices.select("device_id", "user_id").filter(
        F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    joined = alerts.join(owners, "device_id", "inner")
    return joined.select(*MESSAGE_FIELDS)


def message_json(fields: list[str]) -> Column:
    """JSON object of ``fields`` in order; nulls kept, times as ISO UTC text."""
    parts = []
    for name in fields:
        c = F.col(name)
        if name in ("forecast_for", "generated_at"):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        parts.append(c.alias(name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def encode_alerts(alerts: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One outbox message per alert: JSON text and its base64 encoding."""
    fields = fields or MESSAGE_FIELDS
    msg = alerts.withColumn("message_json", message_json(fields))
    return msg.withColumn("data", F.base64(F.encode(F.col("message_json"), "UTF-8")))


def alert_run_summary(fetched: DataFrame, published: DataFrame, cursor=None) -> DataFrame:
    """Counts of one cursor run and the next cursor (the newest fetched run,
    or the given cursor when nothing was fetched).

    Fetched and published rows are tagged and reduced in one aggregate.
    """
    f = fetched.select("device_id", "generated_at", F.lit(1).alias("_f"), F.lit(0).alias("_p"))
    p = published.select("device_id", F.lit(None).cast("timestamp").alias("generated_at"),
                         F.lit(0).alias("_f"), F.lit(1).alias("_p"))
    prior = ts_lit(cursor) if cursor is not None else F.lit(None).cast("timestamp")
    both = f.unionByName(p).agg(
        F.coalesce(F.sum("_f"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count_distinct(F.when(F.col("_f") == 1, F.col("device_id"))).alias("devices_processed"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("published"),
        F.max("generated_at").alias("_max_gen"))
    return both.select("total_rows", "devices_processed", "published",
                       F.coalesce(F.col("_max_gen"), prior).alias("next_cursor"))


def short_messages(picks: DataFrame) -> DataFrame:
    """Short alert form of the window rule: no owner and no bounds."""
    t = F.col("predicted_temp")
    return picks.select(
        "device_id",
        round_tenth_half_up(t).alias("predicted_temp"),
        round_tenth_half_up(feels_like(t)).alias("feels_like"),
        F.col("forecast_timestamp").alias("forecast_for"))


def message_key(df: DataFrame) -> DataFrame:
    return df.select("device_id", "forecast_for", "generated_at")


__all__ = ["alerts_since_cursor", "alerts_in_window", "alert_payload", "attach_owner",
           "encode_alerts", "alert_run_summary", "short_messages", "iso_utc"]

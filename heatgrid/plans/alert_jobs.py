"""Heat-alert runs: cursor-based (incremental) and windowed.

The cursor run reads the stored cursor, selects alerts, appends encoded
messages to the outbox (skipping messages already there, keyed by device,
forecast hour and run; only the outbox days of this run's forecast runs are
read for that check), writes the run summary and only then advances the
cursor, so a crash before the cursor write repeats no message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as T
from ..operators import alerts as A
from ..session import run_folder
from ..sources import storage

ALERT_AS_OF = "2026-05-30T12:00:00Z"


def _forecasts(spark, data_dir):
    return T.read_table(spark, data_dir, T.FORECASTS)


def alerts_since_cursor(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF, cursor=None,
                        threshold: float = 30.0, limit: int | None = None) -> DataFrame:
    return A.alerts_since_cursor(_forecasts(spark, data_dir), as_of, cursor, threshold, limit)


def alerts_in_window(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF, threshold: float = 28.0,
                     fresh_minutes: int = 65, hours: int = 6) -> DataFrame:
    return A.alerts_in_window(_forecasts(spark, data_dir), as_of, threshold, fresh_minutes, hours)


def alert_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alert_payload(alerts_since_cursor(spark, data_dir))


def attach_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.attach_owner(alert_payload(spark, data_dir), T.read_table(spark, data_dir, T.DEVICES))


def encode_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode owned alerts and append them to an outbox table."""
    encoded = A.encode_alerts(attach_owner(spark, data_dir)).select(
        "device_id", "forecast_for", "generated_at", "message_json", "data")
    out = out_dir or run_folder(spark, "encode_alerts")
    encoded.write.mode("append").parquet(f"{out}/outbox")
    return spark.read.parquet(f"{out}/outbox")


def read_cursor(spark: SparkSession, cursor_path: str):
    if not storage.has_data(spark, cursor_path):
        return None
    return spark.read.parquet(cursor_path).agg(F.max("last_processed_at")).first()[0]


def heat_alert_run(spark: SparkSession, forecasts: DataFrame, devices: DataFrame, as_of,
                   state_dir: str, threshold: float = 30.0, limit: int | None = None,
                   cursor=None) -> DataFrame:
    """One incremental alert run against the outbox and cursor in ``state_dir``.

    Returns the alerts of this run (whether or not they were already in the
    outbox from an interrupted attempt).
    """
    outbox, cursor_path = f"{state_dir}/outbox", f"{state_dir}/cursor"
    summary_path = f"{state_dir}/run_summary"
    stored = read_cursor(spark, cursor_path)
    cursor = stored if stored is not None else cursor
    fetched = A.fetched_since_cursor(forecasts, as_of, cursor, limit).persist()
    try:
        picks = A.alerts_since_cursor(fetched, as_of, None, threshold)
        alerts = A.attach_owner(A.alert_payload(picks), devices).persist()
        encoded = A.encode_alerts(alerts).withColumn("generated_date", F.to_date("generated_at"))
        fresh = encoded
        if storage.has_data(spark, outbox):
            days = [r[0] for r in alerts.select(F.to_date("generated_at")).distinct().collect()]
            sent = spark.read.parquet(outbox).filter(
                F.col("generated_date").isin(*[F.lit(d) for d in days]))
            fresh = encoded.join(sent.select("device_id", "forecast_for", "generated_at"),
                                 ["device_id", "forecast_for", "generated_at"], "left_anti")
        fresh.select(*A.MESSAGE_FIELDS, "message_json", "data", "generated_date") \
            .withColumn("published_at", F.current_timestamp()) \
            .write.mode("append").partitionBy("generated_date").parquet(outbox)
        summary = A.alert_run_summary(fetched, alerts, cursor).withColumn(
            "as_of", F.lit(str(as_of))).persist()
        summary.write.mode("append").parquet(summary_path)
        next_cursor = summary.first()["next_cursor"]
        if next_cursor is not None:
            spark.createDataFrame([(next_cursor,)], "last_processed_at timestamp") \
                .withColumn("updated_at", F.current_timestamp()) \
                .write.mode("append").parquet(cursor_path)
        summary.unpersist()
        return alerts
    finally:
        fetched.unpersist()


def heat_alerts_cursor(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF, cursor=None,
                       threshold: float = 30.0, limit: int | None = None,
                       state_dir: str | None = None) -> DataFrame:
    """Incremental heat-alert run; returns the messages now in the outbox."""
    state = state_dir or run_folder(spark, "heat_alerts_cursor")
    heat_alert_run(spark, _forecasts(spark, data_dir), T.read_table(spark, data_dir, T.DEVICES),
                   as_of, state, threshold, limit, cursor)
    outbox = f"{state}/outbox"
    if not storage.has_data(spark, outbox):
        return spark.createDataFrame([], "device_id string, predicted_temp double, feels_like double, "
                                         "lower_bound double, upper_bound double, forecast_for timestamp, "
                                         "user_id string, generated_at timestamp")
    return spark.read.parquet(outbox).select(*A.MESSAGE_FIELDS)


def alert_run_summary(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF, cursor=None,
                      threshold: float = 30.0, limit: int | None = None) -> DataFrame:
    forecasts = _forecasts(spark, data_dir)
    fetched = A.fetched_since_cursor(forecasts, as_of, cursor, limit)
    picks = A.alerts_since_cursor(fetched, as_of, None, threshold)
    alerts = A.attach_owner(A.alert_payload(picks), T.read_table(spark, data_dir, T.DEVICES))
    return A.alert_run_summary(fetched, alerts, cursor)


def heat_alerts_window(spark: SparkSession, data_dir: str, as_of=ALERT_AS_OF, threshold: float = 28.0,
                       fresh_minutes: int = 65, hours: int = 6, out_dir: str | None = None) -> DataFrame:
    """Windowed run: earliest breach per device as short outbox messages."""
    picks = A.alerts_in_window(_forecasts(spark, data_dir), as_of, threshold, fresh_minutes, hours)
    messages = A.encode_alerts(A.short_messages(picks), A.SHORT_MESSAGE_FIELDS)
    out = out_dir or run_folder(spark, "heat_alerts_window")
    messages.write.mode("append").parquet(f"{out}/outbox")
    return spark.read.parquet(f"{out}/outbox").select(*A.SHORT_MESSAGE_FIELDS)

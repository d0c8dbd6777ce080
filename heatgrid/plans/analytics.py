"""Queries over history, weather, forecasts and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as T
from ..operators import events as E
from ..operators import rollup as R
from ..operators import serving as S
from ..operators import snapshot as N
from ..operators import timeseries as TS
from ..sources import weather as W

AS_OF = "2026-05-29T00:00:00Z"


def _t(spark, data_dir, name):
    return T.read_table(spark, data_dir, name)


def hourly_enriched_rollup(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Per device and hour: mean indoor temperature with the hour's mean weather."""
    return R.hourly_enriched(_t(spark, data_dir, T.TELEMETRY), _t(spark, data_dir, T.WEATHER),
                             as_of, days)


def lookback_filter(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    return R.lookback(_t(spark, data_dir, T.TELEMETRY), as_of, days=days).select(*T.TELEMETRY_COLUMNS)


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.attach_weather(_t(spark, data_dir, T.TELEMETRY), _t(spark, data_dir, T.WEATHER))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.calendar_features(_t(spark, data_dir, T.TELEMETRY)).select(
        "device_id", "timestamp", "hour_of_day", "day_of_week")


def regression_training_set(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return R.regression_training_set(_t(spark, data_dir, T.TELEMETRY),
                                     _t(spark, data_dir, T.WEATHER), as_of, days)


def label_rise(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 30, offset: int = 6,
               delta: float = 0.5) -> DataFrame:
    return R.label_rise(_t(spark, data_dir, T.TELEMETRY), as_of, days, offset, delta)


def classification_training_set(spark: SparkSession, data_dir: str, as_of=AS_OF,
                                days: int = 30) -> DataFrame:
    return R.classification_training_set(_t(spark, data_dir, T.TELEMETRY),
                                         _t(spark, data_dir, T.WEATHER), as_of, days)


def cap_training_rows(spark: SparkSession, data_dir: str, limit: int = 100000) -> DataFrame:
    return R.cap_training_rows(regression_training_set(spark, data_dir), limit)


def active_devices(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 7,
                   limit: int | None = None) -> DataFrame:
    return R.active_devices(_t(spark, data_dir, T.TELEMETRY), as_of, days, limit)


def forecast_features(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return R.forecast_features(_t(spark, data_dir, T.WEATHER), as_of)


def prediction_grid(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return R.prediction_grid(active_devices(spark, data_dir, as_of),
                             forecast_features(spark, data_dir, as_of))


def over_temperature(spark: SparkSession, data_dir: str, threshold: float = 35.0) -> DataFrame:
    return R.over_temperature(_t(spark, data_dir, T.TELEMETRY), threshold)


def gap_filled_hourly_grid(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Gap-filled hourly indoor series per device (weather is not needed)."""
    return TS.gap_filled_grid(R.hourly_indoor(_t(spark, data_dir, T.TELEMETRY), as_of, days))


def decompose_hourly(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    return TS.decompose(gap_filled_hourly_grid(spark, data_dir, as_of, days))


def latest_weather_revision(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    from ..functions.clock import ts_lit
    return W.latest_weather_revision(_t(spark, data_dir, T.WEATHER),
                                     ts_lit(as_of) if as_of is not None else None)


def count_devices(spark: SparkSession, data_dir: str, pattern: str = "device-sim-%") -> DataFrame:
    return S.count_devices(_t(spark, data_dir, T.TELEMETRY), pattern)


def count_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.count_devices_approx(_t(spark, data_dir, T.TELEMETRY))


def scope_to_owner(spark: SparkSession, data_dir: str, caller: str = "USR_000000007",
                   admin: bool = False) -> DataFrame:
    return S.scope_to_owner(_t(spark, data_dir, T.TELEMETRY), _t(spark, data_dir, T.DEVICES),
                            caller, admin).select(*T.TELEMETRY_COLUMNS)


def devices_for_user(spark: SparkSession, data_dir: str, user_id: str | None = None,
                     limit: int = 100) -> DataFrame:
    return S.devices_for_user(_t(spark, data_dir, T.DEVICES), user_id, limit)


def device_latest(spark: SparkSession, data_dir: str, device_id: str | None = None,
                  caller: str | None = None, admin: bool = True) -> DataFrame:
    return S.device_latest(_t(spark, data_dir, T.DEVICES), device_id, caller, admin)


def device_history(spark: SparkSession, data_dir: str, device_id: str | None = None,
                   as_of="2026-05-31T12:00:00Z", hours: int = 24, limit: int = 100) -> DataFrame:
    return S.device_history(_t(spark, data_dir, T.TELEMETRY), as_of, device_id, hours, limit)


def latest_prediction(spark: SparkSession, data_dir: str, device_id: str | None = None) -> DataFrame:
    return S.latest_prediction(_t(spark, data_dir, T.PREDICTIONS), device_id)


def upcoming_predictions(spark: SparkSession, data_dir: str, device_id: str | None = None,
                         as_of="2026-05-30T00:00:00Z") -> DataFrame:
    return S.upcoming_predictions(_t(spark, data_dir, T.PREDICTIONS), as_of, device_id)


def upcoming_predictions_latest(spark: SparkSession, data_dir: str, device_id: str | None = None,
                                as_of="2026-05-30T00:00:00Z") -> DataFrame:
    return S.upcoming_predictions(_t(spark, data_dir, T.PREDICTIONS), as_of, device_id,
                                  latest_only=True)


def preview_forecasts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return S.preview_forecasts(_t(spark, data_dir, T.FORECASTS), n)


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the streamed device state (for comparisons)."""
    return N.device_state(_t(spark, data_dir, T.TELEMETRY))


def combine_predictions(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Join of regression and classification outputs on hour and device.

    The stand-in outputs come from stored predictions: regression values of
    the newest run, classification values of the two newest runs.
    """
    from ..functions.clock import ts_lit

    preds = _t(spark, data_dir, T.PREDICTIONS)
    newest_two = (preds.select("created_at").distinct()
                  .orderBy(F.col("created_at").desc()).limit(2))
    newest = newest_two.agg(F.max("created_at").alias("created_at"))
    reg = preds.join(F.broadcast(newest), "created_at", "left_semi").select(
        "prediction_hour", "device_id", "predicted_temp_c")
    cls = preds.join(F.broadcast(newest_two), "created_at", "left_semi").select(
        "prediction_hour", "device_id", "will_increase_6h")
    joined = reg.join(cls, ["prediction_hour", "device_id"], "inner")
    return joined.select("prediction_hour", "device_id", "predicted_temp_c", "will_increase_6h",
                         ts_lit(as_of).alias("created_at"))


def telemetry_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: reading counts, usable-reading range and the share
    of probe-off or zero readings."""
    from ..operators.quality import telemetry_daily_summary as summary
    return summary(_t(spark, data_dir, T.TELEMETRY))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored 6-hour forecasts against the observed hourly means, per device
    and horizon."""
    from ..operators.quality import forecast_accuracy as accuracy
    hourly = R.hourly_readings(_t(spark, data_dir, T.TELEMETRY))
    return accuracy(_t(spark, data_dir, T.FORECASTS), hourly)


def firmware_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and devices per normalized firmware version and day."""
    from ..operators.quality import firmware_versions as versions
    return versions(_t(spark, data_dir, T.TELEMETRY))


def device_staleness(spark: SparkSession, data_dir: str, as_of=AS_OF, hours: int = 24) -> DataFrame:
    """Devices quiet for more than ``hours`` at ``as_of``, with owner and last value."""
    from ..operators.quality import device_staleness as staleness
    return staleness(_t(spark, data_dir, T.TELEMETRY), _t(spark, data_dir, T.DEVICES), as_of, hours)


def ingest_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late readings are stored, per source, processing day and delay bucket."""
    from ..operators.quality import ingest_delay_histogram as histogram
    return histogram(_t(spark, data_dir, T.TELEMETRY))


def device_outages(spark: SparkSession, data_dir: str, hours: float = 6) -> DataFrame:
    """Every silence of more than ``hours`` hours in the stored history."""
    return E.device_outages(T.read_table(spark, data_dir, T.TELEMETRY), hours)


def heat_episodes(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Every hot spell in the stored history, and the forecast that warned of it."""
    return E.heat_episodes(T.read_table(spark, data_dir, T.TELEMETRY), T.read_table(spark, data_dir, T.FORECASTS), threshold)


def alert_threshold_tradeoff(spark: SparkSession, data_dir: str, heat: float = 30.0) -> DataFrame:
    """What alert thresholds from 26 to 34 degrees would have caught, missed and wrongly reported."""
    from ..operators.quality import alert_threshold_tradeoff as tradeoff
    return tradeoff(_t(spark, data_dir, T.FORECASTS), _t(spark, data_dir, T.TELEMETRY), heat)

"""Training, scoring and forecasting jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as T
from ..functions.clock import hour_of, minus, to_instant, ts_lit
from ..functions.numbers import is_finite
from ..operators import forecasting as FC
from ..operators import models as M
from ..operators import rollup as R
from ..session import run_folder
from ..sources import storage
from ..sources.weather import latest_weather_revision
from .analytics import AS_OF


def _tables(spark, data_dir):
    return (T.read_table(spark, data_dir, T.TELEMETRY), T.read_table(spark, data_dir, T.WEATHER))


def train_temperature_model(spark: SparkSession, telemetry: DataFrame, weather: DataFrame,
                            as_of, model_path: str, days: int = 30) -> DataFrame:
    """Fit the global linear model and save it, replacing the previous one.

    Fitted from per-hour sums of readings and weather revisions, so the
    reading-by-revision pairs are never materialized.
    """
    readings, revisions = R.regression_sides(telemetry, weather, as_of, days)
    model = M.fit_linear_by_hour(readings, revisions)
    M.save_model(model, model_path)
    return M.load_model(spark, model_path)


def train_rise_model(spark: SparkSession, telemetry: DataFrame, weather: DataFrame,
                     as_of, model_path: str, days: int = 30) -> DataFrame:
    """Fit the global logistic model and save it, replacing the previous one."""
    training = R.merged_classification_set(telemetry, weather, as_of, days)
    model = M.fit_logistic(training, weight="n_equal")
    M.save_model(model, model_path)
    return M.load_model(spark, model_path)


def train_temperature_regression(spark: SparkSession, data_dir: str, as_of=AS_OF,
                                 out_dir: str | None = None) -> DataFrame:
    telemetry, weather = _tables(spark, data_dir)
    out = out_dir or run_folder(spark, "train_temperature_regression")
    model = train_temperature_model(spark, telemetry, weather, as_of, f"{out}/temperature_model")
    return M.coefficient_table(model)


def train_rise_classifier(spark: SparkSession, data_dir: str, as_of=AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    telemetry, weather = _tables(spark, data_dir)
    out = out_dir or run_folder(spark, "train_rise_classifier")
    model = train_rise_model(spark, telemetry, weather, as_of, f"{out}/rise_model")
    return M.coefficient_table(model)


BACKTEST_DDL = ("day date, intercept double, mean_label double, "
                + ", ".join(f"c_{f} double, m_{f} double" for f in M.FEATURES))


def backtest_temperature(telemetry: DataFrame, weather: DataFrame, as_of, days: int = 7,
                         training_days: int = 30) -> DataFrame:
    """Error of the daily temperature model on each of the ``days`` UTC days before ``as_of``'s.

    Each day's model is trained on the days before it and sees only weather
    fetched by the start of the day, as when it was in use.  ``baseline_mae``
    is the error of predicting the training rows' mean label.  Days without
    training rows or readings to predict have no row.

    History is summed once by day for all the fits.  No feature names the
    device, so a prediction belongs to an hour, and the few hours are sent to
    the readings.
    """
    spark = telemetry.sparkSession
    end = to_instant(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    tested = [minus(end, days=k).date() for k in range(days, 0, -1)]
    readings, revisions = R.regression_sides(telemetry, weather, end, days + training_days)
    moments = M.pair_moments(readings.where(F.col("timestamp") < ts_lit(minus(end, days=1))),
                             revisions.where(F.col("_whour") < ts_lit(minus(end, days=1))))
    models = []
    for day in tested:
        window = [m for d, m in moments.items() if day - timedelta(days=training_days) <= d < day]
        if window:
            total = sum(window)
            coef, means = M.solve_moments(total)
            models.append((day, float(coef[0]), float(total[0, -1] / total[0, 0]),
                           *[float(x) for f, c in zip(M.FEATURES, coef[1:], strict=True) for x in (c, means[f])]))

    first = ts_lit(minus(end, days=days))
    ahead = weather.where((F.col("forecast_hour") >= first) & (F.col("forecast_hour") < ts_lit(end)))
    hours = R.weather_inputs(latest_weather_revision(ahead, F.date_trunc("day", "forecast_hour")))
    hours = hours.withColumn("day", F.to_date("prediction_hour")).join(F.broadcast(spark.createDataFrame(models, BACKTEST_DDL)), "day")
    predicted = F.col("intercept")
    for f in M.FEATURES:
        value = F.col(f).cast("double")
        predicted += F.col(f"c_{f}") * F.when(value.isNotNull() & ~F.isnan(value), value).otherwise(F.col(f"m_{f}"))
    hours = hours.select("day", "prediction_hour", predicted.alias("predicted"), "mean_label")

    actual = F.col("temp_interior_c")
    rows = (R.lookback(telemetry, end, days=days, date_col="event_date")
            .where((F.col("timestamp") < ts_lit(end)) & is_finite("temp_interior_c") & ~actual.isin(0.0, -127.0))
            .select(hour_of(F.col("timestamp")).alias("prediction_hour"), actual))
    return (rows.join(F.broadcast(hours), "prediction_hour").groupBy("day")
            .agg(F.count("*").alias("n_readings"), F.avg(F.abs(F.col("predicted") - actual)).alias("mae"),
                 F.avg(F.abs(F.col("mean_label") - actual)).alias("baseline_mae")))


def backtest_temperature_model(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Daily error of the temperature model over the last seven days of stored history."""
    return backtest_temperature(*_tables(spark, data_dir), as_of)


REQUIRED = ["prediction_hour", "device_id", "created_at"]


def append_prediction_runs(rows: DataFrame, predictions_path: str, refused_path: str) -> None:
    """Append scoring runs to the stored predictions, each run (``created_at``) whole or not at all.

    Unknown or missing columns refuse the whole batch with an error.  A run
    with a null in a required column is recorded with the reason under
    ``refused_path`` and does not hold up the others.  No rows write nothing.
    """
    missing = F.concat_ws(", ", *[F.when(F.count_if(F.col(c).isNull()) > 0, F.lit(c)) for c in REQUIRED])
    runs = rows.groupBy("created_at").agg(F.count("*").alias("n_rows"), missing.alias("_missing")).persist()
    try:
        refused = runs.where("_missing != ''").select("created_at", "n_rows", F.concat(F.lit("null "), "_missing").alias("reason"))
        storage.append_checked(refused, refused_path, refused.columns)
        accepted = rows.join(runs.where("_missing = ''").select("created_at"), "created_at", "left_semi")
        storage.append_checked(accepted.withColumn("created_date", F.to_date("created_at")), predictions_path,
                               [*T.PREDICTION_COLUMNS, "created_date"], partition_by=["created_date"])
    finally:
        runs.unpersist()


def score_predictions(spark: SparkSession, telemetry: DataFrame, weather: DataFrame, as_of,
                      reg_model: DataFrame, cls_model: DataFrame,
                      predictions_path: str) -> DataFrame | None:
    """Score the next 24 forecast hours for every active device and append.

    No feature names the device, so each forecast hour is scored once (at
    most 24 rows) and the scored hours are then attached to every active
    device; nothing is written when the horizon is empty.
    """
    features = R.forecast_features(weather, as_of).persist()
    try:
        if features.limit(1).count() == 0:
            return None
        scored = M.score(features, reg_model, cls_model)
        devices = R.active_devices(telemetry, as_of, days=7)
        hours = scored.agg(F.collect_list(F.struct(
            "prediction_hour", "predicted_temp_c", "will_increase_6h")).alias("_h")) \
            .withColumn("_k", F.lit(0))
        rows = (devices.select("device_id", F.lit(0).alias("_k"))
                .join(F.broadcast(hours), "_k").select("device_id", F.inline("_h")))
        out = rows.select("prediction_hour", "device_id", "predicted_temp_c", "will_increase_6h",
                          ts_lit(as_of).alias("created_at"))
        append_prediction_runs(out, predictions_path, f"{predictions_path}_refused")
        return out
    finally:
        features.unpersist()


def score_24h_predictions(spark: SparkSession, data_dir: str, as_of=AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    telemetry, weather = _tables(spark, data_dir)
    out = out_dir or run_folder(spark, "score_24h_predictions")
    reg = train_temperature_model(spark, telemetry, weather, as_of, f"{out}/temperature_model")
    cls = train_rise_model(spark, telemetry, weather, as_of, f"{out}/rise_model")
    path = f"{out}/temperature_predictions"
    written = score_predictions(spark, telemetry, weather, as_of, reg, cls, path)
    if written is None:
        return spark.createDataFrame([], "prediction_hour timestamp, device_id string, "
                                         "predicted_temp_c double, will_increase_6h boolean, "
                                         "created_at timestamp")
    return spark.read.parquet(path).select(*T.PREDICTION_COLUMNS)


def forecast_series(telemetry: DataFrame, weather: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Finite hourly indoor temperatures per device over the lookback (the
    indoor column of the hourly rollup; the weather side is not needed)."""
    hourly = R.hourly_indoor(telemetry, as_of, days)
    return hourly.filter(F.col("temperature_in").isNotNull() & is_finite("temperature_in")) \
        .select("device_id", "timestamp", F.col("temperature_in").alias("value"))


def fit_device_forecasters(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """One ARIMA model row per device (orders, coefficients, variance, state)."""
    telemetry, weather = _tables(spark, data_dir)
    return FC.fit_forecasters(forecast_series(telemetry, weather, as_of, days))


def run_forecasts(spark: SparkSession, telemetry: DataFrame, weather: DataFrame, as_of,
                  models_path: str, forecasts_path: str, days: int = 30, horizon: int = 6,
                  confidence: float = 0.9) -> None:
    """Refit the forecasters, then replace the forecast table with the new run.

    The fitted models are written first (cutting the lineage of the fit), and
    the forecasts are computed from the stored models.
    """
    models = FC.fit_forecasters(forecast_series(telemetry, weather, as_of, days))
    models.write.mode("overwrite").parquet(models_path)
    stored = spark.read.parquet(models_path)
    run = FC.forecast(stored, horizon, confidence).withColumn("generated_at", ts_lit(as_of))
    replace_forecast_table(run.select(*T.FORECAST_COLUMNS), forecasts_path)


def replace_forecast_table(forecasts: DataFrame, path: str) -> None:
    """Overwrite the whole 6-hour forecast table, partitioned by forecast day."""
    storage.overwrite(forecasts.withColumn("forecast_date", F.to_date("forecast_timestamp")),
                      path, partition_by=["forecast_date"])


def forecast_6h_run(spark: SparkSession, data_dir: str, as_of=AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    telemetry, weather = _tables(spark, data_dir)
    out = out_dir or run_folder(spark, "forecast_6h_run")
    run_forecasts(spark, telemetry, weather, as_of, f"{out}/forecast_models", f"{out}/predictions_6h")
    return spark.read.parquet(f"{out}/predictions_6h").select(*T.FORECAST_COLUMNS)


def replace_forecasts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the forecast table with the newest stored run and read it back."""
    from ..operators.serving import newest_run

    forecasts = T.read_table(spark, data_dir, T.FORECASTS)
    out = out_dir or run_folder(spark, "replace_forecasts")
    path = f"{out}/predictions_6h"
    replace_forecast_table(newest_run(forecasts), path)
    return spark.read.parquet(path).select(*T.FORECAST_COLUMNS)

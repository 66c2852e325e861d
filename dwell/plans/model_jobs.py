"""Feature, forecast and pattern jobs over the daily series of the stored events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.config import new_run_dir
from dwell.operators import analytics as A, habits, models as Mo
from dwell.plans.common import app_events, daily_series, hourly, hours_and_series, stored_sessions


def _nights(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.night_usage(hourly(spark, data_dir).checkpoint(eager=True))


def _features_and_nights(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    hours, series = hours_and_series(spark, data_dir)
    nights = A.night_usage(hours)
    return Mo.daily_features(series, nights), nights


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per key and day using only past days, labelled with the next day's usage."""
    return _features_and_nights(spark, data_dir)[0]


def forecast_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day usage forecast: mean of the last seven days."""
    return Mo.forecast_moving_average(daily_series(spark, data_dir))


def forecast_exp_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day usage forecast by simple exponential smoothing (alpha 0.3)."""
    return Mo.forecast_exp_smoothing(daily_series(spark, data_dir))


def forecast_classical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive and AR(1) next-day forecasts per key."""
    return Mo.forecast_classical(daily_series(spark, data_dir))


def forecast_regression(spark: SparkSession, data_dir: str, cutoff: str = "2026-09-15") -> DataFrame:
    """Fit the pooled model, store it with its cutoff and the predictions apart from facts."""
    run = new_run_dir(spark, "regression")
    feats = daily_features(spark, data_dir).checkpoint(eager=True)
    preds, _ = Mo.forecast_regression(feats, cutoff, os.path.join(run, f"model-cutoff={cutoff}"))
    path = os.path.join(run, "predictions")
    (preds.withColumn("model", F.lit("regression")).repartitionByRange("target_date", "device_id").write.partitionBy("model", "target_date")
          .parquet(path))
    return spark.read.schema(preds.schema).parquet(path)


def predict_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each weekday, the three hours with the highest mean usage per key."""
    return Mo.predict_busy_hours(A.dense_hourly(*hours_and_series(spark, data_dir)))


def abnormal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed sessions whose duration is an outlier by median absolute deviation."""
    return Mo.abnormal_sessions(stored_sessions(spark, data_dir))


def classify_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-days grouped into four usage patterns by k-means on standardised features."""
    return Mo.classify_days(*_features_and_nights(spark, data_dir))


def night_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t of the last seven nights' usage against the seven before."""
    return Mo.night_change(_nights(spark, data_dir))


def night_use_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date on which each device's late-night usage most likely changed, and whether the change is real."""
    return Mo.night_use_shift(app_events(spark, data_dir), hourly(spark, data_dir))


def evaluate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store forecasts by model and date and their residuals; returns per-model errors."""
    series = daily_series(spark, data_dir).checkpoint(eager=True)
    preds = Mo.daily_forecasts(series)
    run = new_run_dir(spark, "forecasts")
    preds.repartitionByRange("model", "local_date", "device_id").write.partitionBy("model", "local_date").parquet(os.path.join(run, "predictions"))
    stored = spark.read.schema(preds.schema).parquet(os.path.join(run, "predictions"))
    resid, summary = Mo.evaluate(stored, series)
    resid.write.partitionBy("model").parquet(os.path.join(run, "residuals"))
    return summary


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage on the day after the data ends, by each key's best model so far; stored apart from facts."""
    path = os.path.join(new_run_dir(spark, "next-day"), "predictions")
    forecast = Mo.next_day_forecast(daily_series(spark, data_dir).checkpoint(eager=True))
    forecast.write.parquet(path)
    return spark.read.schema(forecast.schema).parquet(path)


def habit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in which apps are opened within a day, held by at least 1% of all device-days."""
    return habits.habit_sequences(app_events(spark, data_dir))

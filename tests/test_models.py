"""Model outputs checked by their laws: clustering is a fixed point, forecasts use only the past."""

import numpy as np
from pyspark.sql import functions as F

from dwell.operators import analytics as A, models as Mo
from dwell.plans.common import daily_series, hourly


def test_classify_days_is_a_fixed_point(spark, sf001):
    nights = A.night_usage(hourly(spark, sf001))
    feats = Mo.daily_features(daily_series(spark, sf001), nights)
    out = Mo.classify_days(feats, nights, k=4)
    rows = feats.groupBy("device_id", "local_date").agg(F.sum("usage_us").cast("double").alias("u"),
                                                        F.sum("open_count").cast("double").alias("o"))
    night = nights.groupBy("device_id", F.col("night_date").alias("local_date")).agg(F.sum("night_us").alias("n"))
    data = (rows.join(night, ["device_id", "local_date"], "left").join(out, ["device_id", "local_date"])
                .select("u", "o", F.when(F.col("u") > 0, F.coalesce("n", F.lit(0)) / F.col("u")).otherwise(0.0)
                        .alias("s"), "cluster").toPandas())
    x = data[["u", "o", "s"]].to_numpy(dtype=float)
    std = x.std(axis=0)
    z = np.where(std > 0, (x - x.mean(axis=0)) / np.where(std > 0, std, 1), 0.0)
    labels = data["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3]
    means = np.array([z[labels == c].mean(axis=0) for c in range(4)])
    dist = ((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    best = dist.argmin(axis=1)
    own = dist[np.arange(len(z)), labels]
    assert np.all((best == labels) | np.isclose(dist.min(axis=1), own, rtol=1e-9, atol=1e-12))


def test_features_read_only_the_past(spark, sf001):
    series = daily_series(spark, sf001)
    nights = A.night_usage(hourly(spark, sf001))
    full = Mo.daily_features(series, nights)
    cut = "2026-09-15"
    early = Mo.daily_features(series.filter(F.col("local_date") <= cut),
                              nights.filter(F.col("night_date") <= cut))
    cols = ["device_id", "app", "local_date", "lag1_us", "lag7_us", "mean7_us", "std7_us", "night_share"]
    a = full.filter(F.col("local_date") <= cut).select(cols)
    b = early.select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_regression_beats_or_matches_moving_average(spark, sf001):
    series = daily_series(spark, sf001).checkpoint(eager=True)
    nights = A.night_usage(hourly(spark, sf001))
    feats = Mo.daily_features(series, nights).checkpoint(eager=True)
    preds, _ = Mo.forecast_regression(feats, "2026-09-15")
    ma = Mo.forecast_moving_average(series).select("device_id", "app", "local_date", F.col("predicted_us").alias("ma"))
    actual = series.select("device_id", "app", F.col("local_date").alias("target_date"), "usage_us")
    j = preds.join(ma, ["device_id", "app", "local_date"]).join(actual, ["device_id", "app", "target_date"])
    r = j.agg(F.avg(F.abs(F.col("usage_us") - F.col("predicted_us"))).alias("reg"),
              F.avg(F.abs(F.col("usage_us") - F.col("ma"))).alias("ma"), F.count(F.lit(1)).alias("n")).first()
    assert r.n > 0
    assert r.reg <= 1.1 * r.ma

"""Features, forecasts and pattern models over the daily series.

Models read derived series, never raw events.  Per-key windows run over the
regular daily series, whose length is bounded by the number of calendar
days, not by event volume.  MLlib fits the pooled regression and seeds the
day clustering; predictions are kept apart from facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.quantiles import exact_quantiles
from dwell.functions.timeutil import date_lit
from dwell.operators.sessions import COMPLETED, KEY

DAY = "local_date"
#: Per-key forecast models, preferred first.
MODELS = ["moving_average", "exp_smoothing", "seasonal_naive", "ar1"]
FEATURES = ["lag1_us", "lag7_us", "mean7_us", "std7_us", "open_count", "night_share", "weekday"]


def _w() -> Window:
    return Window.partitionBy(*KEY).orderBy(DAY)


def weekday(col: str = DAY) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return (F.weekday(col) + 1).cast("int")


def daily_features(series: DataFrame, nights: DataFrame) -> DataFrame:
    """One row per key and date; features use earlier dates only, the label the next date."""
    w = _w()
    frame = w.rowsBetween(-7, -1)
    full = F.count("usage_us").over(frame) == 7
    feats = series.select(
        *KEY, DAY, "usage_us", "open_count",
        F.lag("usage_us", 1).over(w).alias("lag1_us"),
        F.lag("usage_us", 7).over(w).alias("lag7_us"),
        F.when(full, F.avg(F.col("usage_us").cast("double")).over(frame)).alias("mean7_us"),
        F.when(full, F.stddev_samp(F.col("usage_us").cast("double")).over(frame)).alias("std7_us"),
        weekday().alias("weekday"),
        F.lead("usage_us", 1).over(w).alias("label_next_us"))
    prev_night = nights.select(*KEY, F.date_add("night_date", 1).alias(DAY), F.col("share").alias("night_share"))
    out = feats.join(prev_night, [*KEY, DAY], "left")
    return out.select(*KEY, DAY, "usage_us", "open_count", "lag1_us", "lag7_us", "mean7_us", "std7_us",
                      "night_share", "weekday", "label_next_us")


def forecast_moving_average(series: DataFrame, days: int = 7) -> DataFrame:
    """Next-date forecast: mean of the last ``days`` dates, when all exist."""
    frame = _w().rowsBetween(1 - days, 0)
    out = series.select(*KEY, DAY, F.date_add(DAY, 1).alias("target_date"),
                        F.lit("moving_average").alias("model"),
                        F.when(F.count("usage_us").over(frame) == days,
                               F.avg(F.col("usage_us").cast("double")).over(frame)).alias("predicted_us"))
    return out.filter(F.col("predicted_us").isNotNull())


def forecast_exp_smoothing(series: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Simple exponential smoothing per key, seeded with the first value.

    The recursion runs per key over its date-sorted series with ``aggregate``;
    a series has one element per calendar day, so the array stays small.
    """
    per_key = series.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct(DAY, F.col("usage_us").cast("double").alias("x")))).alias("_s"))

    def step(acc: Column, item: Column) -> Column:
        prev = F.element_at(acc, -1)
        level = F.when(F.size(acc) == 0, item["x"]).otherwise(
            F.lit(alpha) * item["x"] + F.lit(1 - alpha) * prev["level"])
        return F.concat(acc, F.array(F.struct(item[DAY].alias(DAY), level.alias("level"))))

    empty = F.array().cast(f"array<struct<{DAY}:date,level:double>>")
    levels = per_key.select(*KEY, F.explode(F.aggregate("_s", empty, step)).alias("_l"))
    return levels.select(*KEY, F.col(f"_l.{DAY}").alias(DAY), F.date_add(f"_l.{DAY}", 1).alias("target_date"),
                         F.col("_l.level").alias("predicted_us"))


def forecast_classical(series: DataFrame) -> DataFrame:
    """Seasonal-naive (usage 6 dates before) and AR(1) fitted on pairs up to the current date."""
    w = _w()
    prev = F.lag("usage_us", 1).over(w)
    base = series.select(*KEY, DAY, F.col("usage_us").cast("double").alias("y"), prev.cast("double").alias("x"),
                         F.lag("usage_us", 6).over(w).cast("double").alias("_seasonal"))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    pairs = F.count("x").over(upto)
    var_x = F.var_pop("x").over(upto)
    slope = F.regr_slope("y", "x").over(upto)
    icpt = F.regr_intercept("y", "x").over(upto)
    fitted = base.select(*KEY, DAY, "y", "_seasonal",
                         F.when((pairs >= 2) & (var_x > 0), icpt + slope * F.col("y")).alias("_ar1"))
    target = F.date_add(DAY, 1).alias("target_date")
    seasonal = fitted.select(*KEY, DAY, target, F.lit("seasonal_naive").alias("model"),
                             F.col("_seasonal").alias("predicted_us"))
    ar1 = fitted.select(*KEY, DAY, target, F.lit("ar1").alias("model"), F.col("_ar1").alias("predicted_us"))
    return seasonal.unionByName(ar1)


def daily_forecasts(series: DataFrame) -> DataFrame:
    """The next-date forecasts of all four per-key models."""
    columns = [*KEY, DAY, "target_date", "model", "predicted_us"]
    smoothed = forecast_exp_smoothing(series).withColumn("model", F.lit("exp_smoothing"))
    return (forecast_moving_average(series).select(*columns).unionByName(smoothed.select(*columns))
            .unionByName(forecast_classical(series).select(*columns)))


def next_day_forecast(series: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Each key's usage on the day after the series, by the model with the least mean absolute error.

    Models within ``tolerance`` of the least error tie; the first of ``MODELS`` wins.  A series of one
    day has no error to compare and takes exponential smoothing, the only model that needs one value.
    """
    target = F.date_add(series.agg(F.max(DAY)).scalar(), 1)
    actual = series.select(*KEY, F.col(DAY).alias("target_date"), F.col("usage_us").alias("_actual"))
    per_model = (daily_forecasts(series).filter(F.col("predicted_us").isNotNull())
                 .join(actual, [*KEY, "target_date"], "left")
                 .groupBy(*KEY, "model").agg(
                     F.avg(F.abs(F.col("_actual") - F.col("predicted_us"))).alias("mae_us"),
                     F.max(F.when(F.col("_actual").isNull(), F.col("predicted_us"))).alias("predicted_us")))
    order = F.array_position(F.array(*[F.lit(m) for m in MODELS]), F.col("model"))
    least = F.min("mae_us").over(Window.partitionBy(*KEY))
    close = per_model.withColumn("_least", least).filter(
        F.col("_least").isNull() | (F.col("mae_us") <= F.col("_least") * (1 + tolerance)))
    best = close.groupBy(*KEY).agg(F.min_by(F.struct("model", "predicted_us", "mae_us"), order).alias("_best"))
    return best.select(*KEY, target.alias("target_date"), "_best.*")


def forecast_regression(features: DataFrame, cutoff: str = "2026-09-15", model_path: str | None = None):
    """One pooled linear model of the next date's usage, trained on labels known by ``cutoff``.

    Returns ``(predictions, model)``; predictions cover complete rows dated
    after the cutoff.  With ``model_path`` the fitted model is saved there.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    complete = features.dropna(subset=FEATURES).withColumn("target_date", F.date_add(DAY, 1))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    cut = date_lit(cutoff)
    train = assembler.transform(
        complete.filter((F.col("target_date") <= cut) & F.col("label_next_us").isNotNull())
                .withColumn("label", F.col("label_next_us").cast("double")))
    if train.isEmpty():
        raise ValueError(f"no complete day with a label known by {cutoff} to learn from")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0,
                             elasticNetParam=0.0, standardization=True).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(assembler.transform(complete.filter(F.col(DAY) > cut)))
    preds = scored.select(*KEY, DAY, "target_date", F.col("prediction").alias("predicted_us"))
    return preds, model


def predict_busy_hours(dense_hourly: DataFrame, k: int = 3) -> DataFrame:
    """Per key and weekday, the ``k`` hours with the highest mean usage; idle hours left out."""
    means = dense_hourly.groupBy(*KEY, weekday(DAY).alias("weekday"), F.col("hour").alias("local_hour")) \
        .agg(F.avg(F.col("usage_us").cast("double")).alias("mean_us"))
    w = Window.partitionBy(*KEY, "weekday").orderBy(F.col("mean_us").desc(), F.col("local_hour").asc())
    ranked = means.filter(F.col("mean_us") > 0).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(*KEY, "weekday", F.col("rank").cast("int"),
                                                    F.col("local_hour").cast("int"), "mean_us")


def abnormal_sessions(sessions: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Completed sessions whose duration is an outlier by median absolute deviation."""
    done = sessions.filter(F.col("status") == COMPLETED).select(
        "session_id", "first_event_at", *KEY, "duration_us").checkpoint(eager=True)
    med = exact_quantiles(done, KEY, "duration_us", {"_med": 0.5}).select(*KEY, "_med")
    dev = done.join(med, KEY).withColumn("_abs", F.abs(F.col("duration_us") - F.col("_med")))
    mad = exact_quantiles(dev, KEY, "_abs", {"_mad": 0.5}).select(*KEY, "_mad")
    scored = dev.join(mad, KEY).withColumn(
        "score", F.when(F.col("_mad") != 0,
                        F.lit(0.6745) * (F.col("duration_us") - F.col("_med")) / F.col("_mad")))
    return scored.filter(F.abs("score") > F.lit(threshold)).select(
        "session_id", "first_event_at", *KEY, "duration_us", "score")


def night_change(nights: DataFrame, days: int = 7) -> DataFrame:
    """Welch's t of the last ``days`` nights against the ``days`` before, per key and night."""
    w = Window.partitionBy(*KEY).orderBy("night_date")
    x = F.col("night_us").cast("double")
    recent, prior, both = w.rowsBetween(1 - days, 0), w.rowsBetween(1 - 2 * days, -days), w.rowsBetween(1 - 2 * days, 0)
    out = nights.select(*KEY, "night_date", F.count(x).over(both).alias("_n"),
                        F.avg(x).over(recent).alias("recent_mean"), F.avg(x).over(prior).alias("prior_mean"),
                        F.var_samp(x).over(recent).alias("_vr"), F.var_samp(x).over(prior).alias("_vp"))
    denom = F.sqrt(F.col("_vr") / days + F.col("_vp") / days)
    out = out.filter(F.col("_n") == 2 * days)
    return out.select(*KEY, "night_date", "recent_mean", "prior_mean",
                      F.when(denom != 0, (F.col("recent_mean") - F.col("prior_mean")) / denom).alias("t"))


def night_use_shift(events: DataFrame, hourly: DataFrame, least_nights: int = 7) -> DataFrame:
    """Per device, the night from which its late use most likely differs for good, and whether it does.

    A night runs from 22:00 to 06:00 UTC.  The series starts on the date of the device's first event and
    has a value for every night that is over.  Of all splits into two parts of ``least_nights`` or more,
    the one that leaves the least squared error around the parts' means is taken, found with running sums.
    """
    hour = F.hour("bucket_start")
    used = (hourly.filter((hour >= 22) | (hour < 6))
            .groupBy("device_id", F.to_date(F.col("bucket_start") - F.expr("INTERVAL 6 HOURS")).alias("night"))
            .agg(F.sum("usage_us").alias("usage_us")))
    last = F.to_date(events.agg(F.max("occurred_at")).scalar() - F.expr("INTERVAL 30 HOURS"))
    spine = (events.groupBy("device_id").agg(F.to_date(F.min("occurred_at")).alias("first")).filter(F.col("first") <= last)
             .select("device_id", F.explode(F.sequence("first", last)).alias("night")))
    whole = Window.partitionBy("device_id")
    upto = whole.orderBy("night").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.coalesce("usage_us", F.lit(0))
    rows = (spine.join(used, ["device_id", "night"], "left")
            .select("device_id", "night", x.alias("x"), (x - F.avg(x).over(whole)).alias("y"))
            .select("device_id", "night", F.count(F.lit(1)).over(whole).alias("n"), F.count(F.lit(1)).over(upto).alias("k"),
                    F.sum("x").over(upto).alias("x1"), F.sum("x").over(whole).alias("x"),
                    F.sum("y").over(upto).alias("y1"), F.sum("y").over(whole).alias("y"),
                    F.sum(F.col("y") * F.col("y")).over(whole).alias("squares")))
    k, rest = F.col("k"), F.col("n") - F.col("k")
    second = F.col("y") - F.col("y1")
    splits = rows.filter((k >= least_nights) & (rest >= least_nights)).select(
        "device_id", "night", "n", (F.col("x1") / k).alias("before"), ((F.col("x") - F.col("x1")) / rest).alias("after"),
        (F.col("squares") - F.col("y") * F.col("y") / F.col("n")).alias("unsplit"),
        F.greatest(F.col("squares") - F.col("y1") * F.col("y1") / k - second * second / rest, F.lit(0.0)).alias("error"))
    good = splits.withColumn("least", F.min("error").over(whole)).filter(
        F.col("error") <= F.col("least") + F.col("unsplit") / 1_000_000)
    best = good.groupBy("device_id").agg(F.min_by(F.struct("*"), "night").alias("s")).select("s.*")
    return best.select("device_id", F.col("n").cast("int").alias("nights"), F.date_add("night", 1).alias("change_date"),
                       F.col("before").alias("mean_before_us"), F.col("after").alias("mean_after_us"),
                       (F.col("unsplit") - F.col("error") > 13 * F.col("error") / (F.col("n") - 2)).alias("changed"))


def evaluate(predictions: DataFrame, series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Residual rows and per-model n, MAE, RMSE and bias against actual usage."""
    actual = series.select(*KEY, F.col(DAY).alias("target_date"), F.col("usage_us").cast("double").alias("actual_us"))
    resid = (predictions.filter(F.col("predicted_us").isNotNull())
                        .join(actual, [*KEY, "target_date"])
                        .withColumn("residual_us", F.col("actual_us") - F.col("predicted_us")))
    summary = resid.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("residual_us")).alias("mae"),
        F.sqrt(F.avg(F.col("residual_us") * F.col("residual_us"))).alias("rmse"),
        F.avg("residual_us").alias("bias"))
    return resid, summary


def _standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    row = stats.first()
    out = df
    for c in cols:
        m, s = row[f"_m_{c}"], row[f"_s_{c}"]
        out = out.withColumn(f"z_{c}", F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s))
    return out


def _assign(df: DataFrame, centers: list[list[float]], cols: list[str]) -> Column:
    """Index of the nearest center, the lower index on ties."""
    dists = [sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(cols, center)) for center in centers]
    best_i, best_d = F.lit(0), dists[0]
    for i, d in enumerate(dists[1:], start=1):
        closer = d < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, d).otherwise(best_d)
    return best_i


def classify_days(features: DataFrame, nights: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster device-days on standardised usage, opens and night share.

    MLlib's k-means seeds the centers; Lloyd rounds then run on the
    distributed rows (only the k centers come to the driver) until no
    assignment changes, so every row is nearest its own cluster's mean.
    Each round lowers the distances, so this ends.  Fewer than ``k`` distinct
    rows cannot make ``k`` clusters and are an error.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    per_day = features.groupBy("device_id", DAY).agg(F.sum("usage_us").cast("double").alias("usage"),
                                                     F.sum("open_count").cast("double").alias("opens"))
    night = nights.groupBy("device_id", F.col("night_date").alias(DAY)).agg(F.sum("night_us").alias("_night"))
    rows = per_day.join(night, ["device_id", DAY], "left").withColumn(
        "night", F.when(F.col("usage") > 0, F.coalesce(F.col("_night"), F.lit(0)) / F.col("usage")).otherwise(0.0))
    cols = ["usage", "opens", "night"]
    z = _standardize(rows.select("device_id", DAY, *cols), cols).select("device_id", DAY, *[f"z_{c}" for c in cols])
    z = z.checkpoint(eager=True)
    zcols = [f"z_{c}" for c in cols]
    distinct = z.select(*zcols).distinct().limit(k).count()
    if distinct < k:
        raise ValueError(f"{k} clusters need as many distinct days; there are {distinct}")
    vec = VectorAssembler(inputCols=zcols, outputCol="features").transform(z)
    km = KMeans(k=k, seed=seed, featuresCol="features").fit(vec)
    centers = [list(map(float, c)) for c in km.clusterCenters()]
    assigned = z.withColumn("cluster", _assign(z, centers, zcols))
    stable = False
    while not stable:
        means = {r["cluster"]: [r[c] for c in zcols]
                 for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in zcols]).collect()}
        centers = [means.get(i, centers[i]) for i in range(len(centers))]
        for i in [i for i in range(len(centers)) if i not in means]:
            # An emptied cluster restarts at the row farthest from its own cluster's mean.
            own = F.lit(0.0)
            for j, center in enumerate(centers):
                d = sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(zcols, center))
                own = F.when(F.col("cluster") == j, d).otherwise(own)
            far = assigned.orderBy(own.desc(), "device_id", DAY).select(*zcols).first()
            centers[i] = [far[c] for c in zcols]
        nxt = assigned.withColumn("_next", _assign(assigned, centers, zcols))
        stable = nxt.filter(F.col("_next") != F.col("cluster")).isEmpty()
        assigned = nxt.drop("cluster").withColumnRenamed("_next", "cluster").checkpoint(eager=True)
    return assigned.select("device_id", DAY, F.col("cluster").cast("int"))

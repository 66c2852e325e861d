"""Usage questions over sessions and rollups, and live status per key.

Daily-series operators take the regular series of
:func:`dwell.operators.rollups.densify_daily`; their windows are partitioned
by key and ordered by date, so a window holds at most one row per calendar
day whatever the event volume.  Baselines use the full preceding frame and
exclude the current row; a zero denominator gives a null score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.ordering import order_struct
from dwell.functions.quantiles import exact_quantiles
from dwell.functions.timeutil import instant, local_date, local_day_start, micros
from dwell.operators.rollups import usage_daily
from dwell.operators.sessions import COMPLETED, KEY, sessions_reaching

DAY = "local_date"


def _series_window(order: str = DAY) -> Window:
    return Window.partitionBy(*KEY).orderBy(order)


def _day_number(col: str) -> Column:
    return F.datediff(F.col(col), F.lit("1970-01-01").cast("date")).cast("double")


def usage_today(events: DataFrame, as_of="2026-10-05T20:00:00Z", tz: str = "UTC") -> DataFrame:
    """Usage, opens and completed sessions per key on the local date of ``as_of``.

    Reads the events of that day and of the sessions that reach into it.
    """
    at = instant(as_of)
    known = events.filter(F.col("occurred_at") <= at)
    day = sessions_reaching(known, local_day_start(local_date(at, tz), tz), F.timestamp_micros(F.unix_micros(at) + 1))
    daily = usage_daily(day, tz)
    return (daily.filter(F.col(DAY) == local_date(at, tz))
                 .select(*KEY, DAY, "usage_us", "open_count", "session_count"))


def peak_hour(hourly: DataFrame) -> DataFrame:
    """Hour of day with the most usage per key; the earliest hour wins ties."""
    totals = hourly.groupBy(*KEY, "local_hour").agg(F.sum("usage_us").alias("usage_us"))
    best = totals.filter(F.col("usage_us") > 0).groupBy(*KEY).agg(
        F.max(F.struct(F.col("usage_us"), (-F.col("local_hour")).alias("_neg_hour"))).alias("_best"))
    return best.select(*KEY, (-F.col("_best._neg_hour")).cast("int").alias("peak_hour"),
                       F.col("_best.usage_us").cast("long").alias("usage_us"))


def open_counts(events: DataFrame, daily: DataFrame) -> DataFrame:
    """Raw OPEN events and debounced session starts per key and UTC date."""
    raw = (events.filter(F.col("event_type") == "OPEN")
                 .groupBy(*KEY, F.to_date("occurred_at").alias(DAY))
                 .agg(F.count(F.lit(1)).alias("raw_opens")))
    deb = daily.select(*KEY, DAY, F.col("open_count").alias("debounced_opens"))
    out = raw.join(deb, [*KEY, DAY], "full")
    out = out.select(*KEY, DAY, F.coalesce("raw_opens", F.lit(0)).cast("long").alias("raw_opens"),
                     F.coalesce("debounced_opens", F.lit(0)).cast("long").alias("debounced_opens"))
    return out.filter((F.col("raw_opens") != 0) | (F.col("debounced_opens") != 0))


def session_length_stats(sessions: DataFrame) -> DataFrame:
    """Count, mean, exact median and maximum of completed durations per key."""
    done = sessions.filter(F.col("status") == COMPLETED).select(*KEY, "duration_us").checkpoint(eager=True)
    basic = done.groupBy(*KEY).agg(F.count(F.lit(1)).alias("sessions"),
                                   F.avg("duration_us").alias("mean_us"),
                                   F.max("duration_us").alias("max_us"))
    med = exact_quantiles(done, KEY, "duration_us", {"median_us": 0.5})
    return basic.join(med.select(*KEY, "median_us"), KEY).select(
        *KEY, "sessions", "mean_us", "median_us", "max_us")


def night_usage(hourly: DataFrame) -> DataFrame:
    """Usage per night (22:00-06:00, dated by its evening) and its share of that day.

    A night's day is the 24 hours from 06:00 of its date.  Each key gets a row
    for every date from its first date with usage to the rollup's last date
    (UTC), and the least-squares slope of night usage against the date in days.
    """
    dated = hourly.withColumn("night_date", F.to_date(F.col("bucket_start") - F.expr("INTERVAL 6 HOURS")))
    is_night = (F.col("local_hour") >= 22) | (F.col("local_hour") < 6)
    per_day = dated.groupBy(*KEY, "night_date").agg(
        F.sum(F.when(is_night, F.col("usage_us")).otherwise(0)).alias("night_us"),
        F.sum("usage_us").alias("day_us"))
    day = F.to_date("bucket_start")
    last = hourly.agg(F.max(day)).scalar()
    spine = (hourly.filter(F.col("usage_us") > 0).groupBy(*KEY).agg(F.min(day).alias("_first"))
                   .select(*KEY, F.explode(F.sequence(F.col("_first"), last)).alias("night_date")))
    out = spine.join(per_day, [*KEY, "night_date"], "left").select(
        *KEY, "night_date",
        F.coalesce("night_us", F.lit(0)).cast("long").alias("night_us"),
        F.coalesce("day_us", F.lit(0)).cast("long").alias("day_us"))
    whole = Window.partitionBy(*KEY)
    return out.select(
        "*", F.try_divide(F.col("night_us"), F.col("day_us")).cast("double").alias("share"),
        _slope(F.col("night_us"), _day_number("night_date"), whole).alias("slope_us_per_day"))


def _slope(y: Column, x: Column, w: Window) -> Column:
    n = F.count(F.lit(1)).over(w)
    return F.when(n >= 2, F.regr_slope(y.cast("double"), x).over(w))


def weekend_vs_weekday(series: DataFrame) -> DataFrame:
    """Mean daily usage on weekend days and on weekdays, and their ratio, per key."""
    weekend = F.dayofweek(DAY).isin(1, 7)
    out = series.groupBy(*KEY).agg(
        F.avg(F.when(weekend, F.col("usage_us"))).alias("weekend_mean_us"),
        F.avg(F.when(~weekend, F.col("usage_us"))).alias("weekday_mean_us"))
    return out.withColumn("ratio", F.try_divide("weekend_mean_us", "weekday_mean_us").cast("double"))


def _baseline(value: Column, days: int, w: Window) -> tuple[Column, Column]:
    frame = w.rowsBetween(-days, -1)
    full = F.count(value).over(frame) == days
    mean = F.when(full, F.avg(value.cast("double")).over(frame))
    std = F.when(full, F.stddev_samp(value.cast("double")).over(frame))
    return mean, std


def _score(value: Column, mean: Column, std: Column) -> Column:
    return F.when(std.isNotNull() & (std != 0), (value - mean) / std)


def daily_anomalies(series: DataFrame, days: int = 7, z: float = 3.0) -> DataFrame:
    """Each day's usage scored against the preceding ``days`` days; flagged rows are alerts."""
    mean, std = _baseline(F.col("usage_us"), days, _series_window())
    out = series.select(*KEY, DAY, "usage_us", mean.alias("baseline_mean"), std.alias("baseline_std"))
    out = out.withColumn("score", _score(F.col("usage_us"), F.col("baseline_mean"), F.col("baseline_std")))
    return out.withColumn("flagged", F.coalesce(F.abs("score") > F.lit(z), F.lit(False)))


def rolling_usage(series: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of daily usage over ``days`` dates including the current one."""
    frame = _series_window().rowsBetween(1 - days, 0)
    return series.select(*KEY, DAY, F.count(F.lit(1)).over(frame).cast("int").alias("window_days"),
                         F.avg(F.col("usage_us").cast("double")).over(frame).alias("rolling_mean_us"))


def hourly_profile(hourly: DataFrame, series: DataFrame) -> DataFrame:
    """Per key with usage: 24 rows of total, mean per series date and share of the key's total."""
    totals = hourly.groupBy(*KEY, "local_hour").agg(F.sum("usage_us").alias("_t"))
    keys = (series.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_dates"),
                                     F.sum("usage_us").alias("_all"))
                  .filter(F.col("_all") > 0))
    grid = keys.select(*KEY, "_dates", "_all", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("local_hour"))
    out = grid.join(totals, [*KEY, "local_hour"], "left")
    total = F.coalesce("_t", F.lit(0)).cast("long")
    return out.select(*KEY, F.col("local_hour").cast("int"), total.alias("total_us"),
                      (total / F.col("_dates")).alias("mean_us"),
                      F.try_divide(total, F.col("_all")).cast("double").alias("share"))


def daily_trend(series: DataFrame) -> DataFrame:
    """Day-over-day change and the key's least-squares slope of usage per day."""
    w = _series_window()
    return series.select(*KEY, DAY, "usage_us",
                         (F.col("usage_us") - F.lag("usage_us").over(w)).alias("change_us"),
                         _slope(F.col("usage_us"), _day_number(DAY), Window.partitionBy(*KEY))
                         .alias("slope_us_per_day"))


def dense_hourly(hourly: DataFrame, series: DataFrame) -> DataFrame:
    """Hourly usage with a zero for every idle hour of every date in each key's series.

    The dates and used hours of a key are shuffled together and the idle hours added after that, so the
    shuffle does not carry 24 rows per date.  The result stays partitioned by key for what comes next.
    """
    dates = series.select(*KEY, DAY, F.lit(True).alias("_listed"), F.lit(None).cast("int").alias("_hour"),
                          F.lit(None).cast("long").alias("usage_us"))
    used = hourly.dropna(subset=KEY).select(*KEY, F.to_date("bucket_start").alias(DAY), F.lit(False).alias("_listed"),
                                            F.hour("bucket_start").alias("_hour"), "usage_us")
    # A set number of partitions is not merged by size, which tells nothing of the rows to be added.
    partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hours = [F.coalesce(F.sum(F.when(F.col("_hour") == h, F.col("usage_us"))), F.lit(0)).cast("long") for h in range(24)]
    days = (dates.unionByName(used).repartition(partitions, *KEY).groupBy(*KEY, DAY)
                 .agg(F.max("_listed").alias("_listed"), F.array(*hours).alias("_hours")).filter("_listed"))
    return days.select(*KEY, DAY, F.posexplode("_hours").alias("hour", "usage_us")).select(
        *KEY, DAY, "hour", (F.to_timestamp(DAY) + F.make_dt_interval(hours=F.col("hour"))).alias("bucket_start"), "usage_us")


def usage_spikes(hourly: DataFrame, series: DataFrame, days: int = 7, z: float = 3.0) -> DataFrame:
    """Hours far above the same hour of day on the preceding ``days`` dates."""
    dense = dense_hourly(hourly, series)
    w = Window.partitionBy(*KEY, "hour").orderBy(DAY)
    mean, std = _baseline(F.col("usage_us"), days, w)
    out = dense.select(*KEY, "bucket_start", "usage_us", mean.alias("baseline_mean"), std.alias("_std"))
    out = out.withColumn("score", _score(F.col("usage_us"), F.col("baseline_mean"), F.col("_std")))
    return out.filter(F.col("score") > F.lit(z)).drop("_std")


def normalize_periods(periods: DataFrame) -> DataFrame:
    """Distinct closed periods with labels trimmed, lower-cased and inner spaces as '-'."""
    label = F.regexp_replace(F.lower(F.trim(F.col("label"))), r"\s+", "-")
    return (periods.filter(F.col("end_at").isNotNull() & (F.col("end_at") > F.col("start_at")))
                   .select("device_id", label.alias("label"), "start_at", "end_at")
                   .dropDuplicates())


def usage_in_periods(sessions: DataFrame, periods: DataFrame) -> DataFrame:
    """Usage of completed sessions inside each marked period, and how many sessions touch it.

    An interval join done as an equi-join on (device, UTC day) plus an overlap
    test: each side is exploded into the days it covers, usage is summed per
    day piece (so nothing is counted twice) and a session-period pair is
    counted on the first day they share.  No device's sessions are paired
    with all of its periods.
    """
    p = normalize_periods(periods)
    s = sessions.filter(F.col("status") == COMPLETED).select(
        "device_id", "session_id", "first_event_at", "started_at", "ended_at")
    def last(c: str) -> Column:
        return F.to_date(F.timestamp_micros(F.unix_micros(c) - 1))

    s_days = s.withColumn("_day", F.explode(F.sequence(F.to_date("started_at"),
                                                       F.greatest(F.to_date("started_at"), last("ended_at")))))
    p_days = p.withColumn("_day", F.explode(F.sequence(F.to_date("start_at"), last("end_at"))))
    pairs = p_days.join(s_days, ["device_id", "_day"])
    zero_len = F.col("started_at") == F.col("ended_at")
    touches = F.when(zero_len, (F.col("started_at") >= F.col("start_at")) & (F.col("started_at") < F.col("end_at"))) \
               .otherwise((F.col("started_at") < F.col("end_at")) & (F.col("ended_at") > F.col("start_at")))
    day_lo = F.to_timestamp("_day")
    day_hi = F.to_timestamp(F.date_add("_day", 1))
    lo = F.greatest("started_at", "start_at", day_lo)
    hi = F.least("ended_at", "end_at", day_hi)
    piece = F.greatest(F.unix_micros(hi) - F.unix_micros(lo), F.lit(0))
    first_shared = F.col("_day") == F.greatest(F.to_date("started_at"), F.to_date("start_at"))
    hits = pairs.filter(touches).select(
        "device_id", "label", "start_at", "end_at", piece.alias("_us"),
        F.when(first_shared, 1).otherwise(0).alias("_touch"))
    keys = ["device_id", "label", "start_at", "end_at"]
    # Periods without a hit count as zero; grouping, unlike a join, also matches null labels.
    idle = p.select(*keys, F.lit(0).cast("long").alias("_us"), F.lit(0).alias("_touch"))
    return hits.unionByName(idle).groupBy(*keys).agg(
        F.sum("_us").cast("long").alias("usage_us"), F.sum("_touch").cast("long").alias("sessions_touched"))


def usage_by_source(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events, devices and usage per collector source and UTC day.

    A completed session belongs to the source of its first OPEN and is split at midnight.  A day
    with usage but no event of the source has 0 events and 0 devices.
    """
    day = F.to_date("occurred_at").alias("event_date")
    counted = events.groupBy("source", day).agg(F.count(F.lit(1)).alias("events"),
                                                F.count_distinct("device_id").alias("devices"))
    # A completed session is named after its first event, which is its first OPEN.
    opened = (events.filter(F.col("event_type") == "OPEN")
              .groupBy(F.col("event_id").alias("session_id"), F.col("occurred_at").alias("first_event_at"))
              .agg(F.min("source").alias("source")))
    last = F.timestamp_micros(F.unix_micros("ended_at") - 1)
    spans = (sessions.filter((F.col("status") == COMPLETED) & (F.col("ended_at") > F.col("started_at")))
             .join(opened, ["session_id", "first_event_at"])
             .select("source", "started_at", "ended_at",
                     F.explode(F.sequence(F.to_date("started_at"), F.to_date(last))).alias("event_date")))
    inside = (F.unix_micros(F.least("ended_at", F.to_timestamp(F.date_add("event_date", 1))))
              - F.unix_micros(F.greatest("started_at", F.to_timestamp("event_date"))))
    used = spans.groupBy("source", "event_date").agg(F.sum(inside).alias("usage_us"))
    both = counted.unionByName(used, allowMissingColumns=True)
    return both.groupBy("source", "event_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("events", "devices", "usage_us")])


def high_usage_days(series: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Days with both usage and opens above the key's own ``quantile``."""
    whole = Window.partitionBy(*KEY)
    out = series.select(*KEY, DAY, "usage_us", "open_count",
                        F.percentile("usage_us", quantile).over(whole).alias("q_usage"),
                        F.percentile("open_count", quantile).over(whole).alias("q_opens"))
    return out.filter((F.col("usage_us") > F.col("q_usage")) & (F.col("open_count") > F.col("q_opens")))


def day_score(scores: DataFrame) -> DataFrame:
    """One score per (device, local date): the latest non-null entry, ties to the higher score."""
    return (scores.filter(F.col("score").isNotNull())
                  .groupBy("device_id", "local_date")
                  .agg(F.max_by("score", F.struct("noted_at", "score")).alias("score")))


def usage_correlation(daily: DataFrame, scores: DataFrame) -> DataFrame:
    """Pearson correlation of a device's daily usage (all apps) with its daily score."""
    usage = daily.groupBy("device_id", F.col(DAY).alias("local_date")).agg(F.sum("usage_us").alias("usage_us"))
    joined = day_score(scores).join(usage, ["device_id", "local_date"], "left") \
        .withColumn("usage_us", F.coalesce(F.col("usage_us"), F.lit(0)).cast("double"))
    out = joined.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_samp("usage_us", "score").alias("_cov"),
        F.stddev_samp("usage_us").alias("_su"), F.stddev_samp("score").alias("_ss"))
    corr = F.when((F.col("n_days") >= 3) & (F.col("_su") > 0) & (F.col("_ss") > 0),
                  F.try_divide(F.col("_cov"), F.col("_su") * F.col("_ss")))
    return out.select("device_id", "n_days", corr.cast("double").alias("correlation"))


def current_status(events: DataFrame, as_of="2026-10-05T20:00:00Z", timeout="4h") -> DataFrame:
    """Latest event per key at ``as_of``; in use when it is an OPEN within ``timeout``."""
    at = instant(as_of)
    last = (events.filter(F.col("occurred_at") <= at)
                  .groupBy(*KEY)
                  .agg(F.max_by(F.struct("event_type", "occurred_at"), order_struct()).alias("_last")))
    in_use = (F.col("_last.event_type") == "OPEN") & \
        (F.unix_micros(at) - F.unix_micros("_last.occurred_at") <= F.lit(micros(timeout)))
    return last.select(*KEY, F.col("_last.event_type").alias("last_event_type"),
                       F.col("_last.occurred_at").alias("last_event_at"), in_use.alias("in_use"))


def dashboard_snapshot(events: DataFrame, sessions: DataFrame, hourly: DataFrame, daily: DataFrame, now: Column) -> DataFrame:
    """Per device at ``now``: apps in use, latest event and its delay, today's usage and latest session.

    ``hourly`` and ``daily`` hold the rollup rows of today.  A device without usage today has zeros.
    """
    in_use = (current_status(events, now).filter("in_use").groupBy("device_id")
              .agg(F.array_sort(F.collect_list("app")).alias("apps_in_use")))
    newest = events.groupBy("device_id").agg(F.max(F.struct("occurred_at", "received_at")).alias("_last"))
    today = daily.groupBy("device_id").agg(F.sum("usage_us").alias("usage_today_us"),
                                           F.sum("open_count").alias("open_count_today"))
    hours = hourly.groupBy("device_id").agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("local_hour") == h, F.col("usage_us"))), F.lit(0).cast("long"))
        for h in range(24)]).alias("usage_by_hour"))
    latest = (sessions.filter(F.col("status") == COMPLETED).groupBy("device_id")
              .agg(F.max_by("duration_us", F.struct("ended_at", "started_at")).alias("latest_duration_us")))
    out = newest
    for part in (in_use, today, hours, latest):
        out = out.join(part, "device_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "device_id", F.coalesce("apps_in_use", F.array().cast("array<string>")).alias("apps_in_use"),
        F.col("_last.occurred_at").alias("last_event_at"),
        (F.unix_micros("_last.received_at") - F.unix_micros("_last.occurred_at")).alias("last_delay_us"),
        F.coalesce("usage_today_us", zero).alias("usage_today_us"),
        F.coalesce("open_count_today", zero).alias("open_count_today"),
        F.coalesce("usage_by_hour", F.array_repeat(zero, 24)).alias("usage_by_hour"), "latest_duration_us")


def latest_session(sessions: DataFrame) -> DataFrame:
    """Most recent completed session per key, by end, then start, then id."""
    done = sessions.filter(F.col("status") == COMPLETED)
    best = done.groupBy(*KEY).agg(F.max_by(
        F.struct("session_id", "started_at", "ended_at", "duration_us"),
        F.struct("ended_at", "started_at", "session_id")).alias("_s"))
    return best.select(*KEY, "_s.session_id", "_s.started_at", "_s.ended_at", "_s.duration_us")


def usage_weekly(daily: DataFrame) -> DataFrame:
    """ISO-week totals per key (weeks start on Monday) and the number of days with usage."""
    week = F.date_trunc("week", F.col(DAY)).cast("date")
    return daily.groupBy(*KEY, week.alias("week_start")).agg(
        F.sum("usage_us").cast("long").alias("usage_us"),
        F.sum("session_count").cast("long").alias("session_count"),
        F.sum("open_count").cast("long").alias("open_count"),
        F.count_if(F.col("usage_us") > 0).alias("active_days"),
        F.max("max_session_us").alias("max_session_us"))


def device_daily_summary(daily: DataFrame) -> DataFrame:
    """Per device and day: total usage over apps, apps used, opens, longest session, top app."""
    return (daily.groupBy("device_id", DAY).agg(
                     F.sum("usage_us").cast("long").alias("usage_us"),
                     F.count_if(F.col("usage_us") > 0).alias("apps_used"),
                     F.sum("open_count").cast("long").alias("open_count"),
                     F.max("max_session_us").alias("longest_session_us"),
                     F.min_by("app", F.struct((-F.col("usage_us")).alias("_u"), F.col("app").alias("_a")))
                      .alias("top_app")))


def app_daily_reach(daily: DataFrame) -> DataFrame:
    """Per app and day: devices that opened or used it, total usage and usage per such device."""
    active = daily.filter((F.col("usage_us") > 0) | (F.col("open_count") > 0))
    out = active.groupBy("app", DAY).agg(F.count(F.lit(1)).alias("devices"),
                                         F.sum("usage_us").cast("long").alias("usage_us"))
    return out.withColumn("usage_per_device_us", F.col("usage_us") / F.col("devices"))

"""Totals that can leave the house: combined summaries per period, and releases without small groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.operators.sessions import COMPLETED

#: Rounds of a release, from the most detailed to the coarsest: the grain and whether apps stay apart.
ROUNDS = [("hour", True), ("day", True), ("month", True), ("month", False)]
#: Size of the sketches: about 1% error in devices, and 0.5% of the ranks in latencies.
DEVICES_LOG2, LATENCY_K = 14, 400


def public_usage_totals(sessions: DataFrame, k: int = 5) -> DataFrame:
    """Usage totals in which every row describes at least ``k`` devices, as detailed as that allows.

    Completed sessions count whole where they started.  Each round of ``ROUNDS`` releases the groups with
    enough devices and passes the others on; what is left after the last round is withheld.
    """
    rest = (sessions.filter(F.col("status") == COMPLETED)
            .groupBy("device_id", "app", F.date_trunc("hour", "started_at").alias("started"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("duration_us").alias("usage_us")).checkpoint(eager=True))
    released = []
    for grain, by_app in ROUNDS:
        group = ["group_app", "period_start"]
        rest = rest.withColumn("group_app", F.col("app") if by_app else F.lit("")).withColumn(
            "period_start", F.date_trunc(grain, "started"))
        totals = rest.groupBy(*group).agg(F.count_distinct("device_id").alias("devices"),
                                          F.sum("sessions").alias("sessions"), F.sum("usage_us").alias("usage_us"))
        enough = totals.filter(F.col("devices") >= k).checkpoint(eager=True)
        released.append(enough.select((F.col("group_app") if by_app else F.lit(None).cast("string")).alias("app"),
                                      F.lit(grain).alias("grain"), "period_start", "devices", "sessions", "usage_us"))
        rest = rest.join(enough.select(*group), group, "left_anti").drop(*group).checkpoint(eager=True)
    return reduce(DataFrame.unionByName, released)


def daily_activity(events: DataFrame) -> DataFrame:
    """One summary per app and UTC date that can be combined over any period: a count and two sketches."""
    latency = F.when(F.col("kafka_offset").isNotNull(), F.unix_micros("received_at") - F.unix_micros("occurred_at"))
    return events.groupBy("app", F.to_date("occurred_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("device_id", DEVICES_LOG2).alias("devices"),
        F.kll_sketch_agg_bigint(latency, LATENCY_K).alias("latencies"))


def period_activity(summaries: DataFrame) -> DataFrame:
    """Events, approximate devices and latency percentiles per app and week or month, from daily summaries."""
    periods = F.array(*[F.struct(F.lit(grain).alias("grain"), F.to_date(F.date_trunc(grain, "event_date")).alias("period_start"))
                        for grain in ("week", "month")])
    combined = (summaries.select("app", "events", "devices", "latencies", F.inline(periods))
                .groupBy("grain", "period_start", "app")
                .agg(F.sum("events").alias("events"), F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices"),
                     F.kll_merge_agg_bigint("latencies").alias("latencies")))
    known = F.kll_sketch_get_n_bigint("latencies") > 0
    return combined.select("grain", "period_start", "app", "events", "devices", *[
        F.when(known, F.kll_sketch_get_quantile_bigint("latencies", F.lit(q))).alias(f"p{round(100 * q)}_us")
        for q in (0.5, 0.95, 0.99)])

"""Usage habits: the orders in which apps are opened within a day that keep coming back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.ordering import order_struct, sort_columns

RESULT = "apps array<string>, days bigint, devices bigint"


def opening_sequences(events: DataFrame) -> DataFrame:
    """The apps opened in a row per device and UTC day: ``device_id, apps, days``.

    An app opened again with no other app in between counts once.  Repeats are dropped inside each hour
    first, so a device that reopens one app all day sends few rows on.  Equal days of a device are one
    row, counted by ``days``.
    """
    hour = F.date_trunc("hour", "occurred_at")
    opens = events.filter(F.col("event_type") == "OPEN").withColumn("_hour", hour)
    before = F.lag(F.struct("app")).over(Window.partitionBy("device_id", "_hour").orderBy(*sort_columns()))
    changes = opens.withColumn("_before", before).filter(F.col("_before").isNull() | (F.col("_before.app") != F.col("app")))
    in_order = F.sort_array(F.collect_list(F.struct(order_struct().alias("at"), "app")))["app"]
    days = changes.groupBy("device_id", F.to_date("occurred_at").alias("day")).agg(in_order.alias("_apps"))
    first_of_run = F.filter("_apps", lambda app, i: (i == 0) | (app != F.get("_apps", i - 1)))
    return days.select("device_id", first_of_run.alias("apps")).groupBy("device_id", "apps").agg(
        F.count(F.lit(1)).alias("days"))


def _longer(found: DataFrame) -> DataFrame:
    """Each pattern with each app that follows it; ``rest`` is what comes after the earliest match."""
    return (found.withColumn("_next", F.explode(F.array_distinct("rest")))
            .select(F.concat("apps", F.array("_next")).alias("apps"), "device_id", "days",
                    F.expr("slice(rest, CAST(array_position(rest, _next) AS INT) + 1, size(rest))").alias("rest")))


def habit_sequences(events: DataFrame, least_percent: int = 1) -> DataFrame:
    """App orders that at least ``least_percent`` of all device-days with an opening hold.

    A day holds a pattern if its apps were opened in that order, whatever was opened in between.  Returns
    ``apps`` (two or more, possibly repeated), ``days`` and ``devices``.

    Patterns grow by one app at a time, and only frequent ones grow on, as no pattern is more frequent
    than its beginning.  Each step is one aggregation over the days that hold a frequent pattern.
    """
    sequences = opening_sequences(events).checkpoint(eager=True)
    total = sequences.agg(F.sum("days")).first()[0] or 0
    least = -(-total * least_percent // 100)
    found = sequences.select(F.expr("CAST(array() AS array<string>)").alias("apps"), "device_id", "days",
                             F.col("apps").alias("rest"))
    lengths: list[DataFrame] = []
    while True:
        longer = _longer(found)
        frequent = (longer.groupBy("apps", "device_id").agg(F.sum("days").alias("days"))
                    .groupBy("apps").agg(F.sum("days").alias("days"), F.count(F.lit(1)).alias("devices"))
                    .filter(F.col("days") >= least).checkpoint(eager=True))
        if frequent.isEmpty():
            break
        lengths.append(frequent)
        found = longer.join(frequent.select("apps"), "apps", "left_semi").checkpoint(eager=True)
    return reduce(DataFrame.unionByName, lengths[1:], events.sparkSession.createDataFrame([], RESULT))

"""What sessions and usage would be under other session rules, for many rules in one pass.

Whether an event starts a session depends only on the event before it, so one pass that finds each
event's neighbours serves every choice of debounce and timeout.  As in
:mod:`dwell.operators.sessions`, windows cover an hour of a key and a small table carries what crosses
the hours' edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.ordering import DEFAULT_TIEBREAK, sort_columns
from dwell.functions.timeutil import MICROS
from dwell.operators.sessions import KEY, latest_instant

COUNTS = ["completed", "superseded", "abandoned", "active", "unmatched_closes", "duplicate_opens", "usage_us"]


def _with_neighbours(events: DataFrame, debounces: list[int]) -> DataFrame:
    """Each event's time and type with those before and after it, and per debounce when its session began."""
    t = F.unix_micros("occurred_at")
    rows = events.select(*KEY, t.alias("t"), (F.col("event_type") == "OPEN").alias("open"), "occurred_at",
                         *DEFAULT_TIEBREAK, F.floor(t / F.lit(MICROS["h"])).alias("hour"))
    w = Window.partitionBy(*KEY, "hour").orderBy(*sort_columns())
    for name in ("t", "open"):
        rows = rows.withColumn(f"before_{name}", F.lag(name).over(w)).withColumn(f"after_{name}", F.lead(name).over(w))

    def begins(debounce: int, t: str = "t", is_open: str = "open", before: str = "before") -> Column:
        first = F.col(f"{before}_t").isNull() | ~F.col(f"{before}_open")
        return F.col(is_open) & (first | (F.col(t) - F.col(f"{before}_t") > debounce * MICROS["s"]))

    known = F.col("before_t").isNotNull()
    began = {d: f"began_{d}" for d in debounces}
    # Times of opens that begin a session only grow, so the latest is the largest.
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({name: F.max(F.when(known & begins(d), F.col("t"))).over(running) for d, name in began.items()})

    hours = rows.groupBy(*KEY, "hour").agg(
        F.min("t").alias("first_t"), F.max(F.when(~known, F.col("open"))).alias("first_open"),
        F.max("t").alias("last_t"), F.max(F.when(F.col("after_t").isNull(), F.col("open"))).alias("last_open"),
        *[F.max(name).alias(f"last_{name}") for name in began.values()])
    by_hour = Window.partitionBy(*KEY).orderBy("hour")
    for name in ("t", "open"):
        hours = hours.withColumn(f"previous_{name}", F.lag(f"last_{name}").over(by_hour)) \
                     .withColumn(f"next_{name}", F.lead(f"first_{name}").over(by_hour))
    for d, name in began.items():
        at_edge = F.when(begins(d, "first_t", "first_open", "previous"), F.col("first_t"))
        earlier = F.max(F.coalesce(f"last_{name}", f"edge_{name}")).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
        hours = hours.withColumn(f"edge_{name}", at_edge).withColumn(f"carried_{name}", F.coalesce(f"edge_{name}", earlier))

    carried = hours.select(*KEY, "hour", "previous_t", "previous_open", "next_t", "next_open",
                           *[f"carried_{name}" for name in began.values()])
    return rows.join(carried, [*KEY, "hour"]).select(
        "t", "open", F.coalesce("before_t", "previous_t").alias("before_t"), F.coalesce("before_open", "previous_open").alias("before_open"),
        F.coalesce("after_t", "next_t").alias("after_t"), F.coalesce("after_open", "next_open").alias("after_open"),
        *[F.coalesce(name, f"carried_{name}").alias(name) for name in began.values()])


def compare_session_rules(events: DataFrame, debounces: tuple[int, ...] = (1, 5, 30),
                          timeouts: tuple[int, ...] = (30, 60, 240, 720)) -> DataFrame:
    """Sessions by status, repeated opens and usage for every debounce (seconds) and timeout (minutes).

    The numbers are those of :func:`dwell.operators.sessions.sessionize` with these rules, as of the
    latest event.  Without events every rule has a row of zeros.
    """
    t, is_open, after = F.col("t"), F.col("open"), F.col("after_t") - F.col("t")
    since = t - F.col("before_t")
    follows_open = F.coalesce("before_open", F.lit(False))
    as_of = F.unix_micros(latest_instant(events))

    def totals(debounce: int, timeout: int) -> Column:
        short, long = debounce * MICROS["s"], timeout * MICROS["m"]
        closes = ~is_open & follows_open & (since <= long)
        unclosed = is_open & (F.col("after_t").isNull() | F.when(F.col("after_open"), after > short).otherwise(after > long))
        soon = F.coalesce(after <= long, F.lit(False))
        recent = F.col("as_of") - t <= long
        values = [F.count_if(closes), F.count_if(unclosed & soon), F.count_if(unclosed & ~soon & ~recent),
                  F.count_if(unclosed & ~soon & recent), F.count_if(~is_open & ~closes),
                  F.count_if(is_open & follows_open & (since <= short)),
                  F.coalesce(F.sum(F.when(closes, t - F.col(f"began_{debounce}"))), F.lit(0))]
        return F.struct(F.lit(debounce).alias("debounce_s"), F.lit(timeout).alias("timeout_min"),
                        *[value.alias(name) for name, value in zip(COUNTS, values)])

    rows = _with_neighbours(events, list(debounces)).withColumn("as_of", as_of)
    rules = rows.agg(F.array(*[totals(d, m) for d in debounces for m in timeouts]).alias("rules"))
    return rules.select(F.inline("rules"))

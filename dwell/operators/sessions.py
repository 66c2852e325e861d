"""Sessions: pairing each app OPEN with the next valid CLOSE.

Rules, per key (device_id, app) over events with ``occurred_at <= as_of`` in
event order (see :mod:`dwell.functions.ordering`).  An event starts a new
group when it is the key's first, the previous event is a CLOSE, it is an
OPEN more than ``debounce`` after the previous event, or a CLOSE more than
``timeout`` after it.  Each group is a session whose status is the first that
holds: UNMATCHED_CLOSE (no OPEN), COMPLETED (has the CLOSE), SUPERSEDED (the
key's next group starts within ``timeout`` of the last OPEN), ABANDONED
(``as_of`` is more than ``timeout`` after the last OPEN), ACTIVE.

Scale: a runaway device can hold a large share of all events, so no window
is partitioned by the key alone.  Events are windowed per (key, time bucket)
and summed up there as pieces of sessions, which are all that is stored.  A
piece between others of its bucket is a whole session.  Only a bucket's first
and last piece may go on in another bucket: a small table with one row per
(key, bucket) carries the previous event, the next event and the running group
count across bucket edges, and these pieces are added up on (key, group number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.config import kept
from dwell.functions.ordering import DEFAULT_TIEBREAK, sort_columns
from dwell.functions.timeutil import instant, micros
from dwell.schemas import SESSION_COLUMNS

KEY = ["device_id", "app"]
#: What sessions are made from.
EVENT_COLUMNS = [*KEY, "event_id", "occurred_at", "event_type", "kafka_partition", "kafka_offset"]
DEFAULT_DEBOUNCE = "5s"
DEFAULT_TIMEOUT = "4h"
DEFAULT_BUCKET = "7d"

COMPLETED = "COMPLETED"
UNMATCHED_CLOSE = "UNMATCHED_CLOSE"
SUPERSEDED = "SUPERSEDED"
ABANDONED = "ABANDONED"
ACTIVE = "ACTIVE"


def latest_instant(events: DataFrame) -> Column:
    """The largest ``occurred_at`` as a lazy scalar (the default ``as_of``)."""
    return events.agg(F.max("occurred_at")).scalar()


def sessionize(events: DataFrame, as_of=None, debounce="5s", timeout="4h",
               tiebreak: list[str] = DEFAULT_TIEBREAK, bucket=DEFAULT_BUCKET,
               keep_extent: bool = False) -> DataFrame:
    """Sessions of ``events`` (columns ``event_id, occurred_at, event_type, device_id, app``
    plus the ``tiebreak`` columns), one row per group, columns of the session table.

    ``keep_extent`` adds ``last_event_us`` (the group's last event) and
    ``next_group_us`` (the key's next group start), which tell a stream when
    a session can no longer change.
    """
    as_of_col = instant(as_of) if as_of is not None else latest_instant(events)
    deb, tmo, width = micros(debounce), micros(timeout), micros(bucket)

    t_us = F.unix_micros("occurred_at")
    ev = (events.filter(F.col("occurred_at") <= as_of_col)
                .select(*KEY, "event_id", "occurred_at", "event_type",
                        *[c for c in tiebreak if c != "event_id"])
                .withColumn("_t", t_us)
                .withColumn("_b", F.floor(t_us / F.lit(width)))
                .withColumn("_open", F.col("event_type") == "OPEN"))

    # The pieces feed the carry table and the sessions: store them once instead of recomputing the scan,
    # shuffle and sort for each.
    pieces = kept(session_pieces(ev, deb, tmo, tiebreak), "pieces")

    # Carry table, one row per (key, bucket): the bucket's edge events, whether its first event starts
    # a group, and the starts before it.
    edges = pieces.groupBy(*KEY, "_b").agg(
        F.min("_first_t").alias("_first_t"), F.max("_first_open").alias("_first_open"),
        F.max("_last_t").alias("_last_t"), F.max("_last_open").alias("_last_open"),
        F.max("_local").alias("_inner_starts"))
    wb = Window.partitionBy(*KEY).orderBy("_b")
    edges = (edges.withColumn("_before_t", F.lag("_last_t").over(wb))
                  .withColumn("_before_open", F.lag("_last_open").over(wb))
                  .withColumn("_after_t", F.lead("_first_t").over(wb))
                  .withColumn("_after_open", F.lead("_first_open").over(wb)))
    edges = edges.withColumn("_first_start", _starts_group(
        F.col("_first_t"), F.col("_first_open"), F.col("_before_t"), F.col("_before_open"),
        deb, tmo).cast("int"))
    edges = edges.withColumn("_starts_before", F.coalesce(F.sum(
        F.col("_first_start") + F.col("_inner_starts")).over(
        wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # The next bucket's first event starts a group after this bucket's last piece.
    after = F.when(_starts_group(F.col("_after_t"), F.col("_after_open"), F.col("_last_t"), F.col("_last_open"),
                                 deb, tmo), F.col("_after_t"))

    at_edge = F.col("_first_open").isNotNull() | F.col("_last_open").isNotNull()
    joined = pieces.filter(at_edge).join(edges.select(*KEY, "_b", after.alias("_after_start"), "_first_start", "_starts_before"),
                         [*KEY, "_b"])
    starts = (F.col("_local") > 0) | (F.col("_first_start") == 1)
    groups = joined.groupBy(*KEY, (F.col("_starts_before") + F.col("_first_start") + F.col("_local")).alias("_group")).agg(
        F.min("_first_at").alias("_first_at"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.max("_last_open_t").alias("_last_open_t"),
        F.sum("_opens").alias("_opens"),
        F.max(F.when(F.col("_last_open").isNull(), F.col("_next_start")).otherwise(F.col("_after_start")))
         .alias("_next_group_t"),
        F.max("_last_t").alias("_last_t"),
        # The session id is the id of the group's first event; rollups do not ask for it.
        F.max(F.when(starts, F.col("_sid"))).alias("_sid"),
    ).drop("_group")
    groups = groups.unionByName(pieces.filter(~at_edge).select(
        *KEY, "_first_at", "started_at", "ended_at", "_last_open_t", "_opens",
        F.col("_next_start").alias("_next_group_t"), "_last_t", "_sid"))
    as_of_us = F.unix_micros(as_of_col)
    status = (F.when(F.col("_opens") == 0, F.lit(UNMATCHED_CLOSE))
               .when(F.col("ended_at").isNotNull(), F.lit(COMPLETED))
               .when(F.col("_next_group_t") - F.col("_last_open_t") <= F.lit(tmo), F.lit(SUPERSEDED))
               .when(as_of_us - F.col("_last_open_t") > F.lit(tmo), F.lit(ABANDONED))
               .otherwise(F.lit(ACTIVE)))
    out = groups.select(
        F.col("_sid").alias("session_id"),
        F.col("_first_at").alias("first_event_at"),
        *KEY, "started_at", "ended_at",
        F.when(F.col("_opens") > 0, F.unix_micros("ended_at") - F.unix_micros("started_at"))
         .alias("duration_us"),
        status.alias("status"),
        F.greatest(F.col("_opens") - 1, F.lit(0)).cast("int").alias("duplicate_opens"),
        F.to_date("_first_at").alias("session_date"),
        F.col("_last_t").alias("last_event_us"), F.col("_next_group_t").alias("next_group_us"),
    )
    if keep_extent:
        return out.select(*SESSION_COLUMNS, "last_event_us", "next_group_us")
    return out.select(*SESSION_COLUMNS)


def session_pieces(events: DataFrame, deb: int, tmo: int, tiebreak: list[str]) -> DataFrame:
    """What each group has inside one (key, bucket ``_b``): one row per piece, numbered by ``_local`` from 0.

    Piece 0 may go on from the bucket before.  ``_first_open`` is only set for a bucket's first piece and
    ``_last_open`` only for its last: they tell the type of the bucket's edge events.
    """
    # Sorting compares the hash first, which is faster than comparing names that begin alike.
    events = events.withColumn("_hash", F.xxhash64(*KEY, "_b"))
    w = Window.partitionBy("_hash", *KEY, "_b").orderBy(*sort_columns(tiebreak))
    # The bucket's first event is judged later, since it needs the bucket before.
    starts = F.when(F.col("_prev_t").isNotNull(), _starts_group(
        F.col("_t"), F.col("_open"), F.col("_prev_t"), F.col("_prev_open"), deb, tmo)).otherwise(F.lit(False))
    ev = (events.withColumn("_prev_t", F.lag("_t").over(w))
                .withColumn("_prev_open", F.lag("_open").over(w))
                .withColumn("_next_t", F.lead("_t").over(w))
                .withColumn("_next_open", F.lead("_open").over(w))
                .withColumn("_start", starts)
                .withColumn("_local", F.sum(F.col("_start").cast("int")).over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    first, last = F.col("_prev_t").isNull(), F.col("_next_t").isNull()
    next_starts = ~last & _starts_group(F.col("_next_t"), F.col("_next_open"), F.col("_t"), F.col("_open"), deb, tmo)
    return ev.groupBy("_hash", *KEY, "_b", "_local").agg(
        F.min("occurred_at").alias("_first_at"),
        F.min("_t").alias("_first_t"),
        F.max("_t").alias("_last_t"),
        F.max(F.when(first, F.col("_open"))).alias("_first_open"),
        F.max(F.when(last, F.col("_open"))).alias("_last_open"),
        F.min(F.when(F.col("_open"), F.col("occurred_at"))).alias("started_at"),
        F.max(F.when(~F.col("_open"), F.col("occurred_at"))).alias("ended_at"),
        F.max(F.when(F.col("_open"), F.col("_t"))).alias("_last_open_t"),
        F.count_if(F.col("_open")).alias("_opens"),
        F.max(F.when(next_starts, F.col("_next_t"))).alias("_next_start"),
        F.max(F.when(F.col("_start") | first, F.col("event_id"))).alias("_sid")).drop("_hash")


def _starts_group(t: Column, is_open: Column, prev_t: Column, prev_open: Column,
                  deb: int, tmo: int) -> Column:
    """Whether an event at ``t`` starts a new group after the previous event."""
    gap = t - prev_t
    return (prev_t.isNull() | ~prev_open
            | (is_open & (gap > F.lit(deb)))
            | (~is_open & (gap > F.lit(tmo))))


def incomplete_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions that did not complete cleanly, with the issue named."""
    issue = F.when(F.col("status") != COMPLETED, F.col("status")).otherwise(F.lit("DUPLICATE_OPEN"))
    return (sessions.filter((F.col("status") != COMPLETED) | (F.col("duplicate_opens") > 0))
                    .select("session_id", "first_event_at", *KEY, issue.alias("issue"),
                            "started_at", "ended_at", "duplicate_opens"))


def sessions_between(sessions: DataFrame, start, end) -> DataFrame:
    """Sessions overlapping [start, end); incomplete and zero-length ones as a point in time."""
    s, e = instant(start), instant(end)
    spans = (F.col("status") == COMPLETED) & (F.col("duration_us") > 0)
    point = F.coalesce("started_at", "ended_at")
    hit = F.when(spans, (F.col("started_at") < e) & (F.col("ended_at") > s)) \
           .otherwise((point >= s) & (point < e))
    return sessions.filter(hit)


def session_history(events: DataFrame, bounds: DataFrame, margin_us: int) -> DataFrame:
    """Events (with ``event_date``) of each key in ``bounds`` from ``lo_us`` on, widened so that every
    session overlapping ``[lo_us, ...)`` is read whole.

    A session starts after any CLOSE, and with any event that has no other within ``margin_us``
    (timeout plus debounce) before it.  So while a key has events in the band of that width below
    its bound, the bound moves to just after the last CLOSE in the band, which settles it, or
    else to the earliest event.  Each round reads only that band, with date pruning.  A CLOSE that
    shares its instant with another event settles nothing, as their order is not told by time.
    """
    t = F.unix_micros("occurred_at")

    def since(us: int) -> Column:
        start = F.timestamp_micros(F.lit(us))
        return (F.col("event_date") >= F.to_date(start)) & (F.col("occurred_at") >= start)

    bound = bounds.select(*KEY, "lo_us").checkpoint(eager=True)
    settled = bound.limit(0)
    while (low := bound.agg(F.min("lo_us")).first()[0]) is not None:
        instants = (events.filter(since(low - margin_us)).join(bound, KEY)
                          .filter((t >= F.col("lo_us") - F.lit(margin_us)) & (t < F.col("lo_us")))
                          .groupBy(*KEY, t.alias("_t"))
                          .agg(F.count(F.lit(1)).alias("_n"), F.min("event_type").alias("_type")))
        closed = F.max(F.when((F.col("_n") == 1) & (F.col("_type") == "CLOSE"), F.col("_t")))
        band = instants.groupBy(*KEY).agg(F.min("_t").alias("_first"), closed.alias("_closed")).checkpoint(eager=True)
        done = (bound.join(band, KEY, "left_anti")
                     .unionByName(band.filter(F.col("_closed").isNotNull())
                                      .select(*KEY, (F.col("_closed") + 1).alias("lo_us"))))
        settled = settled.unionByName(done)
        bound = band.filter(F.col("_closed").isNull()).select(*KEY, F.col("_first").alias("lo_us"))
    settled = settled.checkpoint(eager=True)
    earliest = settled.agg(F.min("lo_us")).first()[0]
    if earliest is not None:
        events = events.filter(since(earliest))
    return events.join(settled, KEY).filter(t >= F.col("lo_us")).drop("lo_us")


def sessions_reaching(events: DataFrame, start, end, debounce="5s", timeout="4h") -> DataFrame:
    """Sessions that can overlap [start, end), equal to those of a full run but built from nearby events.

    A session that reaches into the period has an event at most ``timeout + debounce`` before it, which
    names the keys to read.  At the upper end a chain of repeated opens can keep a session going; the
    window grows until no session that began in time can still change at its edge.  ``as_of`` is the
    latest of all ``events``.  Sessions around the period come along; filter them as needed.
    """
    margin, t = micros(timeout) + micros(debounce), F.unix_micros("occurred_at")
    latest, low, high = events.agg(F.max(t), F.unix_micros(F.first(instant(start))), F.unix_micros(F.first(instant(end)))).first()
    if latest is None or low is None:
        return sessionize(events, debounce=debounce, timeout=timeout)
    near = (F.col("occurred_at") >= F.timestamp_micros(F.lit(low - margin))) & (F.col("occurred_at") < F.timestamp_micros(F.lit(high)))
    keys = events.filter(near).select(*KEY, F.lit(low).alias("lo_us")).distinct()
    history = kept(session_history(events.withColumn("event_date", F.to_date("occurred_at")), keys, margin)
                   .select(*EVENT_COLUMNS), "history")
    edge = high + margin
    while True:
        window = history.filter(F.col("occurred_at") < F.timestamp_micros(F.lit(edge)))
        sessions = kept(sessionize(window, F.timestamp_micros(F.lit(latest)), debounce, timeout, keep_extent=True), "sessions")
        open_at_edge = ((F.unix_micros("first_event_at") < high) & ~F.col("status").isin(COMPLETED, UNMATCHED_CLOSE)
                        & (F.col("last_event_us") >= edge - margin))
        if edge > latest or sessions.filter(open_at_edge).isEmpty():
            return sessions.select(*SESSION_COLUMNS)
        edge += edge - low


def late_events(raw: DataFrame, lateness="1h", offsets_per_bucket: int = 100_000) -> DataFrame:
    """Stored events received long after they occurred, or out of order for their device.

    Out of order: within a device, in log order (partition, offset), an event
    occurring before the latest one seen earlier.  One device's records share
    a log partition, so the running maximum is two-level: windows per
    (device, partition, offset bucket), plus a small table carrying each
    bucket's maximum to the buckets after it.  Rows without a log position
    are never out of order.
    """
    lat = micros(lateness)
    delay = F.unix_micros("received_at") - F.unix_micros("occurred_at")
    base = raw.select("event_id", "occurred_at", "device_id", "kafka_partition", "kafka_offset",
                      delay.alias("delay_us"))
    positioned = (base.filter(F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull())
                      .withColumn("_ob", F.floor(F.col("kafka_offset") / F.lit(offsets_per_bucket))))
    cell = ["device_id", "kafka_partition", "_ob"]
    w_cell = Window.partitionBy(*cell).orderBy("kafka_offset")
    running = positioned.withColumn("_prior_in_cell", F.max("occurred_at").over(
        w_cell.rowsBetween(Window.unboundedPreceding, -1)))
    cells = positioned.groupBy(*cell).agg(F.max("occurred_at").alias("_cmax"))
    w_dev = Window.partitionBy("device_id").orderBy("kafka_partition", "_ob")
    cells = cells.withColumn("_prior_cells", F.max("_cmax").over(
        w_dev.rowsBetween(Window.unboundedPreceding, -1)))
    running = running.join(cells.select(*cell, "_prior_cells"), cell)
    prior = F.greatest("_prior_in_cell", "_prior_cells")
    ooo = running.select("event_id", "occurred_at",
                         F.coalesce(F.col("occurred_at") < prior, F.lit(False)).alias("out_of_order"))
    out = base.join(ooo, ["event_id", "occurred_at"], "left")
    out = out.select("event_id", "occurred_at", "device_id", "delay_us",
                     (F.col("delay_us") > F.lit(lat)).alias("late"),
                     F.coalesce("out_of_order", F.lit(False)).alias("out_of_order"))
    return out.filter(F.col("late") | F.col("out_of_order"))


def session_gaps(events: DataFrame, as_of=None, debounce="5s", timeout="4h") -> DataFrame:
    """Per session, the time from its last event to the start of the key's next session.

    Measures how soon an app is opened again.  Uses the group edges the
    sessionization already computes, so it costs no extra window; the last
    session of a key has a null gap.
    """
    s = sessionize(events, as_of=as_of, debounce=debounce, timeout=timeout, keep_extent=True)
    return s.select("session_id", "first_event_at", *KEY, "status",
                    F.timestamp_micros("last_event_us").alias("last_event_at"),
                    F.timestamp_micros("next_group_us").alias("next_session_at"),
                    (F.col("next_group_us") - F.col("last_event_us")).alias("gap_us"))

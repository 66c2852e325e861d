"""Pipeline health: latency, throughput, errors, duplicates, session quality, reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.functions.quantiles import exact_quantiles
from dwell.functions.timeutil import micros
from dwell.operators.ingest import RECORD_ID
from dwell.operators.sessions import ABANDONED, SUPERSEDED, UNMATCHED_CLOSE


def latency_stats(raw: DataFrame, target="1s") -> DataFrame:
    """Exact p50/p95/p99 of receive and write latency per source, and the share within target.

    Groups here are few and huge (one per source), so quantiles use the
    two-level rank search of :func:`exact_quantiles` rather than one buffer.
    """
    logged = raw.filter(F.col("kafka_offset").isNotNull())
    metrics = logged.select(
        "source",
        F.explode(F.array(
            F.struct(F.lit("receive").alias("metric"),
                     (F.unix_micros("received_at") - F.unix_micros("occurred_at")).alias("latency_us")),
            F.struct(F.lit("write").alias("metric"),
                     (F.unix_micros("created_at") - F.unix_micros("received_at")).alias("latency_us")),
        )).alias("_m")).select("source", "_m.metric", "_m.latency_us")
    share = metrics.groupBy("source", "metric").agg(
        F.avg((F.col("latency_us") <= F.lit(micros(target))).cast("double")).alias("within_target"))
    q = exact_quantiles(metrics, ["source", "metric"], "latency_us",
                        {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99})
    return q.join(share, ["source", "metric"]).select(
        "source", "metric", F.col("n").alias("rows"), "p50_us", "p95_us", "p99_us", "within_target")


def latency_stats_approx(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate receive-latency percentiles per UTC day in one aggregation pass."""
    lat = F.unix_micros("received_at") - F.unix_micros("occurred_at")
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    out = (raw.filter(F.col("kafka_offset").isNotNull())
              .groupBy(F.to_date("occurred_at").alias("event_date"))
              .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")))
    return out.select("event_date", "rows", *[F.col("_q")[i].cast("long").alias(n)
                                              for i, n in enumerate(["p50_us", "p95_us", "p99_us"])])


def daily_active_devices_approx(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct devices per app and UTC day, with the exact event count."""
    return (raw.groupBy("app", F.to_date("occurred_at").alias("event_date"))
               .agg(F.approx_count_distinct("device_id", rsd).alias("devices"),
                    F.count(F.lit(1)).alias("events")))


def throughput(envelopes: DataFrame, window: str = "1 minute") -> DataFrame:
    """Distinct records and distinct keys (null counted as one) per tumbling window."""
    distinct = envelopes.select(*RECORD_ID, "key", "timestamp").dropDuplicates(RECORD_ID)
    out = distinct.groupBy(F.window("timestamp", window).alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        (F.count_distinct("key") + F.max(F.col("key").isNull().cast("int"))).alias("devices"))
    return out.select(F.col("w.start").alias("window_start"), "records", "devices")


def error_rates(checked: DataFrame) -> DataFrame:
    """Failures per UTC hour and reason, with the hour's record count and the rate."""
    distinct = checked.select(*RECORD_ID, "timestamp", "reason").dropDuplicates(RECORD_ID)
    hour = F.date_trunc("hour", "timestamp")
    per_hour = distinct.groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("records"))
    failed = (distinct.filter(F.col("reason").isNotNull())
                      .groupBy(hour.alias("hour_start"), "reason").agg(F.count(F.lit(1)).alias("failed")))
    out = failed.join(per_hour, "hour_start")
    return out.select("hour_start", "reason", "failed", "records",
                      F.try_divide("failed", "records").cast("double").alias("rate"))


def duplicate_stats(checked: DataFrame) -> DataFrame:
    """Redeliveries, conflicting payloads and reused ids among valid records; rows landed twice."""
    all_rows = checked.agg(F.count(F.lit(1)).alias("_rows"))
    distinct = checked.dropDuplicates(RECORD_ID)
    n_distinct = distinct.agg(F.count(F.lit(1)).alias("_distinct"))
    valid = distinct.filter("valid")
    per_identity = valid.groupBy("event_id", "occurred_at").agg(
        F.count(F.lit(1)).alias("_records"),
        F.count_distinct("event_type", "app", "source", "device_id").alias("_variants"))
    ident = per_identity.agg(
        F.sum("_records").alias("valid_records"), F.count(F.lit(1)).alias("identities"),
        F.count_if(F.col("_variants") > 1).alias("conflicting"))
    reused = (per_identity.groupBy("event_id").agg(F.count(F.lit(1)).alias("_instants"))
                          .agg(F.count_if(F.col("_instants") > 1)))
    # The other totals attach to the one summary row as scalar subqueries.
    out = ident.select("*", reused.scalar().alias("reused_ids"),
                       all_rows.scalar().alias("_rows"), n_distinct.scalar().alias("_distinct"))
    return out.select(
        F.coalesce("valid_records", F.lit(0)).cast("long").alias("valid_records"),
        F.col("identities").cast("long"),
        (F.coalesce("valid_records", F.lit(0)) - F.col("identities")).cast("long").alias("redeliveries"),
        F.col("conflicting").cast("long"), F.col("reused_ids").cast("long"),
        (F.col("_rows") - F.col("_distinct")).cast("long").alias("landed_twice"))


def session_quality(sessions: DataFrame) -> DataFrame:
    """Sessions per status, their share of all sessions and how many had duplicate opens."""
    per = sessions.groupBy("status").agg(F.count(F.lit(1)).alias("sessions"),
                                         F.count_if(F.col("duplicate_opens") > 0).alias("with_duplicate_opens"))
    total = sessions.agg(F.count(F.lit(1))).scalar()
    return per.select("status", "sessions", (F.col("sessions") / total).alias("share"),
                      F.col("with_duplicate_opens").cast("long"))


def reconcile(checked: DataFrame, raw: DataFrame, dlq_records: DataFrame) -> DataFrame:
    """Per log partition: every distinct record as stored, dead-lettered, duplicate or pending."""
    recs = checked.select(*RECORD_ID, "valid", "event_id", "occurred_at").dropDuplicates(RECORD_ID)
    # Records without an id take their position instead: it matches no event, and they spread over all tasks.
    recs = recs.withColumn("event_id", F.coalesce("event_id", F.concat_ws(":", *RECORD_ID)))
    stored_pos = (raw.filter(F.col("kafka_offset").isNotNull())
                     .select(F.col("kafka_partition").alias("partition"),
                             F.col("kafka_offset").alias("offset")).distinct()
                     .withColumn("_stored", F.lit(True)))
    dead_pos = (dlq_records.select(F.col("original_topic").alias("topic"),
                                   F.col("original_partition").alias("partition"),
                                   F.col("original_offset").alias("offset")).distinct()
                           .withColumn("_dead", F.lit(True)))
    ids = raw.select("event_id", "occurred_at").distinct().withColumn("_known", F.lit(True))
    x = (recs.join(stored_pos, ["partition", "offset"], "left")
             .join(dead_pos, RECORD_ID, "left")
             .join(ids, ["event_id", "occurred_at"], "left"))
    state = (F.when(F.col("_stored"), F.lit("stored"))
              .when(F.col("_dead"), F.lit("dead_lettered"))
              .when(F.col("valid") & F.col("_known"), F.lit("duplicate"))
              .otherwise(F.lit("pending")))
    x = x.withColumn("_state", state)
    return x.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("_state") == s).alias(s) for s in ("stored", "dead_lettered", "duplicate", "pending")],
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.max(F.when(F.col("_state") == "stored", F.col("offset"))).alias("last_stored_offset"))


def dead_letter_summary(dlq_records: DataFrame, now_valid_flags: DataFrame) -> DataFrame:
    """Dead letters per failure class and source partition, and how many pass the checks now.

    ``now_valid_flags`` is the dead-letter topic after :func:`check_records`.
    """
    d = now_valid_flags.dropDuplicates(RECORD_ID)
    return d.groupBy("exception_class", "original_partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_failed"),
        F.max("timestamp").alias("last_failed"), F.count_if("valid").alias("now_valid"))


def stored_row_counts(raw: DataFrame) -> DataFrame:
    """Rows, distinct devices, opens and closes per UTC event date and source partition."""
    return raw.groupBy(F.to_date("occurred_at").alias("event_date"), "kafka_partition").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("device_id").alias("devices"),
        F.count_if(F.col("event_type") == "OPEN").alias("opens"),
        F.count_if(F.col("event_type") == "CLOSE").alias("closes"))


def collector_health(checked: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per device: log records, invalid and repeated ones, the latest record, and missed opens and closes.

    A device is named by the record's key; records without a key belong to no device.  Devices found
    on one side only have zeros, and no latest record, for the other.
    """
    records = (checked.filter(F.col("key").isNotNull())
                      .select(*RECORD_ID, F.col("key").cast("string").alias("device_id"), "timestamp", "valid",
                              "event_id", "occurred_at")
                      .dropDuplicates(RECORD_ID))
    identity = [F.when(F.col("valid"), F.col(c)) for c in ("event_id", "occurred_at")]
    logged = records.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("valid")).alias("invalid"),
        (F.count_if("valid") - F.count_distinct(*identity)).alias("redelivered"),
        F.max("timestamp").alias("last_record_at"))
    paired = sessions.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("status").isin(SUPERSEDED, ABANDONED)).alias("missed_closes"),
        F.count_if(F.col("status") == UNMATCHED_CLOSE).alias("missed_opens"))
    def total(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return logged.join(paired, "device_id", "full").select(
        "device_id", total("records"), total("invalid"), total("redelivered"), "last_record_at",
        total("sessions"), total("missed_closes"), total("missed_opens"))

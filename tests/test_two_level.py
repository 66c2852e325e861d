"""Two-level scans give the same answer whatever the bucket size."""

import frames
from pyspark.sql import functions as F

from dwell.operators import api
from dwell.operators.sessions import late_events
from dwell.plans.reference_sql import LATE_EVENTS_SQL
from dwell.sources.tables import read_table


def test_late_events_with_tiny_offset_buckets(spark, sf001):
    cols, rows = frames.duckdb_rows(LATE_EVENTS_SQL, sf001)
    got = late_events(read_table(spark, sf001, "app_events"), offsets_per_bucket=3)
    assert frames.diff(frames.spark_rows(got, got.columns), frames.reference_rows(cols, rows, got.columns)) == []


def test_log_offsets_are_dense_per_partition(spark, sf001):
    accepted = api.admit(read_table(spark, sf001, "api_requests")).filter("status = 202")
    log = api.to_log_layout(api.publish_records(accepted), "raw", 4)
    per = log.groupBy("partition").agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"),
                                       F.max("offset").alias("hi"), F.count_distinct("offset").alias("d"))
    for r in per.collect():
        assert (r.lo, r.hi, r.d) == (0, r.n - 1, r.n)
    # Offsets follow arrival order inside each partition.
    from pyspark.sql import Window
    w = Window.partitionBy("partition").orderBy("offset")
    back = log.withColumn("_prev", F.lag("timestamp").over(w)).filter(F.col("_prev") > F.col("timestamp"))
    assert back.count() == 0


def test_session_history_widens_over_chains_of_opens(spark):
    import datetime as dt
    import os
    import tempfile

    from dwell.operators.sessions import sessionize
    from dwell.schemas import RAW_EVENT
    from dwell.sources.store import EventStore

    base = dt.datetime(2026, 8, 10, 22, 0)
    # A made-up chain: OPENs every 4 s for 20 minutes, then a CLOSE; another key with one old event.
    rows = [(f"c{i:04d}", base + dt.timedelta(seconds=4 * i), None, "OPEN", "app", "src", "dev", 0, i, None)
            for i in range(300)]
    rows.append(("close", base + dt.timedelta(seconds=1210), None, "CLOSE", "app", "src", "dev", 0, 300, None))
    rows.append(("other", base - dt.timedelta(days=3), None, "OPEN", "app", "src", "dev2", 0, 0, None))
    store = EventStore(spark, os.path.join(tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")), "raw"))
    store.append(spark.createDataFrame(rows, RAW_EVENT))
    lo = int((base + dt.timedelta(minutes=15) - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)
    bounds = spark.createDataFrame([("dev", "app", lo), ("dev2", "app", lo)], "device_id string, app string, lo_us long")
    history = store.session_history(bounds, margin_us=35_000_000)
    assert history.filter("device_id = 'dev'").count() == 301
    assert history.filter("device_id = 'dev2'").count() == 0
    s = sessionize(history, timeout="30s").collect()
    assert [(r.status, r.duration_us, r.duplicate_opens) for r in s] == [("COMPLETED", 1_210_000_000, 299)]

"""The package's own tables: the raw event store and the dead-letter table.

A store is a folder of Parquet partitioned by UTC ``event_date`` (raw events)
or appended as-is (dead letters).  Read-only base tables, such as rows an
earlier processor stored, can stand in front of it; reads see the union and
inserts only go to the folder.  Rows are clustered by device and time inside
each date, so device and time filters skip row groups.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType, TimestampType

from dwell.config import kept
from dwell.functions.timeutil import date_lit, local_date
from dwell.operators.sessions import session_history
from dwell.schemas import DEAD_LETTER, DEAD_LETTER_COLUMNS, RAW_COLUMNS, RAW_EVENT, ROLLUPS, SESSION, SESSION_COLUMNS

#: On which dates each event id is stored.
EVENT_DATES = StructType([StructField("event_id", StringType()), StructField("event_date", DateType())])


def _ensure_table(spark: SparkSession, path: str, schema, partition_by: list[str] | None) -> None:
    """Create an empty table at ``path`` if nothing is there, so reads always work."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return
    empty = spark.createDataFrame([], schema)
    if partition_by:
        for col in partition_by:
            if col not in empty.columns:
                empty = empty.withColumn(col, F.lit(None).cast("date"))
        empty.write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        empty.write.mode("append").parquet(path)


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date("occurred_at"))


def write_partitioned(df: DataFrame, path: str, date_col: str, sort_cols: list[str],
                      mode: str = "append", once: bool = False) -> None:
    """Write ``df`` partitioned by ``date_col``, range-clustered by date then ``sort_cols``.

    Range partitioning keeps files per date few and spreads one busy date (or
    one busy device) over several tasks instead of one.  With ``once``, of rows
    equal in ``date_col`` and ``sort_cols``, which meet in one task, one is written.
    """
    df = df.repartitionByRange(F.col(date_col), *[F.col(c) for c in sort_cols])
    write_sorted(df.dropDuplicates([date_col, *sort_cols]) if once else df, path, date_col, sort_cols, mode)


def write_sorted(df: DataFrame, path: str, date_col: str, sort_cols: list[str], mode: str = "append") -> None:
    """Write ``df``, whose partitions hold few dates each, partitioned by ``date_col`` and sorted by ``sort_cols``."""
    writer = df.sortWithinPartitions(date_col, *sort_cols).write.mode(mode).partitionBy(date_col)
    if mode == "overwrite":
        # Replace only the dates present in ``df``; other dates stay untouched.
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def clear_dates(like: DataFrame, path: str, date_col: str, dates: list[dt.date]) -> None:
    """Leave no rows on ``dates`` of a table with the columns of ``like``, only one of nulls each, which readers leave out."""
    if dates:
        absent = like.sparkSession.createDataFrame([(d,) for d in dates], f"{date_col} date")
        write_sorted(like.limit(0).unionByName(absent, allowMissingColumns=True).coalesce(1), path, date_col, [], "overwrite")


def replace_dates(df: DataFrame, path: str, date_col: str, sort_cols: list[str], dates: list[dt.date]) -> None:
    """Write ``df`` over the partitions of ``dates``, also over those it has no rows for.

    Spark only replaces partitions that get a row, so a date without one gets a row of nulls, which
    :func:`read_rollup` and :class:`SessionStore` leave out.
    """
    if not dates:
        return
    df = kept(df.filter(F.col(date_col).isin(*map(date_lit, dates))), "replacement")
    present = {row[0] for row in df.select(date_col).distinct().collect()}
    absent = df.sparkSession.createDataFrame([(d,) for d in dates if d not in present], f"{date_col} date")
    write_partitioned(df.unionByName(absent, allowMissingColumns=True), path, date_col, sort_cols, "overwrite")


def without_known(rows: DataFrame, known: DataFrame, identity: list[str]) -> DataFrame:
    """``rows`` whose ``identity`` is not in ``known``; they are not shuffled if nothing is known."""
    return rows if known.isEmpty() else rows.join(known.select(*identity), identity, "left_anti").select(*rows.columns)


def read_rollup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored rollup (a name of ``ROLLUPS``) below ``root``."""
    return spark.read.schema(ROLLUPS[name]).parquet(os.path.join(root, name)).filter(F.col("usage_us").isNotNull())


class EventStore:
    """The stored raw table: base tables (read-only) plus an appendable folder.

    With ``indexed``, a table beside the folder (``<path>-ids``) tells on which dates an id is stored, split
    into ``ID_BUCKETS`` by the id's hash, so that :meth:`find` reads one bucket and those dates.  Use it
    from a store's first load on.
    """

    ID_BUCKETS = 64

    def __init__(self, spark: SparkSession, path: str, base: list[DataFrame] | None = None, indexed: bool = False):
        self.spark = spark
        self.path = path
        self.base = list(base or [])
        self.indexed = indexed
        _ensure_table(spark, path, RAW_EVENT, ["event_date"])
        if indexed:
            _ensure_table(spark, self._ids_path, EVENT_DATES, None)

    @property
    def _ids_path(self) -> str:
        return self.path.rstrip("/") + "-ids"

    def _bucket(self, event_id: Column) -> Column:
        return F.pmod(F.xxhash64(event_id), F.lit(self.ID_BUCKETS)).cast("int")

    def find(self, event_id: str) -> DataFrame:
        """The stored rows of one id (trimmed, any case)."""
        wanted = F.lit(event_id.strip().lower())
        appended = self.appended()
        if self.indexed:
            schema = StructType([*EVENT_DATES.fields, StructField("bucket", IntegerType())])
            known = (self.spark.read.schema(schema).parquet(self._ids_path)
                         .filter((F.col("bucket") == self._bucket(wanted)) & (F.col("event_id") == wanted)))
            dates = [row[0] for row in known.select("event_date").distinct().collect()]
            appended = appended.filter(F.col("event_date").isin(*map(date_lit, dates)) if dates else F.lit(False))
        frames = [b.select(*RAW_COLUMNS) for b in self.base] + [appended.select(*RAW_COLUMNS)]
        return reduce(DataFrame.unionByName, frames).filter(F.col("event_id") == wanted)

    def _appended(self) -> DataFrame:
        """Appended rows with the log time of the record they come from (null where unknown)."""
        schema = StructType([*RAW_EVENT.fields, StructField("logged_at", TimestampType()), StructField("event_date", DateType())])
        return self.spark.read.schema(schema).parquet(self.path).filter(F.col("event_id").isNotNull())

    def appended(self) -> DataFrame:
        return self._appended().drop("logged_at")

    def read(self) -> DataFrame:
        """Every stored row, base tables first, with ``event_date``."""
        frames = [with_event_date(b.select(*RAW_COLUMNS)) for b in self.base] + [self.appended()]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def identities(self) -> DataFrame:
        return self.read().select("event_id", "occurred_at", "event_date")

    def identities_between(self, first_us: int, last_us: int, dates: list[dt.date] | None = None) -> DataFrame:
        """Stored identities with ``occurred_at`` in [first_us, last_us], of the UTC ``dates`` if given.

        The bound prunes whole date partitions of the appended table and
        reaches base-table scans as a pushed filter (row-group skipping).
        Base tables may give other dates of the range, too.
        """
        lo = F.to_date(F.timestamp_micros(F.lit(first_us)))
        hi = F.to_date(F.timestamp_micros(F.lit(last_us)))
        in_range = (F.col("occurred_at") >= F.timestamp_micros(F.lit(first_us))) & \
            (F.col("occurred_at") <= F.timestamp_micros(F.lit(last_us)))
        frames = [b.select("event_id", "occurred_at").filter(in_range) for b in self.base]
        stored = self.appended()
        if dates is not None:
            stored = stored.filter(F.col("event_date").isin(*map(date_lit, dates)))
        frames.append(stored.filter((F.col("event_date") >= lo) & (F.col("event_date") <= hi))
                          .select("event_id", "occurred_at").filter(in_range))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def append(self, rows: DataFrame) -> None:
        logged = [c for c in rows.columns if c == "logged_at"]
        if self.indexed:
            # Before the events: if this run stops in between, a lookup reads a date in vain but misses nothing.
            (with_event_date(rows).select("event_id", "event_date").distinct()
                 .withColumn("bucket", self._bucket(F.col("event_id"))).repartition("bucket")
                 .write.mode("append").partitionBy("bucket").parquet(self._ids_path))
        write_partitioned(with_event_date(rows.select(*RAW_COLUMNS, *logged)), self.path, "event_date",
                          ["device_id", "occurred_at"])

    def put_earlier(self, rows: DataFrame, first_us: int, last_us: int) -> None:
        """Put ``rows`` (occurring in the given range) in the place of appended rows whose records came later in the log."""
        identity, place = ["event_id", "occurred_at"], ["logged_at", "kafka_partition", "kafka_offset"]
        lo, hi = (F.to_date(F.timestamp_micros(F.lit(us))) for us in (first_us, last_us))
        held = (self._appended().filter(F.col("logged_at").isNotNull() & F.col("event_date").between(lo, hi))
                    .select(*identity, F.struct(*place).alias("_held")))
        earlier = (with_event_date(rows).join(held, identity).filter(F.struct(*place) < F.col("_held"))
                   .drop("_held").checkpoint(eager=True))
        dates = [row[0] for row in earlier.select("event_date").distinct().collect()]
        rest = self._appended().join(earlier.select(*identity), identity, "left_anti")
        replace_dates(rest.unionByName(earlier), self.path, "event_date", ["device_id", "occurred_at"], dates)

    def session_history(self, bounds: DataFrame, margin_us: int) -> DataFrame:
        """Stored events from each key's bound on; see :func:`dwell.operators.sessions.session_history`."""
        return session_history(self.read(), bounds, margin_us)


class DeadLetterStore:
    """Dead letters of this package, keyed by the source (topic, partition, offset)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        _ensure_table(spark, path, DEAD_LETTER, None)

    def read(self) -> DataFrame:
        return self.spark.read.schema(DEAD_LETTER).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        rows.select(*DEAD_LETTER_COLUMNS).write.mode("append").parquet(self.path)


class SessionStore:
    """Sessions filed under every date they cover, so a period is answered from its own dates alone.

    A completed session covers the local dates of ``tz`` between its ends; any other one, and one of no
    length, the date of its first event.
    """

    def __init__(self, spark: SparkSession, path: str, tz: str = "UTC"):
        self.spark, self.path, self.tz = spark, path, tz
        _ensure_table(spark, path, SESSION, ["covered_date"])

    def _filed(self, sessions: DataFrame) -> DataFrame:
        first = local_date(F.coalesce("started_at", "ended_at"), self.tz)
        last = F.when((F.col("status") == "COMPLETED") & (F.col("duration_us") > 0),
                      local_date(F.timestamp_micros(F.unix_micros("ended_at") - 1), self.tz)).otherwise(first)
        return sessions.select(*SESSION_COLUMNS, F.explode(F.sequence(first, last)).alias("covered_date"))

    def filed(self) -> DataFrame:
        """Every session once for each date it covers."""
        schema = StructType(SESSION.fields + [StructField("covered_date", DateType(), True)])
        return self.spark.read.schema(schema).parquet(self.path).filter(F.col("session_id").isNotNull())

    def append(self, sessions: DataFrame, once: bool = False) -> None:
        """Store ``sessions``; with ``once``, a session that they hold more than once is stored once."""
        write_partitioned(self._filed(sessions), self.path, "covered_date",
                          ["device_id", "app", "first_event_at", *["session_id"][:once]], once=once)

    def since(self, first: dt.date, last: dt.date | None = None) -> DataFrame:
        """Each session that covers a date from ``first`` to ``last`` once, read from those dates only."""
        start, period = date_lit(first), F.col("covered_date") >= date_lit(first)
        if last is not None:
            period &= F.col("covered_date") <= date_lit(last)
        began = local_date(F.coalesce("started_at", "ended_at"), self.tz)
        return self.filed().filter(period & (F.col("covered_date") == F.greatest(began, start))).drop("covered_date")

    def on_dates(self, dates: list[dt.date]) -> DataFrame:
        """Each session that covers any of ``dates`` once: from the first of them that it covers."""
        dates = sorted(set(dates))
        before = self.spark.createDataFrame(list(zip(dates, [None, *dates])), "covered_date date, _before date")
        began = local_date(F.coalesce("started_at", "ended_at"), self.tz)
        return (self.filed().filter(F.col("covered_date").isin(*map(date_lit, dates)))
                    .join(F.broadcast(before), "covered_date")
                    .filter(F.col("_before").isNull() | (F.col("_before") < began)).drop("covered_date", "_before"))

    def dates_of(self, sessions: DataFrame) -> list[dt.date]:
        """The dates that ``sessions`` cover: at most one per day of history."""
        return sorted(row[0] for row in self._filed(sessions).select("covered_date").distinct().collect())

    def replace(self, gone: DataFrame, come: DataFrame, dates: list[dt.date]) -> None:
        """Take the sessions ``gone`` out and put ``come`` in; all of them lie on ``dates``, which are rewritten."""
        identity = ["session_id", "first_event_at"]
        kept = self.filed().filter(F.col("covered_date").isin(*map(date_lit, dates))).join(
            gone.select(*identity), identity, "left_anti")
        replace_dates(kept.unionByName(self._filed(come)), self.path, "covered_date",
                      ["device_id", "app", "first_event_at"], dates)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SESSION).parquet(path).filter(F.col("session_id").isNotNull())

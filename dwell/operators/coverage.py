"""Which offsets of the raw log are loaded, waiting or gone, as ranges.

A log partition can hold a large share of all records, so offsets are first joined to ranges within
blocks of ``BLOCK`` offsets.  Only the ranges at a block's edges meet those of the neighbouring blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.operators.ingest import IDENTITY, check_records

BLOCK = 100_000
LOADED, PENDING, ABSENT = "loaded", "pending", "absent"


def offset_states(envelopes: DataFrame, stored: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """``partition, offset, state, twice`` of every offset that any of the three tables knows.

    An offset is loaded if its event is stored, also as another record's copy, or if it is dead-lettered
    (``twice`` if stored and dead-lettered), else pending.
    """
    held = stored.select(*IDENTITY).distinct()
    copies = check_records(envelopes).filter("valid").join(held, IDENTITY, "left_semi")

    def known(rows: DataFrame, partition: str, offset: str, source: str) -> DataFrame:
        return rows.select(F.col(partition).alias("partition"), F.col(offset).alias("offset"), F.lit(source).alias("source"))

    sources = (known(envelopes, "partition", "offset", "log").unionByName(known(copies, "partition", "offset", "copy"))
               .unionByName(known(stored, "kafka_partition", "kafka_offset", "stored"))
               .unionByName(known(dead_letters, "original_partition", "original_offset", "dead")))

    def found(source: str) -> Column:
        return F.max(F.col("source") == source)

    return (sources.filter(F.col("partition").isNotNull() & F.col("offset").isNotNull())
            .groupBy("partition", "offset")
            .agg(F.when(F.max(F.col("source") != "log"), LOADED).otherwise(PENDING).alias("state"),
                 (found("stored") & found("dead")).cast("long").alias("twice")))


def _joined(ranges: DataFrame, by: list[str]) -> DataFrame:
    """``ranges`` with neighbours of one state joined, and the gaps between them as absent.

    Where ``last_in_block`` is false, what follows a range is already known, so no gap is looked for.
    """
    w = Window.partitionBy(*by).orderBy("first")
    follows = (F.lag("last").over(w) + 1 == F.col("first")) & (F.lag("state").over(w) == F.col("state"))
    ranges = ranges.withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("new").over(w)) \
                   .withColumn("next", F.lead("first").over(w))
    runs = ranges.groupBy(*by, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                          F.first("state").alias("state"), F.sum("twice").alias("twice")).drop("run")
    gaps = ranges.filter(F.col("last_in_block") & (F.col("next") > F.col("last") + 1)).select(
        *by, (F.col("last") + 1).alias("first"), (F.col("next") - 1).alias("last"), F.lit(ABSENT).alias("state"),
        F.lit(0).cast("long").alias("twice"))
    return runs.unionByName(gaps)


def log_coverage(states: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per log partition, the longest ranges of offsets with one state, from its first to its last known offset.

    ``states`` comes from :func:`offset_states`.  Offsets that no table knows are absent.
    """
    in_block = ["partition", "block"]
    single = states.select("partition", F.floor(F.col("offset") / block).alias("block"), F.col("offset").alias("first"),
                           F.col("offset").alias("last"), "state", "twice", F.lit(True).alias("last_in_block"))
    ranges = _joined(single, in_block)
    edge = Window.partitionBy(*in_block)
    ranges = (ranges.withColumn("first_in_block", F.col("first") == F.min("first").over(edge))
                    .withColumn("last_in_block", F.col("last") == F.max("last").over(edge))).checkpoint(eager=True)
    at_edge = F.col("first_in_block") | F.col("last_in_block")
    columns = ["partition", "first", "last", "state", "twice"]
    whole = ranges.filter(~at_edge).select(*columns).unionByName(_joined(ranges.filter(at_edge), ["partition"]).select(*columns))
    return whole.select("partition", F.col("first").alias("first_offset"), F.col("last").alias("last_offset"), "state",
                        (F.col("last") - F.col("first") + 1).alias("offsets"), F.col("twice").alias("handled_twice"))

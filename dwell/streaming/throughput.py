"""Records per sliding window on the live log, with a bounded state.

A watermarked windowed count: state for windows older than the allowed
lateness is dropped, and records later than that are ignored.  Updated
window counts of each micro-batch are appended with their batch number; the
latest count of each window is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def windowed_counts(envelopes: DataFrame, window="5 minutes", slide="1 minute",
                    lateness="10 minutes") -> DataFrame:
    return (envelopes.withWatermark("timestamp", lateness)
                     .groupBy(F.window("timestamp", window, slide).alias("w"))
                     .agg(F.count(F.lit(1)).alias("records"))
                     .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                             "records"))


def run_throughput(envelopes: DataFrame, out_path: str, checkpoint: str, **windows):
    counts = windowed_counts(envelopes, **windows)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out_path)

    query = (counts.writeStream.outputMode("update").foreachBatch(handle)
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def latest_counts(spark: SparkSession, out_path: str) -> DataFrame:
    rows = spark.read.parquet(out_path)
    best = rows.groupBy("window_start").agg(F.max_by(F.struct("window_end", "records"), "batch_id").alias("_r"))
    return best.select("window_start", "_r.window_end", "_r.records")

"""Starting a micro-batch stream and waiting for it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, processing_time: str | None = None,
                name: str | None = None, timeout_s: float | None = None):
    """Run ``handle(batch, batch_id)`` on each micro-batch, checkpointed at ``checkpoint``.

    ``available_now`` processes what the source holds now (in bounded
    micro-batches) and stops; otherwise the stream runs every
    ``processing_time`` until stopped.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


def table_exists(spark, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)

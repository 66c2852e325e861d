"""Readers for the input tables, always with a fixed schema.

A table ``name`` lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
files).  Readers return lazy DataFrames: filters and projections applied by
the caller reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwell.config import use_utc
from dwell.schemas import ENVELOPE, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one named table of ``data_dir`` with its fixed schema."""
    use_utc(spark)
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_envelopes(spark: SparkSession, source: str, *, fmt: str = "parquet",
                   streaming: bool = False, options: dict[str, str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The keyed log as envelopes ``key, value, topic, partition, offset, timestamp``.

    ``fmt="kafka"`` reads a topic from the earliest offset, committed records
    only (``source`` is the topic name; brokers go in ``options``).  Any file
    format reads records already landed in the envelope layout.
    """
    use_utc(spark)
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("subscribe", source)
        options.setdefault("startingOffsets", "earliest")
        options.setdefault("kafka.isolation.level", "read_committed")
        reader = spark.readStream if streaming else spark.read
        df = reader.format("kafka").options(**options).load()
        return df.select(*[f.name for f in ENVELOPE.fields])
    if streaming:
        reader = spark.readStream.schema(ENVELOPE).format(fmt).options(**options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(source)
    return spark.read.schema(ENVELOPE).format(fmt).options(**options).load(source)


def read_stream_table(spark: SparkSession, data_dir: str, name: str,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A named table of ``data_dir`` read as a file stream with its fixed schema.

    A micro-batch takes files up to ``max_bytes_per_trigger``, so their number follows the amount of data and
    not how many files hold it.  Without it, all files present come in one micro-batch.
    """
    use_utc(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).format("parquet")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    path = table_path(data_dir, name)
    if os.path.isdir(path):
        return reader.load(path)
    # A single file: stream the folder, keeping only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").load(data_dir)

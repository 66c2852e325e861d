"""Reading tables, writing intermediate results and iterating over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.config import new_run_dir
from dwell.sources.tables import table_path

#: Rows of a batch turned into Python objects at a time; bounds memory when texts are long.
ROWS_AT_A_TIME = 256


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``, lazily."""
    return spark.read.parquet(table_path(data_dir, name))


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Cuts lineage: later steps read the files instead of recomputing, also after lost executors.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``ROWS_AT_A_TIME``."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
            yield batch.slice(start, ROWS_AT_A_TIME)


def fold(column: str, folds: int):
    """A stable fold number of an id: crc32 of its text modulo ``folds`` (null for a null id)."""
    return F.crc32(F.col(column).cast("string")) % folds


def replace_spans(text: Column, spans: Column, name: Callable[[Column], Column]) -> Column:
    """``text`` with each span (``start``, ``end`` in code points, by start) replaced by ``<name>``.

    Of spans that overlap, the first is named and the others are cut out with it.
    """
    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(
                            state["text"], between, F.lit("<"), name(span), F.lit(">")))
                        .otherwise(state["text"]).alias("text"))

    state = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add)
    return F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))

"""Mix sources to target weights: how often each document enters the training mix.

Everything is built-in Spark expressions.  Tokens are summed per source, each source gets a target
from its weight, and the ratio of the two is its repetition rate.  A document is emitted
``floor(rate)`` times, and once more with a probability equal to the rate's fraction.

The extra copies are seeded by hashes and have that probability for every document, whatever its length.
They are not drawn independently of each other, since a few long documents would then carry a small
source far from its target: of documents of like length, every so many gets the copy, in hash order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.common import stage

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """Per source its size and target: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size`` per document.  Sources in code-point order, null last,
    take the ``weights`` in turn and divide ``share`` times all words between them.  No target
    exceeds ``max_repeats`` times its source; what is over goes to the others by weight.

    In the order of (cap / weight) the capped sources come first, so one running sum over the
    sources finds the common level of all others.  A source without words has the target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(in_turn) - 1) % len(weights) + 1).cast("int"))
    ranked = totals.select("source", "source_size", weight.alias("weight"),
                           (F.col("source_size") * max_repeats).alias("cap"))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    budget = F.sum("source_size").over(everything) * share
    levels = ranked.withColumn(
        "level", (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    # The first source that its cap does not bind has the highest such level; it holds for all others.
    free = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.coalesce(F.max(free).over(everything), F.lit(float("inf")))
    return levels.select("source", "source_size",
                         F.least("cap", level * F.col("weight")).alias("target"))


def _place_in_source(documents: DataFrame, seed: int, cells: int) -> DataFrame:
    """``documents`` with ``place``: how many of the source's documents come before this one.

    Documents go by length, in steps of a fifth, and in hash order within a step.  Places are counted over
    the cells of the steps first and then within a cell, so no window holds more than one ``cells``-th of
    a step.
    """
    hashed = (documents.withColumn("_h", F.xxhash64("_own", F.lit(seed)))
              .withColumn("_cell", F.struct(F.floor(F.log2(F.col("size") + 1) * 4).alias("step"),
                                            F.pmod("_h", F.lit(cells)).alias("cell"))))
    over_cells = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_starts = hashed.groupBy("source", "_cell").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("source").alias("_source"), F.col("_cell").alias("_of"),
        F.coalesce(F.sum("_n").over(over_cells), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("source", "_cell").orderBy("_h", "doc_id")
    return (hashed.withColumn("_before", F.row_number().over(inside) - 1)
            .join(cell_starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_of")))
            .withColumn("place", F.col("_start") + F.col("_before"))
            .drop("_h", "_cell", "_before", "_source", "_of", "_start"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                max_repeats: int = 2, seed: int = 17, cells: int = 512, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document how often the mix takes it.

    Returns ``doc_id, source, size, source_size, target, copies, taken``; ``size`` counts words
    separated by ASCII white space and ``taken`` is ``size * copies``.  A null or empty text has size
    0 and no copies.  Repeated rows are mixed as separate documents.  Reruns give the same mix.  The
    columns in ``keep`` are passed on, so that a caller can tell rows with equal or null ids apart.
    """
    size: Column = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # Documents without an id are drawn by their text.
    own = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    sizes = stage(docs.select("doc_id", "source", size.alias("size"), own.alias("_own"), *keep), "mix-sizes")
    targets = source_targets(sizes, weights, share, max_repeats).withColumnRenamed("source", "_of")
    # One row per source; the planner broadcasts it only below its size limit.
    joined = (sizes.join(targets, F.col("source").eqNullSafe(F.col("_of"))).drop("_of"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = _place_in_source(joined, seed, cells).withColumn("_rate", rate)
    fraction = F.col("_rate") - F.floor("_rate")
    # A number from 0 to 1 per source: where the count of extra copies starts.
    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(2**32)) / F.lit(2.0**32)
    extra = F.floor(start + (F.col("place") + 1) * fraction) - F.floor(start + F.col("place") * fraction)
    copies = F.when(F.col("size") > 0, F.floor("_rate") + extra).otherwise(0).cast("int")
    return (drawn.withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken"), *keep))

"""Exact quantiles per group without gathering a group into one buffer.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which a very large group (one busy source, one runaway
device) cannot afford.  Here values are counted per (group, value) with
map-side combining, ranks are found with a two-level prefix sum (per group
over coarse logarithmic value buckets, then inside each bucket), and only
the values at the needed ranks are kept.  The result uses linear
interpolation between the two nearest ranks, like ``percentile``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.config import checkpoint_root

_SUB = 16  # buckets per doubling of magnitude


def _log_bucket(v: Column) -> Column:
    mag = F.floor(F.log2(F.abs(v).cast("double") + F.lit(1.0)) * F.lit(_SUB))
    return F.when(v >= 0, mag).otherwise(-mag - F.lit(1))


def exact_quantiles(df: DataFrame, group: list[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """One row per group: ``n`` and, per name in ``probs``, the interpolated quantile."""
    checkpoint_root(df.sparkSession)
    # Distinct values with their counts feed both levels: materialise them once.
    counts = (df.filter(F.col(value).isNotNull())
                .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
                .withColumn("_b", _log_bucket(F.col(value)))
                .checkpoint(eager=True))
    buckets = counts.groupBy(*group, "_b").agg(F.sum("_c").alias("_bc"))
    wg = Window.partitionBy(*group).orderBy("_b")
    buckets = (buckets.withColumn("_before", F.coalesce(F.sum("_bc").over(
        wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                      .withColumn("_n", F.sum("_bc").over(Window.partitionBy(*group))))
    ranked = counts.join(buckets.select(*group, "_b", "_before", "_n"), [*group, "_b"])
    wb = Window.partitionBy(*group, "_b").orderBy(value)
    ranked = ranked.withColumn("_end", F.col("_before") + F.sum("_c").over(
        wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_c"))
    aggs = [F.max("_n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when((F.col("_start") <= lo) & (lo < F.col("_end")), F.col(value))).alias(f"_{name}_lo"),
                 F.max(F.when((F.col("_start") <= hi) & (hi < F.col("_end")), F.col(value))).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_frac")]
    out = ranked.groupBy(*group).agg(*aggs)
    for name in probs:
        lo, hi, frac = (F.col(f"_{name}_{s}").cast("double") for s in ("lo", "hi", "frac"))
        out = out.withColumn(name, lo + frac * (hi - lo))
    return out.select(*group, "n", *probs.keys())

"""Approximate aggregates with stated error bounds.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): fixed-size sketches merge
  map-side, so no (group, value) pairs are shuffled.
* Quantiles use logarithmic value buckets (the DDSketch idea): bucket ``i`` holds values in
  ``(g^(i-1), g^i]``. Counting per (group, bucket) is a partial-then-final aggregate whose
  output per group is bounded by the value range (about 1,100 buckets from 1 to 10^9 at 1%),
  not by the row count. The bucket holding the exact quantile is found by a running sum,
  and its estimate, the bucket's geometric centre clamped to the bucket's observed min and
  max, is within ``alpha`` of the exact value, relative.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def log_bucket_quantiles(
    df: DataFrame, group: str, value: str, quantiles: dict[str, float], alpha: float = 0.005
) -> DataFrame:
    """Per ``group``: ``n`` and, for each name -> q, the estimated q-quantile of ``value``.

    The exact q-quantile is the smallest value with at least q*n values at most it.
    ``value`` must be positive.
    """
    gamma = (1 + alpha) / (1 - alpha)
    log_gamma = math.log(gamma)
    bucket = F.ceil(F.log(F.col(value)) / F.lit(log_gamma)).cast("long")
    buckets = (
        df.where(F.col(value) > 0)
        .groupBy(group, bucket.alias("_b"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    )
    w = Window.partitionBy(group).orderBy("_b")
    with_cum = buckets.withColumn("_cum", F.sum("_n").over(w)).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(group))
    )
    centre = F.lit(2.0) * F.pow(F.lit(gamma), F.col("_b")) / F.lit(gamma + 1)
    estimate = F.least(F.greatest(centre, F.col("_lo")), F.col("_hi"))
    aggs = [F.first("_total").alias("n")]
    for name, q in quantiles.items():
        reached = F.col("_cum") >= F.lit(q) * F.col("_total")
        aggs.append(F.min_by(F.when(reached, estimate), F.when(reached, F.col("_b"))).alias(name))
    return with_cum.groupBy(group).agg(*aggs)


def approx_distinct(c: Column | str, rsd: float) -> Column:
    return F.approx_count_distinct(c, rsd).cast("double")

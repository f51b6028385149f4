"""Week-over-week comparisons over sparse weekly series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trend_status(prev: Column, delta: Column) -> Column:
    return (
        F.when(prev.isNull(), F.lit("new"))
        .when(delta > 0, F.lit("up"))
        .when(delta < 0, F.lit("down"))
        .otherwise(F.lit("flat"))
    )


def week_over_week(
    counts: DataFrame,
    key: str | list[str],
    week: str = "ingest_week",
    count: str = "job_count",
) -> DataFrame:
    """Compare each row's count with its key's nearest earlier observed week.

    Gaps are skipped (the previous *row* of the key, not the previous calendar week);
    a null week sorts before every date. Adds ``prev_week_count``, ``delta``, ``status``.
    The input is an aggregate (weeks x keys), so the per-key window stays small.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(week).asc_nulls_first())
    prev = F.lag(count).over(w)
    return (
        counts.withColumn("prev_week_count", prev)
        .withColumn("delta", F.col(count) - F.coalesce(F.col("prev_week_count"), F.lit(0)))
        .withColumn("status", trend_status(F.col("prev_week_count"), F.col("delta")))
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """At most ``k`` rows per group in ``order``, numbered 1..n in ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)

"""Choosing one row per key with a total, deterministic order.

Bronze keeps, per posting id, the row with the greatest ``fetched_at``, then the greatest
``snapshot_key``; remaining ties go to the smallest row by the content columns (nulls first,
text by code point, arrays element by element). ``row_number() == 1`` over that order lets
Spark plan a partial ``WindowGroupLimit`` before the shuffle, so each map task ships at most
one row per id: a hot id cannot flood a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Content tie-break order after fetched_at and snapshot_key.
TIE_BREAK = ["position", "company", "description", "location", "date", "salary_min", "salary_max", "tags"]


def content_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in TIE_BREAK]


def latest_order() -> list[Column]:
    """Most recent first, then the smallest content."""
    return [F.col("fetched_at").desc(), F.col("snapshot_key").desc(), *content_order()]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order`` (a top-1 window)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_id(raw: DataFrame) -> DataFrame:
    """One row per non-null id: the bronze winner, all input columns kept."""
    return first_per_key(raw.where(F.col("id").isNotNull()), ["id"], latest_order())


def version_per_snapshot(raw: DataFrame) -> DataFrame:
    """One row per (id, snapshot_key): the id's version in that snapshot."""
    return first_per_key(raw.where(F.col("id").isNotNull()), ["id", "snapshot_key"], content_order())

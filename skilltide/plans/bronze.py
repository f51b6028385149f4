"""Bronze: one row per posting id, the most recently fetched version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skilltide.operators.dedupe import latest_per_id
from skilltide.schema import POSTING_FIELDS, RAW_SCHEMA


def to_raw_schema(raw: DataFrame) -> DataFrame:
    """Project any raw input onto the fixed raw schema (missing columns become null)."""
    present = set(raw.columns)
    return raw.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in RAW_SCHEMA.fields
        ]
    )


def build_bronze(raw: DataFrame) -> DataFrame:
    """Drop rows with a null id; keep the latest version of each id; nine posting columns."""
    return latest_per_id(raw).select(*POSTING_FIELDS)


def null_id_rows(raw: DataFrame) -> DataFrame:
    """Raw rows bronze drops because their id is null, repeats kept."""
    return raw.where(F.col("id").isNull())


def bronze_as_of(raw: DataFrame, as_of: Column | str) -> DataFrame:
    """Bronze as it stood at ``as_of``: only snapshots fetched up to then count."""
    cutoff = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    return build_bronze(raw.where(F.col("fetched_at") <= cutoff))


def observe_raw(raw: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach row and null-id counters filled in by whatever action runs next."""
    obs = Observation("raw_input")
    observed = raw.observe(
        obs,
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_id_rows"),
    )
    return observed, obs


def upsert_bronze(old_bronze: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Merge rows fetched after the old bronze was built into it, with a per-id action.

    Every new row is newer than anything behind ``old_bronze``, so an id seen again takes
    the winner among its new rows; other ids keep their old row. ``action`` is ``insert``
    for ids new to bronze, ``update`` when the row changed (nulls equal), else ``keep``.
    """
    fresh = build_bronze(new_raw)
    old = old_bronze.select(*[F.col(c).alias(f"old_{c}") for c in POSTING_FIELDS])
    joined = old.join(fresh, old["old_id"] == fresh["id"], "full_outer")
    same = None
    for c in POSTING_FIELDS[1:]:
        eq = F.col(f"old_{c}").eqNullSafe(F.col(c))
        same = eq if same is None else same & eq
    action = (
        F.when(F.col("old_id").isNull(), F.lit("insert"))
        .when(F.col("id").isNull() | same, F.lit("keep"))
        .otherwise(F.lit("update"))
    )
    took_new = F.col("id").isNotNull()
    return joined.select(
        *[F.when(took_new, F.col(c)).otherwise(F.col(f"old_{c}")).alias(c) for c in POSTING_FIELDS],
        action.alias("action"),
    )

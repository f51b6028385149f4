"""Checks on landed snapshots and weekly runs, before and beside bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import posting_date, week_start
from skilltide.functions.text import normalize_text
from skilltide.operators.sketches import approx_distinct
from skilltide.schema import POSTING_FIELDS


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def snapshot_quality(raw: DataFrame) -> DataFrame:
    """Per snapshot key: rows, missing and empty ids, repeats, unreadable dates, empty text.

    Rows are reduced to a digest on the way in, so the shuffle moves no texts. Equal rows have equal
    ids, hence the ids are counted from the same groups.
    """
    # JSON keeps apart what plain hashing of the fields in turn would not: nulls, and the ends of lists.
    row = F.md5(F.to_json(F.struct(F.unix_micros("fetched_at").alias("at"), *POSTING_FIELDS), {"ignoreNullFields": "false"}))
    rows = raw.select(
        "snapshot_key",
        "fetched_at",
        "id",
        row.alias("row"),
        week_start(posting_date("date")).isNull().cast("long").alias("bad_dates"),
        (_blank("position") & _blank("description")).cast("long").alias("no_text"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_rows", "bad_dates", "no_text")]
    first = F.min("fetched_at").alias("fetched_at")
    per_row = rows.withColumn("n_rows", F.lit(1)).groupBy("snapshot_key", "id", "row").agg(first, *sums)
    per_id = per_row.groupBy("snapshot_key", "id").agg(first, *sums, F.count(F.lit(1)).alias("different"))
    known = F.col("id").isNotNull()
    return per_id.groupBy("snapshot_key").agg(
        first,
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(F.sum(F.when(~known, F.col("n_rows"))), F.lit(0)).alias("null_ids"),
        F.coalesce(F.sum(F.when(F.col("id") == "", F.col("n_rows"))), F.lit(0)).alias("empty_ids"),
        (F.sum("n_rows") - F.sum("different")).alias("repeated_rows"),
        F.count(F.when(known, 1)).alias("distinct_ids"),
        F.count(F.when(known & (F.col("n_rows") > 1), 1)).alias("repeated_ids"),
        F.sum("bad_dates").alias("bad_dates"),
        F.sum("no_text").alias("no_text"),
    )


def approx_distinct_ids_per_snapshot(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Rows and an HLL++ estimate of distinct non-null ids per snapshot key."""
    return raw.groupBy("snapshot_key").agg(
        F.count(F.lit(1)).alias("n_rows"), approx_distinct("id", rsd).alias("distinct_ids")
    )


def relanded_snapshots(raw: DataFrame) -> DataFrame:
    """Pairs of keys holding the same multiset of postings.

    Candidates share an order-free fingerprint (row count and two sums of row hashes);
    each candidate pair is then verified exactly by comparing per-row multiplicities, so
    hash collisions can never produce a false pair.
    """
    row = F.struct(*POSTING_FIELDS)
    per_key = raw.groupBy("snapshot_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("fetched_at").alias("first_fetch"),
        F.sum(F.xxhash64(row).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(row).cast("decimal(38,0)")).alias("h2"),
    )
    a = per_key.select([F.col(c).alias(f"a_{c}") for c in per_key.columns])
    b = per_key.select([F.col(c).alias(f"b_{c}") for c in per_key.columns])
    before = (F.col("a_first_fetch") < F.col("b_first_fetch")) | (
        (F.col("a_first_fetch") == F.col("b_first_fetch")) & (F.col("a_snapshot_key") < F.col("b_snapshot_key"))
    )
    candidates = a.join(
        b,
        (F.col("a_n_rows") == F.col("b_n_rows")) & (F.col("a_h1") == F.col("b_h1")) & (F.col("a_h2") == F.col("b_h2")),
    ).where(before)
    pairs = candidates.select(
        F.col("a_snapshot_key").alias("original_key"),
        F.col("b_snapshot_key").alias("copy_key"),
        F.col("a_n_rows").alias("n_rows"),
        F.col("a_first_fetch").alias("_t0"),
        F.col("b_first_fetch").alias("_t1"),
    )
    # Only rows of candidate keys are counted row by row; candidates are rare, so this
    # aggregate reads a small slice of raw rather than shuffling all of it.
    candidate_keys = pairs.select(F.col("original_key").alias("snapshot_key")).unionByName(
        pairs.select(F.col("copy_key").alias("snapshot_key"))
    ).distinct()
    multiplicity = (
        raw.join(candidate_keys, "snapshot_key", "left_semi")
        .groupBy("snapshot_key", row.alias("_row"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    left = pairs.join(multiplicity, pairs["original_key"] == multiplicity["snapshot_key"]).select(
        "original_key", "copy_key", "_row", F.col("_n")
    )
    right = pairs.join(multiplicity, pairs["copy_key"] == multiplicity["snapshot_key"]).select(
        "original_key", "copy_key", "_row", (-F.col("_n")).alias("_n")
    )
    mismatched = (
        left.unionByName(right)
        .groupBy("original_key", "copy_key", "_row")
        .agg(F.sum("_n").alias("_d"))
        .where(F.col("_d") != 0)
        .select("original_key", "copy_key")
        .distinct()
    )
    return pairs.join(mismatched, ["original_key", "copy_key"], "left_anti").select(
        "original_key",
        "copy_key",
        "n_rows",
        F.floor(F.col("_t1").cast("double") - F.col("_t0").cast("double")).cast("long").alias("gap_seconds"),
    )


def company_name_variants(raw: DataFrame) -> DataFrame:
    per_name = (
        raw.where(F.col("company").isNotNull())
        .groupBy(F.col("company").alias("variant"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("normalized", normalize_text("variant"))
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return (
        per_name.withColumn("n_variants", n)
        .where(F.col("n_variants") >= 2)
        .select("normalized", "variant", "n_rows", "n_variants")
    )


def trigger_run_audit(runs: DataFrame, raw: DataFrame) -> DataFrame:
    per_key = raw.groupBy("snapshot_key").agg(F.count(F.lit(1)).alias("_rows"))
    joined = runs.join(per_key, "snapshot_key", "left")
    landed = F.col("snapshot_key").isNotNull() & F.col("_rows").isNotNull()
    seconds = F.col("finished_at").cast("double") - F.col("started_at").cast("double")
    return joined.select(
        "run_id",
        "scheduled_for",
        F.col("attempt").cast("int").alias("attempt"),
        "status",
        landed.alias("landed"),
        F.when(F.col("snapshot_key").isNotNull(), F.coalesce("_rows", F.lit(0))).cast("long").alias("n_rows"),
        seconds.alias("duration_seconds"),
        ((F.col("status") == "succeeded") & ~landed).alias("missing_snapshot"),
    ).withColumn("missing_snapshot", F.coalesce("missing_snapshot", F.lit(False)))


def missed_weekly_fetches(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Scheduled Mondays with no successful attempt, and the next snapshot after each.

    The next snapshot is found by merging the missed Mondays with the distinct snapshot
    times in time order (snapshots first on equal times, so "after" is strict) and taking
    the first snapshot that follows. Both lists follow the weekly calendar, not the row count.
    """
    missed = (
        runs.groupBy("scheduled_for")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max_by("status", "attempt").alias("last_status"),
            F.count(F.when(F.col("status") == "succeeded", 1)).alias("_ok"),
        )
        .where(F.col("_ok") == 0)
    )
    snaps = raw.select("snapshot_key", "fetched_at").distinct()
    events = missed.select(
        F.col("scheduled_for").alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_key"),
        "scheduled_for", "attempts", "last_status",
    ).unionByName(
        snaps.select(
            F.col("fetched_at").alias("_t"), F.lit(0).alias("_kind"), F.col("snapshot_key").alias("_key"),
            F.lit(None).cast("timestamp").alias("scheduled_for"), F.lit(None).cast("long").alias("attempts"),
            F.lit(None).cast("string").alias("last_status"),
        )
    )
    later = Window.orderBy("_t", "_kind", "_key").rowsBetween(1, Window.unboundedFollowing)
    nxt = F.first(F.when(F.col("_kind") == 0, F.struct(F.col("_key").alias("k"), F.col("_t").alias("t"))), ignorenulls=True).over(later)
    return (
        events.withColumn("_next", nxt)
        .where(F.col("_kind") == 1)
        .select(
            "scheduled_for",
            "attempts",
            "last_status",
            F.col("_next.k").alias("next_snapshot_key"),
            F.col("_next.t").alias("next_fetched_at"),
        )
    )

"""Posting history across snapshots: versions, change log, SCD2, diffs and past reports.

An id's *version* in a snapshot is its row there (the smallest by content when several
differ). Versions are ordered per id by (fetched_at, snapshot_key). After the per-(id,
snapshot) reduction an id has at most one row per snapshot, so per-id windows are bounded
by the snapshot calendar, not by how often a hot id repeats inside one snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import posting_date, utc_date, week_start
from skilltide.operators.dedupe import content_order, first_per_key, version_per_snapshot
from skilltide.functions.text import search_text
from skilltide.operators.trends import trend_status
from skilltide.plans.bronze import build_bronze
from skilltide.plans.gold import gold_trends, weekly_skill_counts
from skilltide.plans.silver import Tagger, enrich
from skilltide.schema import CONTENT_FIELDS, GOLD_COLUMNS, POSTING_FIELDS


def _by_id_in_time() -> Window:
    return Window.partitionBy("id").orderBy("fetched_at", "snapshot_key")


def snapshot_times(raw: DataFrame) -> DataFrame:
    """Each snapshot key with its least fetch time (one row per landed file)."""
    return raw.groupBy("snapshot_key").agg(F.min("fetched_at").alias("fetched_at"))


def versions(raw: DataFrame) -> DataFrame:
    """One row per (id, snapshot_key): the id's version there and the snapshot's fetch time.

    A snapshot's time is the least fetch time of its rows, so a stray row stamped with
    another time cannot reorder the id's history. The per-(id, snapshot) choice runs as a
    partial top-1 before its shuffle, so an id repeated throughout one snapshot is reduced
    map-side; later per-id windows see at most one row per snapshot.
    """
    v = version_per_snapshot(raw).select("id", "snapshot_key", *CONTENT_FIELDS)
    return v.join(snapshot_times(raw), "snapshot_key").select(
        "id", "snapshot_key", "fetched_at", *CONTENT_FIELDS
    )


def flagged_versions(raw: DataFrame) -> DataFrame:
    """Versions with ``_first`` and ``changed_fields`` against the id's previous snapshot."""
    w = _by_id_in_time()
    lagged = versions(raw).select(
        "*",
        F.lag("snapshot_key").over(w).alias("_prev_key"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in CONTENT_FIELDS],
    )
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in CONTENT_FIELDS])
    )
    first = F.col("_prev_key").isNull()
    return lagged.withColumn("_first", first).withColumn(
        "changed_fields", F.when(first, F.array().cast("array<string>")).otherwise(diffs)
    )


def change_log(raw: DataFrame) -> DataFrame:
    """Each snapshot where an id first appears or its content differs from the previous one."""
    return (
        flagged_versions(raw)
        .where(F.col("_first") | (F.size("changed_fields") > 0))
        .select(
            "id",
            "snapshot_key",
            "fetched_at",
            F.when(F.col("_first"), F.lit("first")).otherwise(F.lit("changed")).alias("change"),
            "changed_fields",
        )
    )


def scd2_history(raw: DataFrame) -> DataFrame:
    """Every run of equal consecutive versions of each id, with its validity interval.

    Runs start where the change log has a row; numbering and closing them is a second
    window over the same id partitioning, so no further shuffle is needed.
    """
    w = _by_id_in_time()
    starts = flagged_versions(raw).where(F.col("_first") | (F.size("changed_fields") > 0))
    return starts.select(
        "id",
        F.row_number().over(w).cast("int").alias("version_no"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
        *CONTENT_FIELDS,
    ).select(
        "id",
        "version_no",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *CONTENT_FIELDS,
    )


def snapshot_diff(raw: DataFrame) -> DataFrame:
    """Per snapshot after the first: ids added, removed, changed and unchanged vs the previous.

    One per-id window compares each version with the id's own versions before and after it. An id
    that skips the next snapshot counts as removed there, one that skipped the previous as added.
    The snapshot order itself is a window over the distinct keys (one per fetch).
    """
    seq = Window.orderBy("fetched_at", "snapshot_key")
    order = snapshot_times(raw).select(
        "snapshot_key", "fetched_at",
        F.lag("snapshot_key").over(seq).alias("prev_key"),
        F.lead("snapshot_key").over(seq).alias("next_key"),
    )
    v = flagged_versions(raw).select(
        "snapshot_key",
        F.col("_prev_key").alias("_before"),
        F.lead("snapshot_key").over(_by_id_in_time()).alias("_after"),
        (F.size("changed_fields") > 0).alias("_changed"),
    )
    v = v.join(order.drop("fetched_at"), "snapshot_key")
    stays = F.when(F.col("_changed"), "changed").otherwise("unchanged")
    here = F.when(F.col("_before").eqNullSafe(F.col("prev_key")), stays).otherwise("added")
    gone = F.when(~F.col("_after").eqNullSafe(F.col("next_key")), "removed")
    events = F.array(
        F.struct(F.col("snapshot_key").alias("key"), here.alias("cls")), F.struct(F.col("next_key").alias("key"), gone.alias("cls"))
    )
    counts = v.select(F.explode(events).alias("e")).groupBy(F.col("e.key").alias("snapshot_key")).agg(
        *[F.count(F.when(F.col("e.cls") == k, 1)).alias(k) for k in ("added", "removed", "changed", "unchanged")]
    )
    return (
        order.where(F.col("prev_key").isNotNull())
        .join(counts, "snapshot_key", "left")
        .select(
            "snapshot_key",
            "prev_key",
            "fetched_at",
            *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in ("added", "removed", "changed", "unchanged")],
        )
    )


def posting_lifetimes(raw: DataFrame) -> DataFrame:
    """First and last fetch, snapshots and whether still listed, per id.

    A partial aggregate per (id, snapshot) runs before the first shuffle, so a hot id is
    reduced map-side; the per-id aggregate then sees at most one row per snapshot.
    """
    latest = raw.agg(F.max("fetched_at")).scalar()
    per_snapshot = (
        raw.where(F.col("id").isNotNull())
        .groupBy("id", "snapshot_key")
        .agg(F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"))
    )
    return (
        per_snapshot.groupBy("id")
        .agg(
            F.min("_first").alias("first_fetched_at"),
            F.max("_last").alias("last_fetched_at"),
            F.count(F.lit(1)).alias("n_snapshots"),
        )
        .withColumn("open_in_latest", F.col("last_fetched_at") == latest)
        .withColumn(
            "days_listed",
            F.floor(
                (F.col("last_fetched_at").cast("double") - F.col("first_fetched_at").cast("double")) / 86400
            ).cast("long"),
        )
        .select("id", "first_fetched_at", "last_fetched_at", "n_snapshots", "days_listed", "open_in_latest")
    )


def posting_fetch_lag(bronze: DataFrame, raw: DataFrame) -> DataFrame:
    first = raw.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("fetched_at").alias("first_fetched_at"))
    dated = bronze.select("id", posting_date("date").alias("posting_date")).where(F.col("posting_date").isNotNull())
    return dated.join(first, "id").select(
        "id",
        "posting_date",
        week_start(F.col("posting_date")).alias("ingest_week"),
        "first_fetched_at",
        F.datediff(utc_date(F.col("first_fetched_at")), F.col("posting_date")).cast("int").alias("lag_days"),
    )


# ---------------------------------------------------------------- gold as of past moments
def gold_change(old_gold: DataFrame, new_gold: DataFrame) -> DataFrame:
    """Rows of ``new_gold`` that differ from ``old_gold``: added, removed or changed."""
    o = old_gold.select(*[F.col(c).alias(f"o_{c}") for c in GOLD_COLUMNS])
    n = new_gold.select(*GOLD_COLUMNS)
    on = F.col("o_ingest_week").eqNullSafe(F.col("ingest_week")) & (F.col("o_skill") == F.col("skill"))
    joined = o.join(n, on, "full_outer")
    same = None
    for c in ["job_count", "prev_week_count", "delta", "status"]:
        eq = F.col(f"o_{c}").eqNullSafe(F.col(c))
        same = eq if same is None else same & eq
    change = (
        F.when(F.col("o_skill").isNull(), F.lit("added"))
        .when(F.col("skill").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        F.when(F.col("skill").isNull(), F.col("o_ingest_week")).otherwise(F.col("ingest_week")).alias("ingest_week"),
        F.coalesce("skill", "o_skill").alias("skill"),
        "change",
        F.col("o_job_count").alias("old_job_count"),
        "job_count",
        "prev_week_count",
        "delta",
        "status",
    )


def apply_gold_change(old_gold: DataFrame, changes: DataFrame) -> DataFrame:
    """Old gold with the changed rows replaced, removed rows dropped and added rows appended."""
    keys = changes.select("ingest_week", "skill")
    on = old_gold["ingest_week"].eqNullSafe(keys["ingest_week"]) & (old_gold["skill"] == keys["skill"])
    kept = old_gold.join(keys, on, "left_anti")
    fresh = changes.where(F.col("change") != "removed").select(*GOLD_COLUMNS)
    return kept.select(*GOLD_COLUMNS).unionByName(fresh)


def historical_latest_weeks(raw: DataFrame, runs: DataFrame, tagger: Tagger) -> DataFrame:
    """For each successful run, the latest-week gold rows computed from snapshots up to it.

    Rather than rebuilding gold once per run, each id's bronze winner is tracked over time:
    the best row of each (id, fetched_at) is the id's bronze row from that fetch until the
    id's next fetch. Each such interval adds +1 to its (week, skill) counts at its start and
    -1 at its end. Summing these events per run bucket and then cumulatively over runs gives
    every run's weekly counts in one pass; the output is bounded by runs x weeks x skills.
    """
    # Run cut-off times: the least fetch time of each succeeded run's snapshot.
    snap_time = raw.groupBy("snapshot_key").agg(F.min("fetched_at").alias("_cut"))
    cuts = (
        runs.where(F.col("status") == "succeeded")
        .select("run_id", "snapshot_key")
        .join(snap_time, "snapshot_key")
        .select("run_id", "_cut")
    )
    # Winner per (id, fetched_at): greatest snapshot_key, then the smallest content.
    best = first_per_key(
        raw.where(F.col("id").isNotNull()),
        ["id", "fetched_at"],
        [F.col("snapshot_key").desc(), *content_order()],
    )
    intervals = _intervals(best, tagger)
    events = intervals.select(
        "ingest_week",
        F.explode_outer("skills").alias("skill"),
        F.array(
            F.struct(F.col("_from").alias("t"), F.lit(1).alias("d")),
            F.struct(F.col("_to").alias("t"), F.lit(-1).alias("d")),
        ).alias("_ev"),
    ).where(F.col("skill").isNotNull())
    events = events.select("ingest_week", "skill", F.explode("_ev").alias("e")).where(F.col("e.t").isNotNull())
    per_time = events.groupBy(F.col("e.t").alias("_t"), "ingest_week", "skill").agg(F.sum("e.d").alias("_d"))
    # Map each event time to the first run whose cut-off is at or after it.
    times = per_time.select("_t").distinct()
    marks = times.select("_t", F.lit(None).cast("long").alias("run_id"), F.lit(0).alias("_k")).unionByName(
        cuts.select(F.col("_cut").alias("_t"), "run_id", F.lit(1).alias("_k"))
    )
    ahead = Window.orderBy("_t", "_k", "_ri").rowsBetween(0, Window.unboundedFollowing)
    run_order = Window.orderBy("_cut", "run_id")
    ordered_runs = cuts.select("run_id", "_cut", F.row_number().over(run_order).alias("_ri"))
    bucket_of = (
        marks.join(ordered_runs.select("run_id", "_ri"), "run_id", "left")
        .withColumn("_bucket", F.first("_ri", ignorenulls=True).over(ahead))
        .where(F.col("_k") == 0)
        .select("_t", "_bucket")
    )
    per_bucket = (
        per_time.join(bucket_of, "_t")
        .where(F.col("_bucket").isNotNull())
        .groupBy("_bucket", "ingest_week", "skill")
        .agg(F.sum("_d").alias("_d"))
    )
    # Running totals per (week, skill) over buckets; each value holds until the next bucket.
    series = Window.partitionBy("ingest_week", "skill").orderBy("_bucket")
    n_runs = ordered_runs.agg(F.max("_ri")).scalar()
    totals = per_bucket.select(
        "ingest_week",
        "skill",
        "_bucket",
        F.sum("_d").over(series.rowsBetween(Window.unboundedPreceding, 0)).alias("job_count"),
        F.coalesce(F.lead("_bucket").over(series) - 1, n_runs).alias("_until"),
    )
    per_run = totals.where(F.col("job_count") > 0).select(
        F.explode(F.sequence("_bucket", "_until")).alias("_ri"), "ingest_week", "skill", F.col("job_count").cast("long")
    )
    trends = (
        per_run.withColumn(
            "prev_week_count",
            F.lag("job_count").over(Window.partitionBy("_ri", "skill").orderBy(F.col("ingest_week").asc_nulls_first())),
        )
        .withColumn("delta", F.col("job_count") - F.coalesce("prev_week_count", F.lit(0)))
    )
    trends = trends.withColumn("status", trend_status(F.col("prev_week_count"), F.col("delta")))
    latest = trends.groupBy("_ri").agg(F.max("ingest_week").alias("_w"))
    chosen = trends.join(latest, "_ri").where(F.col("ingest_week") == F.col("_w"))
    return chosen.join(ordered_runs.select("run_id", "_ri"), "_ri").select("run_id", *GOLD_COLUMNS)


def _intervals(best: DataFrame, tagger: Tagger) -> DataFrame:
    """Each winner row tagged, valid from its fetch until the id's next fetch (or open).

    Rows are tagged first, so the per-id window carries skills and week instead of descriptions.
    """
    tagged = best.select("id", "fetched_at", "date", search_text().alias("_text")).select(
        "id",
        F.col("fetched_at").alias("_from"),
        tagger.vocabulary.skills(F.col("_text")).alias("skills"),
        week_start(posting_date("date")).alias("ingest_week"),
    )
    w = Window.partitionBy("id").orderBy("_from")
    return tagged.select("_from", F.lead("_from").over(w).alias("_to"), "skills", "ingest_week")


def updated_counts(gold: DataFrame, old_rows: DataFrame, new_rows: DataFrame, tagger: Tagger) -> DataFrame:
    """Weekly skill counts behind ``gold`` after ``old_rows`` of bronze gave way to ``new_rows``."""
    columns = ["ingest_week", "skill", "job_count"]
    total = gold.select(*columns)
    for rows, sign in ((old_rows, -1), (new_rows, 1)):
        counts = weekly_skill_counts(enrich(rows.select(*POSTING_FIELDS), tagger))
        total = total.unionByName(counts.select("ingest_week", "skill", (F.col("job_count") * sign).alias("job_count")))
    return total.groupBy("ingest_week", "skill").agg(F.sum("job_count").alias("job_count")).where(F.col("job_count") > 0)


def merge_history(history: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Extend a stored SCD2 history with snapshots fetched after it was built.

    Versions of the new snapshots are compared, per id, with the id's current version in
    ``history``; a changed or first-seen id gets new runs, and its previous current run is
    closed at the first new run's start. Rows of ids without news are returned unchanged.
    """
    current = history.where(F.col("is_current")).select(
        "id", F.col("version_no").alias("_last_no"), F.col("valid_from").alias("_cur_from"),
        *[F.col(c).alias(f"_cur_{c}") for c in CONTENT_FIELDS],
    )
    fresh = flagged_versions(new_raw).select("id", "snapshot_key", "fetched_at", *CONTENT_FIELDS, "_first", "changed_fields")
    # The first new version of an id is a change only if it differs from the stored current one.
    joined = fresh.join(current, "id", "left")
    same_as_current = None
    for c in CONTENT_FIELDS:
        eq = F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
        same_as_current = eq if same_as_current is None else same_as_current & eq
    starts_run = F.when(F.col("_first"), F.col("_last_no").isNull() | ~same_as_current).otherwise(
        F.size("changed_fields") > 0
    )
    new_runs = joined.where(starts_run)
    w = _by_id_in_time()
    numbered = new_runs.select(
        "id",
        (F.coalesce(F.col("_last_no"), F.lit(0)) + F.row_number().over(w)).cast("int").alias("version_no"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
        *CONTENT_FIELDS,
    ).withColumn("is_current", F.col("valid_to").isNull())
    first_new = numbered.groupBy("id").agg(F.min("valid_from").alias("_close_at"))
    closed = history.join(first_new, "id", "left").select(
        "id",
        "version_no",
        "valid_from",
        F.when(F.col("is_current") & F.col("_close_at").isNotNull(), F.col("_close_at"))
        .otherwise(F.col("valid_to"))
        .alias("valid_to"),
        *CONTENT_FIELDS,
    ).withColumn("is_current", F.col("valid_to").isNull())
    cols = ["id", "version_no", "valid_from", "valid_to", "is_current", *CONTENT_FIELDS]
    return closed.select(*cols).unionByName(numbered.select(*cols))

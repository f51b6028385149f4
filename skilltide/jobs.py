"""Runnable jobs: each reads the stored tables under ``root`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls, one per report or layer.
Each takes a Spark session and the folder holding the tables
(``raw_postings.parquet``, ``skill_terms.parquet``, ...), and returns a lazy DataFrame;
jobs that maintain a layer write it under the session's shared folder first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide import schema as SCHEMA
from skilltide.plans import analytics as A
from skilltide.plans import backfill as BF
from skilltide.plans import bronze as B
from skilltide.plans import demand as D
from skilltide.plans import history as H
from skilltide.plans import pipeline as P
from skilltide.plans import quality as QL
from skilltide.plans import gold as G
from skilltide.plans import report as R
from skilltide.plans import reposts as RP
from skilltide.plans import silver as S
from skilltide.operators.sketches import log_bucket_quantiles
from skilltide.sources import feed as FD
from skilltide.sources import landing as LD
from skilltide.sources import snapshots as SN
from skilltide.sources import tables as tb
from skilltide.sources.layers import layer_exists, layer_note, materialize, read_layer, scratch_path, update_layer, write_layer

log = logging.getLogger("skilltide")


# ---------------------------------------------------------------- shared inputs
LAYERS_SETTING = "skilltide.layers.root"


def stored_layer(spark: SparkSession, name: str) -> DataFrame | None:
    """A layer written by ``weekly_batch_run`` under the folder the session names, if any.

    Setting ``skilltide.layers.root`` to the layers folder of the weekly run lets every view
    read bronze and silver as stored instead of rebuilding them from raw snapshots.
    """
    root = spark.conf.get(LAYERS_SETTING, None)
    if not root:
        return None
    path = f"{root.rstrip('/')}/{name}"
    return read_layer(spark, path) if layer_exists(spark, path) else None


def bronze_of(spark: SparkSession, root: str) -> DataFrame:
    stored = stored_layer(spark, "bronze")
    return stored if stored is not None else B.build_bronze(tb.raw_postings(spark, root))


def tagger_of(spark: SparkSession, root: str) -> S.Tagger:
    return S.Tagger.from_tables(tb.skill_terms(spark, root), tb.label_rules(spark, root))


def silver_of(spark: SparkSession, root: str) -> DataFrame:
    stored = stored_layer(spark, "silver")
    return stored if stored is not None else S.enrich(bronze_of(spark, root), tagger_of(spark, root))


def counts_of(spark: SparkSession, root: str) -> DataFrame:
    return G.weekly_skill_counts(silver_of(spark, root))


def gold_of(spark: SparkSession, root: str) -> DataFrame:
    return G.gold_trends(counts_of(spark, root))


# ---------------------------------------------------------------- bronze
def bronze_ingest(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build bronze from every landed snapshot and replace the bronze table at ``path``.

    This and the other layer jobs write to a new folder of their own if no path is given.
    """
    raw, observation = B.observe_raw(tb.raw_postings(spark, root))
    path = path or scratch_path(spark, "bronze")
    write_layer(B.build_bronze(raw), path)
    metrics = observation.get
    log.info("bronze: %s raw rows, %s dropped for a null id", metrics["raw_rows"], metrics["null_id_rows"])
    return read_layer(spark, path)


def null_id_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows without an id, written to a quarantine table and returned."""
    path = scratch_path(spark, "null_id_quarantine")
    write_layer(B.null_id_rows(tb.raw_postings(spark, root)), path)
    return read_layer(spark, path)


# ---------------------------------------------------------------- silver
def posting_search_text(spark: SparkSession, root: str) -> DataFrame:
    return S.with_search_text(bronze_of(spark, root)).select("id", "search_text")


def extract_skills(spark: SparkSession, root: str) -> DataFrame:
    vocabulary = tagger_of(spark, root).vocabulary
    return S.extract_skills(bronze_of(spark, root), vocabulary)


def classify_seniority(spark: SparkSession, root: str) -> DataFrame:
    return S.classify(bronze_of(spark, root), tagger_of(spark, root).rules, "seniority")


def classify_work_mode(spark: SparkSession, root: str) -> DataFrame:
    return S.classify(bronze_of(spark, root), tagger_of(spark, root).rules, "work_mode")


def posting_week(spark: SparkSession, root: str) -> DataFrame:
    return S.with_posting_week(bronze_of(spark, root)).select("id", "date", "posting_date", "ingest_week")


def silver_enrich(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Tag the bronze rows of the raw snapshots and replace the silver table at ``path``."""
    path = path or scratch_path(spark, "silver")
    write_layer(S.enrich(B.build_bronze(tb.raw_postings(spark, root)), tagger_of(spark, root)), path)
    return read_layer(spark, path)


def posting_skills(spark: SparkSession, root: str) -> DataFrame:
    return S.posting_skills(silver_of(spark, root))


# ---------------------------------------------------------------- gold
def weekly_skill_counts(spark: SparkSession, root: str) -> DataFrame:
    return counts_of(spark, root)


def gold_trends(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Count and compare per week and skill, replacing the gold table at ``path``."""
    path = path or scratch_path(spark, "gold")
    silver = S.enrich(B.build_bronze(tb.raw_postings(spark, root)), tagger_of(spark, root))
    write_layer(G.gold_trends(G.weekly_skill_counts(silver)), path, by="skill")
    return read_layer(spark, path)


def stored_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold written once to the shared folder: a few rows per week, read by several subqueries."""
    return materialize(gold_of(spark, root), "gold")


def latest_week_trends(spark: SparkSession, root: str) -> DataFrame:
    return G.latest_week_trends(stored_gold(spark, root))


def top_risers(spark: SparkSession, root: str) -> DataFrame:
    return G.top_risers(gold_of(spark, root))


def top_fallers(spark: SparkSession, root: str) -> DataFrame:
    return G.top_fallers(gold_of(spark, root))


def new_skills(spark: SparkSession, root: str) -> DataFrame:
    return G.new_skills(gold_of(spark, root))


def report_payload(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_payloads(gold_of(spark, root))


def report_brief(spark: SparkSession, root: str) -> DataFrame:
    return R.report_brief(stored_gold(spark, root), tb.report_templates(spark, root))


# ---------------------------------------------------------------- feed and snapshots
def drop_notices(spark: SparkSession, root: str) -> DataFrame:
    return FD.drop_notices(tb.feed_responses(spark, root))


def feed_schema_parse(spark: SparkSession, root: str) -> DataFrame:
    return FD.schema_parse(tb.feed_responses(spark, root))


def raw_snapshot_scan(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the successful feed bodies as raw snapshot files below ``path``, then read those files.

    One row per object element, typed by the posting schema; files that hold no valid array are
    logged and give none.
    """
    path = path or scratch_path(spark, "raw_snapshots")
    LD.land_bodies(tb.feed_responses(spark, root), path)
    bodies = LD.read_bodies(spark, path)
    for row in FD.invalid_bodies(bodies).toLocalIterator():
        log.warning("no valid JSON array in %s of response %s", row["snapshot_key"], row["response_id"])
    elements = FD.feed_elements(bodies).where(F.col("_obj").isNotNull())
    columns = ["response_id", "snapshot_key", "fetched_at", "element_index", *SCHEMA.POSTING_FIELDS]
    return FD.typed_postings(elements).select(*columns)


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return FD.quarantine(tb.feed_responses(spark, root))


def feed_field_errors(spark: SparkSession, root: str) -> DataFrame:
    return FD.field_errors(tb.feed_responses(spark, root))


def feed_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every successful response under its dated folder and return the landed rows."""
    responses = tb.feed_responses(spark, root)
    raw_root = scratch_path(spark, "raw")
    LD.land(FD.landed_postings(responses), raw_root)
    write_layer(FD.quarantine(responses), f"{raw_root}_quarantine")
    return LD.read_landed(spark, raw_root)


def snapshot_key_build(spark: SparkSession, root: str) -> DataFrame:
    return SN.snapshot_keys(tb.feed_responses(spark, root))


def snapshot_key_parse(spark: SparkSession, root: str) -> DataFrame:
    return SN.key_consistency(tb.raw_postings(spark, root))


# ---------------------------------------------------------------- snapshot quality and runs
def snapshot_quality(spark: SparkSession, root: str) -> DataFrame:
    return QL.snapshot_quality(tb.raw_postings(spark, root))


def approx_distinct_ids_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return QL.approx_distinct_ids_per_snapshot(tb.raw_postings(spark, root))


def relanded_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return QL.relanded_snapshots(tb.raw_postings(spark, root))


def company_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return QL.company_name_variants(tb.raw_postings(spark, root))


def trigger_run_audit(spark: SparkSession, root: str) -> DataFrame:
    return QL.trigger_run_audit(tb.trigger_runs(spark, root), tb.raw_postings(spark, root))


def missed_weekly_fetches(spark: SparkSession, root: str) -> DataFrame:
    return QL.missed_weekly_fetches(tb.trigger_runs(spark, root), tb.raw_postings(spark, root))


# ---------------------------------------------------------------- history
def midpoint_fetch_time(raw: DataFrame):
    """Default cut-off for as-of jobs: halfway between the first and last fetch.

    The one value is computed first and used as a literal, so filters on ``fetched_at``
    reach the Parquet scan, where row-group statistics skip data outside the range.
    """
    mid = raw.agg(
        F.floor((F.min("fetched_at").cast("double") + F.max("fetched_at").cast("double")) / 2).alias("mid")
    ).first()["mid"]
    return F.timestamp_seconds(F.lit(mid).cast("long"))


def posting_change_log(spark: SparkSession, root: str) -> DataFrame:
    return H.change_log(tb.raw_postings(spark, root))


def _micros(raw: DataFrame, moment) -> int:
    """A cut-off as microseconds: a column, a text, or by default halfway through the fetch times."""
    moment = midpoint_fetch_time(raw) if moment is None else moment
    moment = F.lit(moment).cast("timestamp") if isinstance(moment, str) else moment
    return raw.sparkSession.range(1).select(F.unix_micros(moment)).first()[0] or 0


def posting_history_scd2(spark: SparkSession, root: str, cutoff=None, path: str | None = None) -> DataFrame:
    """Bring the table of every posting's versions at ``path`` up to date, and return it.

    A history that does not exist yet is first built from the snapshots up to a cut-off (by
    default halfway through the fetch times). Later snapshots are then merged in, as the weekly job
    does after each landing. Only current versions are read and rewritten; closed ones stay as stored.
    """
    raw = tb.raw_postings(spark, root)
    times = materialize(H.snapshot_times(raw).select("snapshot_key", F.unix_micros("fetched_at").alias("_at")), "snapshot_times")
    rows_of = lambda keys: raw.join(keys.select("snapshot_key"), "snapshot_key", "left_semi")
    path = path or scratch_path(spark, "posting_history")
    if not layer_exists(spark, path):
        first = _micros(raw, cutoff)
        write_layer(H.scd2_history(rows_of(times.where(F.col("_at") <= first))), path, by="is_current", note={"fetched_to": first})
    since = layer_note(spark, path)["fetched_to"]
    newest = times.agg(F.max("_at")).first()[0]
    if newest is not None and newest > since:
        current = read_layer(spark, path).where("is_current")
        merged = H.merge_history(current, rows_of(times.where(F.col("_at") > since)))
        update_layer(merged, path, drop={"true"}, note={"fetched_to": newest})
    return read_layer(spark, path)


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return H.snapshot_diff(tb.raw_postings(spark, root))


def posting_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return H.posting_lifetimes(tb.raw_postings(spark, root))


def posting_fetch_lag(spark: SparkSession, root: str) -> DataFrame:
    raw = tb.raw_postings(spark, root)
    return H.posting_fetch_lag(B.build_bronze(raw), raw)


def bronze_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    raw = tb.raw_postings(spark, root)
    return B.bronze_as_of(raw, as_of if as_of is not None else midpoint_fetch_time(raw))


def bronze_upsert(spark: SparkSession, root: str, cutoff=None, path: str | None = None) -> DataFrame:
    """Merge the snapshots fetched after the cut-off into the bronze table at ``path``.

    A table that does not exist yet is first built from the earlier snapshots. Returns the merged
    rows with what happened to each.
    """
    raw = tb.raw_postings(spark, root)
    c = F.timestamp_micros(F.lit(_micros(raw, cutoff)))
    path = path or scratch_path(spark, "bronze")
    if not layer_exists(spark, path):
        write_layer(B.build_bronze(raw.where(F.col("fetched_at") <= c)), path)
    old = read_layer(spark, path)
    merged = B.upsert_bronze(old, raw.where(F.col("fetched_at") > c))
    # Stored with the actions, which the layer itself leaves out.
    write_layer(merged, path, columns=SCHEMA.POSTING_FIELDS)
    return read_layer(spark, path, columns=merged.columns)


def gold_incremental_refresh(spark: SparkSession, root: str, cutoff=None, path: str | None = None) -> DataFrame:
    """Bring the gold table at ``path`` up to date and return the gold rows that changed.

    A table that does not exist yet is first built from the snapshots up to the cut-off. The table
    notes up to which fetch time it was built, and each run starts from there; so a second run on
    the same snapshots changes nothing. Only postings that newer snapshots add or alter are tagged:
    their old versions are taken off the stored counts and their new ones added. Only the skills
    with changes are written.
    """
    raw = tb.raw_postings(spark, root)
    tagger = tagger_of(spark, root)
    path = path or scratch_path(spark, "gold")
    fetched = F.unix_micros("fetched_at")
    first_run = not layer_exists(spark, path)
    since = _micros(raw, cutoff) if first_run else layer_note(spark, path)["fetched_to"]
    before = materialize(B.build_bronze(raw.where(fetched <= since)), "bronze_before")
    if first_run:
        write_layer(G.gold_trends(G.weekly_skill_counts(S.enrich(before, tagger))), path, by="skill", note={"fetched_to": since})
    old = read_layer(spark, path).select(*SCHEMA.GOLD_COLUMNS)
    merged = materialize(B.upsert_bronze(before, raw.where(fetched > since)), "bronze_merged")
    altered = merged.where(F.col("action") != "keep")
    counts = H.updated_counts(old, before.join(altered.select("id"), "id", "left_semi"), altered, tagger)
    changes = materialize(H.gold_change(old, G.gold_trends(counts)), "gold_changes")
    newest = raw.agg(F.max(fetched)).first()[0]
    if newest is not None and newest > since:
        skills = [r.skill for r in changes.select("skill").distinct().toLocalIterator()]
        rows = H.apply_gold_change(old.where(F.col("skill").isin(skills)), changes)
        update_layer(rows, path, drop=set(skills), note={"fetched_to": newest})
    return changes


def historical_weekly_reports(spark: SparkSession, root: str) -> DataFrame:
    return H.historical_latest_weeks(tb.raw_postings(spark, root), tb.trigger_runs(spark, root), tagger_of(spark, root))


# ---------------------------------------------------------------- market views
def company_weekly_postings(spark: SparkSession, root: str) -> DataFrame:
    weeks = S.with_posting_week(bronze_of(spark, root))
    return weeks.groupBy("company", "ingest_week").agg(F.count(F.lit(1)).alias("postings"))


def company_top_skills(spark: SparkSession, root: str) -> DataFrame:
    return A.company_top_skills(silver_of(spark, root))


def salary_by_skill(spark: SparkSession, root: str) -> DataFrame:
    return A.salary_by_skill(silver_of(spark, root))


def salary_trends(spark: SparkSession, root: str) -> DataFrame:
    return A.salary_trends(silver_of(spark, root))


def skill_salary_premium(spark: SparkSession, root: str) -> DataFrame:
    """What each skill multiplies the salary by if all else about a posting is equal."""
    return D.salary_premium(silver_of(spark, root))


def rising_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words outside the vocabulary that the latest four weeks use clearly more: candidates for new skills."""
    dated = S.with_posting_week(S.with_search_text(bronze_of(spark, root)))
    return D.rising_terms(dated, tb.skill_terms(spark, root))


def approx_salary_quantiles_by_skill(spark: SparkSession, root: str) -> DataFrame:
    rows = A.usable_salary(silver_of(spark, root)).select(
        ((F.col("salary_min").cast("double") + F.col("salary_max")) / 2).alias("mid"), F.explode_outer("skills").alias("skill")
    ).where(F.col("skill").isNotNull())
    q = log_bucket_quantiles(rows, "skill", "mid", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return q.select("skill", F.col("n").alias("n_postings"), "p25", "p50", "p75")


def approx_distinct_companies_per_skill(spark: SparkSession, root: str) -> DataFrame:
    """Distinct companies per dated (week, skill), counted exactly in two aggregation steps.

    The exact count is cheaper here than a HyperLogLog sketch per group: (week, skill,
    company) triples reduce map-side, and thousands of dense sketches would not.
    """
    silver = silver_of(spark, root).where(F.col("ingest_week").isNotNull())
    exploded = silver.select("ingest_week", "company", F.explode_outer("skills").alias("skill")).where(
        F.col("skill").isNotNull()
    )
    per_company = exploded.groupBy("ingest_week", "skill", "company").agg(F.count(F.lit(1)).alias("_n"))
    return per_company.groupBy("ingest_week", "skill").agg(
        F.sum("_n").cast("long").alias("job_count"), F.count("company").cast("double").alias("distinct_companies")
    )


def skill_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return A.skill_first_last_seen(counts_of(spark, root))


def skill_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return A.skill_moving_average(materialize(counts_of(spark, root), "weekly_counts")).select("ingest_week", "skill", "job_count", "avg_4w")


def calendar_week_trends(spark: SparkSession, root: str) -> DataFrame:
    return A.calendar_week_trends(materialize(counts_of(spark, root), "weekly_counts")).select(
        "ingest_week", "skill", "job_count", "prev_week_count", "delta", "status"
    )


def seniority_weekly_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.label_weekly_counts(silver_of(spark, root), "seniority")


def work_mode_weekly_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.label_weekly_counts(silver_of(spark, root), "work_mode")


def seniority_trends(spark: SparkSession, root: str) -> DataFrame:
    return A.label_trends(A.label_weekly_counts(silver_of(spark, root), "seniority"), "seniority")


def work_mode_trends(spark: SparkSession, root: str) -> DataFrame:
    return A.label_trends(A.label_weekly_counts(silver_of(spark, root), "work_mode"), "work_mode")


def skill_seniority_matrix(spark: SparkSession, root: str) -> DataFrame:
    return A.skill_label_matrix(silver_of(spark, root), "seniority")


def skill_work_mode_matrix(spark: SparkSession, root: str) -> DataFrame:
    return A.skill_label_matrix(silver_of(spark, root), "work_mode")


def skill_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return A.skill_cooccurrence(silver_of(spark, root))


def skill_category_weekly_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.skill_category_weekly_counts(silver_of(spark, root), tagger_of(spark, root).vocabulary)


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.rule_hit_counts(bronze_of(spark, root), tagger_of(spark, root).rules, tb.label_rules(spark, root))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return A.label_conflicts(bronze_of(spark, root), tagger_of(spark, root).rules)


def skill_substring_only_matches(spark: SparkSession, root: str) -> DataFrame:
    vocabulary = tagger_of(spark, root).vocabulary
    return A.skill_substring_only_matches(bronze_of(spark, root), vocabulary, tb.skill_terms(spark, root))


def untagged_postings_by_week(spark: SparkSession, root: str) -> DataFrame:
    return A.untagged_by_week(silver_of(spark, root))


def skill_share_by_week(spark: SparkSession, root: str) -> DataFrame:
    silver = silver_of(spark, root)
    return A.skill_share_by_week(silver, G.weekly_skill_counts(silver))


def top_skills_per_week(spark: SparkSession, root: str) -> DataFrame:
    return A.top_skills_per_week(counts_of(spark, root))


def skill_rank_by_week(spark: SparkSession, root: str) -> DataFrame:
    return A.skill_rank_by_week(counts_of(spark, root)).select(
        "ingest_week", "skill", "job_count", "rank", "prev_rank", "rank_change"
    )


# ---------------------------------------------------------------- whole weekly job
def weekly_batch_run(spark: SparkSession, root: str, layers_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Run raw -> bronze -> silver -> gold -> brief, writing each layer under ``layers_root``."""
    paths = P.LayerPaths.under(layers_root or scratch_path(spark, "layers"))
    return P.weekly_run(
        spark, tb.raw_postings(spark, root), tagger_of(spark, root), tb.report_templates(spark, root), paths, fmt
    )


def vocabulary_backfill(spark: SparkSession, root: str, terms=("php",), layers_root: str | None = None) -> DataFrame:
    """Add terms to the vocabulary and bring silver and gold under ``layers_root`` up to date.

    Layers that don't exist yet are first built from the raw snapshots. Returns the whole gold.
    """
    paths = P.LayerPaths.under(layers_root or scratch_path(spark, "layers"))
    tagger = tagger_of(spark, root)
    if not layer_exists(spark, paths.silver):
        write_layer(S.enrich(B.build_bronze(tb.raw_postings(spark, root)), tagger), paths.silver)
    if not layer_exists(spark, paths.gold):
        write_layer(G.gold_trends(G.weekly_skill_counts(read_layer(spark, paths.silver))), paths.gold, by="skill")
    return BF.add_terms(spark, paths, tagger.vocabulary, terms)


# ---------------------------------------------------------------- reposts
def repost_groups(spark: SparkSession, root: str) -> DataFrame:
    return RP.repost_groups(bronze_of(spark, root))


def repost_components(spark: SparkSession, root: str) -> DataFrame:
    return RP.repost_components(bronze_of(spark, root))


def near_duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    return RP.near_duplicate_postings(bronze_of(spark, root))


# ---------------------------------------------------------------- streaming
def _bronze_stream_run(spark: SparkSession, root: str) -> tuple:
    from skilltide.streaming import bronze_stream as BS

    work = scratch_path(spark, "stream")
    sink = BS.UpsertSink(work, tagger_of(spark, root))
    BS.run_bronze_stream(spark, BS.raw_stream(spark, root), sink, f"{work}/_checkpoint")
    return BS, sink


def streaming_bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Bronze maintained by the streaming upsert, after all available rows."""
    bs, sink = _bronze_stream_run(spark, root)
    return bs.read_bronze(spark, sink)


def streaming_weekly_skill_counts(spark: SparkSession, root: str) -> DataFrame:
    bs, sink = _bronze_stream_run(spark, root)
    return bs.read_counts(spark, sink)


def streaming_gold_trends(spark: SparkSession, root: str) -> DataFrame:
    bs, sink = _bronze_stream_run(spark, root)
    return bs.read_gold(spark, sink)


def streaming_feed_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed responses as a stream and return every landed row."""
    from skilltide.streaming import bronze_stream as BS
    from skilltide.streaming import feed_stream as FS

    work = scratch_path(spark, "feed_stream")
    sink = FS.LandingSink(f"{work}/raw", f"{work}/quarantine")
    FS.run_landing_stream(BS.raw_stream(spark, root, "feed_responses"), sink, f"{work}/_checkpoint")
    return LD.read_landed(spark, sink.raw_root)


# ---------------------------------------------------------------- feed tags and locations
def tag_skill_agreement(spark: SparkSession, root: str) -> DataFrame:
    return A.tag_skill_agreement(silver_of(spark, root), tb.skill_terms(spark, root))


def location_weekly_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.location_weekly_counts(S.with_posting_week(bronze_of(spark, root)))

"""Snapshot, history and market-view jobs against their reference SQL."""

from __future__ import annotations

import pytest

from skilltide import jobs
from skilltide.plans import reference_sql as Q
from tests.compare import assert_same, duck

NAMES = [
    "snapshot_key_build",
    "snapshot_key_parse",
    "snapshot_quality",
    "trigger_run_audit",
    "missed_weekly_fetches",
    "company_name_variants",
    "posting_lifetimes",
    "posting_fetch_lag",
    "posting_change_log",
    "posting_history_scd2",
    "snapshot_diff",
    "bronze_as_of",
    "company_weekly_postings",
    "company_top_skills",
    "salary_by_skill",
    "salary_trends",
    "skill_first_last_seen",
    "calendar_week_trends",
    "skill_moving_average",
    "seniority_weekly_counts",
    "work_mode_weekly_counts",
    "seniority_trends",
    "work_mode_trends",
    "skill_seniority_matrix",
    "skill_work_mode_matrix",
    "skill_cooccurrence",
    "skill_category_weekly_counts",
    "untagged_postings_by_week",
    "skill_share_by_week",
    "top_skills_per_week",
    "skill_rank_by_week",
    "approx_distinct_companies_per_skill",
    "rule_hit_counts",
    "label_conflicts",
    "skill_substring_only_matches",
    "repost_groups",
    "tag_skill_agreement",
    "historical_weekly_reports",
    "relanded_snapshots",
    "repost_components",
    "bronze_upsert",
    "gold_incremental_refresh",
    "location_weekly_counts",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    sql = getattr(Q, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, root), duck(root), sql)

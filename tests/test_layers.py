"""The bronze, silver and gold jobs against their reference SQL, on stored tables."""

from __future__ import annotations

import pytest

from skilltide import jobs
from skilltide.plans import reference_sql as Q
from tests.compare import assert_same, duck

CASES = [
    ("bronze_ingest", Q.BRONZE_INGEST_SQL),
    ("null_id_quarantine", Q.NULL_ID_QUARANTINE_SQL),
    ("posting_search_text", Q.POSTING_SEARCH_TEXT_SQL),
    ("extract_skills", Q.EXTRACT_SKILLS_SQL),
    ("classify_seniority", Q.CLASSIFY_SENIORITY_SQL),
    ("classify_work_mode", Q.CLASSIFY_WORK_MODE_SQL),
    ("posting_week", Q.POSTING_WEEK_SQL),
    ("silver_enrich", Q.SILVER_ENRICH_SQL),
    ("posting_skills", Q.POSTING_SKILLS_SQL),
    ("weekly_skill_counts", Q.WEEKLY_SKILL_COUNTS_SQL),
    ("gold_trends", Q.GOLD_TRENDS_SQL),
    ("latest_week_trends", Q.LATEST_WEEK_TRENDS_SQL),
    ("top_risers", Q.TOP_RISERS_SQL),
    ("top_fallers", Q.TOP_FALLERS_SQL),
    ("new_skills", Q.NEW_SKILLS_SQL),
    ("report_payload", Q.REPORT_PAYLOAD_SQL),
    ("report_brief", Q.REPORT_BRIEF_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert_same(getattr(jobs, name)(spark, root), duck(root), sql)

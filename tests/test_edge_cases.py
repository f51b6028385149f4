"""Hand-derived edge cases for raw files, dates, tagging and trends, on rows built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skilltide.sources.layers import read_layer
from skilltide.functions.dates import posting_date, week_start
from skilltide.plans import analytics as A
from skilltide.plans import bronze as B
from skilltide.plans import gold as G
from skilltide.plans import silver as S
from skilltide.sources import tables as tb


@pytest.fixture(scope="module")
def tagger(spark, sf001):
    return S.Tagger.from_tables(tb.skill_terms(spark, sf001), tb.label_rules(spark, sf001))


TAGGING = [
    ("Senior Python Engineer", "...", ["python"], "senior", "unspecified"),
    ("React Developer", "...", ["react"], "unspecified", "unspecified"),
    ("JavaScript Dev", "Django, PostgreSQL", ["django", "go", "java", "javascript", "postgresql", "sql"], "unspecified", "unspecified"),
    ("Writer", "Trust, interest, digital laws", ["aws", "git", "rest", "rust"], "unspecified", "unspecified"),
    ("Senior Lead", "mentor junior devs; hybrid or remote", [], "junior", "remote"),
    ("Sr. C++/C# dev", "On-site, CI/CD, Node.js", ["c#", "c++", "ci/cd", "node.js"], "senior", "onsite"),
    ("Dev Pleno", "Trabalho HÍBRIDO", [], "pleno", "hybrid"),
    ("Sênior", "remotely, leadership", [], "unspecified", "unspecified"),
    (None, None, [], "unspecified", "unspecified"),
    ("Mid", "level role, work from home", [], "pleno", "remote"),
    ("éjr", "not remote", [], "unspecified", "remote"),
    ("Staff", "in office", [], "senior", "onsite"),
    ("sr_dev", "on site", [], "unspecified", "unspecified"),
    (None, "Python python PYTHON", ["python"], "unspecified", "unspecified"),
    ("Remote-first", "", [], "unspecified", "remote"),
    ("", "", [], "unspecified", "unspecified"),
]


def test_tagging_rules(spark, tagger):
    rows = [(str(i), p, d) for i, (p, d, *_rest) in enumerate(TAGGING)]
    bronze = spark.createDataFrame(rows, "id string, position string, description string").select(
        "id", "position", F.lit(None).cast("string").alias("company"), "description",
        F.lit(None).cast("string").alias("location"), F.lit(None).cast("array<string>").alias("tags"),
        F.lit(None).cast("string").alias("date"), F.lit(None).cast("bigint").alias("salary_min"),
        F.lit(None).cast("bigint").alias("salary_max"),
    )
    got = {r.id: r for r in S.enrich(bronze, tagger).collect()}
    for i, (_, _, skills, seniority, work_mode) in enumerate(TAGGING):
        r = got[str(i)]
        assert (r.skills, r.seniority, r.work_mode) == (skills, seniority, work_mode), TAGGING[i]


DATES = [
    ("2026-08-10", dt.date(2026, 8, 10)),
    ("2026-08-16T23:30:00-03:00", dt.date(2026, 8, 10)),
    ("2027-01-01T00:00:00Z", dt.date(2026, 12, 28)),
    ("2026-08-15", dt.date(2026, 8, 10)),
    ("2024-02-29", dt.date(2024, 2, 26)),
    ("nope", None),
    ("", None),
    ("2026-02-30", None),
    ("15/08/2026", None),
    ("1755259200", None),
    ("n/a", None),
    ("2026-8-1", None),
    (" 2026-08-10", None),
    ("2026-08-10 12:00", None),
    (None, None),
]


def test_posting_week(spark):
    df = spark.createDataFrame([(d,) for d, _ in DATES], "date string")
    got = [r.w for r in df.select(week_start(posting_date("date")).alias("w")).collect()]
    assert got == [w for _, w in DATES]


def test_trends_skip_gaps_and_sort_the_null_week_first(spark):
    counts = spark.createDataFrame(
        [
            (dt.date(2026, 7, 27), "python", 2), (dt.date(2026, 8, 3), "python", 3), (dt.date(2026, 8, 10), "python", 1),
            (dt.date(2026, 7, 27), "java", 2), (dt.date(2026, 8, 10), "java", 2),
            (dt.date(2026, 8, 3), "vue", 4), (dt.date(2026, 8, 10), "rust", 3),
            (None, "sql", 1), (dt.date(2026, 8, 10), "sql", 2),
        ],
        "ingest_week date, skill string, job_count bigint",
    )
    gold = G.gold_trends(counts)
    got = {(r.ingest_week, r.skill): (r.prev_week_count, r.delta, r.status) for r in gold.collect()}
    assert got[(dt.date(2026, 8, 10), "python")] == (3, -2, "down")
    assert got[(dt.date(2026, 8, 10), "java")] == (2, 0, "flat")
    assert got[(dt.date(2026, 8, 3), "vue")] == (None, 4, "new")
    assert got[(None, "sql")] == (None, 1, "new")
    assert got[(dt.date(2026, 8, 10), "sql")] == (1, 1, "up")
    latest = {r.skill for r in G.latest_week_trends(gold).collect()}
    assert latest == {"python", "java", "rust", "sql"}
    assert [r.skill for r in G.top_risers(gold).where("ingest_week = '2026-08-10'").collect()] == ["sql"]
    assert [r.skill for r in G.top_fallers(gold).where("ingest_week = '2026-08-10'").collect()] == ["python"]
    assert {r.skill for r in G.new_skills(gold).where("ingest_week = '2026-08-10'").collect()} == {"rust"}


def test_large_run_settings_scale_with_input():
    from skilltide.settings import MIB, large_run_conf, shuffle_partitions

    assert shuffle_partitions(100 * 1024**4, 8000) == 409600
    assert shuffle_partitions(10 * MIB, 8) == 16
    conf = large_run_conf(100 * 1024**4, 8000)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_weekly_run_on_rows_without_ids(spark, sf001, tagger, tmp_path):
    from skilltide.plans import pipeline as P

    # Made-up raw rows for the test: every id is missing.
    raw = spark.createDataFrame(
        [("raw/jobs/2026/08/15/jobs_20260815T123000Z.json", dt.datetime(2026, 8, 15, 12, 30), None, "Senior Python Dev")],
        "snapshot_key string, fetched_at timestamp, id string, position string",
    )
    raw = B.to_raw_schema(raw)
    paths = P.LayerPaths.under(str(tmp_path / "layers"))
    brief = P.weekly_run(spark, raw, tagger, tb.report_templates(spark, sf001), paths)
    assert brief.count() == 0
    for p in (paths.bronze, paths.silver, paths.gold):
        assert read_layer(spark, p).count() == 0


def test_small_faults(spark):
    # Made-up values: text behind a date, and salaries near the largest integer.
    dates = spark.createDataFrame([("2026-08-10\n",), ("2026-08-10",)], "date string")
    assert [r.d for r in dates.select(posting_date("date").alias("d")).collect()] == [None, dt.date(2026, 8, 10)]
    top = 2**63 - 1
    silver = spark.createDataFrame(
        [(None, top, top, ["go"]), (None, 1, 3, ["go"])], "ingest_week date, salary_min long, salary_max long, skills array<string>"
    )
    assert A.salary_by_skill(silver).first().avg_mid == float(top) / 2 + 1
    assert A.salary_trends(silver).first().median_mid == float(top) / 2 + 1

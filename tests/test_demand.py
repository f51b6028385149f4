"""Salary premiums, rising terms and vocabulary backfill against plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import math
import unicodedata

import numpy as np
import pytest

from skilltide import jobs
from skilltide.plans import demand
from skilltide.sources.layers import read_layer


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_salary_premiums_equal_least_squares_over_all_rows(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [r for r in jobs.silver_of(spark, root).collect() if r.salary_min and r.salary_max and 0 < r.salary_min <= r.salary_max]
    traits = [{("s", s) for s in r.skills} | {(k, r[k]) for k in ("seniority", "work_mode") if r[k] != "unspecified"} for r in rows]
    names = sorted(set().union(*traits))
    x = np.array([[t in own for t in names] for own in traits], dtype=float)
    y = np.log([(r.salary_min + r.salary_max) / 2 for r in rows])
    # The penalty as further rows: one for each weight, none for the constant.
    full = np.vstack([np.hstack([np.ones((len(x), 1)), x]), np.hstack([np.zeros((len(names), 1)), np.eye(len(names))])])
    weights = np.linalg.lstsq(full, np.concatenate([y, np.zeros(len(names))]), rcond=None)[0][1:]
    want = {n: (int(c), math.exp(w)) for (k, n), c, w in zip(names, x.sum(axis=0), weights) if k == "s"}
    found = {r.skill: (r.n_postings, r.salary_factor) for r in jobs.skill_salary_premium(spark, root).collect()}
    assert found.keys() == want.keys()
    for skill, (n, factor) in found.items():
        assert n == want[skill][0] and factor == pytest.approx(want[skill][1], rel=1e-6)


def test_salary_premiums_of_no_postings(spark, data_dir):
    assert demand.salary_premium(jobs.silver_of(spark, f"{data_dir}/odd").limit(0)).isEmpty()


def plain_words(text):
    runs = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" or c in "+#" else " " for c in text)
    return {w for w in runs.split() if any(unicodedata.category(c)[0] == "L" for c in w)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rising_terms_equal_a_plain_count(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    weeks = {r.id: r.ingest_week for r in jobs.posting_week(spark, root).collect()}
    texts = [(weeks[r.id], plain_words(r.search_text)) for r in jobs.posting_search_text(spark, root).collect() if weeks[r.id]]
    since = max(w for w, _ in texts) - dt.timedelta(days=21)
    sides = [t for w, t in texts if w >= since], [t for w, t in texts if w < since]
    counts = [collections.Counter(word for t in side for word in t) for side in sides]
    known = {r.skill for r in spark.read.parquet(f"{root}/skill_terms.parquet").collect()}
    r, e = map(len, sides)
    want = {}
    for word in (counts[0].keys() | counts[1].keys()) - known:
        a, b = counts[0][word], counts[1][word]
        cells = [(a, r, a + b), (b, e, a + b), (r - a, r, r + e - a - b), (e - b, e, r + e - a - b)]
        score = 2 * sum(o * math.log(o * (r + e) / (row * col)) for o, row, col in cells if o)
        if a / r > b / e and score >= 3.84:
            want[word] = (a, b, pytest.approx(a / r), pytest.approx(b / e), pytest.approx(score))
    found = {row.word: tuple(row)[1:] for row in jobs.rising_terms(spark, root).collect()}
    assert found == want and found


def test_no_term_rises_without_earlier_postings(spark):
    schema = "ingest_week date, search_text string"
    known = spark.createDataFrame([("go",)], "skill string")
    assert demand.rising_terms(spark.createDataFrame([(dt.date(2026, 8, 3), "rust go")], schema), known).isEmpty()
    assert demand.rising_terms(spark.createDataFrame([(None, "rust go")], schema), known).isEmpty()


def test_backfill_equals_a_rebuild_with_the_longer_vocabulary(spark, data_dir, tmp_path):
    root, layers, longer = f"{data_dir}/sf0.01", str(tmp_path / "layers"), str(tmp_path / "tables")
    rows = lambda df: sorted(map(repr, df.collect()))
    jobs.weekly_batch_run(spark, root, layers).collect()
    before = set(read_layer(spark, f"{layers}/gold").inputFiles())
    found = jobs.vocabulary_backfill(spark, root, ["PHP", "php", "java", "no such term"], layers)
    for table in ("raw_postings", "label_rules", "skill_terms"):
        df = spark.read.parquet(f"{root}/{table}.parquet")
        if table == "skill_terms":
            df = df.unionByName(spark.createDataFrame([("php", "language")], "skill string, category string"))
        df.write.parquet(f"{longer}/{table}.parquet")
    assert rows(found) == rows(jobs.gold_of(spark, longer))
    assert rows(read_layer(spark, f"{layers}/silver")) == rows(jobs.silver_of(spark, longer))
    after = [set(read_layer(spark, f"{layers}/{name}").inputFiles()) for name in ("silver", "gold")]
    assert before < after[1]
    jobs.vocabulary_backfill(spark, root, ["php"], layers)
    assert [set(read_layer(spark, f"{layers}/{name}").inputFiles()) for name in ("silver", "gold")] == after

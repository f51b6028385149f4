"""Invariants of the layers, and whole-word matching against Python's regular expressions."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skilltide import jobs
from skilltide.functions.tagging import phrase_matches
from skilltide.plans import bronze as B
from skilltide.plans import gold as G
from skilltide.plans import silver as S
from skilltide.sources import tables as tb


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layer_invariants(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    raw = tb.raw_postings(spark, root)
    bronze = B.build_bronze(raw)
    assert bronze.count() == bronze.select("id").distinct().count()
    # Shuffled input, other partition counts: the same bronze.
    scrambled = raw.repartition(13, F.rand(3)).orderBy(F.rand(5))
    assert sorted(map(repr, B.build_bronze(scrambled).collect())) == sorted(map(repr, bronze.collect()))
    silver = jobs.silver_of(spark, root)
    counts = G.weekly_skill_counts(silver)
    total_skills = silver.select(F.sum(F.size("skills"))).first()[0]
    assert counts.select(F.sum("job_count")).first()[0] == total_skills
    gold = G.gold_trends(counts)
    per_skill = gold.groupBy("skill").agg(
        F.count(F.when(F.col("status") == "new", 1)).alias("news"),
        F.sum("delta").alias("delta_sum"),
        F.max_by("job_count", F.coalesce(F.col("ingest_week"), F.lit("0001-01-01").cast("date"))).alias("last"),
    )
    for r in per_skill.collect():
        assert r.news == 1
        assert r.delta_sum == r.last


WORD = r"[^\W_]"
ALPHABET = st.sampled_from(list("ab_1 -.,/éíãÍ\tZ"))


def _python_matches(text: str, phrase: str) -> bool:
    return re.search(rf"(?<!{WORD}|_){re.escape(phrase)}(?!{WORD}|_)", text) is not None


@settings(max_examples=60, deadline=None)
@given(
    left=st.text(ALPHABET, max_size=6),
    right=st.text(ALPHABET, max_size=6),
    phrase=st.sampled_from(["jr", "mid-level", "in office", "c++", "híbrido", "a"]),
)
def test_whole_word_matching_agrees_with_python(spark, left, right, phrase):
    text = left + phrase + right
    got = spark.range(1).select(phrase_matches(F.lit(text), phrase).alias("m")).first().m
    assert got == _python_matches(text, phrase)


def test_enrich_is_one_row_per_bronze_row(spark, sf001):
    bronze = jobs.bronze_of(spark, sf001)
    silver = S.enrich(bronze, jobs.tagger_of(spark, sf001))
    assert silver.count() == bronze.count()
    assert silver.where(F.col("skills").isNull()).count() == 0

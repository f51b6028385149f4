"""Silver: bronze tagged with skills, seniority, work mode and posting week.

All four columns are narrow projections over bronze (no shuffle). The search text is
computed once and the vocabulary and rules are compiled to native expressions, so the
whole enrichment runs inside one code-generated stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import posting_date, week_start
from skilltide.functions.tagging import LabelRules, Vocabulary
from skilltide.functions.text import search_text
from skilltide.schema import POSTING_FIELDS


@dataclass(frozen=True)
class Tagger:
    vocabulary: Vocabulary
    rules: LabelRules

    @classmethod
    def from_tables(cls, skill_terms: DataFrame, label_rules: DataFrame) -> "Tagger":
        return cls(Vocabulary.from_table(skill_terms), LabelRules.from_table(label_rules))


def with_search_text(df: DataFrame, name: str = "search_text") -> DataFrame:
    return df.withColumn(name, search_text())


def with_posting_week(df: DataFrame) -> DataFrame:
    return df.withColumn("posting_date", posting_date("date")).withColumn(
        "ingest_week", week_start(F.col("posting_date"))
    )


def enrich(bronze: DataFrame, tagger: Tagger) -> DataFrame:
    """Bronze columns plus ``skills``, ``seniority``, ``work_mode`` and ``ingest_week``."""
    t = F.col("_text")
    return (
        bronze.withColumn("_text", search_text())
        .select(
            *POSTING_FIELDS,
            tagger.vocabulary.skills(t).alias("skills"),
            tagger.rules.classify(t, "seniority").alias("seniority"),
            tagger.rules.classify(t, "work_mode").alias("work_mode"),
            week_start(posting_date("date")).alias("ingest_week"),
        )
    )


def extract_skills(bronze: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    skills = vocabulary.skills(F.col("_text"))
    return (
        bronze.withColumn("_text", search_text())
        .select("id", skills.alias("skills"))
        .withColumn("n_skills", F.size("skills"))
    )


def classify(bronze: DataFrame, rules: LabelRules, target: str) -> DataFrame:
    return bronze.withColumn("_text", search_text()).select(
        "id", rules.classify(F.col("_text"), target).alias(target)
    )


def posting_skills(silver: DataFrame) -> DataFrame:
    """One row per (posting, skill) with the posting's week.

    ``explode_outer`` plus a null filter keeps Catalyst from copying the whole skill
    matcher below the projection (it infers a filter from a plain ``explode``).
    """
    return (
        silver.select("id", "ingest_week", F.explode_outer("skills").alias("skill"))
        .where(F.col("skill").isNotNull())
        .select("id", "skill", "ingest_week")
    )

"""Gold: postings per (week, skill) and their week-over-week trend, plus report views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.operators.trends import top_k_per_group, week_over_week
from skilltide.plans.silver import posting_skills
from skilltide.schema import GOLD_COLUMNS


def weekly_skill_counts(silver: DataFrame) -> DataFrame:
    """Postings per (ingest_week, skill); a null week is a group of its own.

    A partial aggregate runs before the shuffle, so each map task ships at most
    weeks x skills rows whatever the skew of popular skills.
    """
    return (
        posting_skills(silver)
        .groupBy("ingest_week", "skill")
        .agg(F.count(F.lit(1)).alias("job_count"))
    )


def gold_trends(counts: DataFrame) -> DataFrame:
    """Each (week, skill) count compared with the skill's previous observed week."""
    return week_over_week(counts, "skill").select(*GOLD_COLUMNS)


def latest_week(gold: DataFrame):
    """The greatest non-null week as a scalar-subquery column."""
    return gold.agg(F.max("ingest_week")).scalar()


def latest_week_trends(gold: DataFrame) -> DataFrame:
    """Gold rows of the latest dated week (empty when no week is dated)."""
    return gold.where(F.col("ingest_week") == latest_week(gold))


def top_movers(gold: DataFrame, status: str, k: int) -> DataFrame:
    """Per dated week, the ``k`` rows of ``status`` with the largest move, ties by skill."""
    order = F.col("delta").desc() if status == "up" else F.col("delta").asc()
    rows = gold.where(F.col("ingest_week").isNotNull() & (F.col("status") == status))
    ranked = top_k_per_group(rows, ["ingest_week"], [order, F.col("skill").asc()], k)
    return ranked.select("ingest_week", "rank", "skill", "job_count", "prev_week_count", "delta")


def top_risers(gold: DataFrame, k: int = 5) -> DataFrame:
    return top_movers(gold, "up", k)


def top_fallers(gold: DataFrame, k: int = 5) -> DataFrame:
    return top_movers(gold, "down", k)


def new_skills(gold: DataFrame) -> DataFrame:
    """Skills on their first observed week, when that week is dated."""
    return gold.where((F.col("status") == "new") & F.col("ingest_week").isNotNull()).select(
        "ingest_week", "skill", "job_count"
    )

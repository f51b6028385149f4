"""Read the project's stored tables by name from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.schema import POSTING_FIELDS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame (a file or a folder of part files)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_postings(spark: SparkSession, root: str) -> DataFrame:
    """Landed snapshot rows: ``snapshot_key, fetched_at`` and the nine posting fields."""
    raw = read_table(spark, root, "raw_postings")
    return raw.select("snapshot_key", "fetched_at", *POSTING_FIELDS)


def feed_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_responses").select(
        "response_id", "fetched_at", "source_url", "status_code", "body"
    )


def trigger_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trigger_runs")


def skill_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "skill_terms").select("skill", "category")


def label_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "label_rules").select(
        "rule_id", "target", "priority", "label", "trigger_phrase"
    )


def report_templates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_templates").select(
        F.col("template_id").cast("int").alias("template_id"), "lang", "body"
    )

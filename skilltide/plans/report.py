"""Report input: the latest week's trend rows as compact JSON placed into prompt templates.

The payload is built per week with ``collect_list`` over that week's gold rows, which are
at most one per vocabulary skill, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_FIELDS = ["skill", "job_count", "prev_week_count", "delta", "status"]


def weekly_payloads(gold: DataFrame) -> DataFrame:
    """Per dated week: ``n_rows`` and the JSON array of its rows ordered by skill."""
    return (
        gold.where(F.col("ingest_week").isNotNull())
        .groupBy("ingest_week")
        .agg(F.count(F.lit(1)).cast("int").alias("n_rows"), payload_of(gold).alias("payload"))
    )


def fill_template(body, week_label, payload):
    """Replace every ``{week}`` then every ``{trends_json}``; inserted text is not rescanned.

    A week label is a plain date and cannot contain ``{trends_json}``, and the payload is
    inserted last, so nothing inserted is replaced again. Other braces stay as they are.
    """
    return F.replace(F.replace(body, F.lit("{week}"), week_label), F.lit("{trends_json}"), payload)


def payload_of(rows: DataFrame):
    """The compact JSON array of ``rows`` ordered by skill, as an aggregate column."""
    row = F.struct(*[F.col(c) for c in PAYLOAD_FIELDS])
    return F.to_json(F.array_sort(F.collect_list(row)), {"ignoreNullFields": "false"})


def report_brief(gold: DataFrame, templates: DataFrame) -> DataFrame:
    """One prompt per template for the latest dated week of ``gold``; none without one.

    The week and its payload are one-row aggregates, used as scalar subqueries: Spark
    runs each once and hands the value to every template row, with no join.
    """
    week = gold.agg(F.max("ingest_week")).scalar()
    payload = gold.where(F.col("ingest_week") == week).agg(payload_of(gold)).scalar()
    label = F.date_format(week, "yyyy-MM-dd")
    return templates.where(week.isNotNull()).select(
        F.col("template_id").cast("int").alias("template_id"),
        "lang",
        week.alias("week"),
        label.alias("week_label"),
        payload.alias("payload"),
        fill_template(F.col("body"), label, payload).alias("prompt"),
    )

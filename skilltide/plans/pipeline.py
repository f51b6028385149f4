"""The weekly job end to end: raw snapshots -> bronze -> silver -> gold -> report brief.

Each layer is replaced whole and the next one is computed from the stored layer, so every
layer can be read alone afterwards and rebuilt alone from the one before. Reruns on the same
input reproduce every layer, and a run that fails leaves the former layers readable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skilltide.plans.bronze import build_bronze
from skilltide.plans.gold import gold_trends, weekly_skill_counts
from skilltide.plans.report import report_brief
from skilltide.plans.silver import Tagger, enrich
from skilltide.sources.layers import DEFAULT_FORMAT, read_layer, write_layer


@dataclass(frozen=True)
class LayerPaths:
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "LayerPaths":
        root = root.rstrip("/")
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")


def run_bronze(spark: SparkSession, raw: DataFrame, paths: LayerPaths, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    write_layer(build_bronze(raw), paths.bronze, fmt)
    return read_layer(spark, paths.bronze, fmt)


def run_silver(spark: SparkSession, tagger: Tagger, paths: LayerPaths, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    bronze = read_layer(spark, paths.bronze, fmt)
    write_layer(enrich(bronze, tagger), paths.silver, fmt)
    return read_layer(spark, paths.silver, fmt)


def run_gold(spark: SparkSession, paths: LayerPaths, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    silver = read_layer(spark, paths.silver, fmt)
    write_layer(gold_trends(weekly_skill_counts(silver)), paths.gold, fmt, by="skill")
    return read_layer(spark, paths.gold, fmt)


def weekly_run(
    spark: SparkSession,
    raw: DataFrame,
    tagger: Tagger,
    templates: DataFrame,
    paths: LayerPaths,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Write bronze, silver and gold in turn and return the report brief of the stored gold."""
    run_bronze(spark, raw, paths, fmt)
    run_silver(spark, tagger, paths, fmt)
    gold = run_gold(spark, paths, fmt)
    return report_brief(gold, templates)

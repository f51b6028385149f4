"""New vocabulary terms for all history, worked out from the stored layers.

Silver keeps every posting's text, so raw snapshots aren't needed. Each layer notes the terms that
were added to it. A run takes up only what a layer lacks, so it may be repeated after a failure.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.tagging import Vocabulary
from skilltide.functions.text import search_text
from skilltide.plans.gold import gold_trends, weekly_skill_counts
from skilltide.plans.pipeline import LayerPaths
from skilltide.sources.layers import layer_note, read_layer, update_layer, write_layer


def _added(spark: SparkSession, path: str) -> set[str]:
    return set(layer_note(spark, path).get("added_terms", ()))


def add_terms(spark: SparkSession, paths: LayerPaths, vocabulary: Vocabulary, terms: Iterable[str]) -> DataFrame:
    """Tag stored silver with ``terms`` and add their rows to stored gold, which must be split by skill.

    Terms are lower-cased; those in ``vocabulary`` or added before change nothing. Rows of all other
    skills stay as stored. Returns the whole gold.
    """
    wanted = {t.lower() for t in terms} - set(vocabulary.terms) - {""}
    tagged = _added(spark, paths.silver)
    if new := wanted - tagged:
        silver = read_layer(spark, paths.silver)
        found = Vocabulary.of(sorted(new)).skills(search_text())
        skills = F.array_sort(F.array_union("skills", found))
        write_layer(silver.withColumn("skills", skills), paths.silver, note={"added_terms": sorted(tagged | new)})
    counted = _added(spark, paths.gold)
    if missing := _added(spark, paths.silver) - counted:
        silver = read_layer(spark, paths.silver)
        only = silver.withColumn("skills", F.array_intersect("skills", F.array(*map(F.lit, sorted(missing)))))
        rows = gold_trends(weekly_skill_counts(only))
        update_layer(rows, paths.gold, drop=missing, note={"added_terms": sorted(counted | missing)})
    return read_layer(spark, paths.gold)

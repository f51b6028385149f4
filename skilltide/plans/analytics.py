"""Market views over silver and the weekly counts.

Every grouping here is keyed by (week, label), (skill, label) or (company, skill): a partial
aggregate runs before each shuffle, so a hot company or skill sends one row per map task,
and every window runs over already-aggregated rows bounded by weeks x vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.tagging import MAX_DIMENSION_ROWS, UNSPECIFIED, LabelRules, Vocabulary, _bounded_rows, phrase_matches
from skilltide.functions.text import let, search_text
from skilltide.operators.trends import top_k_per_group, trend_status, week_over_week
from skilltide.sources.layers import materialize


def _share(count_col: str, over: list[str]):
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*over))


# ---------------------------------------------------------------- label views
def label_weekly_counts(silver: DataFrame, label: str) -> DataFrame:
    """Postings per (ingest_week, label) and their share of the week."""
    counts = silver.groupBy("ingest_week", label).agg(F.count(F.lit(1)).alias("postings"))
    return counts.withColumn("share", _share("postings", ["ingest_week"]))


def label_trends(weekly: DataFrame, label: str) -> DataFrame:
    counts = weekly.select("ingest_week", label, F.col("postings").alias("job_count"))
    return week_over_week(counts, label).select(
        "ingest_week", label, "job_count", "prev_week_count", "delta", "status"
    )


def skill_label_matrix(silver: DataFrame, label: str) -> DataFrame:
    """Postings per (skill, label) over all weeks, with the label's share within the skill."""
    pairs = silver.select(label, F.explode_outer("skills").alias("skill")).where(F.col("skill").isNotNull())
    counts = pairs.groupBy("skill", label).agg(F.count(F.lit(1)).alias("postings"))
    return counts.withColumn("share_of_skill", _share("postings", ["skill"])).select(
        "skill", label, "postings", "share_of_skill"
    )


def untagged_by_week(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy("ingest_week")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count(F.when(F.size("skills") == 0, 1)).alias("no_skills"),
            F.count(F.when(F.col("seniority") == UNSPECIFIED, 1)).alias("seniority_unspecified"),
            F.count(F.when(F.col("work_mode") == UNSPECIFIED, 1)).alias("work_mode_unspecified"),
        )
        .withColumn("no_skill_share", F.col("no_skills") / F.col("postings"))
    )


# ---------------------------------------------------------------- skill views
def skill_cooccurrence(silver: DataFrame) -> DataFrame:
    """Pairs of skills asked for together, with their Jaccard overlap.

    Each posting emits its skills alone (``skill_b`` null) and every pair of them, formed
    inside its sorted skill array, so a posting yields at most C(vocabulary, 2) + vocabulary
    rows whatever the data size. One aggregate counts both; no join of postings with postings.
    """
    def pairs_and_singles(skills: Column) -> Column:
        n = F.size(skills)
        singles = F.transform(
            skills, lambda s: F.struct(s.alias("skill_a"), F.lit(None).cast("string").alias("skill_b"))
        )
        pairs = F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                lambda i: F.transform(
                    F.sequence(i + 1, F.greatest(n, i + 1)),
                    lambda j: F.struct(
                        F.element_at(skills, i).alias("skill_a"), F.element_at(skills, j).alias("skill_b")
                    ),
                ),
            )
        )
        return F.when(n >= 2, F.concat(singles, pairs)).otherwise(singles)

    items = let(F.col("skills"), pairs_and_singles)
    # explode_outer plus a null filter: a plain explode would let Catalyst copy the whole
    # skill matcher into an inferred "non-empty array" filter below this projection.
    counts = (
        silver.select(F.explode_outer(items).alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("p.skill_a", "p.skill_b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # At most vocabulary squared rows, read three times below; stored, so that postings are matched once.
    counts = materialize(counts, "skill-pairs")
    per_skill = counts.where(F.col("skill_b").isNull())
    a = per_skill.select("skill_a", F.col("n").alias("a_postings"))
    b = per_skill.select(F.col("skill_a").alias("skill_b"), F.col("n").alias("b_postings"))
    return (
        counts.where(F.col("skill_b").isNotNull())
        .withColumnRenamed("n", "both")
        .join(a, "skill_a")
        .join(b, "skill_b")
        .select(
            "skill_a",
            "skill_b",
            "both",
            "a_postings",
            "b_postings",
            (F.col("both") / (F.col("a_postings") + F.col("b_postings") - F.col("both"))).alias("jaccard"),
        )
    )


def company_top_skills(silver: DataFrame, k: int = 3) -> DataFrame:
    counts = (
        silver.where(F.col("company").isNotNull())
        .select("company", F.explode_outer("skills").alias("skill"))
        .where(F.col("skill").isNotNull())
        .groupBy("company", "skill")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    ranked = top_k_per_group(counts, ["company"], [F.col("postings").desc(), F.col("skill").asc()], k)
    return ranked.select("company", "rank", "skill", "postings")


def usable_salary(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("salary_min").isNotNull()
        & F.col("salary_max").isNotNull()
        & (F.col("salary_min") > 0)
        & (F.col("salary_min") <= F.col("salary_max"))
    )


def salary_by_skill(silver: DataFrame) -> DataFrame:
    rows = usable_salary(silver).select(
        "salary_min", "salary_max", F.explode_outer("skills").alias("skill")
    ).where(F.col("skill").isNotNull())
    mid = (F.col("salary_min").cast("double") + F.col("salary_max")) / 2
    return rows.groupBy("skill").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.avg("salary_min").alias("avg_min"),
        F.avg("salary_max").alias("avg_max"),
        F.avg(mid).alias("avg_mid"),
        F.min("salary_min").alias("lowest_min"),
        F.max("salary_max").alias("highest_max"),
    )


def salary_trends(silver: DataFrame) -> DataFrame:
    """Median salary midpoint per week and skill, against the skill's previous observed week."""
    mid = (F.col("salary_min").cast("double") + F.col("salary_max")) / 2
    rows = usable_salary(silver).select("ingest_week", mid.alias("mid"), F.explode_outer("skills").alias("skill"))
    weekly = (
        rows.where(F.col("skill").isNotNull())
        .groupBy("ingest_week", "skill")
        .agg(F.count(F.lit(1)).alias("n_postings"), F.median("mid").alias("median_mid"))
    )
    in_time = Window.partitionBy("skill").orderBy(F.col("ingest_week").asc_nulls_first())
    compared = weekly.withColumn("prev_week_median", F.lag("median_mid").over(in_time))
    return compared.withColumn("delta", F.col("median_mid") - F.col("prev_week_median"))


def skill_category_weekly_counts(silver: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Postings per (week, category) touching it, and the category's skill mentions.

    Skill-to-category is a literal map compiled from the vocabulary; each posting is
    expanded to its distinct categories with their mention counts before one aggregate.
    """
    mapping = F.create_map(*[F.lit(x) for pair in zip(vocabulary.terms, vocabulary.categories) for x in pair])
    cats = F.transform("skills", lambda s: F.element_at(mapping, s))
    per_posting = silver.select("ingest_week", cats.alias("_cats")).select(
        "ingest_week",
        F.explode(
            F.transform(
                F.array_distinct(F.array_compact("_cats")),
                lambda c: F.struct(
                    c.alias("category"), F.size(F.filter("_cats", lambda x: x == c)).alias("mentions")
                ),
            )
        ).alias("c"),
    )
    return per_posting.groupBy("ingest_week", "c.category").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("c.mentions").cast("long").alias("skill_mentions")
    )


# ---------------------------------------------------------------- weekly count views
def skill_first_last_seen(counts: DataFrame) -> DataFrame:
    dated = F.col("ingest_week").isNotNull()
    return counts.groupBy("skill").agg(
        F.min("ingest_week").alias("first_week"),
        F.max("ingest_week").alias("last_week"),
        F.count("ingest_week").alias("weeks_observed"),
        F.coalesce(F.sum(F.when(dated, F.col("job_count"))), F.lit(0)).cast("long").alias("dated_postings"),
        F.coalesce(F.sum(F.when(~dated, F.col("job_count"))), F.lit(0)).cast("long").alias("undated_postings"),
    )


def calendar_weeks(counts: DataFrame) -> DataFrame:
    """Every skill on every Monday from its first dated week through the latest week."""
    dated = counts.where(F.col("ingest_week").isNotNull())
    last = dated.agg(F.max("ingest_week")).scalar()
    firsts = dated.groupBy("skill").agg(F.min("ingest_week").alias("_first"))
    grid = firsts.select(
        "skill", F.explode(F.sequence(F.col("_first"), last, F.expr("INTERVAL 7 DAYS"))).alias("ingest_week")
    )
    return grid.join(dated, ["skill", "ingest_week"], "left").select(
        "ingest_week", "skill", F.coalesce(F.col("job_count"), F.lit(0)).cast("long").alias("job_count")
    )


def calendar_week_trends(counts: DataFrame) -> DataFrame:
    """Trends against the calendar week before; absent weeks count as zero."""
    grid = calendar_weeks(counts)
    prev = F.lag("job_count").over(Window.partitionBy("skill").orderBy("ingest_week"))
    return (
        grid.withColumn("prev_week_count", prev)
        .withColumn("delta", F.col("job_count") - F.coalesce(F.col("prev_week_count"), F.lit(0)))
        .withColumn("status", trend_status(F.col("prev_week_count"), F.col("delta")))
    )


def skill_moving_average(counts: DataFrame, weeks: int = 4) -> DataFrame:
    grid = calendar_weeks(counts)
    w = Window.partitionBy("skill").orderBy("ingest_week").rowsBetween(-(weeks - 1), 0)
    return grid.withColumn("avg_4w", F.avg("job_count").over(w))


def skill_share_by_week(silver: DataFrame, counts: DataFrame) -> DataFrame:
    per_week = (
        silver.where(F.col("ingest_week").isNotNull())
        .groupBy("ingest_week")
        .agg(F.count(F.lit(1)).alias("postings_in_week"))
    )
    return (
        counts.where(F.col("ingest_week").isNotNull())
        .join(per_week, "ingest_week")
        .select(
            "ingest_week",
            "skill",
            "job_count",
            "postings_in_week",
            (F.col("job_count") / F.col("postings_in_week")).alias("share"),
        )
    )


def top_skills_per_week(counts: DataFrame, k: int = 10) -> DataFrame:
    dated = counts.where(F.col("ingest_week").isNotNull())
    ranked = top_k_per_group(dated, ["ingest_week"], [F.col("job_count").desc(), F.col("skill").asc()], k)
    return ranked.select("ingest_week", "rank", "skill", "job_count")


def skill_rank_by_week(counts: DataFrame) -> DataFrame:
    dated = counts.where(F.col("ingest_week").isNotNull())
    rank = F.dense_rank().over(Window.partitionBy("ingest_week").orderBy(F.col("job_count").desc()))
    ranked = dated.withColumn("rank", rank.cast("int"))
    prev = F.lag("rank").over(Window.partitionBy("skill").orderBy("ingest_week"))
    return ranked.withColumn("prev_rank", prev).withColumn("rank_change", F.col("prev_rank") - F.col("rank"))


# ---------------------------------------------------------------- rule coverage over bronze
def rule_hit_counts(bronze: DataFrame, rules: LabelRules, rule_table: DataFrame) -> DataFrame:
    """Per rule: postings whose text matches its trigger, and those where it set the label."""
    t = F.col("_text")
    rows = _bounded_rows(rule_table.select("rule_id", "trigger_phrase"), MAX_DIMENSION_ROWS, "label_rules")
    hits = F.array_compact(
        F.array(*[F.when(phrase_matches(t, r["trigger_phrase"]), F.lit(r["rule_id"])) for r in rows])
    )
    labelled = bronze.withColumn("_text", search_text()).select(
        F.explode(hits).alias("rule_id"),
        rules.classify(t, "seniority").alias("seniority"),
        rules.classify(t, "work_mode").alias("work_mode"),
    )
    counts = (
        labelled.join(rule_table.select("rule_id", "target", "label"), "rule_id")
        .groupBy("rule_id")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count(
                F.when(
                    F.when(F.col("target") == "seniority", F.col("seniority")).otherwise(F.col("work_mode"))
                    == F.col("label"),
                    1,
                )
            ).alias("wins"),
        )
    )
    return (
        rule_table.select("rule_id", "target", "label", "trigger_phrase")
        .join(counts, "rule_id", "left")
        .select(
            F.col("rule_id").cast("int").alias("rule_id"),
            "target",
            "label",
            "trigger_phrase",
            F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
            F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        )
    )


def label_conflicts(bronze: DataFrame, rules: LabelRules) -> DataFrame:
    t = F.col("_text")
    per_target = F.array(
        *[
            F.struct(F.lit(target).alias("target"), rules.matched_labels(t, target).alias("matched_labels"))
            for target in sorted(rules.groups)
        ]
    )
    return (
        bronze.withColumn("_text", search_text())
        .select("id", F.explode(per_target).alias("c"))
        .select("id", "c.target", "c.matched_labels")
        .where(F.size("matched_labels") >= 2)
        .select(
            "id",
            "target",
            "matched_labels",
            F.element_at("matched_labels", 1).alias("chosen"),
            F.size("matched_labels").alias("n_labels"),
        )
    )


def skill_substring_only_matches(bronze: DataFrame, vocabulary: Vocabulary, terms: DataFrame) -> DataFrame:
    t = F.col("_text")
    per_skill = F.array_compact(
        F.array(
            *[
                F.when(
                    t.contains(term),
                    F.struct(F.lit(term).alias("skill"), phrase_matches(t, term).alias("word")),
                )
                for term in vocabulary.terms
            ]
        )
    )
    counts = (
        bronze.withColumn("_text", search_text())
        .select(F.explode(per_skill).alias("m"))
        .groupBy("m.skill")
        .agg(F.count(F.lit(1)).alias("substring_hits"), F.count(F.when(F.col("m.word"), 1)).alias("word_hits"))
    )
    return (
        terms.select("skill")
        .join(counts, "skill", "left")
        .select(
            "skill",
            F.coalesce("substring_hits", F.lit(0)).cast("long").alias("substring_hits"),
            F.coalesce("word_hits", F.lit(0)).cast("long").alias("word_hits"),
        )
        .withColumn("substring_only", F.col("substring_hits") - F.col("word_hits"))
    )


# ---------------------------------------------------------------- feed tags and locations
def tag_skill_agreement(silver: DataFrame, terms: DataFrame) -> DataFrame:
    """Per vocabulary skill: postings tagged with it by the feed, found in the text, or both.

    A feed tag names the skill when, lower-cased and trimmed, it equals the skill. The
    counts show how far the text tagger and the feed's own tags agree.
    """
    tags = F.array_distinct(F.array_compact(F.transform("tags", lambda t: F.trim(F.lower(t)))))
    per_posting = silver.select(
        F.coalesce("skills", F.array().cast("array<string>")).alias("_s"),
        F.coalesce(tags, F.array().cast("array<string>")).alias("_t"),
    )
    both_sides = per_posting.select(
        F.explode_outer(
            F.array_union(
                F.transform("_s", lambda s: F.struct(s.alias("skill"), F.lit(True).alias("text"), F.array_contains("_t", s).alias("tag"))),
                F.transform(
                    F.filter("_t", lambda t: ~F.array_contains("_s", t)),
                    lambda t: F.struct(t.alias("skill"), F.lit(False).alias("text"), F.lit(True).alias("tag")),
                ),
            )
        ).alias("m")
    ).where(F.col("m").isNotNull())
    counts = both_sides.groupBy("m.skill").agg(
        F.count(F.when(F.col("m.tag"), 1)).alias("tagged"),
        F.count(F.when(F.col("m.text"), 1)).alias("in_text"),
        F.count(F.when(F.col("m.tag") & F.col("m.text"), 1)).alias("both"),
    )
    return (
        terms.select("skill")
        .join(counts, "skill", "left")
        .select(
            "skill",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tagged", "in_text", "both")],
        )
        .withColumn("tag_only", F.col("tagged") - F.col("both"))
        .withColumn("text_only", F.col("in_text") - F.col("both"))
    )


def location_weekly_counts(weeks: DataFrame) -> DataFrame:
    """Postings per normalized location and posting week; a missing location is ''."""
    from skilltide.functions.text import normalize_text

    return weeks.groupBy(normalize_text("location").alias("location"), "ingest_week").agg(
        F.count(F.lit(1)).alias("postings")
    )

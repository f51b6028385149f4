"""What skills are worth and which ones are coming: salary premiums and rising terms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.tagging import UNSPECIFIED
from skilltide.plans.analytics import usable_salary
from skilltide.sources.layers import materialize

PREMIUM_SCHEMA = "skill string, n_postings long, salary_factor double"
# Chi-squared at one degree of freedom and 5 percent.
CLEARLY_MORE = 3.84
RECENT_WEEKS = 4


def salary_premium(silver: DataFrame, penalty: float = 1.0) -> DataFrame:
    """What each skill multiplies the salary by, for equal other skills, seniority and work mode.

    Ridge regression of the log salary midpoint. The executors reduce all postings to how often two
    traits occur together and the sums of the logs. These sums are as large as the vocabulary
    squared, however many postings there are, and are solved exactly.
    """
    traits = F.concat(
        F.transform(F.array_distinct("skills"), lambda s: F.struct(F.lit("skill").alias("kind"), s.alias("name"))),
        *[F.array(F.struct(F.lit(k).alias("kind"), F.coalesce(F.col(k), F.lit(UNSPECIFIED)).alias("name"))) for k in ("seniority", "work_mode")],
    )
    # A trait paired with itself gives the postings that have it; the constant is a trait of all.
    traits = F.filter(traits, lambda t: t["name"] != UNSPECIFIED)
    traits = F.array_append(traits, F.struct(F.lit("constant").alias("kind"), F.lit("").alias("name")))
    midpoint = (F.col("salary_min").cast("double") + F.col("salary_max")) / 2
    alike = usable_salary(silver).select(F.array_sort(traits).alias("traits"), F.log(midpoint).alias("y"))
    alike = alike.groupBy("traits").agg(F.count("*").alias("n"), F.sum("y").alias("y"))
    pairs = alike.select("traits", "n", "y", F.explode("traits").alias("a")).select("n", "y", "a", F.explode("traits").alias("b"))
    sums = pairs.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("y").alias("y")).collect()

    place = {key: i for i, key in enumerate(sorted({tuple(r.a) for r in sums}))}
    together = np.zeros((len(place), len(place)))
    logs = np.zeros(len(place))
    for r in sums:
        together[place[tuple(r.a)], place[tuple(r.b)]] = r.n
        logs[place[tuple(r.a)]] = r.y if r.a == r.b else logs[place[tuple(r.a)]]
    counts = np.diag(together).copy()
    rows = []
    if place:
        constant = place["constant", ""]
        total, share = counts[constant], together[constant]
        # Taking the means off first leaves the constant out of the penalty.
        centred = together - np.outer(share, share) / total
        weights = np.linalg.solve(centred + penalty * np.eye(len(place)), logs - share * logs[constant] / total)
        rows = [(name, int(counts[i]), float(np.exp(weights[i]))) for (kind, name), i in place.items() if kind == "skill"]
    return silver.sparkSession.createDataFrame(rows, PREMIUM_SCHEMA)


def term_words(text: Column) -> Column:
    """The distinct words of a text that may name a skill: letters, digits, + and #, with a letter."""
    runs = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}+#]*\p{L}[\p{L}\p{Nd}+#]*)"), F.lit(1))
    return F.array_distinct(runs)


def _surprise(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def rising_terms(dated: DataFrame, known: DataFrame) -> DataFrame:
    """Words that clearly more of the latest postings use than of the earlier ones.

    ``dated`` has ``ingest_week`` and ``search_text``; ``known`` has the column ``skill`` with words to
    leave out. Each posting counts once for a word, and the score is a log-likelihood ratio.
    """
    # An empty word in every posting counts the postings themselves in the same pass.
    words = F.array_append(term_words(F.col("search_text")), F.lit(""))
    weekly = dated.where("ingest_week is not null").select("ingest_week", F.explode(words).alias("word"))
    weekly = materialize(weekly.groupBy("ingest_week", "word").agg(F.count("*").alias("n")), "weekly_words")
    everything = weekly.where("word = ''")
    latest = everything.agg(F.max("ingest_week")).first()[0]
    recent = F.col("ingest_week") >= F.date_sub(F.lit(latest).cast("date"), 7 * (RECENT_WEEKS - 1))
    sums = [F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)).alias(name) for side, name in ((recent, "recent_postings"), (~recent, "earlier_postings"))]
    all_recent, all_earlier = everything.agg(*sums).first()

    a, b, r, e = (c.cast("double") for c in (F.col("recent_postings"), F.col("earlier_postings"), F.lit(all_recent), F.lit(all_earlier)))
    with_word, without, total = a + b, r + e - a - b, r + e
    score = 2 * (
        _surprise(a, r * with_word / total)
        + _surprise(b, e * with_word / total)
        + _surprise(r - a, r * without / total)
        + _surprise(e - b, e * without / total)
    )
    counts = weekly.where("word <> ''").groupBy("word").agg(*sums)
    counts = counts.join(known.select(F.col("skill").alias("word")), "word", "left_anti").where(F.lit(all_earlier > 0))
    scored = counts.withColumns({"recent_share": F.try_divide(a, r), "earlier_share": F.try_divide(b, e), "score": score})
    return scored.where((F.col("recent_share") > F.col("earlier_share")) & (F.col("score") >= CLEARLY_MORE))

"""From raw documents to token ids: the stages that clean a training corpus, in order.

Each stage takes the documents that the one before it kept, as a stored table, and returns the
documents that it keeps. The last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.llm import bpe, line_dedup, ngram_join, template_match, toxicity
from skilltide.llm.queries import TOXIC_SCORE, toxicity_model, vocabulary
from skilltide.sources.layers import materialize


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not in ``rejected``; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = toxicity_model(docs.select("doc_id", "text"), spark.read.parquet(f"{tables}/labels.parquet"))
    return _without(docs, toxicity.score_texts(docs, model).where(F.col("score") >= TOXIC_SCORE))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines seen earlier in the corpus, and documents that had no other text."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    left = cleaned.where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near copies: five-word shingles, 80 percent alike.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = materialize(ngram_join.ngram_groups(docs, size=5, percent=80), "near-copies")
    again = groups.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    once = docs.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return _without(_without(docs, again).unionByName(once), groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item, re-parameterised ones included."""
    return _without(docs, template_match.find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each remaining document."""
    tokens = bpe.encode_texts(docs.select("doc_id", "text"), vocabulary())
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near copies", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one keeps."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

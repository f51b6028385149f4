"""One job per operator over the stored tables: ``(spark, tables_folder) -> DataFrame``.

Each job passes a whole table through its operator and shapes the columns that are reported. The
folder of public vocabulary files comes from ``TOKENIZER_DIR`` unless it is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.llm import (
    bpe,
    language_id,
    line_dedup,
    ngram_join,
    packing,
    page_diff,
    rule_ledger,
    simhash_balls,
    source_divergence,
    template_match,
    toxicity,
)

BYTE_BPE = "byte_bpe_50k.json"
END_OF_TEXT = 50256
TOXIC_SCORE = 0.3


def vocabulary(folder: str | None = None) -> str:
    """Path of the byte-level BPE vocabulary."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_BPE)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def fold(folds: int) -> Column:
    """A stable fold number for each document, from its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Fit on the documents of some labels; only a bounded number of labels is joined.

    It is twice what the fit takes, which prefers short texts among them.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    picked = [known.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * toxicity.FIT_TEXTS) for v in (0, 1)]
    return toxicity.fit(docs.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a model that saw no label of the held-out fold."""
    docs = documents(spark, tables)
    model = toxicity_model(docs.select("doc_id", "text"), spark.read.parquet(f"{tables}/labels.parquet").where(fold(4) != 2))
    scored = toxicity.score_texts(docs, model)
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", predicted)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as packed training sequences of token ids."""
    tokens = bpe.encode_texts(documents(spark, tables).select("doc_id", "text"), vocabulary())
    return packing.pack_sequences(tokens, pad=END_OF_TEXT)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, also with its numbers, names or units changed."""
    return template_match.find_leaks(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, by dictionaries that saw no text of the held-out fold."""
    docs = documents(spark, tables)
    dictionaries = language_id.fit_dictionaries(docs.where(fold(3) != 1))
    found = language_id.identify(docs, dictionaries)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by 85 percent Jaccard similarity on four-word shingles."""
    return ngram_join.ngram_groups(documents(spark, tables), size=4, percent=85)


def quality_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements and failed rules of every document, with the verdict of the latest policy."""
    ledger = rule_ledger.rule_ledger(documents(spark, tables))
    base = ~rule_ledger.passes("base")
    shown = [m for m in rule_ledger.MEASURES if m != "n_words"]
    return ledger.select("doc_id", "n_words", *shown, "failed", base.alias("base_failed"), rule_ledger.passes("v2").alias("kept"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every stored web page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return page_diff.main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def unrepeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that occur earlier in the corpus."""
    return line_dedup.drop_repeated_lines(documents(spark, tables)).select("doc_id", "text", "n_lines", "n_removed")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    tokens = bpe.encode_texts(documents(spark, tables).select("doc_id", "text"), vocabulary()).drop("text")
    decoded = bpe.decode_ids(tokens, vocabulary())
    digits = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(digits, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fingerprint_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group that fingerprints within three bits form."""
    groups = simhash_balls.simhash_groups(documents(spark, tables))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_word_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the words of each source are from those of every other, and its most telling terms."""
    return source_divergence.source_divergence(documents(spark, tables))

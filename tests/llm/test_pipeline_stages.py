"""Each cleaning stage on a few made-up documents: what it drops, and that all else stays."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from skilltide.llm import template_match

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STORY = "The old mill by the river has stood there for more than two hundred years and still grinds corn"
STAGES = dict(corpus_pipeline.STAGES)


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA)


def left(df):
    return sorted(((r.doc_id if r.doc_id is not None else -1, r.text) for r in df.collect()), key=repr)


def test_toxic_documents_go(spark, tmp_path):
    words = "river market garden letter window summer teacher village morning history".split()
    texts = [(i, " ".join(words[(i * k) % 10] for k in range(1, 9)) + (" you blorghead" if i % 4 == 0 else "")) for i in range(200)]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = table(spark, [*texts, (900, None), (901, "")])
    kept = STAGES["toxicity"](spark, docs, str(tmp_path))
    assert left(kept) == left(docs.where("doc_id >= 900 or doc_id % 4 <> 0")) and kept.columns == docs.columns


def test_repeated_lines_go(spark):
    docs = table(spark, [(1, STORY + "\nOne"), (2, STORY), (3, "Two\n" + STORY), (4, None), (5, "")])
    kept = STAGES["line deduplication"](spark, docs, "")
    assert left(kept) == left(table(spark, [(1, STORY + "\nOne"), (3, "Two"), (4, None), (5, "")]))
    assert {r.doc_id: r.n_chars for r in kept.where("doc_id = 3").collect()} == {3: 3}


def test_one_near_copy_stays(spark):
    long = " ".join(f"{STORY} {i}" for i in range(9))
    rows = [(1, long), (2, long + " end"), (3, "Other"), (3, "Other"), (None, "a b"), (None, "a b"), (5, None)]
    kept = STAGES["near copies"](spark, table(spark, rows), "")
    assert left(kept) == left(table(spark, [(1, long), (3, "Other"), (None, "a b"), (None, "a b"), (5, None)]))


def test_documents_with_benchmark_items_go(spark, tmp_path):
    item = "Tom has 3 apples and Ana has 5 apples. How many apples do they have together after a week?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [(1, f"So: {item}"), (2, STORY), (3, None)])
    assert template_match.find_leaks(docs, spark.read.parquet(f"{tmp_path}/benchmark.parquet")).count() == 1
    assert left(STAGES["benchmark decontamination"](spark, docs, str(tmp_path))) == left(docs.where("doc_id > 1"))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
def test_every_document_is_encoded(spark):
    found = STAGES["token ids"](spark, table(spark, [(1, STORY), (2, None)]), "").collect()
    assert {r.doc_id: r.n_tokens == len(r.ids) and r.n_tokens > 0 for r in found} == {1: True, 2: False}

"""Operators on single texts, against plain-Python versions, libraries and held-out labels."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skilltide.llm import bpe, language_id, packing, rule_ledger, separator_scan, toxicity
from skilltide.llm.textscan import TextBlock

ODD_TEXTS = [None, "", " ", "\n", "a\n\na", "é\x1cb  c\td", "x" * 5000, "<|endoftext|>", "it's  <|endoftext|>\n", "😀 日本 ß²"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


def numbered(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_tokens_equal_the_library_and_decode_to_the_text(spark, vocabulary, docs):
    rng = random.Random(1)
    # Made-up fragments that meet every branch of the split pattern.
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "a", "é", "1", "²", "!", "''", "<|endoftext|>", "日本", "😀", "don't", "aaaa", "\x1c", "　"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += [r.text for r in docs.select("text").collect()]
    tokens = bpe.encode_texts(numbered(spark, texts).withColumn("ids", F.lit("clash")), vocabulary)
    rows = bpe.decode_ids(tokens, vocabulary).collect()
    library = Tokenizer.from_file(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library[r.doc_id].ids
        assert r.decoded == (r.text or "")


def test_ledger_measurements_policies_and_ablation(spark, docs):
    texts = ODD_TEXTS + ["one two three four five six seven eight " * 3] + [r.text for r in docs.select("text").collect()]
    ledger = rule_ledger.rule_ledger(numbered(spark, texts)).cache()
    for r in ledger.collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count = collections.Counter(windows)
        repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == want
        base = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert base == bool(r.failed & rule_ledger.mask(rule_ledger.BASE))
    for r in rule_ledger.ablation(ledger, "v2").collect():
        bit, every = rule_ledger.mask((r.rule,)), rule_ledger.mask(rule_ledger.POLICIES["v2"])
        failed = [x.failed for x in ledger.select("failed").collect()]
        assert (r.n_failed, r.n_only_this) == (sum(f & bit > 0 for f in failed), sum(f & every == bit for f in failed))


def test_languages_of_held_out_texts(spark, docs):
    learn = F.pmod("doc_id", F.lit(3)) > 0
    dictionaries = language_id.fit_dictionaries(docs.where(learn))
    assert set(dictionaries) == {"en", "de", "fr", "es"}
    found = language_id.identify(docs.where(~learn).select("doc_id", "text"), dictionaries).join(docs, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) > 0.93 * len(found)
    odd = language_id.identify(numbered(spark, [None, "", "123 !"]), dictionaries).collect()
    assert {(r.lang_pred, r.score, r.accepted) for r in odd} == {("und", 0.0, False)}
    assert language_id.fit_dictionaries(docs.limit(0)) == {}


def test_toxic_words_are_found_through_gaps(spark):
    rng = random.Random(2)
    # Made-up labelled texts: clean pseudo-words, and insults in the toxic half.
    clean = ["".join(rng.choices("aeiou", k=1) + rng.choices("bdlmnrt", k=1) + rng.choices("aeiou", k=2)) for _ in range(300)]
    rows = []
    for i in range(600):
        words = rng.choices(clean, k=30)
        if i % 2:
            words += rng.sample(["idiot", "stupid", "moron"], 2)
        rows.append((i, " ".join(words), i % 2))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled)
    texts = [" ".join(rng.choices(clean, k=30)), "ana idiot stupid moron", "ana i.d.i.o.t s.t.u.p.i.d m.o.r.o.n", "s t u p i d i-diot mo_ron", None, ""]
    scores = {r.doc_id: r.score for r in toxicity.score_texts(numbered(spark, texts), model).collect()}
    assert min(scores[1], scores[2], scores[3]) > max(scores[0], scores[4], scores[5])
    assert scores[1] > 0.5 > scores[0] and all(0 <= s <= 1 for s in scores.values())
    nothing = toxicity.fit(labelled.where("toxic = 0"))
    assert nothing.score(TextBlock(pa.array(["idiot"])))[0] < 0.01


def test_packing_is_lossless_and_best_fit(spark):
    rng = random.Random(3)
    sizes = [0, 1, 16, 17, 40, *(rng.randint(1, 30) for _ in range(200))]
    rows = [(i, [rng.randrange(1, 60000) for _ in range(n)]) for i, n in enumerate(sizes)] + [(None, [7, 8]), (999, None)]
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    pieces = {}
    packed = packing.pack_sequences(df, length=16).collect()
    for r in packed:
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 16 and r.cu_seqlens[0] == 0
        for doc, offset, a, b in zip(r.doc_ids, r.offsets, r.cu_seqlens[:-1], r.cu_seqlens[1:], strict=True):
            pieces[doc, offset] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    rebuilt = collections.defaultdict(list)
    for (doc, _), ids in sorted(pieces.items(), key=lambda p: (p[0][0] is None, p[0])):
        rebuilt[doc] += ids
    assert rebuilt == {d: ids for d, ids in rows if ids}
    assert len(packed) <= 1.1 * sum(len(x) for x in pieces.values()) / 16 + 1
    assert packing.best_fit(np.array([6, 5, 4, 3, 2]), 10) == [[0, 2], [1, 3, 4]]
    with pytest.raises(ValueError):
        packing.pack_sequences(df, length=1 << 17)


def test_separators_are_stitched_across_blocks(spark, tmp_path):
    rng = random.Random(4)
    want = set()
    for name, n in (("a", 0), ("b", 1), ("c", 997), ("d", 5000)):
        ids = [rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 8, 9]) if n < 5000 or i > 3000 else 1 for i in range(n)]
        (tmp_path / name).write_bytes(np.array(ids, dtype="<u2").tobytes())
        start = number = 0
        for i, token in enumerate([*ids, 0]):
            if token == 0:
                if i < n or start < n:
                    want.add((name, number, start, i - start))
                start, number = i + 1, number + 1
    found = separator_scan.document_lengths(spark, str(tmp_path), 0, block_bytes=128).collect()
    assert {(os.path.basename(r.file), r.document, r.start, r.n_tokens) for r in found} == want and len(found) == len(want)


def test_number_signs_are_no_letters(spark):
    assert language_id.letters_only("½ ² Ab²c") == "ab c"
    found = language_id.identify(numbered(spark, ["½ ²", "a"]), {"de": b"der die das", "en": b"the a an"}).collect()
    assert [r.lang_pred == "und" for r in sorted(found, key=lambda r: r.doc_id)] == [True, False]


def test_every_sampled_text_reaches_its_dictionary(spark):
    rows = [(i, "en", " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for _ in range(3000))) for i in range(300)]
    (content,) = language_id.fit_dictionaries(spark.createDataFrame(rows, "doc_id long, lang string, text string")).values()
    assert all(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}".encode() in content for i in range(300))
    assert language_id.DICTIONARY_BYTES // 2 < len(content) <= language_id.DICTIONARY_BYTES
    assert b"last" in language_id.passages("first " * 5000 + "last", 280)


def test_insults_far_into_a_text_are_learned(spark):
    # Made-up texts: the toxic ones say something long and harmless first.
    calm = "the quick report was read by every member of that large group today "
    rows = [(calm * 400 + ("you total blorghead" if i % 2 else "thank you all"), i % 2) for i in range(80)]
    rows = [(f"{t} {chr(97 + i % 26) * 3}{chr(97 + i // 26) * 2}", v) for i, (t, v) in enumerate(rows)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    found = toxicity.score_texts(numbered(spark, ["oh you total blorghead", "oh thank you all"]), model).collect()
    scores = {r.doc_id: r.score for r in found}
    assert scores[0] > 0.5 > scores[1]


def test_spelled_out_tokens_can_be_plain_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = pa.RecordBatch.from_arrays([pa.array(["one<|endoftext|>two", "", None])], ["text"])
    matched, plain = (bpe.load(path, match_added=m).encode(texts, "text") for m in (True, False))
    assert 50256 in matched[0].as_py() and 50256 not in plain[0].as_py()
    ids = plain.values.to_numpy()
    assert bpe.load(path).decode(ids, np.array([0, len(ids)])).to_pylist() == ["one<|endoftext|>two"]

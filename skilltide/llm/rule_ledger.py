"""Quality rules as a ledger: measure once, keep failure bits, judge by versioned policies.

Every rule is evaluated once for each document and stored as one bit of ``failed``, beside the
measurements that it was made from. A policy is a named set of rules; applying it, comparing
two policies or asking what a single rule removes only needs the bits, never the texts again.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skilltide.llm.textscan import NEWLINE, TextBlock, blocks, mix, windows

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_letters",
    "n_capitals",
    "n_stutters",
]

# Bit i of the ledger belongs to rule i: append new rules, never reorder.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "capitals": "2 * n_capitals > n_letters",
    "stutters": "100 * n_stutters > 30 * n_words",
}

BASE = ("few_words", "repeated_words")
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "v1": (*BASE, "symbols", "repeated_lines"),
    "v2": tuple(RULES),
}


def _repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values keyed by their text: how often each occurs there, and whether it is the first."""
    keys = hashes ^ mix(text)
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(keys), dtype=bool)
    is_first[first] = True
    return counts[inverse], is_first


def _measure(block: TextBlock) -> list[np.ndarray]:
    data, n = block.data, block.n_texts
    start, end = block.words()
    hasher = block.hasher()
    text = block.text_of(start)
    per_text = lambda index: np.bincount(index, minlength=n)

    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[start] = 1
    in_word[end] = -1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0
    symbol = np.isin(data, np.frombuffer(SYMBOLS.encode(), dtype=np.uint8))

    line_end = np.flatnonzero(data == NEWLINE)
    line_start = np.append(0, line_end[:-1] + 1)
    first_word = np.searchsorted(start, line_start)
    full = np.append(start, len(data))[first_word] < line_end
    line_start, line_end = line_start[full], line_end[full]
    line_text = block.text_of(line_start)
    _, new_line = _repeats(line_text, hasher(line_start, line_end))

    word = hasher(start, end)
    stutter = np.append(False, (word[1:] == word[:-1]) & (text[1:] == text[:-1]))[: len(word)]
    first, window = windows(word, text, REPEAT_WINDOW)
    count, _ = _repeats(text[first], window)
    cover = np.zeros(len(start) + 1, dtype=np.int64)
    np.add.at(cover, first[count > 1], 1)
    np.add.at(cover, first[count > 1] + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover[:-1]) > 0

    folded = data | 0x20
    small = (folded >= 97) & (folded <= 122)
    accented = np.append(False, data[:-1] == 0xC3) & (data != 0x97) & (data != 0xB7)
    letter = small | accented | (data >= 0xC4)  # a lead byte past Latin-1 counts as a letter
    capital = (small & (data < 97)) | (accented & (data < 0x9F))
    letters_before = np.append(0, np.cumsum(letter))
    has_letter = letters_before[end] > letters_before[start]
    return [
        per_text(text),
        block.sums(in_word & ((data & 0xC0) != 0x80)),
        block.sums(symbol),
        per_text(line_text[~new_line]),
        per_text(text[repeated]),
        per_text(line_text),
        per_text(text[has_letter]),
        block.sums(letter),
        block.sums(capital),
        per_text(text[stutter]),
    ]


def measure(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements of every whole text, one row per input row: ``key`` and ``MEASURES``."""
    kept = documents.select(F.col(key), F.col(text).alias("_text"))

    def run(batches):
        for batch in batches:
            for part in blocks(batch, "_text"):
                values = _measure(TextBlock(part.column("_text")))
                arrays = [pa.array(v.astype(np.int64)) for v in values]
                yield pa.RecordBatch.from_arrays([part.column(key), *arrays], [key, *MEASURES])

    fields = [T.StructField(m, T.LongType(), False) for m in MEASURES]
    return kept.mapInArrow(run, T.StructType([kept.schema[key], *fields]))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    order = list(RULES)
    return sum(1 << order.index(r) for r in rules)


def rule_ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measurements of every document with ``failed``, the bits of the rules that it fails.

    A null or empty text has no words and fails ``few_words``. Repeated rows are measured each.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measure(documents, key, text).withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and that only it removes.

    The ledger is first reduced to one count per combination of failed bits, of which there
    are at most two to the number of rules.
    """
    rules = POLICIES[policy]
    failed = F.col("failed").bitwiseAND(F.lit(mask(rules)))
    combinations = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    bits = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in rules)))
    failing = combinations.select("failed", "n", bits.alias("r")).groupBy("r.rule")
    count = lambda where: F.sum(F.when(where, F.col("n")).otherwise(0))
    return failing.agg(
        count(F.col("failed").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
        count(F.col("failed") == F.col("r.bit")).alias("n_only_this"),
    )

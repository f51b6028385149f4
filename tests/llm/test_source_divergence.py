"""Divergence of sources against plain sums over all kept terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from skilltide.llm.source_divergence import shares, source_divergence


def plain_divergence(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        counts[lang, source].update(found)
        docs[lang].update(set(found))
    out = set()
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        whole = sum(groups.values(), Counter())
        size = {id(c): sum(c[t] for t in kept) + len(kept) for c in (*groups.values(), whole)}
        share = lambda c, t: 1 + 10**9 * (c[t] + 1) // size[id(c)]
        apart = lambda p, q: (p - q) ** 2 // q
        for source, own in groups.items():
            pairs = [(o, sum(apart(share(own, t), share(c, t)) for t in kept)) for o, c in groups.items() if o != source]
            marked = [(t, apart(share(own, t), share(whole, t))) for t in kept if own[t] and share(own, t) > share(whole, t)]
            for part, items in (("pair", pairs), ("term", marked)):
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[: top if part == "term" else None]
                out |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items, 1)}
    return out


def test_divergence_equals_plain_sums(spark):
    rng = random.Random(8)
    words = [*"Aa b cc É é 日本 x y don't A-b 42 zz yy xx ww vv uu tt".split(), ""]
    rows = [
        (" ".join(rng.choices(words[rng.randint(0, 6) :], k=rng.choice([0, 1, 5, 30]))), rng.choice(["en", "en", "de", None]), f"s{rng.randint(0, 5)}")
        for _ in range(120)
    ]
    rows += [(None, "en", None), ("", "en", "without words"), ("rare", "fr", "a"), (None, "fr", "b"), *rows[:5]]
    df = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit("clash"))
    found = source_divergence(df.repartition(3), top=7).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_divergence(rows, 3, 7)
    assert source_divergence(df.limit(0)).count() == 0


def test_shares_are_exact_for_very_large_counts():
    counts, size = [0, 7, 10**12, 10**15 - 1], 3 * 10**15 + 7
    assert shares(np.array(counts), size).tolist() == [1 + 10**9 * (n + 1) // size for n in counts]

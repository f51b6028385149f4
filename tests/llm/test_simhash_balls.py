"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from skilltide.llm import simhash_balls


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_pairs(prints):
    """Smallest id reachable through pairs at most three bits apart."""
    group = {i: i for i in prints}
    for _ in prints:
        before = dict(group)
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices("Aa b c É 日 dd ee ff".split(), k=rng.choice([1, 2, 3, 40, 400]))) for _ in range(12)]
    rows = []
    for i in range(150):
        words = rng.choice(base).split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = f"z{rng.randint(0, 9)}"
        rows.append((i + 5, rng.choice([" ", "\n\t "]).join(words)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "x y z")]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert len(set(prints.values())) > 60
    want = groups_by_pairs(prints)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_balls.simhash_groups(df).collect()}
    assert found == {i: (prints[i], want[i]) for i in prints}


def test_balls_meet_exactly_within_three_bits(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for flips in (1, 2, 3, 4, 4, 5):
            for bit in rng.sample(range(64), flips):
                p ^= 1 << bit
            prints.add(p)
    signed = lambda x: x - (x >> 63 << 64)
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    met = simhash_balls._balls(df)
    pairs = met.where("close").toDF("variant", "a", "x").join(met.toDF("variant", "b", "y"), "variant").select("a", "b").distinct()
    near = {(signed(a), signed(b)) for a in prints for b in prints if (a ^ b).bit_count() <= 3}
    assert {(r.a, r.b) for r in pairs.collect()} | {(r.b, r.a) for r in pairs.collect()} == near
    with_link = {a for a, b in near if a != b}
    assert with_link <= {r.fingerprint for r in simhash_balls._with_company(df).collect()}


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c d"), (None, "only here"), (7, "a b c d"), (7, "a b c d")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or -1, r.component_id or -1) for r in simhash_balls.simhash_groups(df).collect()))
    assert found == [(-1, -1), (-1, 7), (7, 7), (7, 7)]
    assert simhash_balls.simhash_groups(df.limit(0)).count() == 0


def test_a_very_long_text_is_read_whole():
    text = " ".join(f"w{i % 977}" for i in range(60_000))
    assert simhash_balls.fingerprint(text.encode()) == plain_fingerprint(text)

"""MinHash signatures and LSH banding over word shingles.

Shingles are hashed in the JVM (``xxhash64`` reduced to 31 bits). The signature itself --
for every hash function ``(a*x + b) mod p`` (p = 2^31 - 1) the minimum over the row's
shingle hashes -- is dense numeric work: interpreted nested lambdas spend most of their time
on per-element overhead, so it runs as an Arrow-batched pandas UDF doing one numpy matrix
operation per row. Rows stay where Spark put them; no shuffle is involved. Banding then
emits one (band, bucket) key per band for an equi-join.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.text import let

PRIME = 2_147_483_647


def hash_coefficients(n: int, seed: int = 7) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(1, PRIME), rng.randrange(0, PRIME)) for _ in range(n)]


def shingle_hashes(shingles: Column) -> Column:
    return F.transform(shingles, lambda s: F.pmod(F.xxhash64(s), F.lit(PRIME)))


def with_signatures(df: DataFrame, key: str, hashes: str, coefficients: list[tuple[int, int]]) -> DataFrame:
    """``key`` and ``signature`` (minimum of each hash function over the row's ``hashes``).

    A ``mapInPandas`` stage: each Arrow batch is processed with one numpy matrix operation
    per row, in the task that already holds the rows.
    """
    a = np.array([c[0] for c in coefficients], dtype=np.uint64)[:, None]
    b = np.array([c[1] for c in coefficients], dtype=np.uint64)[:, None]

    def minhash(batches):
        for pdf in batches:
            sigs = []
            for h in pdf[hashes]:
                x = np.asarray(h, dtype=np.uint64)[None, :]
                # a, x < 2^31, so a*x + b < 2^63: exact in unsigned 64-bit arithmetic.
                sigs.append(((a * x + b) % PRIME).min(axis=1).astype(np.int64))
            yield pd.DataFrame({key: pdf[key], "signature": sigs})

    key_type = df.schema[key].dataType.simpleString()
    return df.select(key, hashes).mapInPandas(minhash, f"{key} {key_type}, signature array<bigint>")


def band_keys(sig: Column, bands: int, rows: int) -> Column:
    """Array of (band, bucket) structs, the bucket a hash of the band's signature slice."""
    return let(
        sig,
        lambda s: F.transform(
            F.sequence(F.lit(0), F.lit(bands - 1)),
            lambda i: F.struct(i.alias("band"), F.xxhash64(F.slice(s, i * rows + 1, F.lit(rows))).alias("bucket")),
        ),
    )

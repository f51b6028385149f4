"""Near copies by SimHash: fingerprints that differ in a few bits, found where their balls meet.

Every fingerprint emits the variants around it; two fingerprints link if one variant is in both
balls. For a radius of three bits, half of it isn't a whole number: of two fingerprints three bits
apart, one has an odd number of ones and the other an even number. So every fingerprint emits what
is one bit away, and odd ones also go two bits away. Of three bits, two lie in the same half of
the fingerprint, so that only pairs within a half are needed: 1,057 variants instead of 2,081.

All who meet on a variant link with the smallest that is at most one bit away from it: those at one
bit are two apart at most, and those at two bits three apart. Meeting is thus proof, and a variant
gives one edge for each fingerprint there, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.llm.textscan import blocks
from skilltide.operators.components import connected_components
from skilltide.sources.layers import materialize

BITS = 64
SEED = 42
_CHUNK = 1 << 14


def fingerprint(text: bytes | None, size: int = 3) -> int:
    """SimHash of a text's word n-grams, repeats included, A-Z in lower case.

    A bit is set if it is set in over half of the hashes. A text with fewer words than ``size``
    is one n-gram; one without words has the fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(words) - size + 1)].tolist()
    ends = ends[min(size, len(words)) - 1 :].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(documents: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in blocks(batch, "_text"):
                found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, size) for t in part.column("_text")]
                prints = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), prints], ["doc_id", "fingerprint"])

    return documents.mapInArrow(run, "doc_id long, fingerprint long")


def _flips(*bits: int) -> int:
    return sum(1 << b for b in bits)


_ONE_AWAY = np.array([0, *(_flips(b) for b in range(BITS))], dtype=np.uint64)
_TWO_AWAY = np.array(
    [_flips(*pair) for half in (range(BITS // 2), range(BITS // 2, BITS)) for pair in combinations(half, 2)], dtype=np.uint64
)

# Of seven blocks of bits, three differing bits leave at least four equal.
_BLOCKS = [_flips(*range(BITS * i // 7, BITS * (i + 1) // 7)) for i in range(7)]
_EQUAL_BLOCKS = np.array([sum(blocks) for blocks in combinations(_BLOCKS, 4)], dtype=np.uint64)


def _with_company(prints: DataFrame) -> DataFrame:
    """The distinct fingerprints that have four blocks of bits in common with another one.

    All others have no link. This saves them their balls, which are thirty times as many rows.
    """

    def run(batches):
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            keys = own[:, None] & _EQUAL_BLOCKS
            kinds = np.tile(np.arange(len(_EQUAL_BLOCKS), dtype=np.int32), len(own))
            columns = [np.repeat(own, len(_EQUAL_BLOCKS)).view(np.int64), kinds, keys.ravel().view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["fingerprint", "kind", "bits"])

    keyed = prints.select("fingerprint").mapInArrow(run, "fingerprint long, kind int, bits long")
    ends = keyed.groupBy("kind", "bits").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    return keyed.join(ends.where("a < b").select("kind", "bits"), ["kind", "bits"], "left_semi").select("fingerprint").distinct()


def _balls(prints: DataFrame) -> DataFrame:
    """Every variant of each distinct fingerprint, and whether it is at most one bit away."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                own = batch.column(0).slice(at, 512).to_numpy().view(np.uint64)
                odd = own[np.bitwise_count(own) % 2 == 1]
                for centres, flips, close in ((own, _ONE_AWAY, True), (odd, _TWO_AWAY, False)):
                    variants = (centres[:, None] ^ flips).ravel().view(np.int64)
                    columns = [variants, np.repeat(centres, len(flips)).view(np.int64), np.full(len(variants), close)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["variant", "fingerprint", "close"])

    return prints.mapInArrow(run, "variant long, fingerprint long, close boolean")


def simhash_groups(documents: DataFrame, size: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the texts whose fingerprints differ in at most three bits, directly or through others.

    Returns ``doc_id, fingerprint, component_id``, one row per input row, the fingerprint as a
    signed number. ``component_id`` is the smallest id in the group, null if no row there has an
    id. Null, empty and blank texts have the fingerprint 0 and link like any other; texts of any
    length are read whole; repeated rows each get their group; an empty table gives no rows. Ids
    must be integers. Other columns are ignored.
    """
    docs = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("_text"))
    sketches = materialize(_fingerprints(docs, size), "fingerprints")
    prints = materialize(sketches.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    balls = _balls(materialize(_with_company(prints), "with-company"))
    # A variant's ball bounds how many fingerprints can meet there, so a window never grows large.
    hub = F.min(F.when(F.col("close"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    links = balls.withColumn("hub", hub).where("hub <> fingerprint").select(F.col("hub").alias("u"), F.col("fingerprint").alias("v"))
    parts = connected_components(links.distinct()).withColumnRenamed("node", "fingerprint")
    placed = prints.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = placed.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "component_id")
    return sketches.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")

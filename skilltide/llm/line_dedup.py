"""Removal of lines that repeat an earlier line, exactly or with one character changed.

Exact repeats are found by hash. For the rest a deletion-neighbourhood join is used: a line
within one edit of another equals it once the right character is deleted from one or both. To
emit such variants only where they can matter, a first pass deletes half a line at a time: one
edit leaves the front half or the back half as it was, so only lines that share a half with
another line go on. Their single-character deletions are then hashed and joined, and each match
is verified by edit distance.

Lines that agree after deleting the same character differ in that character only, so a group of
equal variants has as many distinct lines as there are characters, however large the corpus.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.llm.hash_filter import HashFilter
from skilltide.llm.textscan import NEWLINE, SliceHasher, TextBlock, blocks, list_array, mix
from skilltide.sources.layers import materialize

MIN_CHARS = 20
FRONT, BACK = 0, 1  # which half two lines share: the lowest bit of its hash

PLACE = ["doc_id", "text_hash", "line"]


def _lines(block: TextBlock, min_chars: int) -> tuple[np.ndarray, ...]:
    """Every long enough line: text index, number within the text, start and end byte."""
    end = np.flatnonzero(block.data == NEWLINE)
    start = np.append(0, end[:-1] + 1)
    text = block.text_of(start)
    number = np.arange(len(start)) - np.searchsorted(text, text)
    lead = (block.data & 0xC0) != 0x80
    long = np.add.reduceat(lead, start, dtype=np.int64) > min_chars if len(start) else np.zeros(0, dtype=bool)
    return text[long], number[long], start[long], end[long]


def _half(length: np.ndarray | int) -> np.ndarray | int:
    """Characters in a shared half: steps of 8, so that lengths one apart mostly agree."""
    return length // 16 * 8


def _half_keys(block: TextBlock, hasher: SliceHasher, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of each line's halves, and of those that a line one character longer would have.

    One row per line and four columns; a column that repeats an earlier one holds 0.
    """
    lead = np.flatnonzero((block.data & 0xC0) != 0x80)
    first, last = np.searchsorted(lead, start), np.searchsorted(lead, end)
    keys = []
    for extra in (0, 1):
        half = _half(last - first + extra)
        new = half > _half(last - first) if extra else np.ones(len(start), dtype=bool)
        for side, a, b in ((FRONT, start, lead[first + half]), (BACK, lead[last - half], end)):
            key = (hasher(a, b) ^ mix(half)) & ~np.uint64(1) | np.uint64(side)
            keys.append(np.where(new, key, np.uint64(0)))
    return np.stack(keys, axis=1)


def _line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """Place and hash of each line, and the hashes of its halves."""

    def run(batches):
        for batch in batches:
            for part in blocks(batch, "_text"):
                block = TextBlock(part.column("_text"))
                text, number, start, end = _lines(block, min_chars)
                hasher = block.hasher()
                keys = _half_keys(block, hasher, start, end)
                rows = part.select(["doc_id", "text_hash"]).take(pa.array(text))
                bounds = np.append(0, np.cumsum((keys != 0).sum(axis=1)))
                yield pa.RecordBatch.from_arrays(
                    [
                        *rows.columns,
                        pa.array(number.astype(np.int32)),
                        pa.array(hasher(start, end).view(np.int64)),
                        list_array(keys[keys != 0].view(np.int64), bounds),
                    ],
                    [*PLACE, "hash", "halves"],
                )

    return documents.mapInArrow(run, "doc_id long, text_hash long, line int, hash long, halves array<long>")


def _values(documents: DataFrame, wanted: DataFrame, min_chars: int) -> DataFrame:
    """The rows of ``wanted`` with the text of the line of that hash as ``value``."""
    may_be_wanted = HashFilter(wanted, "hash")

    def run(batches):
        for batch in batches:
            for part in blocks(batch, "_text"):
                block = TextBlock(part.column("_text"))
                _, _, start, end = _lines(block, min_chars)
                hashes, first = np.unique(block.hasher()(start, end), return_index=True)
                picked = may_be_wanted(hashes)
                raw, at = block.data.tobytes(), first[picked]
                values = [raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[picked].view(np.int64)), pa.array(values, pa.binary()).cast(pa.string())],
                    ["hash", "value"],
                )

    found = documents.select("_text").mapInArrow(run, "hash long, value string")
    return wanted.join(found, "hash").dropDuplicates(["hash"])


def _deletions(lines: DataFrame) -> DataFrame:
    """Hash of each line, ``at`` -1, and of the line without its character ``at``.

    If two lines share their front half the change lies behind it, so only characters there are
    deleted; likewise for the back half.
    """
    names = [*PLACE, "hash"]

    def run(batches):
        for batch in batches:
            for i, (value, front, back) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("value", "front", "back")), strict=True)):
                points = np.frombuffer(value.encode("utf-32-le"), dtype=np.uint32)
                n, half = len(points), _half(len(points))
                at = np.arange(n)
                at = at[(front & (at >= half)) | (back & (at < n - half))]
                hasher = SliceHasher(mix(points))
                begin = np.zeros(len(at), dtype=np.int64)
                # The two parts are hashed as one sequence, so that a whole line can match.
                with np.errstate(over="ignore"):
                    keys = hasher.joined(begin, at, at + 1, begin + n)
                    whole = hasher.joined(np.array([0]), np.array([n]), np.array([n]), np.array([n]))
                row = batch.select(names).take(pa.array(np.full(len(at) + 1, i)))
                columns = [pa.array(np.append(whole, keys).view(np.int64)), pa.array(np.append(-1, at).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*row.columns, *columns], [*names, "key", "at"])

    return lines.select(*names, "value", "front", "back").mapInArrow(
        run, "doc_id long, text_hash long, line int, hash long, key long, at int"
    )


def near_repeats(documents: DataFrame, lines: DataFrame, min_chars: int) -> DataFrame:
    """Hashes of lines that are one edit away from a line that first occurs earlier."""
    firsts = lines.groupBy("hash").agg(F.min(F.struct(*PLACE)).alias("place")).select("hash", "place.*")
    halves = lines.select("hash", F.explode("halves").alias("half"))
    several = halves.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b")
    sharing = halves.join(several.select("half"), "half").groupBy("hash")
    shared = sharing.agg(F.bool_or(F.expr("half & 1 = 0")).alias("front"), F.bool_or(F.expr("half & 1 = 1")).alias("back"))
    wanted = materialize(shared.join(firsts, "hash"), "sharing-lines")
    candidates = materialize(_values(documents, wanted, min_chars), "candidate-lines")

    variants = _deletions(candidates).withColumn("own", F.struct(*PLACE, "hash"))
    same_key = Window.partitionBy("key")
    whole, shorter = F.when(F.col("at") < 0, F.col("own")), F.when(F.col("at") >= 0, F.col("own"))
    # A deletion matches the same deletion, and a whole line; a whole line matches any deletion.
    matched = variants.select(
        "own",
        F.when(F.col("at") >= 0, F.min("own").over(Window.partitionBy("key", "at"))).alias("replaced"),
        F.when(F.col("at") >= 0, F.min(whole).over(same_key)).otherwise(F.min(shorter).over(same_key)).alias("shifted"),
    )
    earlier = matched.select("own", F.explode(F.array("replaced", "shifted")).alias("other")).where("other < own")
    pairs = earlier.select(F.col("own.hash").alias("hash"), F.col("other.hash").alias("other")).distinct()
    value = candidates.select("hash", "value")
    both = pairs.join(value, "hash").join(value.toDF("other", "other_value"), "other")
    return both.where(F.levenshtein("value", "other_value", 1) >= 0).select("hash").distinct()


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from each text the lines that occur earlier, or nearly so, in the corpus.

    A line goes if the same line, or one that a single inserted, deleted or replaced character
    turns into it, comes first in the order of id, then line number. Lines shorter than
    ``min_chars`` characters are too likely to be equal by chance and stay. Adds ``n_lines`` and
    ``n_removed``; all other columns and all rows stay. Null and empty texts are unchanged. Rows
    with equal id and text count as one document, as do rows without an id and with equal text.
    """
    added = ["n_lines", "n_removed"]
    rows = documents.drop(*added)
    docs = rows.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("_text"))
    lines = materialize(_line_keys(docs, min_chars), "lines")
    repeated = lines.groupBy("hash").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n")).where("n > 1")
    near = materialize(near_repeats(docs, lines, min_chars), "near-lines").withColumn("near", F.lit(True))
    suspects = repeated.select("hash", "first").join(near, "hash", "full_outer")
    gone = lines.join(suspects, "hash").where(F.col("near") | (F.struct(*PLACE) > F.col("first")))
    gone = gone.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("_gone"))
    # Names that no input column has.
    own_id, own_hash, own_gone = (f"{name}_{uuid.uuid4().hex}" for name in ("id", "hash", "gone"))
    gone = gone.toDF(own_id, own_hash, own_gone)

    joined = rows.join(gone, F.col(key).cast("long").eqNullSafe(F.col(own_id)) & (F.xxhash64(text) == F.col(own_hash)), "left")
    parts = F.split(F.col(text), "\n", -1)
    kept = F.filter(parts, lambda _, i: ~F.array_contains(own_gone, i))
    return joined.select(
        *(F.when(F.col(own_gone).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")).alias(text) if c == text else F.col(f"`{c}`") for c in rows.columns),
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size(own_gone), F.lit(0)).alias("n_removed"),
    )

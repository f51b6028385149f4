"""Benchmark items in a corpus, also when their numbers, names or units were changed.

Texts are reduced to templates: numbers, names and units become typed placeholders and other
words their lower-case form. Windows of template words are joined by hash between documents
and benchmark items. What stands in the placeholders is then compared: in a re-parameterised
copy each original value is replaced by one new value throughout, in a chance match it is not.
A document may hold a template several times with other values, so each occurrence counts alone.
Items whose template would say too little are looked for by their original words.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.llm.hash_filter import HashFilter
from skilltide.llm.textscan import SliceHasher, TextBlock, blocks, list_array, lower_ascii, mix
from skilltide.sources.layers import materialize

WINDOW = 8
SHORTEST = 4
MIN_COVERAGE = 0.6
MIN_CONSISTENCY = 0.85

# Words that count as a unit of measure when they follow a number.
UNITS = """% mm cm m km in inch inches ft foot feet yd yards mile miles mg g gram grams kg kilograms oz lb lbs pound
pounds ton tons ml cl l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours
day days week weeks month months year years mph km/h cent cents dollar dollars euro euros usd eur percent degrees""".split()

# Words that count as a number, as digits do; tens are also joined with ones, as in "twenty-five".
ONES = "one two three four five six seven eight nine".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
OTHER_NUMBERS = """zero ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen hundred thousand
million billion dozen""".split()
NUMBER_WORDS = [*ONES, *TENS, *OTHER_NUMBERS, *(f"{ten}-{one}" for ten in TENS for one in ONES)]

NUMBER, NAME, UNIT = mix(np.array([1, 2, 3]))

_CONTENT = np.ones(256, dtype=bool)
_CONTENT[:128] = [chr(b).isalnum() or chr(b) == "%" for b in range(128)]


def _is_one_of(word: np.ndarray, listed: list[str]) -> np.ndarray:
    block = TextBlock(pa.array(listed))
    return np.isin(word, block.hasher()(block.bounds[:-1], block.bounds[1:] - 1))


def _template(block: TextBlock) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words of a block, and what they are in its template.

    Each word has its text's index and its hash in lower case. The template has the text's index,
    a hash and, for a placeholder, the hash of its value (else 0). Capitalised words with only a
    blank between them are one name there. Punctuation around a word is ignored, and so are words
    of nothing else.
    """
    data = block.data
    start, end = block.words()
    content = np.flatnonzero(_CONTENT[data] & (data > 32))
    a, b = np.searchsorted(content, start), np.searchsorted(content, end)
    real = b > a
    start, end = content[a[real]], content[b[real] - 1] + 1

    after_c3 = np.append(False, data[:-1] == 0xC3)
    accented = after_c3 & (data >= 0x80) & (data <= 0x9E)
    lower = lower_ascii(data) + accented.astype(np.uint8) * 32
    hasher = block.hasher(lower)
    word = hasher(start, end)
    text = block.text_of(start)
    same_text = text[1:] == text[:-1]
    number = (data[start] >= 48) & (data[start] <= 57) | _is_one_of(word, NUMBER_WORDS)
    unit = _is_one_of(word, UNITS) & np.append(False, number[:-1] & same_text)[: len(word)] & ~number
    upper = lower != data
    wide = (data[start] == 0xC3).astype(np.int64)  # the capital itself is the second byte then
    second = np.minimum(start + 1 + wide, len(data) - 1)
    second += data[second] == 0xC3
    second = np.minimum(second, len(data) - 1)
    name = upper[np.minimum(start + wide, len(data) - 1)] & (second < end) & ~upper[second] & ~number & ~unit

    goes_on = name[1:] & name[:-1] & same_text & (start[1:] == end[:-1] + 1) & (data[end[:-1]] == 32)
    first = np.flatnonzero(np.append(True, ~goes_on)[: len(word)])
    last = np.append(first[1:], len(word))[: len(first)] - 1
    value = np.where((number | unit | name)[first], hasher(start[first], end[last]), np.uint64(0))
    template = np.select([number[first], unit[first], name[first]], [NUMBER, UNIT, NAME], word[first])
    return (text, word), (text[first], template, value)


def template_windows(texts: DataFrame, sizes: list[int], exact_sizes: list[int], only: HashFilter | None = None) -> DataFrame:
    """``id, text, size, exact, at, window, slots`` of every run of template words of the given sizes.

    ``text`` is a hash of the whole text, which tells apart texts that share an id or have none.
    Runs in which placeholders outnumber other words say too little and are left out. Runs of
    ``exact_sizes`` are of the original words in lower case, and all are kept; they have no slots
    to compare. Runs that ``only`` rules out are left out of both.
    """
    wanted = [(size, False) for size in sizes] + [(size, True) for size in exact_sizes]

    def run(batches):
        for batch in batches:
            for part in blocks(batch, "_text"):
                (word_text, word), (template_text, template, value) = _template(TextBlock(part.column("_text")))
                hashers = {False: SliceHasher(template)}
                if exact_sizes:
                    hashers[True] = SliceHasher(word)
                slots_before = np.append(0, np.cumsum(value != 0))
                for size, exact in wanted:
                    text = word_text if exact else template_text
                    first = np.arange(max(0, len(text) - size + 1))
                    first = first[text[first] == text[first + size - 1]]
                    if not exact:
                        first = first[2 * (slots_before[first + size] - slots_before[first]) <= size]
                    window = hashers[exact](first, first + size)
                    if only is not None:
                        passed = only(window)
                        first, window = first[passed], window[passed]
                    compared = 0 if exact else size
                    slots = value[first[:, None] + np.arange(compared)].ravel()
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("id").take(pa.array(text[first])),
                            part.column("text").take(pa.array(text[first])),
                            pa.array(np.full(len(first), size, dtype=np.int32)),
                            pa.array(np.full(len(first), exact)),
                            pa.array(first - np.searchsorted(text, text[first])),
                            pa.array(window.view(np.int64)),
                            list_array(slots.view(np.int64), np.arange(len(first) + 1) * compared),
                        ],
                        ["id", "text", "size", "exact", "at", "window", "slots"],
                    )

    hashed = texts.select("id", F.xxhash64("_text").alias("text"), "_text")
    return hashed.mapInArrow(run, "id long, text long, size int, exact boolean, at long, window long, slots array<long>")


def _occurrences(matches: DataFrame) -> DataFrame:
    """Each match once for every ``place`` that it may be part of.

    A copy starts where the match lies in the document less where it lies in the item. Added or
    left out words shift that start within a copy, so starts are also taken together by half an
    item's length, in two grids so that no copy lies on an edge of both. The whole document is a
    place too, for an item whose parts are scattered over it.
    """
    start = F.col("at") - F.col("item_at")
    step = F.greatest(F.col("words") / 2, F.lit(1.0))
    starts = [start, F.floor(start / step), F.floor(start / step + 0.5)]
    places = [F.xxhash64("text", F.lit(grid), value) for grid, value in enumerate(starts)]
    return matches.withColumn("place", F.explode(F.array(F.lit(0).cast("long"), *places)))


def _coverage(matches: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the share of the item's windows that they hold, if it is large enough."""
    share = F.count_distinct("item_at") / F.max("windows")
    return matches.groupBy(*keys).agg(share.alias("coverage")).where(F.col("coverage") >= MIN_COVERAGE)


def _same(left: str, right: str, keys: list[str]) -> Column:
    return reduce(and_, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Pairs of a document and the benchmark item that it holds.

    Returns ``doc_id, item_id, coverage, consistency``: the share of the item's windows found in
    one place of the document, and the share of placeholder values that are replaced alike
    throughout that place. The fullest place that passes is given. Only
    pairs that reach ``MIN_COVERAGE`` and ``MIN_CONSISTENCY`` are returned. Items with fewer than
    ``WINDOW`` words must match whole. Those with fewer than ``SHORTEST``, or with placeholders for
    most words throughout, must match word for word, apart from case and punctuation; an item of
    one word is thus found wherever that word stands. Null texts are ignored. Repeated rows of
    either table give one pair.
    """
    docs = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("_text"))
    items = benchmark.select(F.col(item).cast("long").alias("id"), F.col(item_text).alias("_text")).distinct()
    # An item shorter than a full window is matched by its longest window alone.
    every = template_windows(items, list(range(SHORTEST, WINDOW + 1)), list(range(1, WINDOW + 1)))
    best = every.groupBy("id").agg(F.max(F.struct((~F.col("exact")).alias("template"), "size")).alias("best"))
    best = best.selectExpr("id", "not best.template exact", "best.size")
    asked = materialize(every.join(best, ["id", "exact", "size"]), "item-windows")
    kinds = sorted((r["exact"], r["size"]) for r in asked.select("exact", "size").distinct().collect())
    sizes, exact_sizes = ([size for exact, size in kinds if exact == kind] for kind in (False, True))
    total = asked.groupBy("id").agg(F.count_distinct("at").alias("windows"), F.max(F.col("at") + F.col("size")).alias("words"))

    found = template_windows(docs, sizes, exact_sizes, HashFilter(asked, "window")).withColumnRenamed("id", "doc_id")
    asked = asked.alias("a").join(total.alias("t"), _same("a", "t", ["id"]))
    asked = asked.selectExpr("a.id item_id", "at item_at", "size", "exact", "window", "slots asked", "windows", "words")
    matches = materialize(found.join(asked, ["window", "size", "exact"]).drop("window", "size", "exact"), "template-matches")

    pair = ["doc_id", "item_id"]
    likely = matches.alias("m").join(_coverage(matches, pair).alias("c"), _same("m", "c", pair), "left_semi")
    placed = _occurrences(likely)
    place = [*pair, "place"]
    slot = F.explode(F.arrays_zip("asked", "slots")).alias("s")
    votes = placed.select(*place, slot).where("s.asked <> 0").groupBy(*place, "s.asked", "s.slots").count()
    values = votes.groupBy(*place, "asked").agg(F.max("count").alias("agree"), F.sum("count").alias("votes"))
    consistent = values.groupBy(*place).agg((F.sum("agree") / F.sum("votes")).alias("consistency"))
    scored = _coverage(placed, place).alias("c").join(consistent.alias("v"), _same("c", "v", place), "left")
    score = F.struct("coverage", F.coalesce("consistency", F.lit(1.0)).alias("consistency")).alias("score")
    passed = scored.select("c.doc_id", "c.item_id", score).where(F.col("score.consistency") >= MIN_CONSISTENCY)
    return passed.groupBy(*pair).agg(F.max("score").alias("score")).select(*pair, "score.coverage", "score.consistency")

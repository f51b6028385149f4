"""Exact Jaccard self-join of texts on word n-grams, and the groups that its links form.

Two sets link when ``100 * |A & B| >= percent * |A | B|``. Then the smaller has at least
``percent`` hundredths of the larger's size, and at most ``d`` elements lie in only one of
them, with ``d`` known from the sizes. So texts are put into bands of size, and the hash range
into so many tiles that linked sets agree on all elements of at least one. Only texts
that share a tile are compared, first by bitmap signatures, whose bit counts bound the overlap
from above, then by intersecting the sorted arrays of hashes. No link is missed.

Texts with equal sets are one node. Within a tile, texts are first compared with its first text
alone; the pairs that this leaves undecided are only those between different components, so a
large group of near copies never expands into all its pairs.
"""

from __future__ import annotations

import math
from functools import cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.llm.hash_filter import HashFilter
from skilltide.llm.textscan import SliceHasher, TextBlock, blocks, list_array, lower_ascii, mix
from skilltide.operators.components import connected_components
from skilltide.sources.layers import materialize

BITMAP_WORDS = 16
RANDOM_SPARE = 4
# Tiles before each one that a row carries, to tell pairs that have met already.
EARLIER = 8


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Upper size of each band; a linked pair lies in one band or in two that touch."""
    bounds = [1]
    while bounds[-1] < largest:
        bounds.append(max(bounds[-1] + 1, 100 * bounds[-1] // percent))
    return np.array(bounds)


def tiles(band_size: int, percent: int) -> tuple[int, int]:
    """Number of tiles for a band, and how many of them may be empty without being used.

    With ``d`` differences at most, ``1 + spare + d`` tiles leave ``1 + spare`` that agree. A
    text with ``spare`` empty tiles or fewer can thus ignore those: one that agrees has content.

    Differences fall into tiles at random, several into some. So when there are many, fewer tiles do:
    as many as leave more than ``spare`` agreeing but for a chance of 2**-64, the same chance as that of
    two different sets having one hash. Texts that are only half alike then share far fewer tiles.
    """
    differences = 2 * band_size * (100 - percent) // (100 + percent)
    spare = 0 if band_size < 16 else 1 + band_size // 64
    enough = 1 + spare + differences
    for n in range(100, enough):
        # Chernoff's bound on the number of tiles without a difference, which are negatively associated.
        agree = n * (1 - 1 / n) ** differences
        if agree - RANDOM_SPARE * (1 + math.log(max(agree, RANDOM_SPARE) / RANDOM_SPARE)) > 64 * math.log(2):
            return n, RANDOM_SPARE
    return enough, spare


@cache
def _tile_limits(band: int, band_size: int, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Inner limits of a band's tiles in the hash range, a salt for each tile, and the spare ones."""
    n, spare = tiles(band_size, percent)
    return (np.arange(1, n, dtype=np.float64) * (2.0**64 / n)).astype(np.uint64), mix(np.arange(n) + (band << 32)), spare


def _tile_keys(shingles: np.ndarray, band: int, band_size: int, percent: int) -> np.ndarray:
    """A hash of the elements in each tile of a sorted set of hashes: their sum, salted.

    0 stands for an empty tile that the text can ignore.
    """
    limits, salts, spare = _tile_limits(band, band_size, percent)
    cuts = np.concatenate([[0], np.searchsorted(shingles, limits), [len(shingles)]])
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(shingles)])[cuts]
    keys = (sums[1:] - sums[:-1]) ^ salts
    filled = cuts[1:] > cuts[:-1]
    return np.where(filled, keys, 0) if len(keys) - np.count_nonzero(filled) <= spare else keys


def _with_earlier(keys: np.ndarray) -> np.ndarray:
    """Rows of a tile's key and the keys of the tiles before it, nearest first."""
    padded = np.concatenate([np.zeros(EARLIER, dtype=np.uint64), keys])
    return np.lib.stride_tricks.sliding_window_view(padded, EARLIER + 1)[:, ::-1]


def _earlier() -> list[str]:
    return [f"e{i}" for i in range(EARLIER)]


def shingle_sets(block: TextBlock, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its n-grams, A-Z in lower case.

    A text with fewer words than ``size`` has its whole word sequence as one element; one
    without words has none.
    """
    start, end = block.words()
    words = block.hasher(lower_ascii(block.data))(start, end)
    text = block.text_of(start)
    counts = np.bincount(text, minlength=block.n_texts)
    stop = np.cumsum(counts)
    begin = stop - counts
    first = np.flatnonzero(np.arange(len(words)) <= np.maximum(stop - size, begin)[text])
    text = text[first]
    grams = SliceHasher(words)(first, np.minimum(first + size, stop[text]))
    bounds = np.searchsorted(text, np.arange(block.n_texts + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        grams[a:b].sort()
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return np.split(grams[new], np.searchsorted(text[new], np.arange(1, block.n_texts)))


def _signatures(documents: DataFrame, size: int) -> DataFrame:
    """Per text: set size, a hash of the set and its bitmap."""

    def run(batches):
        for batch in batches:
            for part in blocks(batch, "_text"):
                sets = shingle_sets(TextBlock(part.column("_text")), size)
                bits = np.zeros((len(sets), BITMAP_WORDS * 64), dtype=np.uint8)
                bit = np.concatenate(sets) % np.uint64(BITMAP_WORDS * 64)
                bits[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), bit.astype(np.int64)] = 1
                packed = np.packbits(bits, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(_set_hashes(sets)),
                        *(pa.array(packed[:, w].copy()) for w in range(BITMAP_WORDS)),
                    ],
                    ["doc_id", "n_shingles", "set_hash", *_bitmap()],
                )

    bitmap = ", ".join(f"{b} long" for b in _bitmap())
    return documents.mapInArrow(run, f"doc_id long, n_shingles long, set_hash long, {bitmap}")


def _set_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each set: the sum of its elements, which are hashes themselves."""
    return mix([s.sum(dtype=np.uint64) for s in sets]).view(np.int64)


def _tiles(documents: DataFrame, size: int, percent: int, only: HashFilter | None = None) -> DataFrame:
    """Per text and tile: the hash of the text's set and the tile's key, with those of the tiles before it.

    A first pass takes the keys alone. A second one leaves out the tiles that ``only`` rules out.

    The keys take about as much room as the texts, so they are made anew where they are used
    rather than stored with the signatures.
    """

    def run(batches):
        for batch in batches:
            for part in blocks(batch, "_text"):
                sets = shingle_sets(TextBlock(part.column("_text")), size)
                bands = size_bands(percent, max(map(len, sets), default=1))
                bands = np.append(bands, size_bands(percent, int(bands[-1]) + 1)[-1])
                keys = [np.zeros((0, width), dtype=np.uint64)]
                for s in sets:
                    b = int(np.searchsorted(bands, len(s)))
                    own = [_tile_keys(s, k, int(bands[k]), percent) for k in (b, b + 1)] if len(s) else []
                    own = np.concatenate([keys[0], *((k[:, None] if only is None else _with_earlier(k)) for k in own)])
                    used = own[:, 0] != 0
                    keys.append(own[used if only is None else used & only(own[:, 0].copy())])
                of = np.repeat(np.arange(len(sets)), [len(k) for k in keys[1:]])
                found = np.concatenate(keys).view(np.int64)
                columns = [part.column("doc_id").take(pa.array(of)), pa.array(_set_hashes(sets)[of])]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(found[:, i].copy()) for i in range(width))], names)

    width = 1 if only is None else 1 + EARLIER
    names = ["doc_id", "set_hash", "tile", *_earlier()][: 2 + width]
    return documents.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _bitmap() -> list[str]:
    return [f"b{w}" for w in range(BITMAP_WORDS)]


def _shingles(documents: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in blocks(batch, "_text"):
                sets = shingle_sets(TextBlock(part.column("_text")), size)
                values = list_array(np.concatenate(sets).view(np.int64), np.cumsum([0, *map(len, sets)]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), values], ["node", "shingles"])

    return documents.mapInArrow(run, "node long, shingles array<long>")


def _may_link(percent: int) -> Column:
    """Whether the bitmaps of rows ``l`` and ``r`` allow enough overlap.

    Each bit that only one side has stands for at least one element that the other lacks.
    """
    alone = lambda a, b: reduce(add, (F.bit_count(F.col(f"{a}.{w}").bitwiseAND(F.bitwise_not(f"{b}.{w}"))) for w in _bitmap()))
    most = F.least(F.col("l.n_shingles") - alone("l", "r"), F.col("r.n_shingles") - alone("r", "l"))
    return (100 + percent) * most >= percent * (F.col("l.n_shingles") + F.col("r.n_shingles"))


def _verify(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``u, v`` whose exact overlap links them."""
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    sets = materialize(_shingles(documents.join(nodes, "doc_id", "left_semi"), size), "shingles")
    both = pairs.join(sets.toDF("u", "a"), "u").join(sets.toDF("v", "b"), "v")

    def run(batches):
        for batch in batches:
            a, b = batch.column("a"), batch.column("b")
            linked = []
            for i in range(batch.num_rows):
                x, y = a[i].values.to_numpy(), b[i].values.to_numpy()
                # Both are sorted as unsigned numbers, so their union is two merged runs.
                merged = np.sort(np.concatenate([x, y]).view(np.uint64), kind="stable")
                common = int(np.count_nonzero(merged[1:] == merged[:-1]))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["u", "v"]).filter(pa.array(linked, pa.bool_()))

    return both.select("u", "v", "a", "b").mapInArrow(run, "u long, v long")


def ngram_groups(documents: DataFrame, size: int = 4, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the texts that are linked, directly or through others, by n-gram Jaccard.

    Returns ``doc_id, n_shingles, component_id``, one row per input row. ``component_id`` is the
    smallest id in the group. Null, empty and blank texts have no n-grams and link with nothing;
    rows without an id keep a null group. Ids must be integers; equal ids count as one document
    if their texts are equal, and otherwise tie the texts' groups together.
    """
    docs = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("_text"))
    sketches = materialize(_signatures(docs, size), "signatures")

    # One node, the smallest id, for all texts with the same set.
    same = ["n_shingles", "set_hash"]
    filled = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("node"))
    members = materialize(filled.select("doc_id", *same).distinct().join(classes, same).select("doc_id", "node"), "members")
    firsts = classes.select("set_hash", F.col("node").alias("doc_id"))
    heads = filled.join(firsts, ["doc_id", "set_hash"], "left_semi")
    signatures = heads.select(F.col("doc_id").alias("node"), "n_shingles", *_bitmap())

    def keyed(only: HashFilter | None = None) -> DataFrame:
        tiled = _tiles(docs, size, percent, only).join(firsts, ["doc_id", "set_hash"], "left_semi")
        return tiled.drop("set_hash").withColumnRenamed("doc_id", "node")

    # Tiles are first reduced to their ends, before any shuffle: one may hold a third of all texts.
    ends = keyed().groupBy("tile").agg(F.min("node").alias("hub"), F.max("node").alias("_last"))
    hubs = materialize(ends.where("hub < _last").select("tile", "hub"), "hubs")
    shared = materialize(keyed(HashFilter(hubs, "tile")).join(hubs, "tile"), "tiles")

    def links(candidates: DataFrame) -> DataFrame:
        """Pass pairs ``u, v`` through the bitmaps and then the exact overlap."""
        left, right = signatures.alias("l"), signatures.alias("r")
        near = candidates.join(left, F.col("u") == F.col("l.node")).join(right, F.col("v") == F.col("r.node"))
        near = materialize(near.where(_may_link(percent)).select("u", "v"), "candidates")
        return materialize(_verify(near, docs, size, percent), "links")

    stars = links(shared.where("node <> hub").select(F.col("hub").alias("u"), F.col("node").alias("v")).distinct())
    copies = members.where("doc_id <> node").select(F.col("node").alias("u"), F.col("doc_id").alias("v"))
    parts = materialize(connected_components(stars), "parts")

    # What the first texts left open: pairs of a tile that are not yet in one component.
    placed = shared.join(parts.withColumnRenamed("component", "part"), "node", "left")
    placed = placed.select("tile", *_earlier(), "node", F.coalesce("part", "node").alias("part"))
    split = placed.groupBy("tile").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b")
    open_tiles = placed.join(split.select("tile"), "tile", "left_semi").join(signatures, "node")
    open_tiles = materialize(open_tiles, "open")
    left, right = open_tiles.alias("l"), open_tiles.alias("r")
    across = (F.col("l.tile") == F.col("r.tile")) & (F.col("l.node") < F.col("r.node")) & (F.col("l.part") != F.col("r.part"))
    # Texts that are much alike share many tiles. Those that share one shortly before this have met there.
    for e in _earlier():
        across &= (F.col(f"l.{e}") != F.col(f"r.{e}")) | (F.col(f"l.{e}") == 0)
    rest = left.join(right, across & _may_link(percent)).select(F.col("l.node").alias("u"), F.col("r.node").alias("v")).distinct()
    crossing = materialize(_verify(materialize(rest, "candidates"), docs, size, percent), "links")

    groups = connected_components(stars.unionByName(crossing).unionByName(copies))
    groups = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(groups, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


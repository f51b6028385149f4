"""Training sequences of fixed length, packed from token ids by best-fit decreasing.

Documents longer than a sequence are split, and every piece keeps its document and offset, so
nothing is lost. Within a buffer the pieces are placed from the longest to the shortest, each
into the sequence with the least room that still fits it; a segment tree over the room left
finds that sequence in logarithmic time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.llm.textscan import list_array

BUFFER_TOKENS = 1 << 20


class RoomIndex:
    """Sequences by the room they have left; a segment tree knows which amounts occur."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.used = [0] * (2 * self.size)
        self.sequences: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.used[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.sequences[room].append(sequence)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room that is at least ``need``."""
        node = need + self.size
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return self.sequences[room].pop(), room


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Indices of the pieces in each sequence; no size may exceed ``length``."""
    index = RoomIndex(length)
    packed: list[list[int]] = []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = index.take(size)
        if found is None:
            found = len(packed), length
            packed.append([])
        sequence, room = found
        packed[sequence].append(piece)
        index.put(sequence, room - size)
    return packed


def _sequences(doc: np.ndarray, null: np.ndarray, ids: np.ndarray, bounds: np.ndarray, length: int, pad: int, width: int):
    """One Arrow batch with the packed sequences of some documents."""
    sizes = np.diff(bounds)
    pieces = -(-sizes // length)
    source = np.repeat(np.arange(len(sizes)), pieces)
    offset = (np.arange(len(source)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
    size = np.minimum(length, sizes[source] - offset)
    packed = best_fit(size, length)
    kind = np.dtype(f"<u{width}")
    matrix = np.full((len(packed), length), pad, dtype=kind)
    positions = np.zeros((len(packed), length), dtype=kind)
    count = np.arange(length, dtype=kind)
    lengths = []
    for row, members in enumerate(packed):
        at = 0
        lengths.append(0)
        for p in members:
            start, n = bounds[source[p]] + offset[p], size[p]
            matrix[row, at : at + n] = ids[start : start + n]
            positions[row, at : at + n] = count[:n]
            at += int(n)
            lengths.append(at)
    order = np.array([p for members in packed for p in members], dtype=np.int64)
    ends = np.cumsum([0, *map(len, packed)])
    owner = pa.array(doc[source[order]], mask=null[source[order]])
    binary = lambda m: pa.array([r.tobytes() for r in m], pa.binary())
    return pa.RecordBatch.from_arrays(
        [
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), owner),
            list_array(offset[order].astype(np.int64), ends),
            list_array(np.array(lengths, dtype=np.int32), ends + np.arange(len(ends))),
            binary(matrix),
            binary(positions),
        ],
        ["doc_ids", "offsets", "cu_seqlens", "input_ids", "position_ids"],
    )


def pack_sequences(
    documents: DataFrame, length: int = 2048, pad: int = 0, width: int = 2, key: str = "doc_id", ids: str = "ids"
) -> DataFrame:
    """Pack the token ids of all documents into sequences of ``length`` tokens.

    Each row is one sequence: ``input_ids`` and ``position_ids`` are its rows of the id and
    position matrices, little-endian unsigned numbers of ``width`` bytes; positions restart at 0
    with each piece and ``cu_seqlens`` holds the pieces' cumulative lengths. ``doc_ids`` and
    ``offsets`` say where each piece comes from. Unused room is filled with ``pad``. Documents
    with null or empty ids take no room. Packing is local to a task, without a shuffle, and holds
    ``BUFFER_TOKENS`` tokens or one document at a time.
    """
    if max(length - 1, pad) >= 1 << (8 * width):
        raise ValueError("width is too small for the length or the padding id")

    def run(batches):
        waiting, tokens = [], 0
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False)
            start = 0
            while start < len(sizes):
                room = np.searchsorted(np.cumsum(sizes[start:]), BUFFER_TOKENS - tokens, side="right")
                stop = start + max(int(room), 0 if waiting else 1)
                if stop > start:
                    waiting.append(batch.slice(start, stop - start))
                    tokens += int(sizes[start:stop].sum())
                start = stop
                if start < len(sizes):
                    yield flush(waiting)
                    waiting, tokens = [], 0
        if waiting:
            yield flush(waiting)

    def flush(waiting):
        rows = pa.Table.from_batches(waiting).combine_chunks()
        lists = pa.concat_arrays([b.column("ids") for b in waiting])
        sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        flat = lists.flatten().to_numpy()
        if len(flat) and int(flat.max()) >= 1 << (8 * width):
            raise ValueError("width is too small for the token ids")
        doc = rows.column("doc_id")
        null = doc.is_null().to_numpy()
        return _sequences(doc.fill_null(0).to_numpy(), null, flat, np.append(0, np.cumsum(sizes)), length, pad, width)

    kept = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(ids).alias("ids"))
    columns = "doc_ids array<long>, offsets array<long>, cu_seqlens array<int>, input_ids binary, position_ids binary"
    return kept.mapInArrow(run, columns)

"""Byte-level BPE over Arrow text columns by a pair occurrence index.

Texts are cut into pieces as the GPT-2 pattern cuts them, equal pieces are encoded once, and
all new pieces of a partition's next texts are merged together: an index maps each mergeable
pair to every position where it occurs, ranks are applied in ascending order at all their
positions at once, and each merge moves only the pairs beside it to new index entries.

The vocabulary file is a ``tokenizers`` JSON with a byte-level BPE model; it is read from the
path given and its added tokens are matched in the text first, as that library does, unless the
text is to be taken as plain characters.
"""

from __future__ import annotations

import functools
import heapq
import json
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skilltide.llm.textscan import TextBlock, blocks, list_array

END, SPACE, BLANK, LETTER, NUMBER, OTHER = range(6)
GROUP_BYTES = 4 << 20  # text whose new pieces are merged together
KNOWN_PIECES = 1_500_000  # encoded pieces that a process remembers before it starts anew

# What may follow an apostrophe as one piece, in the pattern's own order.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def _character_classes(path: str) -> np.ndarray:
    """Class of every code point. Those too new for Python's tables are asked of the tokenizer."""
    first = {"L": LETTER, "N": NUMBER}
    names = [unicodedata.category(chr(c)) for c in range(sys.maxunicode + 1)]
    table = np.fromiter((first.get(n[0], OTHER) for n in names), dtype=np.uint8, count=len(names))
    table[[9, 10, 11, 12, 13, 0x85]] = SPACE
    table[[c for c, n in enumerate(names) if n in ("Zs", "Zl", "Zp")]] = SPACE
    table[32] = BLANK
    from tokenizers import Tokenizer

    splitter = Tokenizer.from_file(path).pre_tokenizer
    unknown = [c for c, n in enumerate(names) if n == "Cn" and c < 0x32000]
    for sample, kind in (("a", LETTER), ("1", NUMBER)):
        text = "".join(f"{sample}{chr(c)}!" for c in unknown)
        joined = {start for _, (start, end) in splitter.pre_tokenize_str(text) if end == start + 2 and start % 3 == 0}
        table[[c for i, c in enumerate(unknown) if 3 * i in joined]] = kind
    return table


def _find_all(data: bytes, what: bytes) -> Iterator[int]:
    at = data.find(what)
    while at >= 0:
        yield at
        at = data.find(what, at + len(what))


class ByteBpe:
    """Encoder and decoder for one vocabulary file.

    Without ``match_added``, the spelling of an added token in a text is encoded like any other characters.
    """

    def __init__(self, path: str, match_added: bool = True):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        to_byte = _byte_characters()
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for char, byte in to_byte.items():
            self.byte_ids[byte] = vocab[char]
        added = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.special = added if match_added else {}
        self.size = 1 + max([*vocab.values(), *added.values()])
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.pairs = [divmod(int(k), self.size) for k in keys]
        self._order = np.argsort(keys)
        self._keys = np.append(keys[self._order], np.iinfo(np.int64).max)
        self._byte_ranks = self._ranks(*(x.ravel() for x in np.meshgrid(self.byte_ids, self.byte_ids, indexing="ij")))
        # Sorting small unsigned numbers takes time in proportion to their count.
        self._sortable = np.uint16 if len(merges) < 1 << 16 else np.uint32
        pieces = [b""] * self.size
        for token, i in vocab.items():
            pieces[i] = bytes(to_byte[c] for c in token)
        for content, i in added.items():
            pieces[i] = content
        self._piece_bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self._piece_size = np.array([len(p) for p in pieces])
        self._piece_start = np.cumsum(self._piece_size) - self._piece_size
        self.classes = _character_classes(path)
        self._forget()
        self.follow = [c.encode() for c in CONTRACTIONS]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, or -1."""
        key = left * self.size + right
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._order[np.minimum(at, len(self._order) - 1)], -1)

    def split(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every piece, and its id if it is an added token, else -1."""
        data = block.data
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        point = data[lead].astype(np.uint32)
        for size, low, high in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0xF8)):
            wide = np.flatnonzero((point >= low) & (point < high) & (data[lead] >= low))
            value = point[wide] - low
            for i in range(1, size):
                value = value << 6 | data[lead[wide] + i] & 0x3F
            point[wide] = value
        kind = self.classes[point]
        kind[np.searchsorted(lead, block.bounds[1:] - 1)] = END
        added = {}
        raw = data.tobytes() if self.special else b""
        for content, token in self.special.items():
            for at in _find_all(raw, content):
                first = int(np.searchsorted(lead, at))
                kind[first : first + len(content.decode())] = END
                added[at] = (len(content), token)

        space = (kind == SPACE) | (kind == BLANK)
        group = np.where(space, SPACE, kind)
        begins = np.flatnonzero(np.diff(group, prepend=255))
        follows = np.append(begins[1:], len(kind))
        is_start = np.zeros(len(kind) + 1, dtype=bool)
        is_start[begins] = True
        before_word = space[begins] & (group[np.minimum(follows, len(kind) - 1)] != END)
        last = follows[before_word] - 1
        is_start[last] = True  # the last white space before a word stands apart from the rest
        is_start[last[kind[last] == BLANK] + 1] = False  # and a blank is part of the word's piece
        quote = begins[(group[begins] == OTHER) & (follows == begins + 1) & is_start[begins] & (data[lead[begins]] == 39)]
        text = np.append(data, np.zeros(2, dtype=np.uint8))
        at = lead[quote] + 1
        open_ = np.ones(len(quote), dtype=bool)
        for suffix in self.follow:
            hit = open_ & (text[at] == suffix[0]) & ((len(suffix) == 1) | (text[at + len(suffix) - 1] == suffix[-1]))
            open_ &= ~hit
            is_start[quote[hit] + 1] = False
            rest = quote[hit] + 1 + len(suffix)
            is_start[rest] |= kind[np.minimum(rest, len(kind) - 1)] == LETTER
        is_start[:-1] |= kind == END
        starts = np.flatnonzero(is_start[:-1])
        ends = np.append(starts[1:], len(kind))
        real = kind[starts] != END
        byte = np.append(lead, len(data))
        start, end = byte[starts[real]], byte[ends[real]]
        token = np.full(len(start), -1, dtype=np.int64)
        if added:
            at = np.array(sorted(added))
            start, end = np.append(start, at), np.append(end, [p + added[p][0] for p in at.tolist()])
            token = np.append(token, [added[p][1] for p in at.tolist()])
            order = np.argsort(start, kind="stable")
            start, end, token = start[order], end[order], token[order]
        return start, end, token

    def merge(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces ``data[bounds[i]:bounds[i + 1]]``: ids of all, and their bounds."""
        n = len(data)
        ids = self.byte_ids[data]
        after = np.arange(1, n + 2)
        after[bounds[1:] - 1] = n  # n: none
        before = np.arange(-1, n)
        before[bounds[:-1]] = n
        ids = np.append(ids, -self.size)

        waiting: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def index(at: np.ndarray, rank: np.ndarray) -> None:
            known = np.flatnonzero(rank >= 0)
            if not len(known):
                return
            rank, at = rank[known].astype(self._sortable), at[known]
            order = np.argsort(rank, kind="stable")
            rank, at = rank[order], at[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            edges = [0, *cuts.tolist(), len(rank)]
            for r, a, b in zip(rank[edges[:-1]].tolist(), edges[:-1], edges[1:], strict=True):
                if r in waiting:
                    waiting[r].append(at[a:b])
                else:
                    waiting[r] = [at[a:b]]
                    heapq.heappush(heap, r)

        if n:
            pairs = np.flatnonzero(after[:-1] < n)
            index(pairs, self._byte_ranks[data[pairs].astype(np.int64) * 256 + data[pairs + 1]])
        while heap:
            r = heapq.heappop(heap)
            found = waiting.pop(r)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            left, right = self.pairs[r]
            at = at[(ids[at] == left) & (ids[after[at]] == right)]
            if left == right and len(at) > 1:
                at = np.unique(at)
                # In a run of overlapping pairs the first, third and so on are merged.
                fresh = np.append(True, after[at[:-1]] != at[1:])
                run = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            ids[at] = self.merged[r]
            ids[gone] = -1
            following = after[gone]
            after[at] = following
            before[following] = at
            previous = before[at]
            beside = np.concatenate([at[following < n], previous[previous < n]])
            if len(beside):
                index(beside, self._ranks(ids[beside], ids[after[beside]]))
        alive = ids[:n] >= 0
        total = np.append(0, np.cumsum(alive))
        return ids[:n][alive], total[bounds]

    def encode(self, batch: pa.RecordBatch, column: str) -> pa.ListArray:
        """Token ids of every text of a batch; null and empty texts give empty lists."""
        seen, parts, counts = [], [], []
        pool, lengths = [], []
        for part in blocks(batch, column):
            block = TextBlock(part.column(column))
            start, end, token = self.split(block)
            hashes = block.hasher()(start, end)
            key, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            size = np.where(token[first] < 0, end[first] - start[first], 1)
            lengths.append(size)
            pool.append(_gather(block.data, start[first], size))
            seen.append(np.stack([key.view(np.int64), token[first]]))
            parts.append(inverse.astype(np.int32))
            counts.append(np.bincount(block.text_of(start), minlength=block.n_texts))
        if not seen:
            return list_array(np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64))
        keys = np.concatenate(seen, axis=1)
        distinct, first, inverse = np.unique(keys[0], return_index=True, return_inverse=True)
        size = np.concatenate(lengths)
        where = np.cumsum(size) - size
        at = self._find(distinct)
        if (at < 0).any():
            if len(self._known) + len(distinct) > KNOWN_PIECES:
                self._forget()
                at = np.full(len(distinct), -1)
            new = first[at < 0]
            data = _gather(np.concatenate(pool), where[new], size[new])
            self._learn(distinct[at < 0], keys[1][new], data, np.append(0, np.cumsum(size[new])))
            at = self._find(distinct)
        offset = np.cumsum([0, *(len(k[0]) for k in seen[:-1])])
        piece = at[np.concatenate([inverse[o + p] for o, p in zip(offset, parts, strict=True)])]
        width = self._known_size[piece]
        tokens = _gather(self._known_ids, self._known_start[piece], width)
        ends = np.append(0, np.cumsum(width))
        return list_array(tokens, ends[np.append(0, np.cumsum(np.concatenate(counts)))])

    def _forget(self) -> None:
        """Start the table of encoded pieces, sorted by hash, anew."""
        self._known = np.zeros(0, dtype=np.int64)
        self._known_start = np.zeros(0, dtype=np.int64)
        self._known_size = np.zeros(0, dtype=np.int64)
        self._known_ids = np.zeros(0, dtype=np.int32)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each hash in the table of encoded pieces, or -1."""
        if not len(self._known):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self._known, keys), len(self._known) - 1)
        return np.where(self._known[at] == keys, at, -1)

    def _learn(self, keys: np.ndarray, added: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> None:
        """Encode new pieces, sorted by hash, and enter them; ``added`` holds the ids of added tokens."""
        ids, bounds = self.merge(data, bounds)
        size = np.diff(bounds)
        special = added >= 0
        size[special] = 1
        ids[bounds[:-1][special]] = added[special]
        place = np.searchsorted(self._known, keys)
        self._known = np.insert(self._known, place, keys)
        self._known_start = np.insert(self._known_start, place, bounds[:-1] + len(self._known_ids))
        self._known_size = np.insert(self._known_size, place, size)
        self._known_ids = np.append(self._known_ids, ids.astype(np.int32))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Text of every id list ``ids[bounds[i]:bounds[i + 1]]``; bytes that form no character become U+FFFD."""
        size = self._piece_size[ids]
        data = _gather(self._piece_bytes, self._piece_start[ids], size)
        ends = np.append(0, np.cumsum(size))[bounds]
        raw = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
        )
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())


def _gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``values[start[i]:start[i] + size[i]]``."""
    ends = np.cumsum(size)
    shift = np.repeat(start - (ends - size), size)
    return values[np.arange(len(shift)) + shift]


@functools.lru_cache(maxsize=2)
def load(path: str, match_added: bool = True) -> ByteBpe:
    """The vocabulary at ``path``, read once in each Python process."""
    return ByteBpe(path, match_added)


def _with(df: DataFrame, source: str, field: T.StructField, make) -> DataFrame:
    """Append one column that ``make`` computes from column ``source``, some rows at a time."""

    def run(batches):
        for batch in batches:
            for part in blocks(batch, source, GROUP_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns, make(part)], [*part.schema.names, field.name])

    kept = [f for f in df.schema.fields if f.name != field.name]
    return df.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(run, T.StructType([*kept, field]))


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Append column ``ids`` (array of int) with the tokens of ``text``.

    Null and empty texts give an empty array. Whole texts are encoded, whatever their length;
    an existing column named ``ids`` is replaced and all others are kept.
    """
    if ids == text:
        raise ValueError("ids and text must be different columns")
    field = T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)
    return _with(df, text, field, lambda batch: load(vocabulary).encode(batch, text))


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Append column ``decoded`` with the text of ``ids``, added tokens included.

    Null and empty lists give an empty text.
    """

    def make(batch: pa.RecordBatch) -> pa.Array:
        lists = batch.column(ids)
        size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        return load(vocabulary).decode(lists.flatten().to_numpy(), np.append(0, np.cumsum(size)).astype(np.int64))

    return _with(df, ids, T.StructField(decoded, T.StringType(), False), make)

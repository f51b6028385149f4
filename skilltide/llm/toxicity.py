"""Toxicity scores from a string-kernel support vector machine.

The kernel compares two words by the character triples that occur in both, in order but with
gaps, each weighted down by the gap; so ``idiot``, ``i.d.i.o.t`` and ``idxiot`` stay close. The
machine is trained on a sample of labelled texts with Nystroem landmarks. Its decision is
linear in the triples, so after training the landmarks fold into one weight per triple and a
word is scored by table look-ups, whatever the number of landmarks.

Labels belong to whole texts, so the words that make a text toxic are found in training: each
toxic text is taken to hold at least one such word, clean texts none. A text's score comes from
its three worst distinct words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.llm.textscan import TextBlock, blocks, lower_ascii

FIT_TEXTS = 3000  # of each label at most
FIT_CHARS = 20_000  # longer texts are learned from only where a label has too few others
LANDMARKS = 192
ROUNDS = 3
GAP_WEIGHT = 0.6
SPAN = 4
WORST = 3

CLASSES = 64
_OTHER = CLASSES - 1
_STEPS = [(i, j, GAP_WEIGHT ** (j - 2)) for j in range(2, SPAN + 1) for i in range(1, j)]


def _classes() -> np.ndarray:
    """Class of each byte of a character: 0 parts words, ``_OTHER`` only widens gaps."""
    table = np.full(256, _OTHER, dtype=np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[97:123] = np.arange(1, 27)
    table[128:192] = 27 + np.arange(64) % 36
    return table


_CLASS = _classes()


def _characters(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of a block and the byte position of each; spaced-out letters are joined."""
    data = lower_ascii(block.data)
    after_c3 = np.append(False, data[:-1] == 0xC3)
    data = data + (after_c3 & (data >= 0x80) & (data <= 0x9E)).astype(np.uint8) * 32
    at = np.flatnonzero(data < 0xC0)  # lead bytes say little, the next byte tells the letters apart
    kind = _CLASS[data[at]]
    gap = np.flatnonzero(kind[1:-1] == 0) + 1
    before, after = np.append(kind, 0)[gap - 2], np.append(kind, [0, 0])[gap + 2]
    single = (kind[gap - 1] > 0) & (kind[gap + 1] > 0) & (before == 0) & (after == 0) & (data[at[gap]] == 32)
    keep = np.ones(len(kind), dtype=bool)
    keep[gap[single]] = False
    return kind[keep], at[keep]


def _triples(kind: np.ndarray):
    """For each way to space a triple: its index at every position, where it counts, its weight."""
    wide = kind.astype(np.int32)
    parts = np.cumsum(kind == 0)
    letter = (kind > 0) & (kind < _OTHER)
    for i, j, weight in _STEPS:
        n = max(0, len(kind) - j)
        valid = letter[:n] & letter[i : i + n] & letter[j : j + n] & (parts[:n] == parts[j : j + n])
        yield (wide[:n] * CLASSES + wide[i : i + n]) * CLASSES + wide[j : j + n], valid, weight


def _word_starts(kind: np.ndarray) -> np.ndarray:
    inside = kind > 0
    return np.flatnonzero(inside & ~np.append(False, inside[:-1]))


@dataclass
class Model:
    """A weight for each character triple, and the weights of a text's worst words."""

    triples: np.ndarray
    words: np.ndarray

    def word_scores(self, kind: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = np.zeros(len(kind), dtype=np.float32)
        norm = np.zeros(len(kind), dtype=np.float32)
        for index, valid, weight in _triples(kind):
            n = len(index)
            total[:n] += np.where(valid, self.triples[index], np.float32(0)) * np.float32(weight)
            norm[:n] += valid * np.float32(weight * weight)
        if not len(starts):
            return np.zeros(0, dtype=np.float32)
        return np.add.reduceat(total, starts) / np.sqrt(np.maximum(np.add.reduceat(norm, starts), 1e-6))

    def worst_words(self, kind: np.ndarray, starts: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
        """The highest scores of distinct words in each text; -1 where there are fewer words.

        The words begin at ``starts`` of ``kind``, and word ``i`` belongs to ``text[i]``.
        """
        scores = np.clip(self.word_scores(kind, starts), -1, 3)
        worst = np.full((n_texts, WORST), -1.0, dtype=np.float32)
        if len(starts):
            first = np.flatnonzero(np.diff(text, prepend=-1))
            for i in range(WORST):
                top = np.maximum.reduceat(scores, first)
                worst[text[first], i] = top
                scores[scores == np.repeat(top, np.diff(np.append(first, len(scores))))] = -1
        return worst

    def score(self, block: TextBlock) -> np.ndarray:
        kind, at = _characters(block)
        starts = _word_starts(kind)
        worst = self.worst_words(kind, starts, block.text_of(at[starts]), block.n_texts)
        return 1 / (1 + np.exp(-np.clip(_with_one(worst) @ self.words, -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)


def _newton(x: np.ndarray, y: np.ndarray, balance: np.ndarray, loss: str, penalty: float, steps: int = 30) -> np.ndarray:
    """Weights for labels -1 and 1 under squared hinge (a support vector machine) or log loss."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        margin = y * (x @ w)
        if loss == "hinge":
            pull, curve = np.maximum(0, 1 - margin), (margin < 1).astype(float)
        else:
            pull = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
            curve = pull * (1 - pull) + 1e-9
        gradient = penalty * w - x.T @ (balance * y * pull)
        change = np.linalg.solve(penalty * np.eye(len(w)) + (x.T * (balance * curve)) @ x, gradient)
        w -= change
        if np.abs(change).max() < 1e-6:
            break
    return w


def _explicit(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Triples of class strings in one list: word, triple and weight, each word of length one."""
    kind = np.frombuffer(b"\0".join([*words, b""]), dtype=np.uint8)
    word = np.cumsum(kind == 0) - (kind == 0)
    found = [(word[: len(i)][v], i[v], np.full(v.sum(), w)) for i, v, w in _triples(kind)]
    word, triple, weight = (np.concatenate(x) for x in zip(*found, strict=True))
    norm = np.sqrt(np.bincount(word, weight * weight, minlength=len(words)))
    return word, triple, weight / norm[word]


def _kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Kernel of every word with every landmark."""
    mark, triple, weight = _explicit(landmarks)
    known, column = np.unique(triple, return_inverse=True)
    table = np.zeros((len(known) + 1, len(landmarks)))
    np.add.at(table, (column, mark), weight)
    out = np.zeros((len(words), len(landmarks)))
    for at in range(0, len(words), 400):
        word, triple, weight = _explicit(words[at : at + 400])
        place = np.minimum(np.searchsorted(known, triple), len(known) - 1)
        hit = known[place] == triple
        np.add.at(out, word[hit] + at, table[place[hit]] * weight[hit, None])
    return out


def distinct_words(text: str) -> bytes:
    """The distinct words of a text as character classes, sorted and each followed by a 0.

    A text's score depends on nothing else, so this is all that training needs of it.
    """
    kind, _ = _characters(TextBlock(pa.array([text], pa.string())))
    return b"".join(word + b"\0" for word in sorted(set(kind.tobytes().split(b"\0"))) if word)


def train(texts: list[bytes], toxic: list[bool]) -> Model:
    """Fit on the distinct words of labelled texts. Without texts of both labels all scores are 0."""
    nothing = Model(np.zeros(CLASSES**3, dtype=np.float32), np.array([0.0] * WORST + [-30.0]))
    label = np.array(toxic, dtype=bool)
    if not label.any() or label.all():
        return nothing
    number: dict[bytes, int] = {}
    bags = []
    for text in texts:
        words = (w for w in text.split(b"\0") if len(w) - w.count(_OTHER) >= 3)
        bags.append(np.array(sorted(number.setdefault(w, len(number)) for w in words), dtype=np.int32))
    vocabulary = list(number)
    del number
    to_learn = np.arange(len(bags)) % 3 > 0  # the rest sets the weights of the worst words
    in_toxic, in_clean = (
        np.bincount(np.concatenate([bags[i] for i in np.flatnonzero(to_learn & (label == v))] or [[]]).astype(int), minlength=len(vocabulary))
        for v in (True, False)
    )
    share = label[to_learn].mean()
    rank = np.log((in_toxic + 0.1) / (in_clean + 0.1) * (1 - share) / share) * np.log1p(in_toxic)
    clean = np.flatnonzero(in_clean)
    clean = clean[np.argsort(-in_clean[clean], kind="stable")]
    spelled = lambda ids: [vocabulary[i] for i in ids]
    model = nothing
    for _ in range(ROUNDS):
        # The words that speak most for the label in each toxic text, and the clean words nearest to those.
        witness = [bags[i][np.argsort(rank[bags[i]], kind="stable")[-WORST:]] for i in np.flatnonzero(to_learn & label)]
        count = np.bincount(np.concatenate(witness or [[]]).astype(int), minlength=len(vocabulary))
        bad = np.flatnonzero((count > 0) & (in_clean == 0))
        if not len(bad) or not len(clean):
            return model
        bad = bad[np.argsort(-count[bad], kind="stable")]
        confusing = clean[np.argsort(-rank[clean], kind="stable")[: 2 * FIT_TEXTS]]
        good = np.union1d(clean[: 2 * FIT_TEXTS], confusing)
        marks = np.concatenate([bad[: LANDMARKS // 2], confusing[: LANDMARKS // 4], clean[: LANDMARKS // 4]])
        marks = spelled(np.unique(marks))
        value, vector = np.linalg.eigh(_kernel(marks, marks))
        vector = vector[:, value > 1e-6] / np.sqrt(value[value > 1e-6])
        y = np.array([1.0] * len(bad) + [-1.0] * len(good))
        features = _with_one(_kernel(spelled(bad) + spelled(good), marks) @ vector)
        # A word that explains many toxic texts weighs more than one picked for want of a better.
        votes = count[bad] ** 2.0
        balance = np.concatenate([votes / votes.sum(), np.full(len(good), 1 / len(good))]) / 2
        w = _newton(features, y, balance, "hinge", 1e-4)
        mark, triple, weight = _explicit(marks)
        triples = np.bincount(triple, weight * (vector @ w[:-1])[mark], minlength=CLASSES**3)
        model = Model(triples.astype(np.float32), nothing.words)
        for at in range(0, len(vocabulary), 20_000):
            kind = np.frombuffer(b"\0".join([*vocabulary[at : at + 20_000], b""]), dtype=np.uint8)
            rank[at : at + 20_000] = model.word_scores(kind, _word_starts(kind))

    held = np.flatnonzero(~to_learn)
    worst = []
    for i in held:
        kind = np.frombuffer(texts[i], dtype=np.uint8)
        starts = _word_starts(kind)
        worst.append(model.worst_words(kind, starts, np.zeros(len(starts), dtype=int), 1)[0])
    if not label[held].any() or label[held].all():
        return Model(model.triples, np.array([4.0, 0, 0, -2.0]))
    even = np.full(len(held), 1 / len(held))
    model.words = _newton(_with_one(np.array(worst)), np.where(label[held], 1.0, -1.0), even, "log", 1e-3)
    return model


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> Model:
    """Fit on up to ``FIT_TEXTS`` whole texts of each label.

    A label says less about each word of a long text, so texts of up to ``FIT_CHARS`` characters
    come first; within both kinds those with the lowest content hashes are taken. Rows with a null
    or empty text or a null label are left out, and repeated rows count each time. Only the sample's
    distinct words reach the driver.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"))
    rows = rows.where("toxic in (0, 1) and length(text) > 0")
    rows = rows.select("toxic", (F.length("text") > FIT_CHARS).alias("long"), F.xxhash64("text").alias("place"), "text")

    def run(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                words = pa.array([distinct_words(t.as_py()) for t in part.column("text")], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:3], words], ["toxic", "long", "place", "words"])

    reduced = rows.mapInArrow(run, "toxic int, long boolean, place long, words binary")
    rank = F.row_number().over(Window.partitionBy("toxic").orderBy("long", "place", "words"))
    picked = reduced.withColumn("rank", rank).where(F.col("rank") <= FIT_TEXTS).collect()
    sample = sorted((r["place"], bytes(r["words"]), r["toxic"] == 1) for r in picked)
    return train([s[1] for s in sample], [s[2] for s in sample])


def score_texts(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every whole text; null and empty texts are scored too."""
    kept = documents.select(F.col(key), F.col(text).alias("_text"))

    def run(batches):
        for batch in batches:
            for part in blocks(batch, "_text"):
                scores = model.score(TextBlock(part.column("_text")))
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(scores)], [key, "score"])

    return kept.mapInArrow(run, f"`{key}` {kept.schema[key].dataType.simpleString()}, score double")

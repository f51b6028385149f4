"""Language identification by compression with one raw-content dictionary per language.

A text is compressed with each language's zstandard dictionary; the language whose dictionary
leaves the fewest bytes wins. Long texts are compressed in pieces and the sizes added, since a
compressor that has seen much of a text no longer needs the dictionary. The gap to the runner-up, relative to the winner, is the margin:
a narrow one means that the dictionaries explain the text about equally well, and the
prediction is marked as rejected. Dictionaries are built from a bounded sample of texts.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLE_TEXTS = 400  # about so many texts of each language feed its dictionary
DICTIONARY_BYTES = 112 << 10
PASSAGE_BYTES = 140
MAX_LANGUAGES = 500
MIN_MARGIN = 0.01
LEVEL = 5
PIECE_BYTES = 1000

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> str:
    """Lower-case words of letters, one space apart: what the compressors see."""
    words = _NOT_LETTERS.sub(" ", text.lower()).strip()
    # Fractions and raised digits count as word characters, but not as letters.
    if not words.replace(" ", "").isalpha():
        words = " ".join("".join(c if c.isalpha() else " " for c in words).split())
    return words


def passages(text: str, size: int) -> bytes:
    """About ``size`` bytes of a text's letters, in passages spread evenly over all of it."""
    letters = letters_only(text).encode()
    if len(letters) <= size:
        return letters
    n = max(1, size // PASSAGE_BYTES)
    length = size // n - 1
    starts = [(len(letters) - length) * i // max(1, n - 1) for i in range(n)]
    return b" ".join(letters[at : at + length].decode(errors="ignore").encode() for at in starts)


def fit_dictionaries(documents: DataFrame, language: str = "lang", text: str = "text") -> dict[str, bytes]:
    """One dictionary per non-null language in ``documents``.

    The sample holds about ``SAMPLE_TEXTS`` texts of each language, those with the lowest hashes
    of their content, so a rerun picks the same ones. Each gives an equal share of the dictionary, from
    passages spread over the whole text; only these reach the driver. Equal texts count as one,
    and an empty table gives no dictionary.
    """
    known = documents.where(F.col(language).isNotNull() & (F.length(text) > 0)).select(
        F.col(language).alias("lang"), F.col(text).alias("text")
    )
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).take(MAX_LANGUAGES + 1)}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages to learn")
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_TEXTS / n))))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    picked = known.where(place < share[F.col("lang")]).distinct()

    def run(batches):
        for batch in batches:
            rows = zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True)
            parts = [passages(t.as_py(), DICTIONARY_BYTES // min(SAMPLE_TEXTS, counts[lang])) for lang, t in rows]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(parts, pa.binary())], ["lang", "part"])

    parts: dict[str, list[bytes]] = {lang: [] for lang in counts}
    for row in picked.mapInArrow(run, "lang string, part binary").toLocalIterator():
        if row["part"]:
            parts[row["lang"]].append(bytes(row["part"]))
    return {lang: _joined(own) for lang, own in sorted(parts.items()) if own}


def _joined(parts: list[bytes]) -> bytes:
    """One dictionary of equal shares, in an order that depends on the texts only."""
    share = DICTIONARY_BYTES // len(parts)
    return b" ".join(part[: share - 1].decode(errors="ignore").encode() for part in sorted(parts))


class Classifier:
    """Compressors for all languages, one set in each task."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = []
        for lang, content in dictionaries.items():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self.compressors.append((lang, zstandard.ZstdCompressor(dict_data=data, write_content_size=False)))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """Predicted language and margin; texts without a letter are undetermined."""
        letters = letters_only(text or "").encode()
        if not letters or not self.compressors:
            return UNDETERMINED, 0.0
        pieces = [letters[i : i + PIECE_BYTES] for i in range(0, len(letters), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in self.compressors)
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0]


def identify(documents: DataFrame, dictionaries: dict[str, bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    ``score`` is the margin; ``accepted`` is false below ``MIN_MARGIN`` and for undetermined
    texts. Whole texts are compressed. Equal sizes go to the language first in the alphabet.
    """
    kept = documents.select(F.col(key), F.col(text).alias("_text"))

    def run(batches):
        classify = Classifier(dictionaries)
        for batch in batches:
            found = [classify(t.as_py()) for t in batch.column("_text")]
            langs, margins = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(langs, pa.string()), pa.array(margins, pa.float64())],
                [key, "lang_pred", "score"],
            )

    kind = kept.schema[key].dataType.simpleString()
    found = kept.mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")
    return found.withColumn("accepted", (F.col("score") >= MIN_MARGIN) & (F.col("lang_pred") != UNDETERMINED))

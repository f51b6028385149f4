"""How the vocabulary of each source differs from that of the other sources in its language.

Every source is a row of a sparse matrix of term counts and every term a column. The divergence of
all pairs of sources is a product of that matrix with itself, taken row by row: a source looks up
each of its terms in the term-major index and adds to one dense accumulator over its peers. So no
pair of postings is ever written out. Most terms are missing from most sources, yet smoothing gives
them a share too. That share is the same for all missing terms of a source, so each accumulator
starts from it and only the terms that occur correct it.

With ``count`` occurrences of a term in a source, ``total`` of all kept terms and ``kept`` terms in the
language, the term's share there is ``p = 1 + floor(10**9 * (count + 1) / (total + kept))``, and its
divergence from share ``q`` is ``floor((p - q)**2 / q)``. All sums are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.llm.textscan import blocks
from skilltide.sources.layers import materialize

_POSTINGS = 1 << 17
_FLUSH = 1 << 18
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters A-Z, in lower case, and of characters beyond ASCII."""
    return text.translate(_TERM_BYTES).split()


def shares(counts: np.ndarray, size: int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / size)``, by long division so that nothing overflows."""
    share, rest = np.divmod(np.asarray(counts, dtype=np.int64) + 1, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        share = share * 1000 + digits
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _counts(documents: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by language and source, summed up within a task.

    Every language and source that occurs also gives a row without a term.
    """

    def run(batches):
        words, papers = defaultdict(Counter), defaultdict(Counter)

        def flush():
            for (lang, source), found in words.items():
                own = papers[lang, source]
                n = len(found) + 1
                columns = [
                    pa.array([lang] * n),
                    pa.array([source] * n),
                    pa.array([None, *found], pa.binary()).cast(pa.string()),
                    pa.array([0, *found.values()], pa.int64()),
                    pa.array([0, *(own[t] for t in found)], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            words.clear()
            papers.clear()

        for batch in batches:
            for part in blocks(batch, "_text"):
                for lang, source, text in zip(*(part.column(c) for c in ("lang", "source", "_text")), strict=True):
                    group = lang.as_py(), source.as_py()
                    found = Counter(terms(text.as_buffer().to_pybytes()))
                    words[group].update(found)
                    papers[group].update(found.keys())
                if sum(map(len, words.values())) > _FLUSH:
                    yield from flush()
        yield from flush()

    return documents.mapInArrow(run, "lang string, source string, term string, n long, docs long")


class Peers:
    """The sources of one language: their names, and the share of a term that occurs ``n`` times in one."""

    def __init__(self, kept: int, totals: dict[str, int]):
        self.names = sorted(totals)
        self.place = {name: i for i, name in enumerate(self.names)}
        self.sizes = np.array([totals[name] + kept for name in self.names], dtype=np.int64)
        self.missing = shares(np.zeros(len(self.names)), self.sizes) if kept else np.ones(len(self.names), dtype=np.int64)


def accumulate(peers: Peers, bounds: np.ndarray, source: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Divergence of every source from every other, summed over some terms.

    Term ``t`` has the postings ``bounds[t]`` to ``bounds[t + 1]`` of ``source`` and ``count``.
    """
    none, n_terms = peers.missing, len(bounds) - 1
    share = shares(count, peers.sizes[source])
    base = divergence(none[:, None], none)
    sums = base * n_terms
    term = np.repeat(np.arange(n_terms), np.diff(bounds))
    for row in range(len(none)):
        own = np.flatnonzero(source == row)
        if not len(own):
            continue
        # As if no peer had any of the terms that this source has, and the other way round.
        for p, times in zip(*np.unique(share[own], return_counts=True), strict=True):
            sums[row] += times * (divergence(p, none) - base[row])
            sums[:, row] += times * (divergence(none, p) - base[:, row])
        # Through the index to the peers that do have them.
        lengths = np.diff(bounds)[term[own]]
        at = np.repeat(bounds[term[own]] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        p, q, peer = np.repeat(share[own], lengths), share[at], source[at]
        np.add.at(sums[row], peer, divergence(p, q) - divergence(p, none[peer]) - divergence(none[row], q) + base[row, peer])
    return sums


def _pair_sums(index: DataFrame, peers: dict[str, Peers]) -> DataFrame:
    """Each task's sums for all pairs of sources, over the terms that it holds."""

    def run(batches):
        sums = {lang: np.zeros((len(p.names),) * 2, dtype=np.int64) for lang, p in peers.items()}
        for batch in batches:
            for part in blocks(batch, "counts", 8 * _POSTINGS):
                langs = np.array(part.column("lang").to_pylist(), dtype=object)
                for lang in set(langs):
                    rows = part.filter(pa.array(langs == lang))
                    sources, counts = rows.column("sources"), rows.column("counts").flatten().to_numpy()
                    place = peers[lang].place
                    source = np.array([place[s] for s in sources.flatten().to_pylist()], dtype=np.int64)
                    bounds = np.concatenate([[0], np.cumsum(sources.value_lengths().to_numpy())])
                    sums[lang] += accumulate(peers[lang], bounds, source, counts)
        for lang, found in sums.items():
            names = np.array(peers[lang].names, dtype=object)
            a, b = np.nonzero(found)
            columns = [pa.array([lang] * len(a), pa.string()), pa.array(names[a], pa.string()), pa.array(names[b], pa.string()), pa.array(found[a, b])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    return index.select("lang", "sources", "counts").mapInArrow(run, "lang string, source string, item string, value long")


def _share(count: Column, total: Column, kept: Column) -> Column:
    """A term's share, as ``shares``, in exact decimals."""
    wide = lambda c: c.cast("decimal(38,0)")
    return 1 + F.call_function("div", wide(F.lit(10**9)) * (count + 1).cast("decimal(20,0)"), wide(total + kept))


def source_divergence(documents: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language by their words.

    Returns ``lang, source, part, item, value, rank``. Rows of part ``pair`` give the divergence of
    ``source`` from each other source of the language, summed over the terms found in at least
    ``min_docs`` of the language's documents. Rows of part ``term`` give the terms that the source uses
    more than its language does, the ``top`` strongest. Ranks are by falling value, ties by item.

    Null texts, languages and sources count as empty ones; empty texts still make their source
    occur. Texts of any length are read whole and repeated rows count each time. A language without
    kept terms gives pairs of value 0, and an empty table no rows. Other columns are ignored.
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias("_text" if c == "text" else c)
    counts = _counts(documents.select(filled("lang"), filled("source"), filled("text")))
    # Partitioned by term from the start: both sums below then need this one shuffle only.
    found = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = found.groupBy("lang", "term").agg(
        F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts"), F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )
    index = materialize(by_term.where((F.col("docs") >= min_docs) | F.col("term").isNull()), "term-index")
    terms = index.where("term is not null")

    # One row for each source of a language. The result has one for each pair of them.
    posted = index.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("_p"))
    posted = posted.select("lang", "term", F.col("_p.sources").alias("source"), F.col("_p.counts").alias("n"))
    totals = materialize(posted.groupBy("lang", "source").agg(F.sum("n").alias("total")), "source-totals")
    langs = materialize(terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total")), "language-totals")
    kept = {r.lang: r.kept for r in langs.toLocalIterator()}
    sizes: dict[str, dict[str, int]] = defaultdict(dict)
    for r in totals.toLocalIterator():
        sizes[r.lang][r.source] = r.total
    peers = {lang: Peers(kept.get(lang, 0), own) for lang, own in sizes.items()}

    each = totals.select("lang", "source").join(totals.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    sums = _pair_sums(terms, peers).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = each.join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))

    shared = posted.where("term is not null").join(terms.select("lang", "term", F.col("n").alias("lang_n")), ["lang", "term"])
    shared = shared.join(F.broadcast(totals), ["lang", "source"]).join(F.broadcast(langs), "lang")
    p, q = F.col("p"), F.col("q")
    shared = shared.withColumn("p", _share(F.col("n"), F.col("total"), F.col("kept")))
    shared = shared.withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))).where(p > q)
    marked = shared.select("lang", "source", F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), q).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(marked, "term").where(F.col("rank") <= top))

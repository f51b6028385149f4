"""Text expressions: the search text, light normalization and whole-word patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character for boundary tests: any Unicode letter, any Unicode number, or '_'.
WORD_CHAR_CLASS = r"[\p{L}\p{N}_]"


def search_text(position: Column | str = "position", description: Column | str = "description") -> Column:
    """Title and description joined by one space (a null part skipped), Unicode lower-cased.

    ``concat_ws`` skips nulls but keeps empty strings, so two nulls give ``''`` and an
    empty title still contributes its separator. No trimming or accent folding.
    """
    return F.lower(F.concat_ws(" ", _col(position), _col(description)))


def normalize_text(c: Column | str) -> Column:
    """Lower-cased, white-space runs collapsed to one space, trimmed; null becomes ''."""
    collapsed = F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))), r"(?U)\s+", " ")
    return F.trim(collapsed)


def regex_literal(text: str) -> str:
    """Escape ``text`` for a Java regular expression: every non-alphanumeric is quoted."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def whole_word_regex(phrases: list[str]) -> str:
    """Pattern matching any phrase with no word character right before or after it."""
    alternatives = "|".join(regex_literal(p) for p in phrases)
    return f"(?<!{WORD_CHAR_CLASS})(?:{alternatives})(?!{WORD_CHAR_CLASS})"


def words(c: Column | str) -> Column:
    """Maximal runs of Unicode letters or digits of the lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"([\p{L}\p{N}]+)"), 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst may inline a projected expression into every reference inside a higher-order
    function; binding it as the variable of a one-element ``transform`` guarantees a
    single evaluation per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def shingles(word_list: Column, size: int = 3) -> Column:
    """Distinct runs of ``size`` consecutive words, joined by one space, sorted."""

    def build(ws: Column) -> Column:
        n = F.size(ws)
        runs = F.transform(
            F.sequence(F.lit(1), n - (size - 1)),
            lambda i: F.concat_ws(" ", *[F.element_at(ws, i + k) for k in range(size)]),
        )
        return F.when(n >= size, F.array_sort(F.array_distinct(runs)))

    return let(word_list, build)

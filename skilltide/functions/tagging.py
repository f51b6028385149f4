"""Skill and label tagging compiled from the vocabulary and rule tables.

Both tables are small dimension tables (dozens of rows). They are read once, checked
against a size bound, and compiled into native Spark expressions: one ``contains`` per
skill and one whole-word ``rlike`` per (target, priority) group. That keeps matching in
the JVM, inside whole-stage code generation, with no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skilltide.functions.text import whole_word_regex

UNSPECIFIED = "unspecified"

# Largest vocabulary or rule table read to the driver at all.
MAX_DIMENSION_ROWS = 200_000


def _bounded_rows(df: DataFrame, limit: int, what: str) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} holds more than {limit} rows; it is not a dimension table")
    return rows


@dataclass(frozen=True)
class Vocabulary:
    """Skill terms (lower case, distinct) sorted by code point, with their categories."""

    terms: tuple[str, ...]
    categories: tuple[str, ...]

    @classmethod
    def from_table(cls, skill_terms: DataFrame) -> "Vocabulary":
        rows = _bounded_rows(skill_terms.select("skill", "category"), MAX_DIMENSION_ROWS, "skill_terms")
        by_skill = {r["skill"]: r["category"] for r in rows if r["skill"] is not None}
        ordered = sorted(by_skill)
        return cls(tuple(ordered), tuple(by_skill[s] for s in ordered))

    @classmethod
    def of(cls, terms: list[str], categories: list[str] | None = None) -> "Vocabulary":
        cats = categories or [""] * len(terms)
        pairs = sorted(dict(zip(terms, cats)).items())
        return cls(tuple(p[0] for p in pairs), tuple(p[1] for p in pairs))

    def skills(self, text: Column) -> Column:
        """Sorted distinct vocabulary terms occurring in ``text`` as substrings; never null."""
        if not self.terms:
            return F.array().cast(T.ArrayType(T.StringType()))
        hits = [F.when(text.contains(term), F.lit(term)) for term in self.terms]
        return F.array_compact(F.array(*hits))


@dataclass(frozen=True)
class LabelRules:
    """Ordered whole-word rules per target: ``{target: ((priority, label, (phrases...)), ...)}``."""

    groups: dict

    @classmethod
    def from_table(cls, label_rules: DataFrame) -> "LabelRules":
        rows = _bounded_rows(
            label_rules.select("target", "priority", "label", "trigger_phrase", "rule_id"),
            MAX_DIMENSION_ROWS,
            "label_rules",
        )
        grouped: dict = {}
        for r in rows:
            key = (r["target"], r["priority"])
            label, phrases = grouped.get(key, (r["label"], []))
            phrases.append((r["rule_id"], r["trigger_phrase"]))
            grouped[key] = (label, phrases)
        groups: dict = {}
        for (target, priority), (label, phrases) in sorted(grouped.items()):
            ordered = tuple(p for _, p in sorted(phrases))
            groups.setdefault(target, []).append((priority, label, ordered))
        return cls({t: tuple(g) for t, g in groups.items()})

    def labels(self, target: str) -> list[str]:
        return [label for _, label, _ in self.groups.get(target, ())]

    def classify(self, text: Column, target: str) -> Column:
        """Label of the lowest-priority group whose trigger matches as a whole word."""
        out = None
        for _, label, phrases in self.groups.get(target, ()):
            hit = any_phrase_matches(text, phrases)
            out = F.when(hit, F.lit(label)) if out is None else out.when(hit, F.lit(label))
        return F.lit(UNSPECIFIED) if out is None else out.otherwise(F.lit(UNSPECIFIED))

    def matched_labels(self, text: Column, target: str) -> Column:
        """Labels of every group of ``target`` whose trigger matches, by priority."""
        hits = [
            F.when(any_phrase_matches(text, phrases), F.lit(label))
            for _, label, phrases in self.groups.get(target, ())
        ]
        if not hits:
            return F.array().cast(T.ArrayType(T.StringType()))
        return F.array_distinct(F.array_compact(F.array(*hits)))


def any_phrase_matches(text: Column, phrases) -> Column:
    """True when one of ``phrases`` occurs in ``text`` as a whole word.

    A whole-word occurrence is first of all a substring, so a cheap ``contains`` scan
    guards the regular expression, which then runs only on texts that can match.
    """
    present = None
    for p in phrases:
        c = text.contains(p)
        present = c if present is None else present | c
    return present & text.rlike(whole_word_regex(list(phrases)))


def phrase_matches(text: Column, phrase: str) -> Column:
    """True when ``phrase`` occurs in ``text`` as a whole word."""
    return any_phrase_matches(text, [phrase])

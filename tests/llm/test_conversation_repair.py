"""Conversation repairs against a plain search through all edits."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from skilltide.llm import conversation_repair
from skilltide.llm.conversation_repair import repair_conversations


def fault_of(role, text, seen):
    stripped = text.strip(" \t\n\x0b\f\r")
    if not stripped:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return "" if stripped[-1] in ".!?" else "truncated"


def plain_repair(turns):
    """Least ``(cost, audit, lines)`` over all edits, for ``turns`` of role, text and fault."""

    def follows(before, role):
        return role == "u" and before in ("", "s", "a") or role == "a" and before == "u" or role == "s" and before == ""

    @cache
    def best(i, before, inserted):
        ways = [(0, "", ())] if i == len(turns) and before in ("", "a") else []

        def then(cost, edit, line, *state):
            rest = best(*state)
            if rest:
                ways.append((cost + rest[0], edit + rest[1], line + rest[2]))

        if inserted < 2:
            for role in ("user", "assistant"):
                if follows(before, role[0]):
                    then(2, "I", (f"{role}:",), i, role[0], inserted + 1)
        if i < len(turns):
            role, text, fault = turns[i]
            then(3, "D", (), i + 1, before, 0)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                if follows(before, role[:1]):
                    then(more, "K", (f"{role}:{text}",), i + 1, role[:1], 0)
                for new in ("user", "assistant"):
                    if follows(before, new[0]):
                        then(2 + more, "R", (f"{new}:{text}",), i + 1, new[0], 0)
        return min(ways, default=None)

    return best(0, "", 0)


def plain_result(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, turns = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        turns.append((role, text, fault_of(role, text, seen)))
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, audit, lines = plain_repair(tuple(turns))
    faults = [f for _, _, f in turns]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("segment", [256, 3])
def test_repairs_equal_a_search_through_all_edits(spark, monkeypatch, segment):
    rng = random.Random(segment)
    texts = ["Yes.", "No!", "so", " ", "", None, "é?\n", "Why\x0b", "1", "2.", "3.", "4.", "5.", "6?"]
    conversations = {}
    for c in range(300):
        numbers = sorted(rng.sample(range(12), rng.randint(1, 9)))
        numbers[0] = rng.choice([numbers[0], None])
        # Made-up turns in any order of roles.
        conversations[c] = [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts)) for t in numbers]
    if segment == 256:
        rows = [(c, *turn, "clash") for c, turns in conversations.items() for turn in turns]
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
        found = {r[0]: tuple(r)[1:] for r in repair_conversations(df).collect()}
        assert found == {c: plain_result(turns) for c, turns in conversations.items()}
        return
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    for turns in conversations.values():
        want, own, seen = plain_result(turns), conversation_repair._Diagnosis(), set()
        for number, role, text in turns:
            role, text = role or "", text or ""
            own.add(number, role[:1], fault_of(role, text, seen))
            seen.add((role, text))
        assert tuple(own.result().values()) == want[:-1]


def test_null_conversations_repeated_turns_and_empty_tables(spark):
    rows = [(None, None, None, None), ("a", 1, "user", "Hi."), ("a", 1, "user", "Hi."), ("a", 2, "assistant", "Yes.")]
    df = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    found = {r.conv_id: (r.duplicate, r.blank, r.cost, r.audit) for r in repair_conversations(df).collect()}
    assert found == {None: (0, 1, 3, "D"), "a": (1, 0, 3, "KDK")}
    assert repair_conversations(df.limit(0)).count() == 0


def test_a_very_long_conversation_is_searched_in_segments(spark):
    n = 3000
    text = "concat('Turn ', id, '.')"
    df = spark.range(n).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0 or id = 1501, 'user', 'assistant') role", f"{text} text")
    (found,) = repair_conversations(df).collect()
    assert (found.cost, found.audit, found.illegal) == (2, "K" * 1501 + "R" + "K" * 1498, 2)

"""Cheapest repair of conversations whose turns are missing, repeated, empty or out of order.

A conversation is repaired if its roles are an optional system turn and then user and assistant in
turn. Turns are kept (K), given another role (R) or deleted (D), and empty ones inserted (I). The
edits form a lattice: how many turns are used up, and which role may follow. Its cheapest path is
found from both ends by Dijkstra's algorithm. Once the two searches have met, all other crossings of
equal cost are finished too, and of these the repair with the least string of edits counts.

Conversations may be of any length. A long one is searched in segments, for each role that may
follow at either end, and its texts are hashed as they stream by. A task holds one letter for each
turn of the conversation at hand, and no texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
SEGMENT = 256
SPACE = " \t\n\x0b\f\r"

# What was written last: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
_AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_COMPLETE = (START, ASSISTANT)


def _new_turn(state: int) -> tuple[str, int]:
    """Role of a turn that is inserted or changed after ``state``, and the state that it leads to."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


@cache
def _edits(role: str, fault: str) -> tuple[tuple, tuple]:
    """Ways past a turn from each state, and back to each state: ``(edit, cost, other state)``."""
    ahead, back = {s: [] for s in STATES}, {s: [] for s in STATES}
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for state in STATES:
        ways = [(DELETE, DELETE_COST, state)]
        if fault not in ("blank", "duplicate"):
            ways.append((REROLE, REROLE_COST + extra, _new_turn(state)[1]))
            if role in _AFTER[state]:
                ways.append((KEEP, extra, _AFTER[state][role]))
        for edit, cost, other in ways:
            ahead[state].append((edit, cost, other))
            back[other].append((edit, cost, state))
    return ahead, back


_INSERTS = {s: [_new_turn(s)[1]] for s in STATES}, {s: [t for t in STATES if _new_turn(t)[1] == s] for s in STATES}


def cheapest_edits(turns: list[tuple[str, str]], start: int = START, goals: tuple[int, ...] = _COMPLETE) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way through ``turns``, each a role's initial and its fault.

    Of equally cheap ones the least string counts. None if no way leads from ``start`` to ``goals``.
    """
    last = len(turns)
    # Keeping a turn may cost nothing. So among equal costs, nodes come in the order of the search's
    # direction: all ways to a node are then known before its least string is settled.
    heaps = [[(0, 0, "", start)], [(0, -last, "", goal) for goal in sorted(goals)]]
    settled: list[dict[tuple[int, int], tuple[int, str]]] = [{}, {}]
    best = None
    while heaps[0] or heaps[1]:
        low = [heap[0][0] if heap else 0 for heap in heaps]
        if best and sum(low) > best[0]:
            break
        side = 0 if heaps[0] and (not heaps[1] or low[0] <= low[1]) else 1
        cost, at, edits, state = heappop(heaps[side])
        at = abs(at)
        if (at, state) in settled[side]:
            continue
        settled[side][at, state] = cost, edits
        step = 1 - 2 * side
        ways = [(INSERT, INSERT_COST, at, other) for other in _INSERTS[side][state]]
        if 0 <= at + step <= last:
            turn = turns[at - side]
            ways += [(edit, more, at + step, other) for edit, more, other in _edits(*turn)[side][state]]
        for edit, more, to, other in [("", 0, at, state), *ways]:
            longer = edit + edits if side else edits + edit
            if (to, other) in settled[1 - side]:
                rest, tail = settled[1 - side][to, other]
                whole = cost + more + rest, tail + longer if side else longer + tail
                best = min(best, whole) if best else whole
            if edit and (to, other) not in settled[side]:
                heappush(heaps[side], (cost + more, step * to, longer, other))
    return best


class _Diagnosis:
    """Faults and cheapest repair of one conversation, turn by turn."""

    def __init__(self):
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.first = self.last = self.role = None
        self.distinct = 0
        self.turns: list[tuple[str, str]] = []
        self.ways = {START: (0, "")}

    def add(self, turn: int | None, role: str, fault: str) -> None:
        if turn is not None:
            self.distinct += turn != self.last
            self.first = turn if self.first is None else self.first
            self.last = turn
        if fault:
            self.counts[fault] += 1
        if self.role is not None:
            self.counts["illegal"] += self.role + role not in ("su", "ua", "au")
        self.role = role
        if len(self.turns) == SEGMENT:
            self.ways = {goal: found for goal in STATES if (found := self._onward((goal,)))}
            self.turns = []
        self.turns.append((role, fault))

    def _onward(self, goals: tuple[int, ...]) -> tuple[int, str] | None:
        parts = ((so_far, cheapest_edits(self.turns, state, goals)) for state, so_far in self.ways.items())
        return min(((a[0] + b[0], a[1] + b[1]) for a, b in parts if b), default=None)

    def result(self) -> dict:
        cost, audit = self._onward(_COMPLETE)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": audit}


class _Writer:
    """Hash of a repaired conversation, whose original turns stream by."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state = audit, 0, START
        self.hash, self.before = hashlib.sha256(), b""

    def _write(self, role: str, text: str) -> None:
        self.hash.update(self.before + f"{role}:{text}".encode())
        self.before = b"\n"

    def _insert(self) -> None:
        while self.audit[self.at : self.at + 1] == INSERT:
            role, self.state = _new_turn(self.state)
            self._write(role, "")
            self.at += 1

    def add(self, role: str, text: str) -> None:
        self._insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == KEEP:
            self.state = _AFTER[self.state][role[:1]]
        elif edit == REROLE:
            role, self.state = _new_turn(self.state)
        if edit != DELETE:
            self._write(role, text)

    def result(self) -> str:
        self._insert()
        return self.hash.hexdigest()


_FOUND = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def _by_conversation(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """Rows of sorted batches, each with a number that changes with the conversation."""
    numbers, number, before = count(), -1, object()
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *columns)), strict=True):
            if row[0] != before:
                number, before = next(numbers), row[0]
            yield number, *row


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _diagnose(rows: Iterator[tuple]) -> Iterator[tuple]:
    current, own, conversation = None, None, None
    for number, conv_id, turn, role, fault in rows:
        if number != current:
            if own:
                yield conversation, *own.result().values()
            current, own, conversation = number, _Diagnosis(), conv_id
        own.add(turn, role, fault)
    if own:
        yield conversation, *own.result().values()


def _rewrite(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each conversation's diagnosis comes first and its turns follow."""
    writer, head = None, None
    for _, conv_id, role, text, *found in rows:
        if found[-1] is None:
            writer.add(role, text)
            continue
        if writer:
            yield *head, writer.result()
        writer, head = _Writer(found[-1]), (conv_id, *found)
    if writer:
        yield *head, writer.result()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conv_id, turn, role, text``.

    Returns one row per ``conv_id`` that occurs, null included: ``gaps`` in the turn numbers, turns
    that are ``blank``, ``duplicate`` (role and text came earlier) or ``truncated`` (no closing
    mark), each counted under the first that fits, ``illegal`` neighbours by role, ``cost`` and
    ``audit`` of the repair, and ``repaired_sha256`` of its ``role:text`` lines.

    Turns are taken by number, those without one first; of equal numbers by role, then in a fixed
    order by text. Null roles and texts count as empty ones. An empty table gives no rows. Other
    columns are ignored.
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    order = [F.asc_nulls_first("turn"), "role", "digest"]

    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("end") == "", "blank").when(earlier, "duplicate").when(~F.col("end").isin(*".!?"), "truncated").otherwise("")
    light = rows.select("conv_id", "turn", "role", "digest", end.alias("end")).repartition("conv_id")
    light = light.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "role", "digest", fault.alias("fault"))
    light = light.sortWithinPartitions("conv_id", *order).select("conv_id", "turn", "initial", "fault")

    conv_id = turns.schema["conv_id"]
    found = StructType([conv_id])
    for name in _FOUND:
        found = found.add(name, StringType() if name == "audit" else LongType())

    def arrow(conv_type: pa.DataType, *more: str) -> pa.Schema:
        kinds = {"audit": pa.string(), "repaired_sha256": pa.string()}
        return pa.schema([("conv_id", conv_type), *((n, kinds.get(n, pa.int64())) for n in (*_FOUND, *more))])

    def diagnose(batches):
        for first in batches:
            kind = first.schema.field("conv_id").type
            rest = _by_conversation(_put_back(first, batches), ["turn", "initial", "fault"])
            yield from _in_batches(_diagnose(rest), arrow(kind))

    def rewrite(batches):
        for first in batches:
            kind = first.schema.field("conv_id").type
            rest = _by_conversation(_put_back(first, batches), ["role", "text", *_FOUND])
            yield from _in_batches(_rewrite(rest), arrow(kind, "repaired_sha256"))

    heads = light.mapInArrow(diagnose, found)
    both = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *order).select("conv_id", "role", "text", *_FOUND)
    return both.mapInArrow(rewrite, StructType(list(found.fields)).add("repaired_sha256", StringType()))


def _put_back(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest

"""Repair of conversations whose turns are lost, doubled, cut off or out of order.

A sound conversation has a system turn or none, then pairs of a user's and an assistant's turn. A role
counts by its first letter. The cheapest edits that make a conversation sound are found: keep a turn (0),
give it the other role (1), delete it (2), or insert an empty turn (5). A turn that ends without
``.``, ``!`` or ``?`` costs 5 more if it stays; blank turns and copies of earlier ones must go. Of equally
cheap repairs, the one is taken whose edits' initials come first in the alphabet.

What a conversation may hold next depends on four states alone: at its start, after the system turn,
after the user and after the assistant. Hirschberg's method finds the edits in linear space: costs from
the front and from the back meet in the middle, the best state there splits the conversation, and each
half is solved the same way.

The turns are judged without their texts: one byte per turn is all that a task holds of a conversation.
Texts then stream past the edits. So a conversation may have any number of turns, though one task walks
through them in order.

Turns are taken by number, null first; ties by role, then by a digest of the text. Null roles and texts
count as one space. Turns with a null conversation form one. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.session import ship_package

START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn of this role leads from each state; None: it can't stand there.
_NEXT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_SOUND = ("su", "ua", "au")
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
_NEVER = 1 << 60
#: A turn's kind: its role's letter (or another), then whether it is cut off; or that it must go.
KINDS = [letter + end for letter in "sua?" for end in (".", "-")] + ["x"]


def _insert(state: int) -> int:
    """The state after an inserted turn: the user's, or after the user the assistant's."""
    return ASSISTANT if state == USER else USER


def _steps(kind: str) -> list[tuple[int, int, int, str]]:
    """All ways past a turn of this kind (from, to, cost, edits), with inserted turns before it."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for begin in range(4):
        state = begin
        for inserted in range(3):
            ways = [(state, DELETE, "D")]
            if kind != "x":
                stay = CUT_OFF if kind[1] == "-" else 0
                ways.append((_NEXT.get(kind[0], (None,) * 4)[state], stay, "K"))
                ways.append((_insert(state), stay + RENAME, "R"))
            for end, cost, edit in ways:
                if end is not None:
                    way = (cost + INSERT * inserted, "I" * inserted + edit)
                    best[begin, end] = min(best.get((begin, end), way), way)
            state = _insert(state)
    return [(begin, end, *way) for (begin, end), way in best.items()]


_STEPS = [_steps(kind) for kind in KINDS]
_WAY = [{(begin, end): edits for begin, end, _, edits in steps} for steps in _STEPS]
#: What is inserted behind the last turn, by the state after it.
_TAIL = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}


def _forward(kinds: bytes, first: int, last: int, begin: int) -> tuple[list[int], list[int]]:
    """The cost of each state after the turns from ``first`` to ``last``, and the rank of its edits.

    Edits of different states differ before either ends, so ranks order them whatever follows.
    """
    costs, ranks = [_NEVER] * 4, [0] * 4
    costs[begin] = 0
    for kind in kinds[first:last]:
        best = [(_NEVER, 0, "")] * 4
        for a, b, cost, edits in _STEPS[kind]:
            way = (costs[a] + cost, ranks[a], edits)
            if way < best[b]:
                best[b] = way
        order = sorted(way[1:] for way in best)
        costs, ranks = [min(way[0], _NEVER) for way in best], [order.index(way[1:]) for way in best]
    return costs, ranks


def _backward(kinds: bytes, first: int, last: int, end: int) -> list[int]:
    """The cost from each state before the turns from ``first`` to ``last`` to the state ``end``."""
    costs = [_NEVER] * 4
    costs[end] = 0
    for kind in reversed(kinds[first:last]):
        before = [_NEVER] * 4
        for a, b, cost, _ in _STEPS[kind]:
            before[a] = min(before[a], costs[b] + cost)
        costs = before
    return costs


def _crossing(costs: list[int], ranks: list[int], rest: list[int]) -> int:
    return min(range(4), key=lambda state: (costs[state] + rest[state], ranks[state]))


def cheapest_edits(kinds: bytes) -> str:
    """The edits' initials for turns of these kinds (places in ``KINDS``)."""
    costs, ranks = _forward(kinds, 0, len(kinds), START)
    last = _crossing(costs, ranks, [INSERT * len(_TAIL[state]) for state in range(4)])
    out, open_ = [], [(0, len(kinds), START, last)]
    while open_:
        first, end, begin, goal = open_.pop()
        if end - first == 1:
            out.append(_WAY[kinds[first]][begin, goal])
        elif end > first:
            middle = (first + end) // 2
            state = _crossing(*_forward(kinds, first, middle, begin), _backward(kinds, middle, end, goal))
            open_ += [(middle, end, state, goal), (first, middle, begin, state)]
    return "".join(out) + _TAIL[last]


@lru_cache(1 << 16)
def _short_edits(kinds: bytes) -> str:
    """Short conversations often look alike."""
    return cheapest_edits(kinds)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """The sorted rows by their first column, one batch in memory at a time."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += 64 + sum(len(v) for v in row if isinstance(v, str))
        if weight > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _prepared(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    names = {conversation: "conversation", turn: "turn", role: "role", text: "text"}
    rows = turns.select(*[F.col(f"`{old}`").alias(new) for old, new in names.items()])
    return rows.select("conversation", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                       F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.md5(F.col("text").cast("binary")))


def _plan(rows: DataFrame, kind: str) -> DataFrame:
    """Per conversation its faults and the edits that repair it; texts stay where they are."""
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), -1, 1)
    key = ["conversation", "role", "digest"]
    # Only what occurs more than once meets the other turns.
    again = rows.groupBy(*key).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).filter("n > 1").select(
        F.struct(*key).alias("same"), "first")
    judged = rows.select(*key, "turn", last.alias("last")).join(again, F.struct(*key).eqNullSafe(F.col("same")), "left").select(
        "conversation", "turn", "role", "digest", "last", (~F.col("turn").eqNullSafe(F.col("first.turn")) & F.col("same").isNotNull()).alias("later"))
    fields = ["n_turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def plan(batches):
        def repaired():
            for conversation, group in _conversations(batches):
                kinds, before, numbers, lowest = bytearray(), (None,) * 3, 0, None
                found = dict.fromkeys(fields, 0)
                for _, turn, role, digest, end, later in group:
                    if kinds and before[1][:1] + role[:1] not in _SOUND:
                        found["illegal"] += 1
                    if turn is not None and (lowest is None or turn != before[0]):
                        numbers, lowest = numbers + 1, turn if lowest is None else lowest
                    fault = "blank" if not end else "duplicate" if later or (turn, role, digest) == before and kinds else "" if end in ".!?" else "truncated"
                    if fault:
                        found[fault] += 1
                    letter = role[:1] if role[:1] and role[:1] in "sua" else "?"
                    kinds.append(KINDS.index("x" if fault in ("blank", "duplicate") else letter + ("-" if fault else ".")))
                    before = (turn, role, digest)
                edits = (_short_edits if len(kinds) <= 64 else cheapest_edits)(bytes(kinds))
                found["n_turns"] = len(kinds)
                found["gaps"] = before[0] - lowest + 1 - numbers if lowest is not None else 0
                price, at = {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}, 0
                for edit in edits:
                    cut_off = edit in "KR" and KINDS[kinds[at]][1] == "-"
                    found["cost"] += price[edit] + CUT_OFF * cut_off
                    at += edit != "I"
                yield conversation, *found.values(), edits

        yield from _batches(repaired(), pa.schema([("conversation", id_type), *[(f, pa.int64()) for f in fields], ("audit", pa.string())]))

    id_type = _arrow(kind)
    return judged.repartition("conversation").sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "digest").mapInArrow(
        plan, f"conversation {kind}, " + "".join(f"{f} long, " for f in fields) + "audit string")


def _arrow(kind: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_type(_parse_datatype_string(kind))


def _edited(rows: Iterator[tuple], audit: str) -> Iterator[tuple[str, int | None, str, str]]:
    """Each edit with its turn's number, its role afterwards and its text."""
    state = START
    for edit in audit:
        turn, role, text = (None, "", "") if edit == "I" else next(rows)
        if edit in "IR":
            state = _insert(state)
            role = _ROLES[state]
        elif edit == "K":
            state = _NEXT[role[0]][state]
        yield edit, turn, role, text


def _apply(turns: DataFrame, columns: tuple[str, ...], result: Callable, fields: list[tuple[str, str]]) -> DataFrame:
    """Let ``result`` make rows from each conversation's plan and its edited turns, in order."""
    ship_package(turns.sparkSession)
    rows = _prepared(turns, *columns)
    kind = rows.schema["conversation"].dataType.simpleString()
    # The plan comes before the turns of its conversation.
    plans = _plan(rows, kind).select("conversation", F.struct("*").alias("plan"))
    plans = plans.select("conversation", "plan", *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"), ("digest", "string"))])
    both = plans.unionByName(rows, allowMissingColumns=True).repartition("conversation").sortWithinPartitions(
        "conversation", F.col("plan").isNull(), F.asc_nulls_first("turn"), "role", "digest")
    schema = pa.schema([("conversation", _arrow(kind)), *[(name, _arrow(t)) for name, t in fields]])

    def edit(batches):
        def made():
            for conversation, group in _conversations(batches):
                plan = next(group)[1]
                for row in result(plan, _edited((row[2:] for row in group), plan["audit"])):
                    yield conversation, *row

        yield from _batches(made(), schema)

    out = both.select("conversation", "plan", "turn", "role", "text").mapInArrow(
        edit, f"conversation {kind}, " + ", ".join(f"`{name}` {t}" for name, t in fields))
    return out.withColumnRenamed("conversation", columns[0])


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: a row per turn that stays or is inserted.

    ``place`` counts from 0; the turn's number is null for inserted turns; ``edit`` is K, R or I.
    """
    def stays(_, edited):
        kept = (row for row in edited if row[0] != "D")
        return ((place, number, who, said, edit) for place, (edit, number, who, said) in enumerate(kept))

    return _apply(turns, (conversation, turn, role, text), stays,
                  [("place", "long"), (turn, "long"), (role, "string"), (text, "string"), ("edit", "string")])


def report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation its faults, the ``cost`` and ``audit`` (initials) of its repair, and a checksum.

    ``gaps`` are numbers missing between the first turn and the last, ``illegal`` neighbours whose roles
    can't follow each other. Each turn counts for its first fault. ``repaired_sha256`` is over the
    repaired turns as lines ``role:text``.
    """
    counts = ["n_turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def checked(plan, edited):
        total, between = hashlib.sha256(), b""
        for edit, _, who, said in edited:
            if edit != "D":
                total.update(between + f"{who}:{said}".encode())
                between = b"\n"
        yield *[plan[c] for c in counts], plan["audit"], total.hexdigest()

    return _apply(turns, (conversation, turn, role, text), checked,
                  [*[(c, "long") for c in counts], ("audit", "string"), ("repaired_sha256", "string")])

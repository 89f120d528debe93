"""Repairs the structure of conversations by the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, ending with the assistant. Each turn may be kept, given another role or
deleted, and empty turns may be inserted. Sequences of edits are paths through a lattice
of (turns read, role expected next). Dijkstra's algorithm searches it from both ends; the
searches go on until no path through both can be as cheap as the best one, and of the
cheapest paths the one with the least letters wins.

The texts move once, to the task that holds their conversation. It reads them in order and
settles long conversations piece by piece, so that it never holds a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

#: Turns after which a long conversation is settled as far as it is certain.
PIECE = 400

# What came last: 0 nothing, 1 the system turn, 2 a user turn, 3 an assistant turn.
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ADDED = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
SOUND = (0, 3)
#: From any state, this much more at most buys whatever another state could still reach.
CATCH_UP = 5


def _steps(turns: str, node: tuple[int, int], forward: bool) -> Iterator[tuple[int, str, tuple[int, int]]]:
    """Edits that lead from `node` to the next nodes, or to `node` from the ones before."""
    at, last = node
    add = [ADDED[last]] if forward else [q for q in range(4) if ADDED[q] == last]
    for other in add:
        yield 2, "I", (at, other)
    if at == (len(turns) if forward else 0):
        return
    turn, beyond = (turns[at], at + 1) if forward else (turns[at - 1], at - 1)
    yield 3, "D", (beyond, last)
    if turn == "-":
        return
    late = int(turn.isupper())
    for other in add:
        yield 2 + late, "R", (beyond, other)
    for (before, role), after in FOLLOWS.items():
        if role == turn.lower() and last == (before if forward else after):
            yield late, "K", (beyond, after if forward else before)


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: str, start: int = 0, ends: tuple[int, ...] = SOUND) -> tuple[int, str] | None:
    """The least cost and letters of edits that lead from state `start` over all turns to
    one of `ends`; None if there are none.

    `turns` has a letter per turn: the initial of its role (`x`: none of the three), in
    upper case if its text is cut off, or `-` if it has to go."""
    size = len(turns)
    heaps = [[(0, 0, "", (0, start))], [(0, 0, "", (size, end)) for end in ends]]
    settled: tuple[dict, dict] = ({}, {})
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, _, letters, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost, letters
        for step, edit, other in ((0, "", node), *_steps(turns, node, side == 0)):
            so_far = edit + letters if side else letters + edit
            if other in settled[1 - side]:
                more, rest = settled[1 - side][other]
                path = cost + step + more, rest + so_far if side else so_far + rest
                best = path if best is None else min(best, path)
            if other not in settled[side]:
                # free steps always read a turn: nodes further on come later
                read = size - other[0] if side else other[0]
                heappush(heaps[side], (cost + step, read, so_far, other))
    return best


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str  # blank, duplicate, truncated or empty

    def letter(self) -> str:
        if self.fault in ("blank", "duplicate"):
            return "-"
        initial = self.role[:1] if self.role[:1] in ("s", "u", "a") else "x"
        return initial.upper() if self.fault == "truncated" else initial


class Edit(NamedTuple):
    edit: str  # K(eep), R(ole), D(elete) or I(nsert)
    cost: int
    turn: int | None
    role: str
    text: str


def repair(turns: Iterable[Turn], piece: int = PIECE) -> Iterator[Edit]:
    """The cheapest edits of one conversation, in order. Holds some `piece` turns at a time:
    whatever state the rest of the conversation asks for, edits on which the cheapest ways to
    all states agree are certain."""
    state, waiting = 0, []

    def settle(edits: str) -> Iterator[Edit]:
        nonlocal state
        read = 0
        for edit in edits:
            if edit == "I":
                state = ADDED[state]
                yield Edit(edit, 2, None, ROLES[state], "")
                continue
            turn = waiting[read]
            read += 1
            late = int(turn.fault == "truncated")
            if edit == "D":
                yield Edit(edit, 3, turn.turn, turn.role, turn.text)
            elif edit == "K":
                state = FOLLOWS[state, turn.role[0]]
                yield Edit(edit, late, turn.turn, turn.role, turn.text)
            else:
                state = ADDED[state]
                yield Edit(edit, 2 + late, turn.turn, ROLES[state], turn.text)
        del waiting[:read]

    turns = iter(turns)
    while more := list(islice(turns, piece)):
        waiting += more
        if len(more) == piece:
            letters = "".join(t.letter() for t in waiting)
            ways = [way for end in range(4) if (way := cheapest_edits(letters, state, (end,)))]
            least = min(ways)[0]
            yield from settle(commonprefix([edits for cost, edits in ways if cost <= least + CATCH_UP]))
    yield from settle(cheapest_edits("".join(t.letter() for t in waiting), state)[1])


def _in_order(turns: DataFrame, id_col: str) -> DataFrame:
    """Turns with their first fault, each conversation in one task and in order."""
    rows = turns.select(
        F.col(id_col).alias("id"), "turn",
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("id")
    again = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")) > 1
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    return rows.withColumn("again", again).select(
        "id", "turn", "role", "text",
        F.when(end == "", "blank").when(F.col("again"), "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("").alias("fault"),
    ).sortWithinPartitions("id", "turn", "role", "text")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Turn]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for key, group in groupby(rows, key=lambda row: row[0]):
        yield key, (Turn(*row[1:]) for row in group)


def _batches(rows: Iterable[tuple], schema: pa.Schema, count: int) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, count)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def _report(key: int | None, turns: Iterator[Turn]) -> tuple:
    """Counts of faults, what the repair costs, its letters and a digest of its result."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    first = last = before = None
    distinct = illegal = 0

    def counted() -> Iterator[Turn]:
        nonlocal first, last, before, distinct, illegal
        for t in turns:
            faults[t.fault] += 1
            if t.turn is not None and t.turn != last:
                first, last, distinct = t.turn if first is None else first, t.turn, distinct + 1
            illegal += before is not None and before + t.role[:1] not in ("su", "ua", "au")
            before = t.role[:1]
            yield t

    digest, letters, cost, between = hashlib.sha256(), [], 0, ""
    for edit in repair(counted()):
        letters.append(edit.edit)
        cost += edit.cost
        if edit.edit != "D":
            digest.update(f"{between}{edit.role}:{edit.text}".encode())
            between = "\n"
    gaps = last - first + 1 - distinct if distinct else 0
    return key, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(letters), digest.hexdigest()


def _mapped(turns: DataFrame, id_col: str, rows_of: Callable[[int | None, Iterator[Turn]], Iterable[tuple]], fields: list[tuple[str, pa.DataType]], types: str) -> DataFrame:
    id_type = turns.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), *fields])
        yield from _batches((row for key, group in _conversations(batches) for row in rows_of(key, group)), schema, 1000)

    return _in_order(turns, id_col).mapInArrow(run, f"id long, {types}").withColumn("id", F.col("id").cast(id_type)).withColumnRenamed("id", id_col)


def repair_report(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: `gaps` (missing turn numbers), turns whose first fault is
    `blank`, `duplicate` (role and text occurred before) or `truncated` (no full stop,
    question or exclamation mark at the end), `illegal` (neighbours whose roles don't
    follow each other), `cost` and `audit` (letters) of the cheapest edits, and
    `repaired_sha256` of the repaired `role:text` lines.

    Keeping a turn is free, another role costs 2, deleting 3, inserting 2, and a truncated
    turn that stays 1. Turns are read by `turn`, NULL first, then by role and text. A missing
    role or text counts as one space; rows without a conversation form one. Blank and
    repeated turns go. An empty table gives an empty result; other columns are ignored."""
    whole, text = pa.int64(), pa.string()
    fields = [*((n, whole) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", text), ("repaired_sha256", text)]
    types = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _mapped(turns, id_col, lambda key, group: [_report(key, group)], fields, types)


def repaired(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: `position` (from 1), `role`, `text`, the `turn` it was
    (NULL if inserted) and the `edit`. Rules as in `repair_report`."""

    def rows(key: int | None, group: Iterator[Turn]) -> Iterator[tuple]:
        kept = (edit for edit in repair(group) if edit.edit != "D")
        for position, edit in enumerate(kept, 1):
            yield key, position, edit.role, edit.text, edit.turn, edit.edit

    whole, text = pa.int64(), pa.string()
    fields = [("position", whole), ("role", text), ("text", text), ("turn", whole), ("edit", text)]
    return _mapped(turns, id_col, rows, fields, "position long, role string, text string, turn long, edit string")

"""Repair of the turn structure of conversations at the least cost.

A well-formed conversation is empty, or has an optional system turn and then
pairs of a user and an assistant turn.  Keeping a turn is free, giving it
another role costs 1, deleting it 2 and inserting an empty turn 5; a truncated
turn that stays costs 5 more; blank and repeated turns have to go.

The cheapest edits come from a Viterbi search over the four places in that
pattern.  The best way to each place is a path in a tree of backpointers; a way
that costs more than a detour from another place is given up.  When no way leads
through a node any more, it is dropped; as soon as all ways share a first edit,
that edit is final and is emitted.  So memory holds only the
turns that are still undecided, however long the conversation is.  Ways of equal
cost are told apart by their whole undecided edits: each way carries its rank
in the order of these, which settles every later tie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
MUST_GO = ("blank", "duplicate")

# Places in a well-formed conversation: its start, after the system turn, after a user's and after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {"u": "user", "a": "assistant"}
# What it costs at most to go on from the first place as one can from the second: turns inserted, a system turn deleted.
DETOURS = {
    START: {SYSTEM: 0, USER: 5, ASSISTANT: 0},
    SYSTEM: {START: 10, USER: 5, ASSISTANT: 10},
    USER: {START: 7, SYSTEM: 5, ASSISTANT: 5},
    ASSISTANT: {START: 2, SYSTEM: 0, USER: 5},
}
LEGAL_NEIGHBOURS = ("su", "ua", "au")
BLANK = " \t\n\x0b\f\r"


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None = None


class Edit(NamedTuple):
    kind: str
    role: str | None  # of the repaired turn; None if it is deleted
    text: str | None
    cost: int


class Move(NamedTuple):
    """Inserted turns and then the edit of one turn, from one place to another."""

    cost: int
    kinds: str
    roles: tuple[str | None, ...]
    source: int
    target: int


def _moves(initial: str, fault: str | None) -> list[Move]:
    """The cheapest move between each two places for a turn; of equal ones, the first by its letters."""
    extra = TRUNCATED_COST if fault == "truncated" else 0
    best: dict[tuple[int, int], Move] = {}

    def offer(*move) -> None:
        move = Move(*move)
        way = move.source, move.target
        best[way] = min(move, best.get(way, move))

    for source in NEXT:
        place, cost, kinds, roles = source, 0, "", ()
        while len(kinds) < len(NEXT):
            offer(cost + COSTS[DELETE], kinds + DELETE, (*roles, None), source, place)
            if fault not in MUST_GO:
                for role, target in NEXT[place].items():
                    if role == initial:
                        offer(cost + COSTS[KEEP] + extra, kinds + KEEP, (*roles, ""), source, target)
                    elif role in ROLES:
                        offer(cost + COSTS[REROLE] + extra, kinds + REROLE, (*roles, ROLES[role]), source, target)
            role = "a" if place == USER else "u"
            place, cost, kinds, roles = NEXT[place][role], cost + COSTS[INSERT], kinds + INSERT, (*roles, ROLES[role])
    return list(best.values())


MOVES = {(i, f): _moves(i, f) for i in ("s", "u", "a", "") for f in (None, "truncated", *MUST_GO)}


class Node:
    """One turn's edits on a way through the tree; the ways through it are those of its heirs."""

    __slots__ = ("parent", "heirs", "move", "turn")

    def __init__(self, parent: Node | None, move: Move | None, turn: Turn | None):
        self.parent, self.move, self.turn, self.heirs = parent, move, turn, set()
        if parent:
            parent.heirs.add(self)

    def release(self) -> None:
        """Drop this node, and then each ancestor to which nothing refers any more."""
        node = self
        while node.parent and not node.heirs:
            node.parent.heirs.discard(node)
            node = node.parent

    def edits(self) -> Iterator[Edit]:
        for kind, role in zip(self.move.kinds, self.move.roles):
            if kind == INSERT:
                yield Edit(kind, role, "", COSTS[kind])
            elif kind == DELETE:
                yield Edit(kind, None, None, COSTS[kind])
            else:
                extra = TRUNCATED_COST if self.turn.fault == "truncated" else 0
                yield Edit(kind, role or self.turn.role, self.turn.text, COSTS[kind] + extra)


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits that make the turns well-formed, in order and as soon as they are certain.

    Of equally cheap ones, those whose letters come first in ASCII order.
    """
    root = Node(None, None, None)
    ways = {START: (0, 0, root)}  # place -> cost, rank among the ways, last node
    for turn in turns:
        found: dict[int, tuple[int, int, str, Move]] = {}
        initial = turn.role[:1]
        for move in MOVES[initial if initial in ("s", "u", "a") else "", turn.fault]:
            if move.source in ways:
                cost, rank, _ = ways[move.source]
                way = (cost + move.cost, rank, move.kinds, move)
                if move.target not in found or way < found[move.target]:
                    found[move.target] = way
        last = [node for _, _, node in ways.values()]
        hopeless = {q for p in found for q, detour in DETOURS[p].items() if q in found and found[p][0] + detour < found[q][0]}
        order = sorted(found.keys() - hopeless, key=lambda place: found[place][1:3])
        ways = {
            place: (found[place][0], rank, Node(ways[found[place][3].source][2], found[place][3], turn))
            for rank, place in enumerate(order)
        }
        for node in last:
            node.release()
        while len(root.heirs) == 1:
            (root,) = root.heirs
            root.parent = None
            yield from root.edits()

    ends = []
    for place, (cost, rank, node) in ways.items():
        roles = {START: "", ASSISTANT: "", USER: "a", SYSTEM: "ua"}[place]
        ends.append((cost + COSTS[INSERT] * len(roles), rank, node, roles))
    _, _, node, roles = min(ends, key=lambda end: end[:2])
    undecided = []
    while node is not root:
        undecided.append(node)
        node = node.parent
    for node in reversed(undecided):
        yield from node.edits()
    for role in roles:
        yield Edit(INSERT, ROLES[role], "", COSTS[INSERT])


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation in one partition and in order of its turns.

    A conversation is read as a stream, never held as a whole.  Turns with the
    same number are ordered by role and text.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    end = F.rtrim("text", F.lit(BLANK))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    numbered = rows.repartition("conv_id").withColumn("copy", copy)
    fault = (
        F.when(end == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return (
        numbered.withColumn("fault", fault)
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")
        .select("conv_id", "turn", "role", "text", "fault")
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    return groupby(rows, key=lambda row: row[0])


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000, chars: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == size or length > chars:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, length = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """All edits of `turns` (conv_id, turn, role, text): one row each, numbered from 0 within its conversation.

    Deleted turns have neither role nor text.  NULL roles and texts count as
    one space, and a NULL conv_id as a conversation of its own.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("number", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (conv_id, number, edit.kind, edit.role, edit.text)
            for conv_id, own in _conversations(batches)
            for number, edit in enumerate(repair(Turn(*row[2:]) for row in own))
        )
        return _batched(rows, schema)

    return _in_order(turns).mapInArrow(edits, "conv_id bigint, number bigint, edit string, role string, text string")


class Report:
    """What is wrong with one conversation and how it was repaired, gathered as its turns pass by."""

    FAULTS = ("blank", "duplicate", "truncated")
    COLUMNS = (*FAULTS, "illegal", "cost")
    SCHEMA = pa.schema(
        [("conv_id", pa.int64()), ("gaps", pa.int64()), *[(c, pa.int64()) for c in COLUMNS], ("audit", pa.string()), ("repaired_sha256", pa.string())]
    )

    def __init__(self):
        self.counts = dict.fromkeys(self.COLUMNS, 0)
        self.first = self.last = self.before = None
        self.numbers = 0

    def _passing(self, rows: Iterable[tuple]) -> Iterator[Turn]:
        for _, number, role, text, fault in rows:
            if fault:
                self.counts[fault] += 1
            if self.before is not None and self.before + role[:1] not in LEGAL_NEIGHBOURS:
                self.counts["illegal"] += 1
            self.before = role[:1]
            if number is not None and number != self.last:
                self.first = number if self.first is None else self.first
                self.last = number
                self.numbers += 1
            yield Turn(role, text, fault)

    def row(self, conv_id: int | None, rows: Iterable[tuple]) -> tuple:
        audit, digest, join = bytearray(), hashlib.sha256(), b""
        for edit in repair(self._passing(rows)):
            audit += edit.kind.encode()
            self.counts["cost"] += edit.cost
            if edit.role is not None:
                digest.update(join + f"{edit.role}:{edit.text}".encode())
                join = b"\n"
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return conv_id, gaps, *self.counts.values(), audit.decode(), digest.hexdigest()


def conversation_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text).

    `gaps` counts the turn numbers missing between the least and the greatest;
    blank, duplicate and truncated count turns by their first fault, and
    `illegal` neighbours whose roles may not follow each other.  `audit` has the
    initials of the cheapest edits and `repaired_sha256` the digest of the
    repaired turns as `role:text` lines.  NULL roles and texts count as one
    space, a NULL conv_id as a conversation of its own.
    """

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched((Report().row(conv_id, own) for conv_id, own in _conversations(batches)), Report.SCHEMA)

    counts = ", ".join(f"{c} bigint" for c in ("gaps", *Report.COLUMNS))
    return _in_order(turns).mapInArrow(reports, f"conv_id bigint, {counts}, audit string, repaired_sha256 string")

"""Conversation repair against exhaustive search.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from hirelake.llm.conversation_repair import Turn, conversation_reports, repair, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault string, copy int"
GOOD = re.compile("(s?(ua)+)?")


def _row_edits(turn: Turn) -> list[tuple[int, str, str]]:
    """Cost, letter and role initial of all that may happen to one turn."""
    edits = [(2, "D", "")]
    if turn.fault not in ("blank", "duplicate"):
        extra = 5 if turn.fault == "truncated" else 0
        edits += [(extra, "K", turn.role[:1]), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
    return edits


def _exhaustive(turns: list[Turn], most_inserted: int = 2) -> tuple[int, str]:
    inserted = [("", "")] + [("I" * n, "".join(r)) for n in range(1, most_inserted + 1) for r in product("ua", repeat=n)]
    best = None
    for gaps in product(inserted, repeat=len(turns) + 1):
        added = sum(len(kinds) for kinds, _ in gaps)
        if best and 5 * added > best[0]:
            continue
        for edits in product(*map(_row_edits, turns)):
            roles = gaps[0][1] + "".join(e[2] + gap[1] for e, gap in zip(edits, gaps[1:]))
            if GOOD.fullmatch(roles):
                found = (5 * added + sum(e[0] for e in edits), gaps[0][0] + "".join(e[1] + g[0] for e, g in zip(edits, gaps[1:])))
                best = min(best or found, found)
    return best


def _in_full(turns: list[Turn]) -> tuple[int, str]:
    """The same search with whole edit strings, for longer conversations."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    def with_inserts(ways):
        for _ in range(3):
            for place, (cost, kinds) in list(ways.items()):
                for role in set(after[place]) - {"s"}:
                    offer = (cost + 5, kinds + "I")
                    ways[role] = min(ways.get(role, offer), offer)
        return ways

    ways = {"": (0, "")}
    for turn in turns:
        found = {}
        for place, (cost, kinds) in with_inserts(dict(ways)).items():
            for extra, kind, role in _row_edits(turn):
                target = place if kind == "D" else after[place].get(role)
                if target is not None:
                    offer = (cost + extra, kinds + kind)
                    found[target] = min(found.get(target, offer), offer)
        ways = found
    ways = with_inserts(ways)
    return min(ways[p] for p in ("", "a") if p in ways)


def _made_up(draw: random.Random, size: int) -> list[Turn]:
    roles, faults = ["system", "user", "assistant", " "], [None, None, None, "truncated", "blank", "duplicate"]
    return [Turn(draw.choice(roles), f"t{i}", draw.choice(faults)) for i in range(size)]


def _outcome(turns: list[Turn]) -> tuple[int, str]:
    edits = list(repair(turns))
    roles = "".join(e.role[:1] for e in edits if e.role is not None)
    assert GOOD.fullmatch(roles)
    return sum(e.cost for e in edits), "".join(e.kind for e in edits)


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(4)
    for _ in range(150):
        turns = _made_up(draw, draw.randint(0, 3))
        assert _outcome(turns) == _exhaustive(turns), turns
    for _ in range(1500):
        turns = _made_up(draw, draw.randint(0, 25))
        assert _outcome(turns) == _in_full(turns), turns


def test_edits_are_emitted_while_turns_still_arrive():
    read = 0

    def endless():
        nonlocal read
        while True:
            read += 1
            yield Turn("user" if read % 2 else "assistant", "x.")

    edits = repair(endless())
    for n in range(1, 5000):
        assert next(edits).kind == "K" and read - n < 10


def test_reports_and_turns_of_whole_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes?"), (1, 4, "user", "Hello."), (1, 5, "assistant", "No"),
        (2, None, "user", " \n"), (2, 3, None, "Well!"), (2, 3, "user", None),
        (3, 7, "system", "Be kind."),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "I. \n"),
        *[(4, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(3000)],
    ]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    got = {r.conv_id: r for r in conversation_reports(turns).collect()}
    plain = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert plain(got[1]) == (2, 0, 1, 1, 0, 4, "KKDD")
    assert got[1].repaired_sha256 == digest("user:Hello.\nassistant:Yes?")
    assert plain(got[2]) == (0, 2, 0, 0, 2, 6, "DDD") and got[2].repaired_sha256 == digest("")
    assert plain(got[3]) == (0, 0, 0, 0, 0, 2, "D")
    assert plain(got[None]) == (0, 0, 0, 0, 0, 0, "KK")
    assert plain(got[4]) == (0, 0, 0, 0, 0, 0, "K" * 3000)
    edits = sorted(repaired_turns(turns.where("conv_id = 1")).collect())
    assert [tuple(e)[1:] for e in edits] == [
        (0, "K", "user", "Hello."), (1, "K", "assistant", "Yes?"), (2, "D", None, None), (3, "D", None, None)
    ]
    assert conversation_reports(turns.limit(0)).collect() == []

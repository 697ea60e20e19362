"""Chat repair against a search that tries edits by their definition. All chats here are made up."""

import hashlib
import heapq
import random
import re

import pytest

from tabsight.llm import turn_repair

ROLES = {"s": "system", "u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string"


def faults_of(turns):
    seen, faults = set(), []
    for role, text in turns:
        ink = text.strip(" \t\n\r\v\f")
        faults.append("b" if not ink else "d" if (role, text) in seen else "t" if ink[-1] not in ".!?" else "-")
        seen.add((role, text))
    return faults


def plain_repair(turns):
    """The least cost and, among its edits, the first in order: every prefix of edits is tried, cheapest first."""
    faults = faults_of(turns)
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, edits, at, kept = heapq.heappop(queue)
        made = "".join(role[:1] or "-" for role, _ in kept)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", made):
            return cost, edits, kept
        state = at, made[-1:], len(made) > 0
        if state in done or not re.fullmatch("s?(ua)*u?", made):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, edits + "I", at, kept + ((role, ""),)))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, kept))
            if faults[at] not in "bd":
                extra = 5 * (faults[at] == "t")
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, kept + ((role, text),)))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 1, edits + "R", at + 1, kept + ((other, text),)))


def random_chat(chooser, longest):
    return [(ROLES.get(x, x), chooser.choice(["One.", "Two!", "Three?", "four", " ", "", f"{chooser.random()}.", f"{chooser.random()}"]))
            for x in chooser.choices(["u", "a", "s", "", "tool"], [5, 5, 1, 1, 1], k=chooser.randint(0, longest))]


def check(row, rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    turns = [(role or "", text or "") for _, role, text in rows]
    cost, edits, kept = plain_repair(turns)
    numbers, initials, faults = [r[0] for r in rows if r[0] is not None], [role[:1] for role, _ in turns], faults_of(turns)
    assert (row.cost, row.audit) == (cost, edits)
    assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
    assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
    assert [row.blank, row.duplicate, row.truncated] == [faults.count(x) for x in "bdt"]
    assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


@pytest.mark.parametrize("piece_turns", [4096, 3])
def test_equals_plain_search(spark, piece_turns):
    """Also with pieces of three turns, so that most chats are searched in several pieces and tasks."""
    chooser = random.Random(piece_turns)
    chats = {i: random_chat(chooser, 9) for i in range(150)} | {1000 + i: random_chat(chooser, 60) for i in range(5)}
    chats |= {2000: [("user", "unfinished")] * 7 + [("tool", f"unfinished {i}") for i in range(30)], 2001: [("user", "Hi.")] + [("user", "")] * 20}
    rows = {i: [(chooser.choice([None, at, at, at + 3 * (at > 4)]), role, text) for at, (role, text) in enumerate(chat)] for i, chat in chats.items()}
    rows = {i: turns for i, turns in rows.items() if turns}
    rows[3000] = [(1, None, None), (2, None, "x."), (None, None, None)]
    table = spark.createDataFrame([(i, *row) for i, turns in rows.items() for row in turns], SCHEMA).repartition(3)
    repaired = turn_repair.repair_chats(table.withColumn("piece", table.turn), piece_turns)
    found = {row.conv_id: row for row in turn_repair.repair_report(repaired).collect()}
    assert found.keys() == rows.keys()
    for i, turns in rows.items():
        check(found[i], turns)


def test_rerun_stops_where_costs_run_parallel():
    codes = bytes(turn_repair.turn_code(x, "-") for x in "ua" * 50)
    before = turn_repair.costs_before(codes, turn_repair.AT_END)
    other = bytes((3, 0, 1, 4))
    assert turn_repair.rerun(codes, turn_repair.AT_END, other, before) == turn_repair.costs_before(codes, other)


def test_empty_table(spark):
    assert turn_repair.repair_report(turn_repair.repair_chats(spark.createDataFrame([], SCHEMA))).collect() == []

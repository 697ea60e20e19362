"""Chats brought into alternating order by their cheapest edits, found with a Viterbi search that runs in pieces.

A well-formed chat is an optional system turn and then user and assistant turns
by turns. Each turn is kept, given another role or deleted, and empty turns can
be inserted. The search goes backward from a chat's end: for each state it knows
the cost of what is still to come. Chats longer than a piece are searched in all
pieces at once, each as if the chat ended behind it. Pieces whose neighbour then
hands them other costs run again, but only until these differ from the old ones by
a constant, since from there on both choose alike.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.llm.shared import stored

# A piece ends after so many turns or characters, whatever comes first.
PIECE_TURNS, PIECE_CHARS = 4096, 2 ** 22
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

# States: nothing written yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # by state: what another turn leads to
ROLES = {USER: "user", ASSISTANT: "assistant"}
AT_END = bytes((0, 2 * INSERT, INSERT, 0))  # by state: what it costs to end a chat

# Faults of a turn; the first two have to be deleted.
BLANK, DUPLICATE, TRUNCATED, FINE = "bdt-"
_INK = re.compile(r"[^\x20\x09-\x0D]")
_FINISHED = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")


class Step(NamedTuple):
    """Costs before a turn, less their minimum, and that minimum beyond the costs behind the turn."""

    costs: bytes
    rise: int


def turn_code(role: str, fault: str) -> int:
    """What the search has to know of a turn: the state its own role leads to (0: none), and 4 if it is unfinished."""
    return {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role[:1], 0) + 4 * (fault == TRUNCATED)


def keeps(state: int, code: int) -> bool:
    """Whether a turn may follow in a state with the role it has."""
    own = code & 3
    return own == NEXT[state] or own == SYSTEM and state == START


def edit_costs(state: int, code: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn that a state allows, in the order of their letters: letter, cost, next state."""
    extra = UNFINISHED if code & 4 else 0
    yield "D", DELETE, state
    if keeps(state, code):
        yield "K", extra, code & 3
    yield "R", REROLE + extra, NEXT[state]


@lru_cache(maxsize=None)  # costs differ by ten at most, so there are few
def step_back(costs: bytes, code: int) -> Step:
    """Costs before a turn from those behind it."""
    best = [min(cost + costs[after] for _, cost, after in edit_costs(state, code)) for state in range(4)]
    best[USER], best[ASSISTANT] = min(best[USER], INSERT + best[ASSISTANT]), min(best[ASSISTANT], INSERT + best[USER])
    best[START], best[SYSTEM] = (min(best[state], INSERT + best[USER]) for state in (START, SYSTEM))
    return Step(bytes(cost - min(best) for cost in best), min(best))


def costs_before(codes: bytes, behind: bytes) -> bytes:
    """Costs before a piece, less their minimum."""
    for code in reversed(codes):
        behind = step_back(behind, code).costs
    return behind


def rerun(codes: bytes, old: bytes, behind: bytes, before: bytes) -> bytes:
    """Costs before a piece that was searched with ``old`` costs behind it and gave ``before``.

    Stops as soon as old and new costs differ by a constant.
    """
    for code in reversed(codes):
        if old == behind:
            return before
        old, behind = step_back(old, code).costs, step_back(behind, code).costs
    return behind


@lru_cache(maxsize=None)
def first_edit(state: int, code: int, behind: bytes) -> tuple[str, int]:
    """The cheapest next edit, by letter if several are, and the state after it. Inserting comes before the turn."""
    costs, rise = step_back(behind, code)
    ways = [(cost + behind[after], letter, after) for letter, cost, after in edit_costs(state, code)]
    return min([*ways, (INSERT + costs[NEXT[state]] + rise, "I", NEXT[state])])[1:]


def cheapest_edits(codes: list[int | None], behind: bytes, state: int, last: bool) -> tuple[str, int]:
    """The alphabetically first of the cheapest ways to edit a piece, and the state they lead to.

    A code of None is a turn that has to be deleted. At the end of a chat
    (``last``), inserted turns complete it.
    """
    later = []
    for code in reversed(codes):
        later.append(behind)
        behind = behind if code is None else step_back(behind, code).costs
    edits = []
    for code, behind in zip(codes, reversed(later)):
        letter = "D" if code is None else "I"
        while letter == "I":
            letter, state = first_edit(state, code, behind)
            edits.append(letter)
        if code is None:
            edits.append("D")
    while last and AT_END[state]:
        edits.append("I")
        state = NEXT[state]
    return "".join(edits), state


def edited_turns(roles: list[str], texts: list[str], edits: str, state: int) -> Iterator[tuple[str, str]]:
    """The roles and texts that a piece has after its edits; ``state`` is that before it."""
    turns = zip(roles, texts)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        state = turn_code(role, FINE) if edit == "K" else NEXT[state]
        yield role if edit == "K" else ROLES[state], text


def _fault(text: str, digest: bytes, seen: set[bytes]) -> str:
    if not _INK.search(text):
        return BLANK
    if digest in seen:
        return DUPLICATE
    return FINE if _FINISHED.search(text) else TRUNCATED


PIECE = "conv_id long, piece long, turns array<long>, roles array<string>, texts array<string>, faults string, digests array<binary>"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], fields: str, most: int) -> Iterator[pa.RecordBatch]:
    names, kinds = zip(*(field.split() for field in fields.split(", ")))
    types = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
             "array<binary>": pa.list_(pa.binary())}
    while batch := [*islice(rows, most)]:
        yield pa.RecordBatch.from_arrays([pa.array(column, types[kind]) for column, kind in zip(zip(*batch), kinds)], names)


def _split(turns: Iterator[tuple], most: int) -> Iterator[tuple]:
    """Sorted turns as pieces of chats: the id, and of each turn its number, role, text, fault and digest."""
    for conv_id, group in groupby(turns, key=lambda row: row[0]):
        seen, rows, chars = set(), [], 0
        for _, turn, role, text in group:
            if len(rows) == most or chars > PIECE_CHARS:
                yield conv_id, rows
                rows, chars = [], 0
            role, text = role or "", text or ""
            digest = hashlib.md5(f"{len(role)} {role}{text}".encode(), usedforsecurity=False).digest()
            rows.append((turn, role, text, _fault(text, digest, seen), digest))
            seen.add(digest)
            chars += len(text)
        yield conv_id, rows


def _cut(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Sorted turns as numbered pieces of at most so many turns. Digests of turns stay with pieces that may have others of their chat beside them."""
    def numbered() -> Iterator[tuple]:
        edge = object()  # a chat may go on in the task before or after
        left, held, number = edge, None, TaskContext.get().partitionId() << 33
        for right, rows in chain(_split(_rows(batches), most), [(edge, [])]):
            if held:
                conv_id, (turns, roles, texts, faults, digests) = held[0], zip(*held[1])
                whole = edge not in (left, right) and conv_id not in (left, right)
                yield conv_id, number, turns, roles, texts, "".join(faults), None if whole else digests
                left, number = conv_id, number + 1
            held = right, rows

    return _in_batches(numbered(), PIECE, 64)


def _mark_repeats(pieces: DataFrame) -> DataFrame:
    """Pieces of long chats with the turns marked that another task saw earlier.

    Each task has marked what repeats within it, so here a text comes once a task at most.
    """
    turns = pieces.select("conv_id", "piece", "faults", F.posexplode("digests").alias("at", "digest"))
    turns = turns.where(F.substring("faults", F.col("at") + 1, 1).isin(FINE, TRUNCATED)).drop("faults")
    first = turns.groupBy("conv_id", "digest").agg(F.min("piece").alias("first"), F.count("*").alias("n")).where("n > 1")
    late = (turns.join(first, ["conv_id", "digest"]).where("piece > first")
            .groupBy("piece").agg(F.collect_set("at").alias("late")))  # a piece has few turns

    @F.udf("string")
    def mark(faults: str, late: list[int] | None) -> str:
        late = set(late or ())
        return "".join(DUPLICATE if at in late else fault for at, fault in enumerate(faults))

    return pieces.drop("digests").join(late, "piece", "left").withColumn("faults", mark("faults", "late")).drop("late")


def _hand_on(pieces: DataFrame, neighbour: str, update: Callable[[Column], Column]) -> DataFrame:
    """Give each piece what its neighbour ``made`` until none is ``given`` anything new.

    Pieces without a neighbour keep what they were given. Every pass is a join of
    rows that stand for thousands of turns, and is checkpointed.
    """
    while True:
        made = pieces.select(F.col("piece").alias(neighbour), F.col("made").alias("handed"))
        pieces = pieces.join(made, neighbour, "left").withColumn("handed", F.coalesce("handed", "given"))
        pieces = (pieces.withColumn("changed", F.col("handed") != F.col("given")).withColumn("made", update(F.col("handed")))
                  .withColumn("given", F.col("handed")).drop("handed").checkpoint())
        if pieces.where("changed").isEmpty():
            return pieces.drop("changed")


def _codes(roles: list[str], faults: str) -> list[int | None]:
    return [None if fault in (BLANK, DUPLICATE) else turn_code(role, fault) for role, fault in zip(roles, faults)]


def _solve(pieces: DataFrame) -> DataFrame:
    """What the search needs to know of every piece of the long chats.

    Returns ``piece``, ``marked`` (its faults), ``behind`` (costs behind it),
    ``state`` before it, and ``last``.
    """
    pieces = _mark_repeats(pieces)
    codes = F.udf(lambda roles, faults: bytes(code for code in _codes(roles, faults) if code is not None), "binary")
    chat = Window.partitionBy("conv_id").orderBy("piece")  # a row for thousands of turns
    pieces = pieces.select("conv_id", "piece", F.col("faults").alias("marked"), codes("roles", "faults").alias("codes")).checkpoint()

    # Pieces with nothing but turns to delete change no costs and no state, so their neighbours are linked past them.
    live = pieces.where(F.length("codes") > 0).select(
        "piece", "codes", F.lag("piece").over(chat).alias("left"), F.lead("piece").over(chat).alias("right"),
        F.lit(bytearray(AT_END)).alias("given"))
    search = F.udf(lambda codes, behind: costs_before(bytes(codes), bytes(behind)), "binary")
    again = F.udf(lambda codes, old, behind, before: rerun(bytes(codes), bytes(old), bytes(behind), bytes(before)), "binary")
    live = _hand_on(live.withColumn("made", search("codes", "given")), "right", lambda new: again("codes", "given", new, "made"))

    exits = F.udf(lambda codes, behind: [cheapest_edits([*codes], bytes(behind), state, False)[1] for state in range(4)], "array<int>")
    live = live.withColumn("exits", exits("codes", "given")).withColumnRenamed("given", "behind")
    live = live.withColumn("given", F.when(F.col("left").isNull(), START).otherwise(ASSISTANT)).withColumn("made", F.col("exits")[F.col("given")])
    live = _hand_on(live, "left", lambda new: F.col("exits")[new])
    before = F.last("made", ignorenulls=True).over(chat.rowsBetween(Window.unboundedPreceding, -1))
    return (pieces.join(live.select("piece", "behind", "given", "made"), "piece", "left")
            .select("piece", "marked", "behind", F.coalesce("given", before, F.lit(START)).alias("state"),
                    F.lead("piece").over(chat).isNull().alias("last")))


def repair_chats(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """The cheapest edits that bring every chat (``conv_id``, ``turn``, ``role``, ``text``) into order.

    A role counts by its first letter: s, u or a. Keeping a turn costs nothing,
    another role 1, deleting 2, an inserted empty turn 5, and a turn that is kept
    though its text doesn't end in ``.``, ``!`` or ``?`` another 5. Blank turns and
    those whose role and text came earlier are always deleted. Of several cheapest
    ways the alphabetically first is taken.

    Returns pieces of chats, each up to ``piece_turns`` turns, in ascending order of
    ``piece``; most chats are one piece. Of each there are ``turns``, ``roles``,
    ``texts``, the ``faults`` of the turns (b blank, d duplicate, t truncated, -
    none), the ``edits`` (K keep, R other role, D delete, I insert) and the
    ``state`` before it, which :func:`edited_turns` needs.

    Null turns come first; turns of equal number follow each other by role and
    text. Null roles and texts are empty; null ids are one chat. A table without
    rows gives none, and other columns are ignored.
    """
    keys = ["conv_id", "turn", "role"]
    ordered = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
               .repartitionByRange(*keys, F.substring("text", 1, 32))  # only keys are sampled to find the ranges
               .sortWithinPartitions(*keys, "text"))
    pieces = stored(ordered.mapInArrow(lambda batches: _cut(batches, piece_turns), PIECE), "chat-pieces")
    solved = _solve(pieces.where("digests is not null"))

    @F.udf("edits string, state int")
    def edit(roles: list[str], faults: str, behind: bytes | None, state: int | None, last: bool | None) -> tuple[str, int]:
        behind, state = AT_END if behind is None else bytes(behind), state or START
        return cheapest_edits(_codes(roles, faults), behind, state, last is not False)[0], state

    return (pieces.drop("digests").join(solved, "piece", "left")
            .withColumn("faults", F.coalesce("marked", "faults"))
            .withColumn("found", edit("roles", "faults", "behind", "state", "last"))
            .select("conv_id", "piece", "turns", "roles", "texts", "faults", "found.edits", "found.state", F.col("marked").isNull().alias("whole")))


def _figures(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """Figures of each chat from its pieces, which come in order."""
    for conv_id, parts in groupby(pieces, key=lambda row: row[0]):
        first = last = before = None
        distinct, counts, illegal, cost, audit, lines, repaired = 0, Counter(), 0, 0, [], 0, hashlib.sha256()
        for _, _, turns, roles, texts, faults, edits, state in parts:
            for turn, role in zip(turns, roles):
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            counts.update(faults)
            marks = iter(faults)
            for letter in edits:
                unfinished = letter != "I" and next(marks) == TRUNCATED and letter != "D"
                cost += COSTS[letter] + UNFINISHED * unfinished
            for role, text in edited_turns(roles, texts, edits, state):
                repaired.update(f"{role}:{text}".encode() if not lines else f"\n{role}:{text}".encode())
                lines += 1
            audit.append(edits)
        gaps = 0 if first is None else last - first + 1 - distinct
        yield (conv_id, gaps, counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], illegal, cost, "".join(audit), repaired.hexdigest())


def repair_report(repaired: DataFrame) -> DataFrame:
    """What was wrong with each chat and how it was repaired, from the pieces of :func:`repair_chats`.

    ``gaps`` counts missing turn numbers between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the turns by their first fault, ``illegal`` the
    neighbours whose roles may not follow each other. ``audit`` holds the letters of
    all edits, ``cost`` their sum, and ``repaired_sha256`` is over the lines
    ``role:text`` of the repaired chat. Chats of several pieces are read as streams.
    """
    columns = ["conv_id", "piece", "turns", "roles", "texts", "faults", "edits", "state"]
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(_figures(_rows(batches)), REPORT, 1000)

    parts = repaired.where("not whole").select(columns).repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return (repaired.where("whole").select(columns).mapInArrow(report, REPORT).union(parts.mapInArrow(report, REPORT)))

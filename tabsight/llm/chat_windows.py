"""Chats as training windows of a limited number of tokens, with a loss mask over the answers."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Strings that this and other common chat templates give a meaning.
CONTROL_STRINGS = (OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
_REST = {first: "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS if c[0] == first) for first in "<["}
_ESCAPE = re.compile("|".join(rf"{re.escape(first)}(?=\\*(?:{rest}))" for first, rest in _REST.items()))
_UNESCAPE = re.compile("|".join(rf"(?<={re.escape(first)})\\(?=\\*(?:{rest}))" for first, rest in _REST.items()))
_TURN = re.compile(rf"{re.escape(OPEN)}(.*?)\n(.*?){re.escape(CLOSE)}\n", re.S)


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def escape(text: str) -> str:
    """Put a backslash behind the first character of every control string, however many are there already."""
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def turn_windows(turns: Iterable[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Cut a chat into windows of whole turns; yields each one's turns and how many of them are repeated.

    Prefix sums of the turns' tokens give every span's size. A window holds the
    chat's opening system turn, up to ``history`` tokens of the turns just
    before, and as many new turns as fit. A turn that exceeds the budget by
    itself gets a window of its own and stays whole. Only turns within reach
    are held in memory.
    """
    system, held, sums, start, fresh, first = None, [], [0], 0, 0, True

    def window():
        lead = [system] if system and not first else []
        return lead + held[start:], len(lead) + fresh - start

    for turn in turns:
        lead = system.tokens if system and not first else 0
        if fresh < len(held) and lead + sums[-1] - sums[start] + turn.tokens > budget:
            yield window()
            fresh, lead = len(held), system.tokens if system else 0
            room = max(0, min(history, budget - lead - turn.tokens))
            start = bisect_left(sums, sums[fresh] - room)
            start = max(start, 1) if first and system else start  # the system turn is repeated anyway
            held, sums, fresh, start, first = held[start:], sums[start:], fresh - start, 0, False
        if first and not held and turn.role == "system":
            system = turn
        held.append(turn)
        sums.append(sums[-1] + turn.tokens)
    if fresh < len(held):
        yield window()


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def format_chats(turns: DataFrame, count_tokens: Callable[[], Callable[[str], int]], budget: int = 2048, history: int = 512,
                 trained_role: str = "assistant") -> DataFrame:
    """Chats (``conv_id``, ``turn``, ``role``, ``text``) as formatted windows with a loss mask.

    ``count_tokens`` is called once in a task and returns the function that
    counts a text's tokens. Each row is a window: ``conv_id``, its number
    ``window``, the formatted ``text``, ``n_repeated`` turns at its start that
    earlier windows hold already, and the mask as ``loss_starts`` and
    ``loss_ends`` in characters. The mask covers the texts of ``trained_role``,
    each in one window only.

    Chats are sorted across the cluster and read as a stream, so the longest one
    needs no more memory than a window. Null roles and texts are empty, rows
    with equal turns follow each other by role and text, and repeated rows stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = count_tokens()
        for conv_id, rows in groupby(_in_order(batches), key=lambda row: row[0]):
            made = (Turn(role or "", text or "", count(text or "") + 4) for _, _, role, text in rows)  # and four for the marks
            for number, (window, repeated) in enumerate(turn_windows(made, budget, history)):
                text, starts, ends, at = [], [], [], 0
                for i, turn in enumerate(window):
                    head, body = f"{OPEN}{_role(turn.role)}\n", escape(turn.text)
                    if i >= repeated and turn.role == trained_role:
                        starts.append(at + len(head))
                        ends.append(at + len(head) + len(body))
                    text += [head, body, CLOSE, "\n"]
                    at += len(head) + len(body) + len(CLOSE) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv_id], pa.int64()), pa.array([number], pa.int64()), pa.array(["".join(text)], pa.string()),
                     pa.array([repeated], pa.int32()), pa.array([starts], pa.list_(pa.int32())), pa.array([ends], pa.list_(pa.int32()))],
                    ["conv_id", "window", "text", "n_repeated", "loss_starts", "loss_ends"])

    return (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, "conv_id long, window long, text string, n_repeated int, loss_starts array<int>, loss_ends array<int>"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window."""
    return [(_plain_role(role), unescape(body)) for role, body in _TURN.findall(text)]


def chat_digests(windows: DataFrame) -> DataFrame:
    """What the formatted windows hold, chat by chat, read back from their text.

    ``turns_sha256`` is over role, line break, text and line break of every turn
    that isn't repeated; ``loss_sha256`` and ``loss_chars`` over the text under the
    mask; ``formatted_chars`` is the length of all windows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(_in_order(batches), key=lambda row: row[0]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, _, text, repeated, starts, ends in rows:
                for role, body in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{body}\n".encode())
                    n_turns += 1
                for start, end in zip(starts, ends):
                    body = unescape(text[start:end])
                    loss.update(body.encode())
                    loss_chars += len(body)
                chars += len(text)
            yield pa.RecordBatch.from_pydict({"conv_id": [conv_id], "n_turns": [n_turns], "turns_sha256": [turns.hexdigest()],
                                              "loss_chars": [loss_chars], "loss_sha256": [loss.hexdigest()], "formatted_chars": [chars]},
                                             schema=pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(),
                                                               "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}))

    return (windows.select("conv_id", "window", "text", "n_repeated", "loss_starts", "loss_ends")
            .repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))

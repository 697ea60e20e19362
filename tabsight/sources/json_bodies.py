"""Reading JSON request bodies item by item: any size, repeated keys, and numbers exactly as they were sent."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

_GAP = re.compile(r"[ \t\n\r]*+")


class Number(str):
    """A number as it was written."""


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_refuse)


def _next(text: str, at: int) -> int:
    return _GAP.match(text, at).end()


def items(text: str, at: int, walked: int = 0) -> Iterator[tuple[str | None, Any, int, int]]:
    """Key (None in arrays), value, start and end of all that the object or array at ``at`` holds.

    Containers of the next ``walked`` levels are read item by item to find their
    end, so that they are never held whole; their value is given as None.
    Anything that isn't JSON raises a ValueError.
    """
    keyed, closing = text[at] == "{", "}" if text[at] == "{" else "]"
    at = _next(text, at + 1)
    while text[at:at + 1] != closing:
        key = None
        if keyed:
            key, at = _DECODER.raw_decode(text, at)
            at = _next(text, at)
            if not type(key) is str or text[at:at + 1] != ":":
                raise ValueError("an object needs names and colons")
            at = _next(text, at + 1)
        if walked and text[at:at + 1] in ("{", "["):
            value, end = None, container_end(text, at, walked - 1)
        else:
            value, end = _DECODER.raw_decode(text, at)
        yield key, value, at, end
        at = _next(text, end)
        if text[at:at + 1] == ",":
            at = _next(text, at + 1)
            if text[at:at + 1] != closing:
                continue
        elif text[at:at + 1] == closing:
            return
        raise ValueError("items need a comma between them")


def container_end(text: str, at: int, walked: int) -> int:
    end = at + 1
    for *_, end in items(text, at, walked):
        pass
    return _next(text, end) + 1


def member(body: str | None, name: str) -> tuple[int, int] | None:
    """Where an object's value of that name lies, the last one if it is repeated. None if the body isn't an object or lacks it."""
    found = None
    try:
        start = _next(body or "", 0)
        if (body or "")[start:start + 1] != "{":
            return None
        end = start + 1
        for key, _, at, end in items(body, start, 1):
            found = (at, end) if key == name else found
        return found if _next(body, _next(body, end) + 1) == len(body) else None
    except (ValueError, RecursionError):
        return None


def as_text(value: Any) -> str | None:
    """A string itself, null as None, and the compact JSON text of anything else."""
    return None if value is None else value if isinstance(value, str) else _compact(value)


def _compact(value: Any) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(key, ensure_ascii=False)}:{_compact(item)}" for key, item in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return value if isinstance(value, Number) else json.dumps(value, ensure_ascii=False)

"""JSON objects read by the letter of the standard, with numbers and nested values in their own spelling.

These helpers work on one line at a time and run inside pandas functions. Spark's
own reader accepts single quotes, turns wrong types into text and spells numbers anew.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal
from json.decoder import scanstring
from math import isfinite

WHITE_SPACE = " \t\n\r"


class Number:
    """A JSON number as it is written."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_refuse)


def parse_object(line: str | None) -> dict | None:
    """The only value of a line if it is an object, else None. Of a repeated key the last value counts.

    Objects nested too deeply for Python's parser (thousands of levels) count as unreadable.
    """
    try:
        value = _DECODER.decode(line) if line else None
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def member_texts(line: str) -> dict[str, str]:
    """The text of each top-level value of an object that ``parse_object`` accepts."""

    def skip(at: int) -> int:
        while line[at] in WHITE_SPACE:
            at += 1
        return at

    texts = {}
    at = skip(line.index("{") + 1)
    while line[at] != "}":
        key, at = scanstring(line, at + 1)
        start = skip(skip(at) + 1)
        _, end = _DECODER.raw_decode(line, start)
        texts[key] = line[start:end]
        at = skip(end)
        if line[at] == ",":
            at = skip(at + 1)
    return texts


def kind_of(value) -> str:
    """``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    if value is None:
        return "null"
    return {str: "string", Number: "number", bool: "boolean", dict: "object", list: "array"}[type(value)]


def storable(text: str) -> str:
    """Text with halves of surrogate pairs, which JSON can escape but UTF-8 cannot hold, replaced by ``?``."""
    return text.encode("utf-8", "replace").decode("utf-8")


def leaves(value) -> Iterator[tuple[str, str, str | None]]:
    """(path, kind, text) of every string, number, boolean and null in a value, in no fixed order.

    A path has a ``/`` before each key or position; in keys ``~`` is written ``~0`` and ``/`` is written ``~1``.
    """
    pending = [("", value)]
    while pending:
        path, value = pending.pop()
        if isinstance(value, dict):
            pending.extend((f"{path}/{storable(k).replace('~', '~0').replace('/', '~1')}", v) for k, v in value.items())
        elif isinstance(value, list):
            pending.extend((f"{path}/{i}", v) for i, v in enumerate(value))
        elif isinstance(value, Number):
            yield path, "number", value.text
        elif isinstance(value, str):
            yield path, "string", storable(value)
        else:
            yield path, kind_of(value), None if value is None else str(value).lower()


def string(value) -> str:
    """A string that UTF-8 can hold; ValueError for anything else, as in the readers below."""
    if not isinstance(value, str):
        raise ValueError("not a string")
    value.encode("utf-8")
    return value


def number(value) -> float:
    """A number within the range of doubles."""
    if not isinstance(value, Number) or not isfinite(float(value.text)):
        raise ValueError("not a number")
    return float(value.text)


def whole(value) -> int:
    """A 64-bit whole number, in any spelling (5, 5.0 or 5e0)."""
    if abs(number(value)) > 2**63:
        raise ValueError("out of range")
    exact = Decimal(value.text)
    if exact != int(exact) or not -(2**63) <= int(exact) < 2**63:
        raise ValueError("not a whole number")
    return int(exact)


def plain_whole(value) -> int:
    """A 64-bit whole number written without point or exponent."""
    if isinstance(value, Number) and not value.text.lstrip("-").isdigit():
        raise ValueError("has a point or an exponent")
    return whole(value)

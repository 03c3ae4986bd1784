"""Fallback parsing and validation for JSON event lines that Spark can't parse reliably.

There is no length limit on strings, keys or numbers, and numbers keep their original digits.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLANK = "blank"

_JSON_SPACE = " \t\n\r"
_SEPARATOR = re.compile(f"[{_JSON_SPACE}]*[{{:,]?[{_JSON_SPACE}]*")
_NUL_ESCAPE = re.compile(r"(\\\\)|\\u0000")
_ZERO = re.compile(r"-?0(\.0+)?([eE].*)?")
# A calendar, ordinal or week date with an optional time and offset, in extended or basic format.
_ISO_8601 = re.compile(
    r"(?P<date>\d{4}(?P<dash>-?)(?:\d\d(?P=dash)\d\d|(?P<ordinal>\d{3})|W\d\d(?P=dash)\d))"
    r"(?:[Tt ](?P<clock>\d\d(?:(?P<colon>:?)\d\d(?:(?P=colon)\d\d(?:[.,]\d+)?)?)?)"
    r"(?:[Zz]|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?",
    re.ASCII,
)


def parse_event_line(line: str) -> dict:
    """Parse a trimmed line into event fields, or return only its rejection ``reason``."""
    if not line:
        return {"reason": BLANK}
    try:
        values, raw_values = _parse_json_members(line)
    except ValueError:
        return {"reason": "not_object"}
    except RecursionError:
        return {"reason": "too_deep"}

    for field in ("id", "type"):
        if not isinstance(values.get(field), str):
            return {"reason": f"bad_{field}"}
    for field in ("actor", "repo"):
        if not isinstance(values.get(field, {}), dict):
            return {"reason": f"bad_{field}"}
    created_at = None
    if values.get("created_at") is not None:
        created_at = raw_values["created_at"].startswith('"') and parse_iso_time(
            values["created_at"]
        )
        if not created_at:
            return {"reason": "bad_time"}

    actor, repo = (
        _parse_json_members(raw_values.get(field, "{}")) for field in ("actor", "repo")
    )
    text_fields = {
        "id": _text("id", values, raw_values),
        "event_type": _text("type", values, raw_values),
        "actor_login": _text("login", *actor),
        "repo_name": _text("name", *repo),
    }
    payload = raw_values.get("payload", "null")
    strings = list(_iter_strings(values["payload"])) if "\\u0000" in payload else []
    keys = [text for text, is_key in strings if is_key]
    if any("\0" in text for text in [*text_fields.values(), *keys] if text):
        return {"reason": "nul_character"}

    defaulted = values.get("payload") in (None, False, "", []) or bool(
        _ZERO.fullmatch(payload)
    )
    return text_fields | {
        "actor_id": _parse_int64(actor[1].get("id", "")),
        "created_at": created_at,
        "payload": "{}" if defaulted else _NUL_ESCAPE.sub(r"\1", payload),
        "defaulted": defaulted,
        "nuls_removed": sum(text.count("\0") for text, _ in strings),
    }


def parse_iso_time(text: str) -> datetime | None:
    """Parse ISO 8601 ``text`` as a naive datetime, ignoring any offset; ``None`` if invalid."""
    parts = _ISO_8601.fullmatch(text)
    if not parts:
        return None
    try:
        if parts["ordinal"]:
            day = date(int(text[:4]), 1, 1) + timedelta(int(parts["ordinal"]) - 1)
            if day.year != int(text[:4]):
                return None
        else:
            day = date.fromisoformat(parts["date"])
        return datetime.combine(day, time.fromisoformat(parts["clock"] or "00"))
    except (ValueError, OverflowError):
        return None


def _parse_json_members(text: str) -> tuple[dict, dict[str, str]]:
    """Return a JSON object's decoded values (numbers as strings) and each value's raw text."""
    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_raise_invalid_json
    )
    values, raw_values = decoder.decode(text), {}
    if not isinstance(values, dict):
        _raise_invalid_json(text)
    pos = _SEPARATOR.match(text).end()
    while text[pos] != "}":
        key, pos = decoder.raw_decode(text, pos)
        start = _SEPARATOR.match(text, pos).end()
        _, end = decoder.raw_decode(text, start)
        raw_values[key], pos = text[start:end], _SEPARATOR.match(text, end).end()
    return values, raw_values


def _raise_invalid_json(_: str) -> None:
    raise ValueError("Not a strict JSON object")


def _text(field: str, values: dict, raw_values: dict[str, str]) -> str | None:
    """Return a decoded string (lone surrogates become ``?``), or other non-null values as JSON."""
    if values.get(field) is None:
        return None
    text = values[field] if isinstance(values[field], str) else raw_values[field]
    return text.encode(errors="replace").decode()


def _parse_int64(raw_value: str) -> int | None:
    is_integer = re.fullmatch(r"-?\d{1,19}", raw_value)
    return int(raw_value) if is_integer and -(2**63) <= int(raw_value) < 2**63 else None


def _iter_strings(root: object) -> Iterator[tuple[str, bool]]:
    """Yield ``(string, is_key)`` for every string in a nested value."""
    stack = [root]
    while stack:
        value = stack.pop()
        if isinstance(value, str):
            yield value, False
        elif isinstance(value, dict):
            yield from ((key, True) for key in value)
            stack += value.values()
        elif isinstance(value, list):
            stack += value

"""Pure-Python parsing and serialization of valid JSON, with no depth limit and with number literals preserved."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = re.compile(rf"{_STRING}|[\[\]{{}}]|[^\s,:\[\]{{}}]+")
_SURROGATE = re.compile("[\ud800-\udfff]")
_HUGE_EXPONENT = re.compile(r"[eE][-+]?0*+\d{7}")


@dataclass(frozen=True)
class RawLiteral:
    """A token that is serialized verbatim: a number, ``true`` or ``false``."""

    text: str


def parse(text: str) -> object:
    """Parse into dicts, lists, strings, literals and None. Duplicate keys keep their first position and last value."""
    stack = [[]]
    for token in _TOKEN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        elif token in ("]", "}"):
            items = stack.pop()
            stack[-1].append(
                items
                if token == "]"
                else dict(zip(items[::2], items[1::2], strict=True))
            )
        else:
            stack[-1].append(
                _parse_string(token)
                if token[0] == '"'
                else None if token == "null" else RawLiteral(token)
            )
    return stack[0][0]


def strings(text: str) -> set[str]:
    """Return all keys and string values in the JSON text."""
    return set(map(_parse_string, re.findall(_STRING, text)))


def child(value: object, *keys: str) -> object:
    """Return the value at a key path, or None if the path does not exist."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def write(
    value: object,
    format_number: Callable[[str], str] = str,
    entries: Callable[[dict], list[tuple]] = lambda members: list(members.items()),
    max_depth: int | None = None,
) -> str:
    """Serialize ``value`` to JSON without whitespace. Arrays and objects at ``max_depth`` are written as empty."""
    parts, stack = [], [("", value, 0)]
    while stack:
        prefix, item, depth = stack.pop()
        parts.append(prefix)
        if isinstance(item, (dict, list)):
            is_object = isinstance(item, dict)
            members = (
                []
                if depth == max_depth
                else entries(item) if is_object else list(enumerate(item))
            )
            parts.append("{" if is_object else "[")
            stack.append(("", RawLiteral("}" if is_object else "]"), depth))
            for index, (key, member) in reversed(list(enumerate(members))):
                key_prefix = (
                    f"{json.dumps(key, ensure_ascii=False)}:" if is_object else ""
                )
                stack.append(
                    (f",{key_prefix}" if index else key_prefix, member, depth + 1)
                )
        elif isinstance(item, RawLiteral):
            parts.append(
                format_number(item.text) if item.text[-1].isdigit() else item.text
            )
        else:
            parts.append(json.dumps(item, ensure_ascii=False))
    return "".join(parts)


def compact(value: object) -> str:
    """Serialize to canonical JSON: keys sorted by code point, and plain decimals without trailing fractional zeros."""
    return write(
        value,
        _to_plain_decimal,
        lambda members: sorted(members.items(), key=lambda member: member[0]),
    )


def _to_plain_decimal(written: str) -> str:
    # Expanding an exponent in the millions would let a few bytes of input exhaust memory.
    if _HUGE_EXPONENT.search(written):
        return written
    integer_part, _, fraction = f"{Decimal(written):f}".partition(".")
    plain = f"{integer_part}.{fraction.rstrip('0')}".removesuffix(".")
    return "0" if plain == "-0" else plain


def _parse_string(token: str) -> str:
    """Decode a JSON string token, replacing unpaired surrogates with ``?`` as Spark does."""
    return _SURROGATE.sub("?", json.loads(token)) if "\\" in token else token[1:-1]

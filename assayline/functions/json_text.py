"""Strict JSON parsing and canonical serialization."""

import hashlib
import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from assayline.functions import exact_json
from assayline.functions.expressions import finite_or_null, let
from assayline.functions.python_text import apply_text_udf

# Spark parses recursively, which limits nesting depth. It also rejects keys above the maximum length.
_MAX_DEPTH, _MAX_KEY_LENGTH = 1000, 50_000
_UNLIMITED = str(2**31 - 1)

_STRICT_OPTIONS = {
    "maxNestingDepth": str(_MAX_DEPTH + 2),
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL = secrets.token_hex(8)
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'

# Spark formats very large and very small doubles in scientific notation, e.g. 1.25E7.
_SCIENTIFIC = r"-?\d\.\d+E-?\d+"
_TOKEN = rf'(?s)"(?:[^"\\]++|\\.)*+"|{_SCIENTIFIC}|.'


def parse_strict(text: Column, schema: DataType) -> Column:
    """Parse ``text`` with ``schema``; return null unless it is exactly one matching JSON value within Spark's limits.

    Spark allows 1,000 nesting levels and 50,000-character keys, and also rejects duplicate keys in variants. If the
    result is null but :func:`is_json` is true, the text must be reparsed with ``exact_json``.
    """
    return _parse_with_sentinels(text, schema, lambda value: value)


def parse_strict_variant(text: Column) -> Column:
    """Parse ``text`` as a variant using :func:`parse_strict`."""
    return parse_strict(text, VariantType())


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one RFC 8259 JSON value, regardless of size or nesting depth."""

    # Spark skips fields outside the schema at any depth. Only a single value is valid both after a key and in an array.
    def validate_by_skipping(value: Column) -> Column:
        wrapped = F.concat(
            F.lit('{"member":'),
            value,
            F.lit(',"array":['),
            value,
            F.lit(f'],"{_SENTINEL}":true}}'),
        )
        options = _STRICT_OPTIONS | {"maxNestingDepth": _UNLIMITED}
        parsed = F.from_json(wrapped, f"`{_SENTINEL}` boolean, corrupt string", options)
        return let(
            parsed, lambda record: record[_SENTINEL] & record["corrupt"].isNull()
        )

    valid_when_skipped = let(
        F.regexp_replace(text, _VALID_STRING, '""'), validate_by_skipping
    )
    valid_when_parsed = _parse_with_sentinels(text, StringType(), lambda _: F.lit(True))
    return F.coalesce(
        valid_when_parsed,
        (F.octet_length(text) > _MAX_DEPTH) & valid_when_skipped,
        F.lit(False),
    )


def sanitize_json(text: Column) -> Column:
    """Rewrite valid JSON that :func:`parse_strict_variant` would reject. The result is lossy and meant for inspection.

    Duplicate keys keep their last value, oversized keys are hashed, and containers at nesting level 1,000 are emptied.
    """
    needs_rewrite = F.try_parse_json(text).isNull() & is_json(text)
    return F.coalesce(
        apply_text_udf(
            lambda valid_json: serialize_within_limits(exact_json.parse(valid_json)),
            F.when(needs_rewrite, text),
        ),
        text,
    )


def serialize_within_limits(value: object) -> str:
    """Serialize an ``exact_json`` value within Spark's limits, as described in :func:`sanitize_json`."""

    def shorten_key(key: str) -> str:
        return (
            key
            if len(key) < _MAX_KEY_LENGTH // 2
            else hashlib.sha256(key.encode()).hexdigest()
        )

    def get_entries(obj: dict) -> list[tuple]:
        return [(shorten_key(key), item) for key, item in obj.items()]

    return exact_json.write(value, entries=get_entries, max_depth=_MAX_DEPTH - 1)


def may_change_as_variant(text: Column) -> Column:
    """Check whether parsing ``text`` as a variant might round a number or sort keys out of code point order."""
    may_have_non_ascii = (F.octet_length(text) > F.length(text)) | text.contains(r"\u")
    may_sort_differently = may_have_non_ascii & text.rlike(
        r"[\x{e000}-\x{ffff}]|\\u[efEF]"
    )
    return text.rlike(r"[:,\[]\s*+-?+(?:[\d.]{39}|[\d.]++[eE])") | may_sort_differently


def _parse_with_sentinels(
    text: Column, schema: DataType, extract: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` between two random sentinel keys to detect trailing content.

    Spark's parsers stop after the first value and ignore the rest. The sentinel keys are adjacent in the parsed map
    only if there is exactly one complete value between them.
    """
    wrapped = F.concat(
        F.lit(f'{{"sealed":{{"{_SENTINEL}":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )
    envelope_schema = StructType(
        [
            StructField("sealed", MapType(StringType(), schema)),
            StructField("corrupt", StringType()),
        ]
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (
            F.map_keys(parsed["sealed"]) == F.lit([_SENTINEL, _SENTINEL])
        )
        return F.when(is_valid, extract(parsed["sealed"][_SENTINEL]))

    return let(F.from_json(wrapped, envelope_schema, _STRICT_OPTIONS), unwrap)


def get_variant_field(value: Column, path: str, target_type: str = "variant") -> Column:
    """Return the variant's value at ``path``, or null if it is missing or cannot be cast to ``target_type``."""
    return F.try_variant_get(value, path, target_type)


def members(value: Column, path: str = "$") -> Column:
    """Return a JSON object as a map of variants sorted by key, or null for non-objects."""
    return get_variant_field(value, path, "map<string,variant>")


def elements(value: Column, path: str = "$") -> Column:
    """Return a JSON array as an array of variants, or null for non-arrays."""
    return get_variant_field(value, path, "array<variant>")


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for other types, including numeric strings such as ``"5"``."""
    return finite_or_null(F.to_json(value).try_cast("double"))


def plain_decimal(scientific: Column) -> Column:
    """Expand a number such as ``1.25E7`` or ``-1.0E-4`` to a plain decimal without trailing fractional zeros."""
    sign = F.when(scientific.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(scientific, r"^-|\.|0*E.*", "")
    point_position = F.substring_index(scientific, "E", -1).cast("int") + 1
    return F.concat(
        sign,
        F.when(
            point_position <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_position), digits),
        )
        .when(point_position >= F.length(digits), F.rpad(digits, point_position, "0"))
        .otherwise(F.overlay(digits, F.lit("."), point_position + 1, 0)),
    )


def reformat_scientific(
    json: Column, format_number: Callable[[Column], Column]
) -> Column:
    """Apply ``format_number`` to each scientific-notation number in Spark-generated JSON, leaving strings unchanged."""

    def reformat_token(token: Column) -> Column:
        return F.when(token.rlike(f"^{_SCIENTIFIC}"), format_number(token)).otherwise(
            token
        )

    def rewrite(text: Column) -> Column:
        return F.when(
            text.contains("E") & text.rlike(r"\.\d+E"),
            _map_tokens(text, reformat_token),
        ).otherwise(text)

    return let(json, rewrite)


def unescape_surrogates(json: Column) -> Column:
    """Unescape non-BMP characters, such as emoji, which ``from_json`` escapes as surrogate pairs in nested JSON."""

    def unescape(token: Column) -> Column:
        return F.when(token.contains(r"\uD"), F.to_json(F.parse_json(token))).otherwise(
            token
        )

    return F.when(json.contains(r"\uD"), _map_tokens(json, unescape)).otherwise(json)


def _map_tokens(json: Column, func: Callable[[Column], Column]) -> Column:
    return F.array_join(
        F.transform(F.regexp_extract_all(json, F.lit(_TOKEN), 0), func), ""
    )


def to_compact_json(value: Column) -> Column:
    """Serialize a variant, or a map or array of variants, to compact JSON with sorted keys and plain decimals.

    Missing values become ``null``. Matches ``exact_json.compact`` unless :func:`may_change_as_variant` is true for the
    source text.
    """
    return F.coalesce(
        reformat_scientific(F.to_json(value), plain_decimal), F.lit("null")
    )

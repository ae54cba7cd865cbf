"""Field extraction from Extended JSON exports, with ``{"$oid": ...}`` object IDs and ``{"$date": ...}`` timestamps.

Fields are parsed as Spark strings: JSON strings are decoded, and other values become compact JSON in stored order.
This needs a single parse, and the type can be inferred from the text unless a string resembles another type. Only the
few lines that may contain such a string are parsed again, as a variant that preserves types. Rarer still, valid lines
that Spark rejects, or in which it would keep duplicate keys, fall back to a Python parser.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from assayline.functions import exact_json
from assayline.functions.dates import iso_time
from assayline.functions.expressions import any_of, let
from assayline.functions.json_text import (
    is_json,
    members,
    reformat_scientific,
    parse_strict_variant,
    parse_strict,
    unescape_surrogates,
)
from assayline.functions.python_text import apply_text_udf
from assayline.functions.text import NULL_TEXT, float_text, time_text

# Markers of strings that resemble a boolean, object, array or double, and of escapes that could encode such strings.
_AMBIGUOUS_SUBSTRINGS = ['"true"', '"false"', '"{', '"[', "Infinity"]
_AMBIGUOUS_PATTERNS = [r'\.\d++E-?\d++"', r"\\u00[2-7]"]

# Spark's representations of a number that overflows a double, at the top level and inside an object.
_INFINITY_LITERALS = ['"Infinity"', '"-Infinity"', "Infinity", "-Infinity"]


def read_fields(line: Column, paths: Sequence[Sequence[str]]) -> Column:
    """Return an array of the values at each case-sensitive path, or null if the line is not a JSON object."""
    top_level_keys = list(dict.fromkeys(path[0] for path in paths))
    # Spark resolves struct fields case-insensitively, so use positional names to distinguish keys that differ by case.
    positional_schema = _build_string_schema(
        [str(index) for index in range(len(top_level_keys))]
    )

    def extract_values(top_level: Column) -> Column:
        values = []
        for root_key, *nested_keys in paths:
            value = top_level[str(top_level_keys.index(root_key))]
            for key in nested_keys:
                value = F.from_json(
                    _object_or_null(value), _build_string_schema([key])
                )[key]
            values.append(value)
        return F.when(top_level.isNotNull(), F.array(*values))

    return let(
        parse_strict(line, _build_string_schema(top_level_keys)).cast(
            positional_schema
        ),
        extract_values,
    )


def object_entries(value: Column) -> Column:
    """Return an object's ``key``/``value`` entries, deduplicated by key, or an empty array for non-objects."""

    def deduplicate_by_key(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries,
            lambda entry, index: F.array_position(keys, entry["key"]) == index + 1,
        )
        return F.when(
            F.size(F.array_distinct(keys)) < F.size(entries), deduplicated
        ).otherwise(entries)

    entries = F.reverse(
        F.map_entries(F.from_json(_object_or_null(value), "map<string,string>"))
    )
    return F.coalesce(let(entries, deduplicate_by_key), F.array())


def parse_variant_if_ambiguous(line: Column) -> Column:
    """Parse the line as a variant if it may contain a string that resembles another type; otherwise return null."""
    return F.when(may_have_ambiguous_types(line), parse_strict_variant(line))


def may_have_ambiguous_types(line: Column) -> Column:
    return any_of(
        [
            *map(line.contains, _AMBIGUOUS_SUBSTRINGS),
            *map(line.rlike, _AMBIGUOUS_PATTERNS),
        ]
    )


def reparse_fields(
    line: Column, paths: Sequence[Sequence[str]], values: Column, lacks_types: Column
) -> Column:
    """Reparse a document in Python when Spark could not extract its ``values`` correctly.

    Returns a struct of the corrected ``values`` and those that are JSON ``strings``, or null for all other lines.
    """

    def has_duplicate_keys(value: Column) -> Column:
        has_multiple_keys = (
            (value.startswith("{") | value.startswith("["))
            & value.contains('":')
            & value.contains(',"')
        )
        raw_key_count, parsed_key_count = (
            F.regexp_count(json, F.lit('":'))
            for json in (value, F.to_json(F.try_parse_json(value)))
        )
        return has_multiple_keys & ~raw_key_count.eqNullSafe(parsed_key_count)

    needs_reparse = values.isNull() | lacks_types | F.exists(values, has_duplicate_keys)
    line_to_reparse = F.when(
        needs_reparse, F.when(line.rlike(r"^\s*+\{") & is_json(line), line)
    )
    return apply_text_udf(
        partial(_read_fields_exact, paths),
        line_to_reparse,
        "values array<string>, strings array<string>",
    )


def field_to_string(value: Column, path: Column, line_variant: Column) -> Column:
    """Format the value extracted at ``path`` the same way ``format_as_text`` formats a column value."""
    inferred_text = (
        F.when(value.startswith('{"$oid":"'), _unwrap(value, "$oid"))
        .when(
            value.startswith('{"$date":"'),
            let(_unwrap_timestamp(value).cast("string"), time_text),
        )
        .when(value == "true", "True")
        .when(value == "false", "False")
        .when(value.isin(*_INFINITY_LITERALS), float_text(F.btrim(value, F.lit('"'))))
    )
    is_nested = value.startswith("{") | value.startswith("[")
    is_scientific = value.contains("E") & value.rlike(r"^-?\d\.\d+E-?\d+\z")
    return F.coalesce(
        F.when(
            line_variant.isNotNull(),
            let(
                _get_type_at_path(line_variant, path),
                lambda type_name: _format_by_type(value, type_name),
            ),
        ),
        inferred_text,
        F.when(
            is_nested | is_scientific,
            reformat_scientific(unescape_surrogates(value), float_text),
        ),
        value,
        F.lit(NULL_TEXT),
    )


def field_to_timestamp(value: Column, path: Column, line_variant: Column) -> Column:
    """Return the timestamp in the ``$date`` wrapper extracted at ``path``, or null."""
    is_object = line_variant.isNull() | _get_type_at_path(
        line_variant, path
    ).startswith("OBJECT")
    return F.when(is_object, _unwrap_timestamp(value))


def _read_fields_exact(paths: Sequence[Sequence[str]], line: str) -> tuple[list, list]:
    document = exact_json.parse(line)
    parsed_values = [exact_json.child(document, *path) for path in paths]
    values = [
        (
            value
            if value is None or isinstance(value, str)
            else exact_json.write(value, _normalize_json_number)
        )
        for value in parsed_values
    ]
    return values, [
        value if isinstance(value, str) else None for value in parsed_values
    ]


def _normalize_json_number(written: str) -> str:
    """Normalize a JSON number literal so that :func:`field_to_string` handles it like Spark's own output."""
    if written.lstrip("-").isdigit():
        return "0" if written == "-0" else written
    number = float(written)
    if math.isinf(number):
        return _INFINITY_LITERALS[number < 0]
    mantissa, _, exponent = repr(number).partition("e")
    fraction = "" if "." in mantissa else ".0"
    return f"{mantissa}{fraction}E{int(exponent)}" if exponent else mantissa


def _build_string_schema(field_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in field_names])


def _object_or_null(value: Column) -> Column:
    return let(value, lambda text: F.when(text.startswith("{"), text))


def _get_type_at_path(line_variant: Column, path: Column) -> Column:
    return F.schema_of_variant(
        F.aggregate(path, line_variant, lambda parent, key: members(parent)[key])
    )


def _format_by_type(value: Column, type_name: Column) -> Column:
    """Return strings unchanged and ``NULL_TEXT`` for missing paths, including paths into JSON embedded in a string."""
    return F.when(type_name.isNull(), NULL_TEXT).when(type_name == "STRING", value)


def _unwrap(value: Column, wrapper_key: str) -> Column:
    """Extract the string from an object whose only key is ``wrapper_key``; return null for any other value."""
    prefix = f'{{"{wrapper_key}":"'
    content = F.substring(value, len(prefix) + 1, F.length(value) - len(prefix) - 2)
    return F.when(
        value.startswith(prefix),
        let(content, lambda text: F.when(~text.contains('"'), text)),
    )


def _unwrap_timestamp(value: Column) -> Column:
    return let(_unwrap(value, "$date"), iso_time)

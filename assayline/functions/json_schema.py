"""JSON Schema validation, compiled to a single boolean expression over a variant column."""

import json
import operator
import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.errors import RuleError
from assayline.functions import exact_json
from assayline.functions.expressions import all_of, any_of, let
from assayline.functions.json_text import (
    elements,
    is_json,
    get_variant_field,
    members,
    sanitize_json,
    parse_strict_variant,
)
from assayline.functions.patterns import contains_pattern, needs_python_regex
from assayline.functions.python_text import apply_text_udf

RegexSearchFn = Callable[[Column, str], Column]

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}
_ALL_TYPES = ["object", "array", "string", "number", "boolean", "null"]

# Supported keyword -> (JSON type it applies to, or None for all types; allowed Python types of its argument).
_KEYWORDS = {
    "type": (None, (str, list)),
    "enum": (None, (list,)),
    "const": (None, (*_JSON_TYPES, type(None))),
    "allOf": (None, (list,)),
    "anyOf": (None, (list,)),
    "oneOf": (None, (list,)),
    "not": (None, (dict, bool)),
    "required": ("object", (list,)),
    "properties": ("object", (dict,)),
    "additionalProperties": ("object", (dict, bool)),
    "items": ("array", (dict, bool)),
    "minItems": ("array", (int,)),
    "maxItems": ("array", (int,)),
    "pattern": ("string", (str,)),
    "minLength": ("string", (int,)),
    "maxLength": ("string", (int,)),
    "minimum": ("number", (int, float)),
    "maximum": ("number", (int, float)),
    "exclusiveMinimum": ("number", (int, float)),
    "exclusiveMaximum": ("number", (int, float)),
}

# Annotation keywords, which do not affect validation.
_ANNOTATIONS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

_COMPARISONS = {
    "min": operator.ge,
    "max": operator.le,
    "exclusiveMin": operator.gt,
    "exclusiveMax": operator.lt,
}


def text_matches_schema(text: Column, schema: object) -> Column:
    """Check whether ``text`` is a single JSON value that conforms to ``schema``."""
    python_patterns = []

    def validate(inputs: Column) -> Column:
        def search(value: Column, pattern: str) -> Column:
            if not needs_python_regex(pattern):
                return contains_pattern(value, pattern)
            python_patterns.append(pattern)
            return F.array_contains(
                inputs["strings"][python_patterns.index(pattern)], value
            )

        return matches_schema(parse_strict_variant(inputs["text"]), schema, search)

    sanitized = sanitize_json(text).alias("text")
    is_valid = let(F.struct(sanitized), validate)
    if not python_patterns:
        return is_valid
    # Python UDFs cannot run inside higher-order functions, so precompute the strings that match each Python pattern.
    matching_strings = apply_text_udf(
        partial(_find_matching_strings, list(python_patterns)),
        F.when(is_json(text), text),
        "array<array<string>>",
    )
    return let(F.struct(sanitized, matching_strings.alias("strings")), validate)


def matches_schema(
    variant: Column, schema: object, search: RegexSearchFn = contains_pattern
) -> Column:
    """Check whether a variant conforms to ``schema`` (false if missing). Unsupported keywords raise ``RuleError``."""
    if isinstance(schema, bool):
        return variant.isNotNull() & F.lit(schema)
    if not isinstance(schema, dict):
        raise RuleError(f"a JSON schema must be an object, not {schema!r}")
    schema = {
        keyword: argument
        for keyword, argument in schema.items()
        if keyword not in _ANNOTATIONS
    }
    for keyword, argument in schema.items():
        if keyword not in _KEYWORDS or type(argument) not in _KEYWORDS[keyword][1]:
            raise RuleError(f"unsupported JSON schema keyword or value: {keyword!r}")

    def validate(value: Column) -> Column:
        matches_allowed_type = any_of(
            _matches_as_type(value, json_type, schema, search)
            for json_type in _allowed_types(schema)
        )
        return all_of(
            [matches_allowed_type, *_build_combinator_conditions(value, schema, search)]
        )

    return let(variant, validate)


def _find_matching_strings(patterns: list[str], text: str) -> list[list[str]]:
    strings = exact_json.strings(text)
    return [list(filter(re.compile(pattern).search, strings)) for pattern in patterns]


def _allowed_types(schema: dict) -> list[str]:
    """Return the JSON types allowed by ``type``, ``enum`` and ``const``. Rows are only checked against these."""
    declared_types = schema.get("type", _ALL_TYPES)
    declared_types = (
        [declared_types] if isinstance(declared_types, str) else declared_types
    )
    if unknown := [
        name for name in declared_types if name not in (*_ALL_TYPES, "integer")
    ]:
        raise RuleError(f"unknown JSON types {unknown}")
    return [name for name in declared_types if all(_allowed_constants(schema, name))]


def _allowed_constants(schema: dict, json_type: str) -> list[list]:
    """Return the constants compatible with ``json_type``, with one list each for ``enum`` and ``const`` if present."""
    constant_lists = [schema["enum"]] if "enum" in schema else []
    constant_lists += [[schema["const"]]] if "const" in schema else []
    base_type = "number" if json_type == "integer" else json_type
    return [
        [item for item in items if _JSON_TYPES.get(type(item), "null") == base_type]
        for items in constant_lists
    ]


def _matches_as_type(
    variant: Column, json_type: str, schema: dict, search: RegexSearchFn
) -> Column:
    base_type = "number" if json_type == "integer" else json_type

    def validate(value: Column) -> Column:
        conditions = [value.isNotNull()]
        if json_type == "integer":
            conditions.append(value % 1 == 0)
        for constants in _allowed_constants(schema, json_type):
            if base_type in ("string", "number"):
                scalars = (
                    constants
                    if base_type == "string"
                    else [float(str(item)) for item in constants]
                )
                conditions.append(value.isin(scalars))
            else:
                serialized_constants = (
                    F.to_json(F.parse_json(F.lit(json.dumps(item))))
                    for item in constants
                )
                conditions.append(F.to_json(variant).isin(*serialized_constants))
        applicable = (
            keyword for keyword in schema if _KEYWORDS[keyword][0] == base_type
        )
        return all_of(
            [
                *conditions,
                *(
                    _satisfies_keyword(value, keyword, schema, search)
                    for keyword in applicable
                ),
            ]
        )

    return let(_cast_variant(variant, base_type), validate)


def _cast_variant(variant: Column, json_type: str) -> Column:
    """Convert the variant to a Spark value if its type is ``json_type``; otherwise return null."""
    spark_type = F.schema_of_variant(variant)
    match json_type:
        case "object":
            return members(variant)
        case "array":
            return elements(variant)
        case "string":
            return F.when(
                spark_type == "STRING", get_variant_field(variant, "$", "string")
            )
        case "number":
            is_number = F.substring_index(spark_type, "(", 1).isin(
                "BIGINT", "DECIMAL", "DOUBLE"
            )
            return F.when(is_number, get_variant_field(variant, "$", "double"))
    return F.when(
        spark_type == ("BOOLEAN" if json_type == "boolean" else "VOID"), variant
    )


def _satisfies_keyword(
    value: Column, keyword: str, schema: dict, search: RegexSearchFn
) -> Column:
    argument = schema[keyword]
    matches = partial(matches_schema, search=search)
    match keyword:
        case "required":
            return all_of(value[str(name)].isNotNull() for name in argument)
        case "properties":
            return all_of(
                value[name].isNull() | matches(value[name], subschema)
                for name, subschema in argument.items()
            )
        case "additionalProperties":
            additional_properties = F.map_filter(
                value, lambda name, _: ~name.isin(list(schema.get("properties", {})))
            )
            return F.forall(
                F.map_values(additional_properties),
                lambda item: matches(item, argument),
            )
        case "items":
            return F.forall(value, lambda item: matches(item, argument))
        case "pattern":
            return search(value, argument)
    actual = (
        F.size(value)
        if keyword.endswith("Items")
        else F.length(value) if keyword.endswith("Length") else value
    )
    compare = next(
        compare
        for prefix, compare in _COMPARISONS.items()
        if keyword.startswith(prefix)
    )
    return compare(actual, float(str(argument)))


def _build_combinator_conditions(
    value: Column, schema: dict, search: RegexSearchFn
) -> list[Column]:
    def match_subschemas(keyword: str) -> list[Column]:
        return [
            matches_schema(value, subschema, search)
            for subschema in schema.get(keyword, [])
        ]

    conditions = match_subschemas("allOf")
    if "anyOf" in schema:
        conditions.append(any_of(match_subschemas("anyOf")))
    if "oneOf" in schema:
        conditions.append(
            sum(
                (matches.cast("int") for matches in match_subschemas("oneOf")), F.lit(0)
            )
            == 1
        )
    if "not" in schema:
        conditions.append(~matches_schema(value, schema["not"], search))
    return conditions

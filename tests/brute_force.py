"""Brute-force reference implementations of the checks and document comparison, in pure Python."""

import json
import math
import re
import statistics
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import pairwise

NULL_LIKE = {"nan", "none", "null", ""}


def parse_json(text):
    """Return the parsed value in a one-element list, or an empty list if the text is not valid JSON."""

    def reject_constant(token):
        raise ValueError(token)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return []


def to_text(value) -> str:
    if (
        isinstance(value, dict)
        and list(value) == ["$oid"]
        and isinstance(value["$oid"], str)
    ):
        return value["$oid"]
    if (
        isinstance(value, dict)
        and list(value) == ["$date"]
        and re.match(r"\d{4}-.*T", str(value["$date"]))
    ):
        return str(
            datetime.fromisoformat(value["$date"]).astimezone(UTC).replace(tzinfo=None)
        )
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return str(value)


def field(document, path: str):
    for name in path.split("."):
        document = document.get(name) if isinstance(document, dict) else None
    return document


def classify_agreement(source: str, target: str) -> str:
    normalized_source = source.lower().strip()
    normalized_target = target.lower().strip()
    if source == target:
        return "identical"
    if normalized_source == normalized_target:
        return "same_normalized"
    return (
        "both_null_like"
        if {normalized_source, normalized_target} <= NULL_LIKE
        else "different"
    )


def paired_cells(
    documents: list[dict], rows: list[dict], mapping: dict[str, str]
) -> list[tuple]:
    return [
        (
            to_text(row["object_id"]),
            to_text(field(document, path)),
            to_text(row[column.lower()]),
            column,
        )
        for document in documents
        for row in rows
        if to_text(document.get("_id")) == to_text(row["object_id"])
        for path, column in mapping.items()
    ]


def fits_format(text: str, date_format: str) -> bool:
    try:
        datetime.strptime(text, date_format)
    except ValueError:
        return False
    return text == text.strip() and text.isascii()


def matches_schema(value, schema) -> bool:
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    actual_types = {json_types.get(type(value), "number")}
    if actual_types == {"number"} and value == int(value):
        actual_types.add("integer")
    allowed_types = schema.get("type", list(actual_types))
    if not actual_types & set(
        [allowed_types] if isinstance(allowed_types, str) else allowed_types
    ):
        return False
    if (
        "enum" in schema
        and not _is_in_set(value, schema["enum"])
        and not (value is None and None in schema["enum"])
    ):
        return False
    if "number" in actual_types:
        return schema.get("minimum", value) <= value <= schema.get("maximum", value)
    if "string" in actual_types:
        return bool(re.search(schema.get("pattern", ""), value))
    if "object" in actual_types:
        properties = schema.get("properties", {})
        property_results = [
            matches_schema(value[name], subschema)
            for name, subschema in properties.items()
            if name in value
        ]
        return all(property_results) and all(
            name in value for name in schema.get("required", [])
        )
    return True


def judge(
    rows: list[dict], name: str, arguments: list, order_by: str | None = None
) -> tuple:
    """Evaluate a check and return (success, failed row count, observed value). Either of the last two may be None."""
    rows = [
        {column.upper(): _nan_to_none(value) for column, value in row.items()}
        for row in rows
    ]
    name = name.removeprefix("expect_").removeprefix("column_")
    if name.startswith("table_") and "count" in name:
        size = len(rows) if "row" in name else len(rows[0])
        return (
            _is_between(
                size, *(arguments * 2 if name.endswith("equal") else arguments)
            ),
            None,
            size,
        )
    if name in _COLUMN_NAME_CHECKS:
        return _COLUMN_NAME_CHECKS[name](list(rows[0]), *arguments), None, None

    if name.startswith("pair_"):
        columns, arguments = arguments[:2], arguments[2:]
    else:
        columns, arguments = (
            arguments[0] if isinstance(arguments[0], list) else arguments[:1]
        ), arguments[1:]
    records = [tuple(row[column.upper()] for column in columns) for row in rows]
    non_null_records = [
        record for record in records if any(value is not None for value in record)
    ]
    values = [record[0] for record in non_null_records]

    if name in _STATISTICS:
        observed = (
            _STATISTICS[name](values)
            if values or name.startswith("unique_value")
            else None
        )
        is_number = isinstance(observed, (int, float, Decimal))
        return (
            observed is not None and _is_between(observed, *arguments),
            None,
            float(observed) if is_number else None,
        )
    if name in _SET_CHECKS:
        return _SET_CHECKS[name](values, *arguments), None, None
    if name == "kl_divergence_to_be_less_than":
        observed = _kl_divergence(values, arguments[0])
        return observed is not None and observed <= arguments[1], None, observed

    if name.endswith("be_null"):
        failed_count = (
            len(records) - len(non_null_records)
            if "not" in name
            else len(non_null_records)
        )
    elif name in ("values_to_be_unique", "compound_columns_to_be_unique"):
        failed_count = sum(
            count for count in Counter(non_null_records).values() if count > 1
        )
    elif name.endswith("creasing"):
        keyed_values = [
            (row[order_by.upper()], record[0])
            for row, record in zip(rows, records, strict=True)
        ]
        failed_count = _count_order_violations(
            keyed_values, name.endswith("decreasing"), *arguments
        )
    elif name == "value_z_scores_to_be_less_than":
        failed_count = _count_z_score_outliers(
            [float(value) for value in values], *arguments
        )
    else:
        failed_count = sum(
            not _ROW_CHECKS[name](record if len(columns) > 1 else record[0], *arguments)
            for record in non_null_records
        )
    return failed_count == 0, failed_count, None


def _nan_to_none(value):
    if isinstance(value, (date, datetime)):
        return value.isoformat()[:10]
    return None if isinstance(value, float) and math.isnan(value) else value


def _coerce_constant(value, constant):
    return (
        Decimal(str(constant))
        if isinstance(value, Decimal) and isinstance(constant, float)
        else constant
    )


def _is_between(
    value, low=None, high=None, strict_low=False, strict_high=False
) -> bool:
    low = _coerce_constant(value, low)
    high = _coerce_constant(value, high)
    meets_lower_bound = low is None or value > low or (value == low and not strict_low)
    return meets_lower_bound and (
        high is None or value < high or (value == high and not strict_high)
    )


def _is_in_set(value, constants) -> bool:
    return any(
        value == _coerce_constant(value, constant)
        and isinstance(value, bool) == isinstance(constant, bool)
        for constant in constants
        if constant is not None
    )


def _count_order_violations(keyed_values, descending, strictly=False) -> int:
    non_null_pairs = sorted(
        (pair for pair in keyed_values if None not in pair),
        key=lambda pair: pair[1],
        reverse=descending,
    )
    values = [value for _, value in sorted(non_null_pairs, key=lambda pair: pair[0])]
    return sum(
        (b > a if descending else b < a) or (strictly and a == b)
        for a, b in pairwise(values)
    )


def _count_z_score_outliers(values, threshold, double_sided=False) -> int:
    if len(set(values)) < 2:
        return len(values)
    mean = statistics.fmean(values)
    stddev = statistics.stdev(values)
    return sum(
        (abs(value - mean) if double_sided else value - mean) / stddev >= threshold
        for value in values
    )


def _kl_divergence(values, distribution):
    if "bins" in distribution:
        *lower_edges, upper_edge = distribution["bins"]
        lower_tail, upper_tail = distribution.get("tail_weights", [0, 0])
        weights = dict(enumerate([lower_tail, *distribution["weights"], upper_tail]))
        buckets = [
            sum(value >= edge for edge in lower_edges) + (value > upper_edge)
            for value in values
        ]
    else:
        weights, buckets = (
            dict(zip(distribution["values"], distribution["weights"], strict=True)),
            values,
        )
    observed_probs = {
        bucket: count / len(buckets) for bucket, count in Counter(buckets).items()
    }
    if not observed_probs or not all(weights.get(bucket) for bucket in observed_probs):
        return None
    return sum(
        prob * math.log(prob / weights[bucket])
        for bucket, prob in observed_probs.items()
    )


def _has_expected_mode(values, expected, ties_okay=False) -> bool:
    modes = statistics.multimode(values)
    return any(_is_in_set(mode, expected) for mode in modes) and (
        ties_okay or len(modes) == 1
    )


def _matches(value, patterns, match_on="any") -> bool:
    return (all if match_on == "all" else any)(
        re.search(pattern, str(value)) for pattern in patterns
    )


_STATISTICS = {
    "min_to_be_between": min,
    "max_to_be_between": max,
    "sum_to_be_between": sum,
    "mean_to_be_between": lambda values: statistics.fmean(map(float, values)),
    "median_to_be_between": statistics.median,
    "stdev_to_be_between": lambda values: (
        statistics.stdev(values) if len(values) > 1 else None
    ),
    "unique_value_count_to_be_between": lambda values: len(set(values)),
    "proportion_of_unique_values_to_be_between": lambda values: len(set(values))
    / len(values),
}

_COLUMN_NAME_CHECKS = {
    "table_columns_to_match_ordered_list": lambda names, expected: names == expected,
    "table_columns_to_match_set": lambda names, expected, exact=True: (
        set(names) == set(expected) if exact else set(names) >= set(expected)
    ),
    "to_exist": lambda names, column, index=None: column
    in (names if index is None else names[index : index + 1]),
}

_TYPE_NAMES = {
    int: "int64",
    float: "float64",
    Decimal: "decimal",
    bool: "bool",
    str: "str",
}

_SET_CHECKS = {
    "values_to_be_of_type": lambda values, name: _TYPE_NAMES[type(values[0])] == name,
    "values_to_be_in_type_list": lambda values, names: _TYPE_NAMES[type(values[0])]
    in names,
    "quantile_values_to_be_between": lambda values, expected: all(
        _is_between(sorted(values)[round(quantile * (len(values) - 1))], *bounds)
        for quantile, bounds in zip(
            expected["quantiles"], expected["value_ranges"], strict=True
        )
    ),
    "most_common_value_to_be_in_set": _has_expected_mode,
    "distinct_values_to_be_in_set": lambda values, expected: set(values)
    <= set(expected),
    "distinct_values_to_contain_set": lambda values, expected: set(values)
    >= set(expected) - {None},
    "distinct_values_to_equal_set": lambda values, expected: set(values)
    == set(expected) - {None},
}

_COMMON_FORMATS = [
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%d %b %Y",
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%d %H:%M:%S",
]

_ROW_CHECKS = {
    "values_to_be_in_set": _is_in_set,
    "values_to_not_be_in_set": lambda value, constants: not _is_in_set(
        value, constants
    ),
    "values_to_be_between": _is_between,
    "value_lengths_to_be_between": lambda value, *bounds: _is_between(
        len(str(value)), *bounds
    ),
    "value_lengths_to_equal": lambda value, length: len(str(value)) == length,
    "values_to_match_regex": lambda value, pattern: _matches(value, [pattern]),
    "values_to_not_match_regex": lambda value, pattern: not _matches(value, [pattern]),
    "values_to_match_regex_list": _matches,
    "values_to_not_match_regex_list": lambda value, patterns: not _matches(
        value, patterns
    ),
    "values_to_match_strftime_format": fits_format,
    "values_to_be_dateutil_parseable": lambda text: any(
        fits_format(text.strip(" "), fmt) for fmt in _COMMON_FORMATS
    ),
    "values_to_be_json_parseable": parse_json,
    "values_to_match_json_schema": lambda text, schema: any(
        matches_schema(item, schema) for item in parse_json(text)
    ),
    "pair_values_to_be_equal": lambda pair: pair[0] == pair[1],
    "pair_values_a_to_be_greater_than_b": lambda pair, or_equal=False: (
        None not in pair and _is_between(pair[0], pair[1], strict_low=not or_equal)
    ),
    "pair_values_to_be_in_set": lambda pair, allowed: list(pair) in allowed,
    "multicolumn_sum_to_equal": lambda values, total: sum(
        value or 0 for value in values
    )
    == total,
    "select_column_values_to_be_unique_within_record": lambda values: len(set(values))
    == len(values),
}

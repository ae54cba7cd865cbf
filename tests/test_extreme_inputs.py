"""Test that results stay correct for valid input that is very large, deeply nested or highly repetitive."""

import json
import re
from datetime import datetime

import pytest

from assayline import Check, evaluate, schemas, validate_table
from assayline.functions.json_text import is_json
from assayline.operators import evaluate as evaluation
from assayline.operators.documents import extract_document_fields
from assayline.operators.mappings import load_mapping
from assayline.operators.outliers import trim_outliers
from assayline.operators.rules import bind_arguments
from assayline.operators.run_history import compute_run_statistics, suite_changes
from assayline.operators.run_records import flatten
from assayline.plans.validation import RuleSuite
from tests.support import apply, assert_rows, lines, table

# Synthetic valid JSON that exceeds the default limits of Spark's parser.
DEEPLY_NESTED_JSON = "[" * 20_000 + "]" * 20_000
OVERSIZED_JSON = [
    "[" * 999 + "]" * 999,
    "[" * 1001 + "]" * 1001,
    DEEPLY_NESTED_JSON,
    "7" * 1001,
    f'{{"{"k" * 60_000}":1}}',
]

JSON_NORMALIZATION_CASES = {
    "[1e2, 100.0, 100, 1.50E+1, -0.0, 25e-3]": "[100,100,100,15,0,0.025]",
    "1234567890" * 4 + "12": "1234567890" * 4 + "12",
    "1e400": "1" + "0" * 400,
    '{"\U0001f39f": 1, "\\ufb01": 2, "a": 3, "a": 4}': '{"a":4,"\ufb01":2,"\U0001f39f":1}',
    DEEPLY_NESTED_JSON: DEEPLY_NESTED_JSON,
}


def record(table_name: str, day: int, value: str) -> tuple:
    config = f'{{"expectation_type": "t", "kwargs": {{"batch_id": 1, "v": {value}}}}}'
    result = f'{{"success": true, "expectation_config": {config}, "result": {{"observed_value": {value}}}}}'
    return (
        table_name,
        True,
        f'{{"run_time": "2024-01-0{day}T00:00:00Z"}}',
        f'[{{"results": [{result}]}}]',
    )


def test_is_json_handles_any_size_and_depth(spark):
    valid = [*OVERSIZED_JSON, f'"{"x" * 20_000_100}"']
    malformed = [
        template.format(text)
        for text in OVERSIZED_JSON
        for template in ("{}]", "[{}", "{},1", '{},"a":1', '{}"', "{}}}")
    ]
    assert apply(spark, is_json, valid + malformed) == [True] * len(valid) + [
        False
    ] * len(malformed)


def test_extracts_oversized_values_and_sibling_fields(spark):
    documents = lines(
        spark,
        (
            f'{{"_id":{n},"odd":{value},"a":"true","b":1e7}}'
            for n, value in enumerate(OVERSIZED_JSON)
        ),
    )
    sibling_fields = extract_document_fields(documents, ["a", "b"]).select(
        "object_id", "texts"
    )
    assert_rows(
        sibling_fields,
        [(str(n), ["true", "10000000.0"]) for n in range(len(OVERSIZED_JSON))],
    )
    assert_rows(
        extract_document_fields(documents, ["odd"]).select("texts"),
        [([value],) for value in OVERSIZED_JSON],
    )


def test_json_schema_check_handles_oversized_values(spark):
    rows = [
        (f'{{"n":{n},"odd":{value}}}',) for value in OVERSIZED_JSON for n in (1, '"x"')
    ]
    check = Check(
        "expect_column_values_to_match_json_schema",
        "body",
        {"properties": {"n": {"type": "integer"}}},
    )
    assert evaluate(
        table(spark, "body string", rows), {1: check}
    ).first().unexpected_count == len(OVERSIZED_JSON)


def test_nested_duplicate_keys_keep_last_value(spark):
    document = '{"_id":1,"style":{"color":"red","color":"blue","hidden":true,"n":[1e16,1.5e-7]}}'
    (row,) = extract_document_fields(lines(spark, [document]), ["style"]).collect()
    assert row.texts == ['{"color":"blue","hidden":true,"n":[1.0E16,1.5E-7]}']


def test_logged_values_are_normalized_without_precision_loss(spark):
    raw_df = table(
        spark,
        schemas.COMBINED_RAW_RUNS,
        [record(str(n), 1, value) for n, value in enumerate(JSON_NORMALIZATION_CASES)],
    )
    flattened_df = flatten(raw_df).select("expectation_config", "observed_value")
    assert_rows(
        flattened_df,
        [
            (f'{{"v":{normalized}}}', normalized)
            for normalized in JSON_NORMALIZATION_CASES.values()
        ],
    )
    assert_rows(
        compute_run_statistics(raw_df).select("successful"),
        [(1,)] * len(JSON_NORMALIZATION_CASES),
    )


def test_rule_arguments_are_normalized_without_precision_loss(spark):
    rules = [
        ("T", "A", "e", f'{{"expectedValues": {{"between": [{value}]}}}}')
        for value in JSON_NORMALIZATION_CASES
    ]
    bound_df = bind_arguments(table(spark, schemas.RULES, rules)).select("arguments")
    assert_rows(
        bound_df,
        [(f'["A",{normalized}]',) for normalized in JSON_NORMALIZATION_CASES.values()],
    )


def test_suite_changes_ignore_number_formatting(spark):
    runs = [
        record("T", day, value)
        for day, value in enumerate(["100", "1e2", "100.0", "101"], 1)
    ]
    changes = suite_changes(table(spark, schemas.COMBINED_RAW_RUNS, runs))
    assert_rows(
        changes.select("config_before", "config_after"), [('{"v":100}', '{"v":101}')]
    )


def test_load_mapping_deduplicates_any_number_of_rows(spark):
    mapping = load_mapping(
        table(spark, schemas.MAPPINGS, [("c", "a", "A")] * 10_001), "c", ["a"]
    )
    assert (mapping.fields, mapping.columns) == (("a",), ("A",))


def test_large_suite_returns_one_result_per_rule(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "_CHECKS_PER_PASS", 4)
    configs = [
        json.dumps({"expectedValues": {"between": [0, high]}}) for high in range(10)
    ]
    rules = [
        ("T", "ID", "expect_column_values_to_be_between", config)
        for config in configs + configs[-1:] * 10_000
    ]
    results = RuleSuite(
        spark.range(10), table(spark, schemas.RULES, rules), "t"
    ).evaluate()
    assert_rows(
        results.select("check_id", "unexpected_count"),
        [(n, max(10 - n, 0)) for n in range(1, 10_011)],
    )


def test_repeated_regex_groups_handle_long_strings_without_aborting_suite(
    spark, namespace
):
    notes = ["a-b \n" * 200_000, "ab" * 500_000 + "!", "", None]
    patterns = [r"^(.|\n)*$", r"^(\w|\s|-)+$", r"^(?:a-?b\s*){2,}$"]
    rows = [(note, note and json.dumps({"note": note})) for note in notes]
    table(spark, "note string, body string", rows).write.saveAsTable(
        f"{namespace}.notes"
    )
    schema = {"properties": {"note": {"pattern": patterns[1]}}}
    checks = [
        ("BODY", "match_json_schema", schema),
        *(("NOTE", "match_regex", pattern) for pattern in patterns),
    ]
    rules = [
        (
            "NOTES",
            column,
            f"expect_column_values_to_{name}",
            json.dumps({"expectedValues": {"value": argument}}),
        )
        for column, name, argument in [*checks, ("NOTE", "not_be_null", [])]
    ]
    table(spark, schemas.RULES, rules).write.saveAsTable(
        f"{namespace}.{namespace}_expectations"
    )

    report = validate_table(
        spark,
        "spark_catalog",
        namespace,
        "notes",
        datetime(2024, 1, 1),
        log_schema=namespace,
    )
    mismatch_counts = [
        sum(not re.search(pattern, note) for note in notes[:3])
        for pattern in sorted(patterns)
    ]
    assert [
        row.unexpected_count for row in report.rules.orderBy("rule_id").collect()
    ] == [2, *mismatch_counts, 1]
    assert [
        spark.table(name).count() for name in (report.raw_table, report.clean_table)
    ] == [1, 5]


@pytest.mark.parametrize(
    ("outlier", "unit"), [(1e200, 1.0), (-1.7e308, 1.0), (1.0, 1e-200)]
)
def test_removes_outliers_of_any_magnitude(spark, outlier, unit):
    rows = [("g", outlier), *(("g", (n % 3 + 1) * unit) for n in range(999))]
    (result,) = trim_outliers(
        table(spark, "g string, x double", rows), "x", "g"
    ).collect()
    assert (result.rounds, result.kept_count, result.removed_count) == (1, 999, 1)
    assert (result.mean / unit, result.stdev / unit) == pytest.approx(
        (2.0, (666 / 998) ** 0.5)
    )

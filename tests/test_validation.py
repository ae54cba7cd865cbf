import json
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from assayline import schemas, validate_table
from assayline.operators.rules import bind_arguments, load_rules
from assayline.operators.run_history import compute_run_statistics
from assayline.plans.validation import RuleSuite, TableValidation, union_raw_logs
from assayline.queries import validation
from assayline.queries.warehouse import Warehouse
from tests import brute_force
from tests.support import alike, assert_rows, table

NOW = datetime(2024, 4, 1, 9)

RULES = [
    (
        "USERS",
        "AGE",
        "expect_column_values_to_be_between",
        '{"expectedValues": {"between": [0, 120]}}',
    ),
    (
        "USERS",
        "NONE",
        "expect_table_row_count_to_equal",
        '{"expectedValues": {"value": 3}}',
    ),
    ("USERS", "NICKNAME", "expect_column_values_to_be_unique", "{}"),
    ("users", "AGE", "expect_column_values_to_be_null", "{}"),
]


@pytest.fixture
def users(spark, namespace) -> tuple:
    table(spark, "age int", [(30,), (200,), (None,)]).write.saveAsTable(
        f"{namespace}.users"
    )
    table(spark, schemas.RULES, RULES).write.saveAsTable(
        f"{namespace}.{namespace}_expectations"
    )
    return spark, "spark_catalog", namespace, "users"


def test_bind_arguments_uses_first_present_key(spark):
    cases = [
        ("A", {}, '["A"]'),
        ("A", {"value": 4}, '["A",4]'),
        ("A", {"value": ["B", True]}, '["A","B",true]'),
        ("A", {"between": [1, None]}, '["A",1,null]'),
        ("A", {"list": [1, 2]}, '["A",[1,2]]'),
        ("A", {"list": []}, '["A"]'),
        ("A", {"list": None}, '["A"]'),
        ("A", {"between": [1, 2], "value": None}, '["A",null]'),
        ("NONE", {"value": [["A", "B"], 5.5]}, '[["A","B"],5.5]'),
        ("none", {}, '["none"]'),
        (None, {}, "[null]"),
        ("A", {"between": None}, None),
        ("A", {"list": "ab"}, None),
        ("A", [], None),
        ("A", None, None),
    ]
    rules = [
        (f"T{i}", case[0], "x", json.dumps({"expectedValues": case[1]}))
        for i, case in enumerate(cases)
    ]
    # Synthetic rules with deliberately malformed parameters.
    malformed = [
        ("BROKEN", "A", "x", parameters) for parameters in ("[]", "{oops", "{} x", None)
    ]
    bound_df = bind_arguments(table(spark, schemas.RULES, rules + malformed)).select(
        "table_name", "arguments"
    )
    assert_rows(
        bound_df,
        [(f"T{i}", case[2]) for i, case in enumerate(cases)]
        + [("BROKEN", None)] * len(malformed),
    )


def test_run_writes_raw_and_clean_logs_excluding_invalid_rules(spark, namespace, users):
    report = validate_table(*users, NOW, log_schema=namespace)
    assert not report.passed
    assert f"{namespace}_users_validation_raw" in report.message
    assert_rows(
        report.rules.select("rule_id", "outcome"),
        [(1, "failed"), (2, "skipped"), (3, "passed")],
    )

    (raw_row,) = spark.table(report.raw_table).collect()
    assert raw_row.run_status is False
    assert json.loads(raw_row.run_id)["run_time"] == "2024-04-01T09:00:00+00:00"
    assert (
        json.loads(raw_row.run_validation)[0]["statistics"]["evaluated_expectations"]
        == 2
    )
    assert_rows(
        spark.table(report.clean_table),
        [
            (
                RULES[0][2],
                NOW,
                '{"column":"AGE","max_value":120,"min_value":0}',
                "null",
                False,
            ),
            (RULES[1][2], NOW, '{"value":3}', "3", True),
        ],
    )


def test_restart_backfills_clean_log_and_later_run_loads_new_rules(
    spark, namespace, users
):
    job = TableValidation(*users, log_schema=namespace)
    job.record(NOW)
    assert spark.table(job.clean.name).count() == 0
    now_with_offset = (NOW - timedelta(hours=3)).replace(
        tzinfo=timezone(timedelta(hours=-3))
    )
    for run_time in (NOW, now_with_offset):
        validate_table(*users, run_time, log_schema=namespace)
    assert (spark.table(job.raw.name).count(), spark.table(job.clean.name).count()) == (
        1,
        2,
    )

    table(spark, schemas.RULES, RULES[:1]).write.insertInto(job.rule_table)
    job.run(NOW + timedelta(days=1))
    assert_rows(
        spark.table(job.clean.name).groupBy("runtime").count(),
        [(NOW, 2), (NOW + timedelta(days=1), 3)],
    )


def test_table_without_rules_passes_with_empty_run(spark, namespace, users):
    spark.range(1).write.saveAsTable(f"{namespace}.unruled")
    report = validate_table(*users[:3], "unruled", NOW, log_schema=namespace)
    assert report.passed
    assert [row.run_status for row in spark.table(report.raw_table).collect()] == [True]
    assert spark.table(report.clean_table).isEmpty()


def test_run_statistics_cover_raw_logs_from_multiple_tables(spark, namespace, users):
    spark.range(1).write.saveAsTable(f"{namespace}.unruled")
    for table_name in ("users", "unruled"):
        validate_table(*users[:3], table_name, NOW, log_schema=namespace)
    statistics_df = compute_run_statistics(
        union_raw_logs(spark, "spark_catalog", namespace)
    )
    expected = [
        (f"{namespace}_users".upper(), 2, True),
        (f"{namespace}_unruled".upper(), 0, True),
    ]
    assert_rows(
        statistics_df.select("table_name", "evaluated", "matches_status"), expected
    )


def test_stored_suite_evaluates_per_group(spark):
    df = table(spark, "team string, age int", [("a", 30), ("b", 200)])
    results_df = RuleSuite(
        df, table(spark, schemas.RULES, RULES[:1]), "users"
    ).evaluate(by=["team"])
    assert_rows(
        results_df.select("team", "column_name", "success"),
        [("a", "AGE", True), ("b", "AGE", False)],
    )


@pytest.mark.parametrize(
    ("query", "name", "skipped"),
    [
        (validation.validate_table, "app_users", 5),
        (validation.validate_full_catalogue, "redemptions", 3),
    ],
)
def test_stored_suites_match_brute_force(spark, small_tables, query, name, skipped):
    rows = pq.read_table(f"{small_tables}/{name}.parquet").to_pylist()
    distinct_rules = load_rules(
        Warehouse(spark, small_tables).table("expectation_rules"), name
    )
    rules = [
        replace(rule, rule_id=rule.rule_id + offset)
        for rule in distinct_rules
        for offset in range(rule.copies)
    ]
    outcomes = sorted(query(spark, small_tables).collect())
    assert [row[:3] for row in outcomes] == [
        (rule.rule_id, rule.expectation, rule.column_name) for rule in rules
    ]
    assert sum(row.outcome == "skipped" for row in outcomes) == skipped
    for rule, (*_, outcome, unexpected_count, observed) in zip(
        rules, outcomes, strict=True
    ):
        if outcome != "skipped":
            expected = brute_force.judge(
                rows, rule.expectation, json.loads(rule.arguments), "redemption_id"
            )
            assert alike(
                (outcome == "passed", unexpected_count, observed and float(observed)),
                expected,
            ), rule


def test_daily_runs_are_recorded_once_in_both_logs(spark, small_tables):
    logged_runs = validation.validate_daily_runs(spark, small_tables).collect()
    rule_counts = {"APP_USERS": 19, "VOUCHERS": 6, "TAXONOMIES": 0}
    assert_rows(
        [
            (row.table_name, row.run_time, row.evaluated, row.clean_rows)
            for row in logged_runs
        ],
        [
            (name, NOW + timedelta(days=days), count, count)
            for name, count in rule_counts.items()
            for days in (0, 1)
        ],
    )
    assert all(row.run_status == (row.unsuccessful == 0) for row in logged_runs)
    assert len({(row.table_name, *row[2:]) for row in logged_runs}) == len(rule_counts)

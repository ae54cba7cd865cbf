import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from assayline import CATALOGUE, Check, RuleError, evaluate
from assayline.session import settings
from tests import brute_force
from tests.support import assert_rows, table

NAN = float("nan")
SCHEMA = (
    "id bigint, shop string, size int, price double, paid decimal(6,2), label string, typed string, body string, "
    "seen timestamp_ntz, due date, done boolean"
)
# Synthetic edge cases for each column, including intentionally malformed dates and JSON.
VALUES_BY_COLUMN = {
    "id": [None, *range(60)],
    "shop": ["a", "a", "a", "b", None],
    "size": [None, -1, 0, 1, 1, 2, 50, 2**31 - 1],
    "price": [None, NAN, -0.0, 0.0, 0.1, 1.0, 2.5, 1e7],
    "paid": [
        None,
        Decimal("0.10"),
        Decimal("1.00"),
        Decimal("2.50"),
        Decimal("-9999.99"),
    ],
    "label": [None, "", " ", "1", "web", "Web", "web\n", "tél", "tél", "\U0001f39f"],
    "typed": [
        None,
        "",
        "2024-1-2",
        "2024-02-29",
        "2023-02-29",
        " 2024-01-02",
        "31/12/1999",
        "1 JAN 2000",
    ],
    "body": [
        None,
        "",
        "null",
        "{}",
        '{"n":1}',
        '{"n":1.0}',
        '{"n":"1"}',
        '{"n":9,"n":2}',
        '{"n":1} x',
        "[1,]",
    ],
    "seen": [
        None,
        datetime(2024, 1, 1),
        datetime(2024, 1, 1, 23, 59, 59),
        datetime(2024, 3, 31, 12),
    ],
    "due": [None, date(2024, 1, 1), date(2024, 4, 1)],
    "done": [None, True, False],
}

SUITE = [
    ("expect_column_values_to_not_be_null", "price"),
    ("expect_column_values_to_be_null", "label"),
    ("expect_column_values_to_be_in_set", "label", ["web", 1, None, "tél"]),
    ("expect_column_values_to_be_in_set", "size", [1.0, 2.5, "2", True, 10**30]),
    ("expect_column_values_to_be_in_set", "paid", [0.1, 1, 2.501]),
    ("expect_column_values_to_be_in_set", "done", [True, 0]),
    ("expect_column_values_to_not_be_in_set", "price", [*range(20), "2.5"]),
    ("expect_column_values_to_be_between", "size", -0.5, 2, False, True),
    ("expect_column_values_to_be_between", "size", -(10**30), 10**30),
    ("expect_column_values_to_be_between", "paid", 0.1, 2.499, True),
    ("expect_column_values_to_be_between", "seen", "2024-01-02", "2024-03-31"),
    ("expect_column_values_to_be_between", "price"),
    ("expect_column_value_lengths_to_be_between", "label", 1, 3),
    ("expect_column_value_lengths_to_equal", "size", 2),
    ("expect_column_values_to_match_regex", "label", r"^\w+$"),
    ("expect_column_values_to_not_match_regex", "size", "^-"),
    ("expect_column_values_to_match_regex_list", "label", ["e", "^[a-z]"], "all"),
    ("expect_column_values_to_not_match_regex_list", "label", [r"\s", "[A-Z]"]),
    ("expect_column_values_to_match_strftime_format", "typed", "%Y-%m-%d"),
    ("expect_column_values_to_be_dateutil_parseable", "typed"),
    ("expect_column_values_to_be_json_parseable", "body"),
    (
        "expect_column_values_to_match_json_schema",
        "body",
        {"properties": {"n": {"type": "integer", "maximum": 5}}},
    ),
    ("expect_column_pair_values_to_be_equal", "size", "paid"),
    ("expect_column_pair_values_to_be_equal", "size", "label"),
    ("expect_column_pair_values_a_to_be_greater_than_b", "due", "seen", True),
    (
        "expect_column_pair_values_to_be_in_set",
        "shop",
        "size",
        [["a", 1], ["b", None], [None, 2]],
    ),
    ("expect_multicolumn_sum_to_equal", ["size", "size", "id"], 4),
    ("expect_select_column_values_to_be_unique_within_record", ["id", "size", "label"]),
    ("expect_column_values_to_be_unique", "id"),
    ("expect_compound_columns_to_be_unique", ["price", "seen", "label"]),
    ("expect_column_values_to_be_increasing", "seen"),
    ("expect_column_values_to_be_increasing", "id", True),
    ("expect_column_values_to_be_decreasing", "price", True),
    ("expect_column_value_z_scores_to_be_less_than", "paid", 1.2, True),
    ("expect_column_value_z_scores_to_be_less_than", "paid", 1.2),
    ("expect_column_min_to_be_between", "paid", -9999.99, None, True),
    ("expect_column_max_to_be_between", "seen", "2024-03-31", "2024-03-31"),
    ("expect_column_sum_to_be_between", "size", 2**31),
    ("expect_column_mean_to_be_between", "paid", None, 0),
    ("expect_column_median_to_be_between", "id", 20, 40),
    ("expect_column_median_to_be_between", "price", 0.1, 0.1),
    ("expect_column_stdev_to_be_between", "price", 0, 1),
    ("expect_column_unique_value_count_to_be_between", "price", 0, 5),
    ("expect_column_proportion_of_unique_values_to_be_between", "id", 0.5),
    ("expect_column_most_common_value_to_be_in_set", "shop", ["a"]),
    ("expect_column_most_common_value_to_be_in_set", "id", list(range(30)), True),
    (
        "expect_column_kl_divergence_to_be_less_than",
        "shop",
        {"values": ["a", "b"], "weights": [0.7, 0.3]},
        0.1,
    ),
    (
        "expect_column_kl_divergence_to_be_less_than",
        "size",
        {"bins": [0, 1, 2], "weights": [0.5, 0.5]},
        9,
    ),
    (
        "expect_column_kl_divergence_to_be_less_than",
        "size",
        {"bins": [0, 1, 2], "weights": [0.2, 0.4], "tail_weights": [0.1, 0.3]},
        0.1,
    ),
    ("expect_column_distinct_values_to_be_in_set", "shop", ["a", "b", "c"]),
    ("expect_column_distinct_values_to_contain_set", "size", [1, 1.0, 2, None]),
    ("expect_column_distinct_values_to_equal_set", "shop", ["a", "b", 1]),
    ("expect_table_row_count_to_be_between", 1, None),
    ("expect_table_row_count_to_equal", 0),
]
CHECKS = {check_id: Check(*rule) for check_id, rule in enumerate(SUITE)}
FINDING_COLUMNS = ["check_id", "success", "unexpected_count", "observed_number"]


def generate_edge_case_rows(count: int) -> list[dict]:
    rng = random.Random(count)
    rows = [
        {name: rng.choice(values) for name, values in VALUES_BY_COLUMN.items()}
        for _ in range(count)
    ]
    return rows + rows[:1] * (count // 2)


def expected_findings(rows: list[dict]) -> list[tuple]:
    findings = [
        (check_id, *brute_force.judge(rows, rule[0], list(rule[1:]), "id"))
        for check_id, rule in enumerate(SUITE)
    ]
    return [
        (*finding[:3], None if finding[3] is None else float(finding[3]))
        for finding in findings
    ]


def one(spark, schema: str, rows: list, check: Check):
    return evaluate(table(spark, schema, rows), {1: check}).first()


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [dict.fromkeys(VALUES_BY_COLUMN)] * 2,
        generate_edge_case_rows(1),
        generate_edge_case_rows(200),
    ],
    ids=["none", "nulls", "one", "many"],
)
def test_checks_agree_with_brute_force(spark, as_if_large, rows):
    results = evaluate(
        table(spark, SCHEMA, (row.values() for row in rows)), CHECKS, order_by="id"
    )
    assert_rows(results.select(*FINDING_COLUMNS), expected_findings(rows))
    assert {row.element_count for row in results.collect()} == {len(rows)}


def test_groups_are_evaluated_independently(spark, as_if_large):
    rows = generate_edge_case_rows(150)
    results = evaluate(
        table(spark, SCHEMA, (row.values() for row in rows)),
        CHECKS,
        by=["shop"],
        order_by="id",
    )
    expected = [
        (shop, *finding)
        for shop in ("a", "b", None)
        for finding in expected_findings([row for row in rows if row["shop"] == shop])
    ]
    assert_rows(results.select("shop", *FINDING_COLUMNS), expected)


def test_catalogue_contains_all_checks():
    assert len(CATALOGUE) == 48


def test_quantiles_round_index_half_to_even(spark):
    ranges = {
        "quantiles": [0, 0.1, 0.3, 0.5, 1],
        "value_ranges": [[None, None]] * 4 + [[60, 60]],
    }
    rows = [(value,) for value in (10, 20, 30, 40, 50, 60, None)]
    result = one(
        spark,
        "n int",
        rows,
        Check("expect_column_quantile_values_to_be_between", "n", ranges),
    )
    assert json.loads(result.observed_value)["values"] == [10, 10, 30, 30, 60]
    assert result.success


def test_sums_of_large_integers_are_exact(spark):
    rows = [(2**63 - 1, 2**63 - 1)] * 2
    total = one(
        spark,
        "a long, b long",
        rows,
        Check("expect_column_sum_to_be_between", "a", 2**64 - 2, 2**64 - 2),
    )
    assert (total.success, total.observed_value) == (True, str(2**64 - 2))
    assert one(
        spark,
        "a long, b long",
        rows,
        Check("expect_multicolumn_sum_to_equal", ["a", "b"], 2**64 - 2),
    ).success


def test_infinite_values_fail_mean_and_z_score_checks(spark):
    checks = {
        "mean": Check("expect_column_mean_to_be_between", "x"),
        "z": Check("expect_column_value_z_scores_to_be_less_than", "x", 100),
        "max": Check("expect_column_max_to_be_between", "x", 0),
    }
    results = evaluate(
        table(spark, "x double", [(1.0,), (2.0,), (float("inf"),)]), checks
    )
    expected = [
        ("mean", False, None, None),
        ("z", False, 3, None),
        ("max", True, None, None),
    ]
    assert_rows(results.select(*FINDING_COLUMNS), expected)


def test_high_cardinality_observed_values_are_not_truncated(spark):
    checks = {
        "values": Check("expect_column_distinct_values_to_contain_set", "id", [0, 9]),
        "modes": Check("expect_column_most_common_value_to_be_in_set", "id", [0], True),
    }
    results = evaluate(spark.range(800_000), checks).collect()
    assert [(row.success, json.loads(row.observed_value)) for row in results] == [
        (True, list(range(800_000)))
    ] * 2


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_timestamp_date_is_independent_of_session_time_zone(spark, zone):
    timestamps = [(datetime(2024, 1, 2, hour, tzinfo=UTC),) for hour in (1, 23)]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result = one(
            spark,
            "at timestamp",
            timestamps,
            Check("expect_column_values_to_be_in_set", "at", ["2024-01-02"]),
        )
    assert result.unexpected_count == 0


def test_supports_arbitrary_column_names(spark):
    df = table(
        spark,
        "`a.b` double, `odd``name` int, slot int, frequency int",
        [(1.0, 1, 1, 1), (1.0, 2, 1, 1)],
    )
    checks = {
        1: Check("expect_column_values_to_be_unique", "A.B"),
        2: Check("expect_column_median_to_be_between", "odd`name", 1.5, 1.5),
        3: Check("expect_column_most_common_value_to_be_in_set", "frequency", [1]),
    }
    results = evaluate(df, checks, by=["slot"]).select("slot", "check_id", "success")
    assert_rows(results, [(1, 1, False), (1, 2, True), (1, 3, True)])


@pytest.mark.parametrize(
    ("check", "success", "observed"),
    [
        (Check("expect_table_column_count_to_be_between", 12), False, "11"),
        (Check("expect_table_column_count_to_equal", 11), True, "11"),
        (Check("expect_column_to_exist", "Shop", 1), True, None),
        (Check("expect_column_to_exist", "coupon"), False, None),
        (Check("expect_column_values_to_be_of_type", "seen", "STR"), True, '"str"'),
        (
            Check(
                "expect_column_values_to_be_in_type_list", "paid", ["int64", "float64"]
            ),
            False,
            '"decimal"',
        ),
    ],
    ids=repr,
)
def test_schema_checks(spark, check, success, observed):
    result = one(spark, SCHEMA, [], check)
    assert (result.success, result.observed_value) == (success, observed)


@pytest.mark.parametrize(
    "check",
    [
        Check("expect_column_values_to_look_fine", "id"),
        Check(None, "id"),
        Check("expect_column_values_to_be_unique", "coupon"),
        Check("expect_column_values_to_be_unique", None),
        Check("expect_column_values_to_be_unique", "id", "surplus"),
        Check("expect_column_values_to_be_in_set", "id"),
        Check("expect_column_values_to_be_in_set", "label", "web"),
        Check("expect_column_values_to_be_between", "label", 0, 1),
        Check("expect_column_values_to_be_between", "id", 0, 1, "yes"),
        Check("expect_column_mean_to_be_between", "seen", 0, 1),
        Check("expect_column_values_to_match_regex", "label", "([a-z"),
        Check("expect_column_values_to_match_regex", "label", "(a)?(?(1)b|c)"),
        Check("expect_column_values_to_match_regex_list", "label", ["a"], "most"),
        Check("expect_column_values_to_match_strftime_format", "typed", "%Q"),
        Check("expect_column_values_to_match_json_schema", "body", {"$ref": "#"}),
        Check("expect_column_values_to_be_increasing", "id"),
        Check("expect_column_pair_values_a_to_be_greater_than_b", "id", "label"),
        Check(
            "expect_column_quantile_values_to_be_between",
            "id",
            {"quantiles": [2], "value_ranges": [[0, 1]]},
        ),
        Check(
            "expect_column_kl_divergence_to_be_less_than",
            "id",
            {"bins": [0, 1], "weights": [0.5, 0.5]},
            1,
        ),
        Check("expect_compound_columns_to_be_unique", []),
    ],
    ids=repr,
)
def test_invalid_checks_raise_before_execution(spark, check):
    with pytest.raises(RuleError):
        evaluate(table(spark, SCHEMA, []), {1: check})

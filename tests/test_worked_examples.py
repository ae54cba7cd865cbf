"""Test the built-in queries on small synthetic tables against hand-computed expected rows."""

import json
import math
from datetime import date, datetime

import pytest

from assayline import ReconcileError, schemas
from assayline.queries import (
    diagnostics,
    differences,
    learning,
    reconciliation,
    run_logs,
    streams,
)
from assayline.sources.tables import table_path
from tests.support import assert_rows, table


def march(day: int, hour: int = 9, minute: int = 30) -> datetime:
    return datetime(2024, 3, day, hour, minute)


def run_id(run_name: str, run_time: str) -> str:
    return json.dumps({"run_name": run_name, "run_time": run_time})


def result(
    expectation_type: str | None, column: str, observed: object, **status_fields: bool
) -> dict:
    config = {
        "expectation_type": expectation_type,
        "kwargs": {"column": column, "batch_id": "b"},
    }
    return {
        "expectation_config": config,
        "result": {"observed_value": observed},
        **status_fields,
    }


# The difference at (a, CODE) appears in two consecutive runs, is absent from the next, then recurs.
# The runs on March 29 and 30 fall exactly on window boundaries.
LOG = [
    ("a", "1", "2", "CODE", march(28), "vouchers"),
    ("b", "1", "2", "QUANTITY", march(28), "vouchers"),
    *[("a", "3", "4", "CODE", march(29), "vouchers")] * 2,
    ("b", "1", "2", "OLD", march(30), "vouchers"),
    ("gone", "1", "2", "CODE", march(30), "vouchers"),
    *[("a", "5", "6", "CODE", march(31, 12), "vouchers")] * 3,
    ("a", "1", "2", "CODE", march(1), "Vouchers"),
]

# The first two runs of table T have the same UTC timestamp, so the run ID is the tiebreaker.
FIRST = run_id("a", "2024-03-01T23:00:00-02:00")
SECOND = run_id("b", "2024-03-02T01:00:00+00:00")
MALFORMED_RUN_ID = run_id("c", "2024-03-08T00:00:00+00:00")
FIRST_RECORD = [
    {
        "meta": {"run_id": {"run_time": "2024-03-01T23:00:00-02:00"}},
        "statistics": {"evaluated_expectations": 3},
        "results": [
            result("min", "X", 1.50, success=True),
            {},
            result("max", "X", None),
        ],
    },
    {"results": [result("min", "Y", "z", success=False)]},
]
SECOND_RECORD = [
    {"statistics": {"evaluated_expectations": 1}},
    {
        "results": [
            result("min", "X", 2, success=False),
            result("min", "X", 3.0, success=True),
        ]
    },
]

TABLES = {
    "difference_log": (schemas.DIFFERENCES, LOG),
    "alert_evaluations": (
        schemas.ALERT_EVALUATIONS,
        [
            *(("vouchers", march(day), day != 29) for day in (27, 28, 29, 30)),
            ("quiet", march(30), True),
        ],
    ),
    "validation_raw": (
        schemas.COMBINED_RAW_RUNS,
        [
            *[("T", False, FIRST, json.dumps(FIRST_RECORD))] * 2,
            ("T", True, SECOND, json.dumps(SECOND_RECORD)),
            ("U", True, MALFORMED_RUN_ID, '[{"results": ['),
        ],
    ),
    "expectation_rules": (
        schemas.RULES,
        [(tbl, "amount", "e", "{}") for tbl in ["REDEMPTIONS"] * 2 + ["redemptions"]],
    ),
    "redemptions": (
        "redemption_id long, voucher_id string, tenant_id long, user_id long, channel string, country string, "
        "currency string, quantity int, amount double, redeemed_at timestamp_ntz, loaded_at timestamp_ntz",
        [
            (1, "a", 7, 1, "web", "US", None, 1, 10.0, datetime(2024, 1, 5), march(2)),
            (
                1,
                "a",
                8,
                2,
                "Web",
                "US",
                None,
                0,
                30.0,
                datetime(2024, 1, 5, 23),
                march(1),
            ),
            (1, "a", None, None, "", "BR", None, 11, 2000.0, march(1), None),
            (None, "A", 7, 2, "Web", None, None, 11, math.nan, march(1), None),
            (None, None, 7, 1, None, None, None, None, None, None, None),
        ],
    ),
    "app_users": ("user_id long", [(1,), (1,), (None,)]),
    "vouchers": (
        "object_id string, code string, quantity long, taxonomy_id string",
        [
            ("a", "y", 1, "t"),
            ("b", " X ", 2, "lost"),
            ("b", "x", 2, "lost"),
            (None, "p", 3, None),
            ("c", "", 0, "t"),
        ],
    ),
    "taxonomies": (
        "object_id string, title string, slug string",
        [("t", "Toys", "toys-1")],
    ),
    "collection_docs": (
        schemas.EXPORT,
        [
            ("vouchers", '{"_id": "a", "code": "x", "qty": 1, "in": {"group": "T"}}'),
            (
                "vouchers",
                '{"_id": "b", "code": "x", "qty": 2, "in": {"group": "lost"}, "also": "lost"}',
            ),
            ("vouchers", '{"code": "q", "qty": 4}'),
            ("vouchers", '{"_id": "gone"}'),
            ("vouchers", '{"_id": "c", "co'),
            ("taxonomies", '{"_id": "t", "name": "toys"}'),
        ],
    ),
    "column_mappings": (
        schemas.MAPPINGS,
        [
            ("vouchers", "code", "CODE"),
            ("vouchers", "qty", "QUANTITY"),
            ("taxonomies", "name", "TITLE"),
        ],
    ),
}

SERIALIZED_RUN_TIME = '"runtime":"2024-03-01T23:00:00-02:00"'
NO_NUMBERS = NO_TEXTS = (None, None, None)

EXPECTED = {
    differences.alert_history: [
        ("vouchers", march(27), None, 0, False, None, None),
        ("vouchers", march(28), march(27), 1, True, march(28), 2),
        ("vouchers", march(30), march(28), 3, True, march(30), 2),
        ("quiet", march(30), None, 0, False, None, None),
    ],
    differences.latest_differences: LOG[-4:],
    differences.latest_difference_count: [
        ("vouchers", march(31, 12), 3),
        ("Vouchers", march(1), 1),
    ],
    differences.runs_in_window: [
        ("vouchers", march(29), 2),
        ("vouchers", march(30), 2),
    ],
    differences.difference_run_changes: [
        ("vouchers", march(28), None, 2, 0, 0, 2, 0),
        ("vouchers", march(29), march(28), 1, 1, 0, 0, 1),
        ("vouchers", march(30), march(29), 2, 0, 0, 2, 1),
        ("vouchers", march(31, 12), march(30), 1, 0, 1, 0, 2),
        ("Vouchers", march(1), None, 1, 0, 0, 1, 0),
    ],
    differences.difference_episodes: [
        ("vouchers", "a", "CODE", march(28), march(29), 2, march(30), False),
        ("vouchers", "a", "CODE", march(31, 12), march(31, 12), 1, None, True),
        ("vouchers", "b", "QUANTITY", march(28), march(28), 1, march(29), False),
        ("vouchers", "b", "OLD", march(30), march(30), 1, march(31, 12), False),
        ("vouchers", "gone", "CODE", march(30), march(30), 1, march(31, 12), False),
        ("Vouchers", "a", "CODE", march(1), march(1), 1, None, True),
    ],
    differences.difference_top_objects: [
        ("vouchers", 1, "a", 3, 3, march(31, 12), "CODE"),
        ("vouchers", 2, "b", 2, 2, march(30), "OLD,QUANTITY"),
        ("vouchers", 3, "gone", 1, 1, march(30), "CODE"),
        ("Vouchers", 1, "a", 1, 1, march(1), "CODE"),
    ],
    run_logs.evaluated_counts: [
        ("T", FIRST, 0, 3, 3, True),
        ("T", FIRST, 1, None, 1, False),
        ("T", SECOND, 0, 1, 0, False),
        ("T", SECOND, 1, None, 2, False),
    ],
    run_logs.expectation_types: [("T", 1, "min"), ("T", 2, "max"), ("T", 3, "min")],
    run_logs.results_by_type: [
        (
            "T",
            None,
            1,
            1,
            '[{"config":{},"observed":null,'
            + SERIALIZED_RUN_TIME
            + ',"success":false}]',
        ),
        (
            "T",
            "max",
            1,
            1,
            '[{"config":{"column":"X"},"observed":null,'
            + SERIALIZED_RUN_TIME
            + ',"success":false}]',
        ),
        (
            *("T", "min", 2, 1),
            '[{"config":{"column":"X"},"observed":1.5,'
            + SERIALIZED_RUN_TIME
            + ',"success":true},'
            '{"config":{"column":"Y"},"observed":"z","runtime":null,"success":false}]',
        ),
    ],
    run_logs.daily_quality_scorecard: [
        (date(2024, 3, 1), 0, 0, 0, 0, 0, 1, 1, None),
        (date(2024, 3, 2), 2, 1, 1, 6, 4, 0, 0, 2 / 6),
        (date(2024, 3, 8), 1, 0, 1, 0, 0, 0, 0, 2 / 6),
        *(
            (date(2024, 3, day), 0, 0, 0, 0, 0, count, 1, None)
            for day, count in [(28, 2), (29, 2), (30, 2), (31, 3)]
        ),
    ],
    diagnostics.profile_columns: [
        ("REDEMPTION_ID", 0, 2, 3, 1, 1.0, 1.0, 1.0, *NO_TEXTS, 0),
        ("VOUCHER_ID", 1, 1, 4, 2, *NO_NUMBERS, "A", "a", 1, 0),
        ("TENANT_ID", 2, 1, 4, 2, 7.0, 8.0, 7.25, *NO_TEXTS, 0),
        ("USER_ID", 3, 1, 4, 2, 1.0, 2.0, 1.5, *NO_TEXTS, 0),
        ("CHANNEL", 4, 1, 4, 3, *NO_NUMBERS, "", "web", 3, 0),
        ("COUNTRY", 5, 2, 3, 2, *NO_NUMBERS, "BR", "US", 2, 0),
        ("CURRENCY", 6, 5, 0, 0, *NO_NUMBERS, *NO_TEXTS, 0),
        ("QUANTITY", 7, 1, 4, 3, 0.0, 11.0, 5.75, *NO_TEXTS, 0),
        ("AMOUNT", 8, 2, 3, 3, 10.0, 2000.0, 680.0, *NO_TEXTS, 2),
        ("REDEEMED_AT", 9, 1, 4, 2, *NO_NUMBERS, "2024-01-05", "2024-03-01", 10, 0),
        ("LOADED_AT", 10, 3, 2, 2, *NO_NUMBERS, "2024-03-01", "2024-03-02", 10, 0),
    ],
    diagnostics.value_frequencies: [
        *[
            ("CHANNEL", "web", 1),
            ("CHANNEL", "Web", 2),
            ("CHANNEL", "", 1),
            ("COUNTRY", "US", 2),
            ("COUNTRY", "BR", 1),
        ],
        *[
            ("TENANT_ID", "7", 3),
            ("TENANT_ID", "8", 1),
            ("VOUCHER_ID", "a", 3),
            ("VOUCHER_ID", "A", 1),
        ],
    ],
    diagnostics.top_unexpected_values: [
        ("channel_in_set", 1, "Web", 2, 2 / 3),
        ("channel_in_set", 2, "", 1, 1 / 3),
        ("quantity_in_range", 1, "11", 2, 2 / 3),
        ("quantity_in_range", 2, "0", 1, 1 / 3),
        ("voucher_unique", 1, "a", 3, 1.0),
    ],
    diagnostics.orphan_references: [
        ("voucher", "A", 1),
        ("user", "2", 2),
        ("taxonomy", "lost", 2),
    ],
    reconciliation.difference_impact: [("CODE", 2, 1, 3, 2), ("QUANTITY", 1, 0, 0, 0)],
    reconciliation.recheck_logged_differences: [
        ("vouchers", "a", "CODE", march(31, 12), 3, "differs"),
        ("vouchers", "b", "QUANTITY", march(28), 1, "resolved"),
        ("vouchers", "b", "OLD", march(30), 1, "unmapped"),
        ("vouchers", "gone", "CODE", march(30), 1, "unpaired"),
    ],
    reconciliation.reconcile_key_coverage: [
        ("vouchers", "b", 1, 2, "repeated"),
        ("vouchers", "c", 0, 1, "missing_in_source"),
        ("vouchers", "gone", 1, 0, "missing_in_target"),
    ],
    # Bin edges at 10 and 30 give weights of 2/5, 2/5 and 1/5. The only non-NaN March amount falls in the last bin.
    learning.learn_distribution_drift: [(date(2024, 3, 1), 1, math.log(5), True)],
    learning.learn_column_mappings: [
        ("vouchers", "TAXONOMY_ID", "in.group", 3, 3),
        ("taxonomies", "SLUG", None, 1, 0),
    ],
    streams.stream_rule_status: [
        ("T", "min", "X", march(2, 1, 0), False, "3"),
        ("T", "max", "X", march(2, 1, 0), False, "null"),
        ("T", "min", "Y", march(2, 1, 0), False, '"z"'),
    ],
    streams.stream_validate_daily: [
        (date(2024, 1, 5), "amount_in_range", 2, 0, 0, True),
        (date(2024, 1, 5), "channel_in_set", 2, 0, 1, False),
        (date(2024, 1, 5), "user_present", 2, 0, 0, True),
        (date(2024, 3, 1), "amount_in_range", 2, 1, 1, False),
        (date(2024, 3, 1), "channel_in_set", 2, 0, 2, False),
        (date(2024, 3, 1), "user_present", 2, 0, 1, False),
        (None, "amount_in_range", 1, 1, 0, True),
        (None, "channel_in_set", 1, 1, 0, True),
        (None, "user_present", 1, 0, 0, True),
    ],
    streams.stream_duplicate_keys: [(1, 3, march(1), march(2))],
}


def write_tables(spark, folder: str, tables: dict) -> str:
    for table_name, (schema, rows) in tables.items():
        table(spark, schema, rows).coalesce(1).write.parquet(
            table_path(folder, table_name)
        )
    return folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, folder, query):
    assert_rows(query(spark, folder), EXPECTED[query])


def test_daily_reconcile_and_alert_raises_on_failed_reconciliation(spark, tmp_path):
    folder = write_tables(
        spark,
        str(tmp_path),
        TABLES | {"column_mappings": (schemas.MAPPINGS, [("taxonomies",) * 3])},
    )
    with pytest.raises(ReconcileError, match="taxonomies was not reconciled"):
        differences.daily_reconcile_and_alert(spark, folder)

import json
import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from assayline import Log, Reconciler, schemas
from assayline.errors import InvalidMappingsError, NoMappingsError
from assayline.operators import compare
from assayline.operators.compare import (
    AGREEMENT_CLASSES,
    DIFFERENCE_COLUMNS,
    Comparison,
)
from assayline.operators.comparison_reports import (
    summarize_column_agreement,
    estimate_difference_rates,
)
from assayline.operators.freshness import compute_load_latency
from assayline.operators.mappings import ColumnMapping, load_mapping
from assayline.plans.cleaning import repair_copy
from assayline.queries.reconciliation import sampled_reconcile
from assayline.queries.warehouse import Warehouse
from tests import brute_force
from tests.support import assert_rows, lines, table

NOW = datetime(2024, 4, 1, 9)
TARGET_SCHEMA = "object_id string, code string, quantity bigint"
MAPPING = ColumnMapping("vouchers", ("code", "qty"), ("CODE", "QUANTITY"))
MAPPING_ROWS = [("vouchers", "code", "CODE"), ("vouchers", "qty", "QUANTITY")]

DOCUMENTS = [
    '{"_id": {"$oid": "65a000000000000000000001"}, "code": "Abc", "qty": 1, "unmapped": 9}',
    '{"_id": "k2", "code": "Left", "qty": 2}',
    '{"_id": "k3", "qty": 3}',
    '{"_id": "k4", "code": "x", "qty": 4}',
    '{"_id": "K5", "code": "y", "qty": 5}',
    # Synthetic test data: a truncated JSON line.
    '{"_id": "k6", "co',
]
TARGET_ROWS = [
    ("65a000000000000000000001", " ABC ", 1),
    ("k2", "Right", 20),
    ("k2", "Right", 20),
    ("k3", "null", 3),
    ("k4", None, 4),
    ("k5", "z", 6),
]
EXPECTED_DIFFERENCES = [
    ("k2", "Left", "Right", "CODE"),
    ("k2", "2", "20", "QUANTITY"),
    ("k4", "x", "None", "CODE"),
]


def make_reconciler(
    spark, tmp_path, exports: dict, target_df, mapping_rows=MAPPING_ROWS
) -> Reconciler:
    log = Log(spark, str(tmp_path / "log"), schemas.DIFFERENCES)
    mappings_df = table(spark, schemas.MAPPINGS, mapping_rows)

    def read_table(name: str):
        return target_df if name == "copy" else spark.table(name)

    return Reconciler(
        mappings_df, log, lambda name: lines(spark, exports[name]), read_table
    )


def test_run_logs_differences_idempotently(spark, tmp_path):
    reconciler = make_reconciler(
        spark,
        tmp_path,
        {"vouchers": DOCUMENTS},
        table(spark, TARGET_SCHEMA, TARGET_ROWS),
    )
    report = reconciler.run("vouchers", "copy", NOW)
    assert (report.status, report.difference_count, report.unreadable_lines) == (
        "differences",
        3,
        1,
    )
    assert reconciler.run("vouchers", "copy", NOW) == report
    assert_rows(
        reconciler.log.read(),
        [(*difference, NOW, "vouchers") for difference in EXPECTED_DIFFERENCES],
    )


def test_clean_run_writes_nothing(spark, tmp_path):
    reconciler = make_reconciler(
        spark,
        tmp_path,
        {"vouchers": DOCUMENTS[:1]},
        table(spark, TARGET_SCHEMA, TARGET_ROWS),
    )
    assert reconciler.run("vouchers", "copy", NOW).status == "clean"
    assert not list((tmp_path / "log").iterdir())


def test_run_all_isolates_failures_and_resumes_after_restart(spark, tmp_path):
    exports = {"vouchers": DOCUMENTS, "links": DOCUMENTS, "cut": DOCUMENTS[-1:]}
    mapping_rows = [
        *MAPPING_ROWS,
        ("links", "qty", "quantity"),
        ("cut", "qty", "QUANTITY"),
        ("odd", "qty", "COUPON"),
    ]
    reconciler = make_reconciler(
        spark, tmp_path, exports, table(spark, TARGET_SCHEMA, TARGET_ROWS), mapping_rows
    )
    jobs = [
        (name, "copy") for name in ("vouchers", "drafts", "odd", "cut", "links")
    ] + [("links", "no_such_table")]
    reconciler.run_all(jobs[:2], NOW)
    statuses = [report.status for report in reconciler.run_all(jobs, NOW)]
    assert statuses == [
        "differences",
        "no_mappings",
        "bad_mappings",
        "empty_source",
        "differences",
        "error",
    ]
    assert_rows(
        reconciler.log.read().groupBy("source").count(), [("vouchers", 3), ("links", 1)]
    )


@pytest.mark.parametrize(
    ("rows", "error"),
    [
        ([("Vouchers", "a", "A"), ("vouchers", "a", None)], NoMappingsError),
        ([("vouchers", "a", "A"), ("vouchers", "a", "B")], InvalidMappingsError),
        ([("vouchers", "a", "A"), ("vouchers", "b", "a")], InvalidMappingsError),
    ],
)
def test_rejects_missing_or_conflicting_mappings(spark, rows, error):
    with pytest.raises(error):
        load_mapping(table(spark, schemas.MAPPINGS, rows), "vouchers")


def test_incremental_run_processes_only_changes_since_last_completed_run(
    spark, tmp_path
):
    past = NOW - timedelta(days=9)
    tomorrow = NOW + timedelta(days=1)
    update_times = {
        "still": past,
        "edited": NOW + timedelta(hours=1),
        "reloaded": past,
        "on_the_edge": NOW,
    }
    documents = [
        json.dumps(
            {"_id": key, "qty": 1, "updatedAt": {"$date": f"{updated_at.isoformat()}Z"}}
        )
        for key, updated_at in update_times.items()
    ]
    rows = [
        (key, None, 2, tomorrow if key == "reloaded" else past)
        for key in [*update_times, "undated"]
    ]
    target_df = table(spark, f"{TARGET_SCHEMA}, loaded_at timestamp_ntz", rows)
    reconciler = make_reconciler(
        spark,
        tmp_path,
        {"vouchers": [*documents, '{"_id":"undated","qty":1}']},
        target_df,
    )
    finished_runs = Log(spark, str(tmp_path / "finished"), schemas.FINISHED_RUNS)
    for run_time in (NOW, tomorrow, tomorrow):
        reconciler.run_incremental("vouchers", "copy", run_time, finished_runs)
    expected = [(row[0], NOW) for row in rows] + [
        (key, tomorrow) for key in ("edited", "reloaded", "undated")
    ]
    assert_rows(
        reconciler.log.read().select("object_id", "timestamp_checked"), expected
    )
    assert_rows(finished_runs.read().select("timestamp_checked"), [(NOW,), (tomorrow,)])


def test_comparison_with_skewed_keys_matches_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(compare, "_TILE_SIDE", 3)
    rng = random.Random(5)
    keys = [None] * 12 + ["a", "b", "c", "d"]
    codes = [None, "", "null", "x", "X ", "y", "z"]

    def generate_records(names: list[str], count: int) -> list[dict]:
        return [
            dict(zip(names, map(rng.choice, (keys, codes, range(9))), strict=True))
            for _ in range(count)
        ]

    documents = generate_records(["_id", "code", "qty"], 90)
    documents += [{"_id": "unpaired", "qty": 1}] * 1100 + [
        {"_id": "same", "qty": 1}
    ] * 40
    rows = (
        generate_records(["object_id", "code", "quantity"], 80)
        + [{"object_id": "same", "code": None, "quantity": 1}] * 40
    )
    target_df = table(spark, TARGET_SCHEMA, map(dict.values, rows))
    comparison = Comparison.of(
        lines(spark, map(json.dumps, documents)), target_df, MAPPING
    )

    cells = brute_force.paired_cells(
        documents, rows, dict(zip(MAPPING.fields, MAPPING.columns, strict=True))
    )
    differences = {
        cell
        for cell in cells
        if brute_force.classify_agreement(*cell[1:3]) == "different"
    }
    assert_rows(comparison.differences(), differences)
    class_counts = Counter(
        (cell[3], brute_force.classify_agreement(*cell[1:3])) for cell in cells
    )
    assert_rows(
        summarize_column_agreement(comparison).select(
            "target_column", *AGREEMENT_CLASSES
        ),
        [
            (column, *(class_counts[column, name] for name in AGREEMENT_CLASSES))
            for column in MAPPING.columns
        ],
    )
    differing_columns = {
        key: set(columns) for key, columns in comparison.differing_columns().collect()
    }
    assert differing_columns == {
        key: {cell[3] for cell in differences if cell[0] == key} for key, *_ in cells
    }


def test_load_latency_distinguishes_pending_and_loaded_keys(spark):
    def make_document(key: str, seconds: int) -> str:
        updated_at = NOW + timedelta(seconds=seconds)
        return json.dumps(
            {"_id": key, "qty": 1, "at": {"$date": f"{updated_at.isoformat()}Z"}}
        )

    documents = [
        make_document("slow", -50),
        *(make_document(key, 0) for key in ("prompt", "slow", "stale", "lost")),
        "{}",
    ]
    loads = [
        ("prompt", 1, 0),
        ("slow", 1, -5),
        ("slow", 2, 2.5),
        ("slow", 1, 9),
        ("stale", 2, -1),
        (None, 1, 0),
    ]
    rows = [
        (key, None, quantity, NOW + timedelta(seconds=seconds))
        for key, quantity, seconds in loads
    ]
    latency_df = compute_load_latency(
        lines(spark, documents),
        table(spark, f"{TARGET_SCHEMA}, at timestamp_ntz", rows),
        MAPPING,
        "at",
        "at",
    )
    assert_rows(
        latency_df,
        [
            (NOW.date(), 4, 1, 2, 1, 1, 1, 1.25, 2.5),
            (None, 1, 0, 0, 1, 0, 1, None, None),
        ],
    )


def test_repair_updates_only_safely_repairable_differences(spark, tmp_path):
    documents = [
        {"_id": "fix", "code": "new", "qty": None},
        {"_id": "float", "code": "c", "qty": 1.0},
        {"_id": "two", "code": "v1", "qty": 1},
        {"_id": "two", "code": "v2", "qty": 1},
        {"code": "keyless", "qty": 1},
    ]
    rows = [("fix", "old", 5)] * 2 + [
        ("fix", " NEW", None),
        ("float", "c", 1),
        ("two", "v1", 2),
        (None, "k", 1),
    ]
    repair = repair_copy(
        lines(spark, map(json.dumps, documents)),
        table(spark, TARGET_SCHEMA, rows),
        MAPPING,
        str(tmp_path),
    )
    assert_rows(
        repair.table,
        [("fix", "new", None)] * 2 + [rows[2], rows[3], ("two", "v1", 1), rows[5]],
    )
    expected_counts = [
        ("updated", 2),
        ("ambiguous", 2),
        ("cleared", 1),
        ("unconvertible", 1),
    ]
    assert_rows(repair.audit.groupBy("action").count(), expected_counts)


def test_repair_is_idempotent(spark, small_tables, tmp_path):
    warehouse = Warehouse(spark, small_tables)
    export_df = warehouse.lines("vouchers")
    target_df = warehouse.table("vouchers")
    mapping = warehouse.mapping("vouchers")
    first = repair_copy(export_df, target_df, mapping, str(tmp_path / "first"))
    second = repair_copy(export_df, first.table, mapping, str(tmp_path / "second"))
    assert (first.table.dtypes, first.table.count()) == (
        target_df.dtypes,
        target_df.count(),
    )
    assert_rows(second.table, first.table.collect())
    unrepaired_df = first.audit.filter("action IN ('ambiguous', 'unconvertible')")
    assert_rows(
        second.audit.select(*DIFFERENCE_COLUMNS),
        unrepaired_df.select(*DIFFERENCE_COLUMNS).collect(),
    )


def test_sampled_difference_rates_approximate_population_rates(spark, medium_tables):
    warehouse = Warehouse(spark, medium_tables)
    population_df = estimate_difference_rates(
        warehouse.lines("vouchers"),
        warehouse.table("vouchers"),
        warehouse.mapping("vouchers"),
        1.0,
    )
    baseline = {row.target_column: row for row in population_df.collect()}
    estimates = sampled_reconcile(spark, medium_tables).collect()
    assert len(estimates) == len(baseline)
    for row in estimates:
        key_count = baseline[row.target_column].sampled_keys
        rate = baseline[row.target_column].rate_estimate
        assert abs(row.sampled_keys - key_count / 10) <= 1.5 * math.sqrt(key_count) + 1
        margin = (
            5 * math.sqrt(rate * (1 - rate) / row.sampled_keys) + 3 / row.sampled_keys
        )
        assert abs(row.rate_estimate - rate) <= margin
    assert_rows(sampled_reconcile(spark, medium_tables), estimates)

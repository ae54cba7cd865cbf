import json
import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest

from assayline import Log, schemas
from assayline.operators import run_history
from assayline.plans.flattening import backfill_history, flatten_run
from tests.support import assert_rows, measure_shuffle_rows, table

NOON = datetime(2024, 1, 2, 12)


def result(success, check="expect_a", **kwargs) -> dict:
    return {
        "success": success,
        "expectation_config": {"expectation_type": check, "kwargs": kwargs},
    }


def record(
    run_time: str,
    results: list | None,
    run_name: str = "daily",
    payload: str | None = None,
) -> tuple:
    run_id = {"run_name": run_name, "run_time": run_time}
    return (
        "T",
        True,
        json.dumps(run_id),
        payload or json.dumps([{"meta": {"run_id": run_id}, "results": results}]),
    )


def make_raw_log(spark, *records):
    return table(spark, schemas.COMBINED_RAW_RUNS, records)


def test_flatten_run_uses_defaults_for_missing_fields(spark, tmp_path):
    complete = result(True, value=4.0, batch_id="b", column="é") | {
        "result": {"observed_value": "4"}
    }
    # Synthetic test data: results with deliberately invalid types.
    malformed = [7, {"success": "yes", "expectation_config": "none", "result": [1]}]
    latest = record("2024-01-02T09:00:00-03:00", [complete, {}, *malformed])
    raw_df = make_raw_log(
        spark,
        record("2024-01-02T11:00:00+00:00", [result(False)]),
        latest,
        latest,
        record("never", [complete]),
    )
    clean_log = Log(spark, str(tmp_path), schemas.CLEAN_RESULTS)
    assert flatten_run(raw_df.drop("table_name"), clean_log) == 4
    expected = [("expect_a", NOON, '{"column":"é","value":4}', '"4"', True)] + [
        (None, NOON, "{}", "null", False)
    ] * 3
    assert_rows(clean_log.read(), expected)
    assert flatten_run(raw_df, clean_log, "first") == 1


def test_malformed_records_count_as_runs_without_results(spark):
    # Synthetic test data: payloads that are deliberately truncated, have trailing garbage, or are not arrays.
    payloads = ['[{"results": [{}', '[{"results": [{}]}] x', '{"results": [{}]}', "[]"]
    raw_df = make_raw_log(
        spark,
        *(
            record("2024-01-02T12:00:00Z", None, str(n), payload)
            for n, payload in enumerate(payloads)
        ),
    )
    stats_df = run_history.compute_run_statistics(raw_df)
    assert_rows(
        stats_df.select("evaluated", "success_percent", "success"),
        [(0, None, True)] * 4,
    )


def test_backfill_adds_late_runs_without_duplicates(spark, tmp_path):
    old = record("2024-01-01T00:00:00Z", [result(True)] * 2)
    new = record("2024-02-01T00:00:00Z", [result(False)])
    history = Log(spark, str(tmp_path), schemas.RESULT_HISTORY)
    batches = [new], [old, old, new], [old, new]
    assert [
        backfill_history(make_raw_log(spark, *records), history) for records in batches
    ] == [1, 2, 0]
    assert history.read().count() == 3


def test_single_table_history_is_tracked_across_range_partitions(spark, as_if_large):
    rng = random.Random(6)
    history = [
        (
            NOON + timedelta(hours=n // 3),
            f"{n:03}",
            rng.random() < 0.4,
            rng.choice([1, 1, 2, None]),
        )
        for n in range(200)
    ]
    records = [
        record(
            f"{run_time.isoformat()}Z",
            [result(True, limit=limit), result(passed, limit=3)] if limit else [],
            run_name,
        )
        for run_time, run_name, passed, limit in history
    ]
    raw_df = make_raw_log(spark, *records, *records[:20])

    outcomes = [(run_time, passed) for run_time, _, passed, limit in history if limit]
    streaks = [
        0 if passed else len(list(runs))
        for passed, runs in groupby(passed for _, passed in outcomes)
    ]
    last_failure = max(run_time for run_time, passed in outcomes if not passed)
    expected = (
        len(outcomes),
        sum(streaks),
        len(streaks) - 1,
        max(streaks),
        streaks[-1],
        last_failure,
    )
    assert_rows(
        run_history.rule_stability(raw_df), [("T", "expect_a", "NONE", *expected)]
    )

    configs = [
        (row[2], limit and f'{{"limit":{limit}}}')
        for row, (*_, limit) in zip(records, history, strict=True)
    ]
    changes = [
        (run_id, before, after)
        for (_, before), (run_id, after) in pairwise(configs)
        if before != after
    ]
    assert_rows(
        run_history.suite_changes(raw_df).select(
            "run_id", "config_before", "config_after"
        ),
        changes,
    )


def generate_edge_case_history() -> tuple[list[tuple], dict]:
    """Return raw records in random order, plus their (rule, success, config) results keyed by table and run.

    The synthetic data covers tied timestamps, null table names, null expectation types,
    and duplicate run IDs with different payloads.
    """
    rng = random.Random(8)
    run_times = [
        datetime.min,
        *(NOON + timedelta(hours=n) for n in range(400)),
        datetime.max,
    ]
    pass_rates = {
        ("a", "x"): 0.6,
        ("a", None): 0.01,
        ("b", "x"): 0,
        ("c", "x"): 1,
        (None, "x"): 0,
    }
    records, history = [], {}
    for table_name in rng.choices(
        ["long", "short", "LONG", None], weights=[14, 1, 2, 3], k=1200
    ):
        run_time = rng.choice(run_times)
        rule_results = [
            (check, column, rng.random() < rate, 1 if rng.random() < 0.9 else 2)
            for (check, column), rate in pass_rates.items()
            if rng.random() < 0.9
        ]
        rule_results = rule_results if rng.random() < 0.9 else []
        results = [
            result(passed, check, column=column, limit=limit)
            for check, column, passed, limit in rule_results
        ]
        _, status, run_id, payload = record(
            f"{run_time.isoformat()}Z", results, rng.choice("pq")
        )
        records += [(table_name, status, run_id, payload)] * rng.choice([1, 1, 2])
        history.setdefault(table_name, {}).setdefault((run_time, run_id), []).extend(
            (
                (check, column or "NONE"),
                passed,
                f'{{"column":{json.dumps(column)},"limit":{limit}}}',
            )
            for check, column, passed, limit in rule_results
            if check
        )
    return [
        *records,
        ("long", None, None, None),
        record("never", [result(False)]),
    ], history


def make_uniform_log(spark):
    """Build a raw log of 300 runs with the same 20 rules (6,000 results). One rule fails in every run."""
    results = [result(n > 0, column=f"c{n}") for n in range(20)]
    return make_raw_log(
        spark,
        *(
            record(f"{(NOON + timedelta(hours=n)).isoformat()}Z", results)
            for n in range(300)
        ),
    )


def test_rule_stability_handles_edge_cases(spark, as_if_large):
    records, history = generate_edge_case_history()
    outcomes_by_rule = {}
    for table_name, runs in history.items():
        for (run_time, _), results in sorted(runs.items()):
            for rule in {rule for rule, _, _ in results}:
                failed = any(
                    result_rule == rule and not passed
                    for result_rule, passed, _ in results
                )
                outcomes_by_rule.setdefault((table_name, *rule), []).append(
                    (run_time, failed)
                )
    expected = []
    for rule, outcomes in outcomes_by_rule.items():
        streaks = [sum(group) for _, group in groupby(failed for _, failed in outcomes)]
        last_failure = max(
            (run_time for run_time, failed in outcomes if failed), default=None
        )
        expected.append(
            (
                *rule,
                len(outcomes),
                sum(streaks),
                len(streaks) - 1,
                max(streaks),
                streaks[-1],
                last_failure,
            )
        )
    assert_rows(run_history.rule_stability(make_raw_log(spark, *records)), expected)


def test_suite_changes_handles_edge_cases(spark, as_if_large):
    records, history = generate_edge_case_history()
    expected = []
    for table_name in history.keys() - {None}:
        suites = [
            (
                run,
                {
                    rule: min(
                        config
                        for result_rule, _, config in results
                        if result_rule == rule
                    )
                    for rule, _, _ in results
                },
            )
            for run, results in sorted(history[table_name].items())
        ]
        for (_, before), ((run_time, run_id), after) in pairwise(suites):
            for rule in {rule for rule, _ in before.items() ^ after.items()}:
                change = (
                    "added"
                    if rule not in before
                    else "removed" if rule not in after else "changed"
                )
                expected.append(
                    (
                        table_name,
                        run_id,
                        *rule,
                        run_time,
                        change,
                        before.get(rule),
                        after.get(rule),
                    )
                )
    assert_rows(run_history.suite_changes(make_raw_log(spark, *records)), expected)


@pytest.mark.parametrize(
    "report", [run_history.suite_changes, run_history.rule_stability]
)
def test_report_is_empty_when_log_has_no_results(spark, report):
    for records in (
        [],
        [record("never", [result(False)])],
        [record("2024-01-02T12:00:00Z", None)],
    ):
        assert_rows(report(make_raw_log(spark, *records)), [])


@pytest.mark.parametrize(
    "report", [run_history.suite_changes, run_history.rule_stability]
)
def test_results_are_shuffled_only_once(spark, as_if_large, report):
    largest, *others = measure_shuffle_rows(
        spark, lambda: report(make_uniform_log(spark))
    )
    assert 6000 <= largest <= 6300
    assert sum(others) < 1000


@pytest.mark.parametrize(
    "report", [run_history.suite_changes, run_history.rule_stability]
)
def test_records_are_deduplicated_before_shuffle(spark, as_if_large, report):
    earlier = record("2024-01-01T00:00:00Z", [result(True, limit=1)])
    later = record("2024-01-02T00:00:00Z", [result(False, limit=2)])
    raw_df = make_raw_log(spark, earlier, *[later] * 1000)
    assert max(measure_shuffle_rows(spark, lambda: report(raw_df))) < 500
    assert_rows(report(raw_df), report(make_raw_log(spark, earlier, later)).collect())

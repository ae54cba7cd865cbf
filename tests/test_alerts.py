from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest

from assayline import Log, Reconciler, raise_alerts, run_day, schemas
from assayline.operators.difference_history import summarize_difference_causes
from assayline.plans.alerting import watch
from tests.support import assert_rows, lines, measure_shuffle_rows, table


def make_difference_rows(source: str, run_time: datetime, count: int) -> list[tuple]:
    return [("k", "a", "b", "CODE", run_time, source)] * count


LOG = [
    *make_difference_rows("vouchers", datetime(2024, 1, 2, 9, 30), 2),
    *make_difference_rows("vouchers", datetime(2024, 1, 4, 9), 3),
    *make_difference_rows("Vouchers", datetime(2024, 1, 5, 9), 1),
]


@pytest.mark.parametrize(
    ("day", "fires"), [(1, True), (2, True), (3, True), (4, False)]
)
def test_alerts_use_inclusive_window_and_report_latest_run(spark, tmp_path, day, fires):
    differences_df = table(spark, schemas.DIFFERENCES, LOG)
    outbox = Log(spark, str(tmp_path), schemas.ALERTS)
    window = datetime(2024, 1, day, 9, 30), datetime(2024, 1, day + 1, 9, 30)
    for _ in range(2):
        raise_alerts(
            differences_df, outbox, *window, "team@example.com", source="vouchers"
        )
    alerts_df = outbox.read().select(
        "source", "difference_count", "subject", "recipient"
    )
    assert_rows(
        alerts_df, [("vouchers", 3, "DQ issues", "team@example.com")] if fires else []
    )
    assert len(outbox.batches()) == fires


def test_daily_run_is_idempotent_and_recorded_only_after_alerts_are_written(
    spark, tmp_path, monkeypatch
):
    difference_log = Log(spark, str(tmp_path / "log"), schemas.DIFFERENCES)
    evaluations = Log(spark, str(tmp_path / "evaluations"), schemas.ALERT_EVALUATIONS)
    outbox = Log(spark, str(tmp_path / "alerts"), schemas.ALERTS)
    reconciler = Reconciler(
        table(spark, schemas.MAPPINGS, [("c", "n", "N")]),
        difference_log,
        lambda _: lines(spark, ['{"_id":"k","n":1}']),
        lambda _: table(spark, "object_id string, n int", [("k", 2)]),
    )
    watch(evaluations, "c", datetime(2024, 3, 31))

    def run():
        tokyo = ZoneInfo("Asia/Tokyo")
        return run_day(
            date(2024, 4, 1),
            reconciler,
            [("c", "t")],
            evaluations,
            outbox,
            "team@example.com",
            tokyo,
        )

    def fail_append(*_):
        raise OSError("the alert table is unreachable")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(outbox, "append", fail_append)
        run()
    assert evaluations.read().count() == 1

    for _ in range(2):
        assert_rows(
            run().sources.select("source", "window_start", "fired"),
            [("c", datetime(2024, 3, 31), True)],
        )
    assert [log.read().count() for log in (difference_log, outbox, evaluations)] == [
        1,
        1,
        2,
    ]
    assert outbox.read().first().scheduled_time == datetime(2024, 4, 1, 0, 30)


def test_classifies_difference_causes(spark):
    expected_causes = {
        (" NaN", "1"): "source_missing",
        ("1", ""): "target_missing",
        ("010.50", "10.5"): "same_number",
        ("-0.0", "0"): "same_number",
        ("1" * 50, "1" * 50 + ".000"): "same_number",
        ("100", "1"): "truncated",
        ("-1", "1"): "other",
        ("1" * 50 + "1", "1" * 50 + "2"): "other",
        ("A　b\tc", "abc"): "spacing",
    }
    rows = [
        ("k", *values, str(i), datetime(2024, 1, 1), "s")
        for i, values in enumerate(expected_causes)
    ]
    summary_df = summarize_difference_causes(
        table(spark, schemas.DIFFERENCES, rows)
    ).select("column_difference", "cause")
    assert_rows(
        summary_df,
        [(str(i), cause) for i, cause in enumerate(expected_causes.values())],
    )


def test_cause_summary_counts_distinct_rows_with_duplicates_and_nulls(
    spark, as_if_large
):
    first_run = datetime(2024, 1, 1)
    second_run = datetime(2024, 1, 2)
    # Synthetic test data: rows that are duplicated, differ only in case, or have a null timestamp, key, value or name.
    rows = [
        *[
            ("k", "ab", "a", "C", run_time, "s")
            for run_time in (first_run, first_run, second_run, second_run, None, None)
        ],
        ("k", "AB", "a", "C", first_run, "s"),
        (None, "ab", "a", "C", first_run, "s"),
        ("k", None, "a", "C", first_run, "s"),
        ("k", "a", None, "C", first_run, "s"),
        ("j", "x", "y", "C", None, "s"),
        *[(None,) * 6] * 2,
    ]
    expected = [
        ("s", "C", "truncated", 5, 1, 5 / 8),
        ("s", "C", "other", 3, 2, 3 / 8),
        (None, None, "other", 1, 0, 1.0),
    ]
    assert_rows(
        summarize_difference_causes(table(spark, schemas.DIFFERENCES, rows)), expected
    )
    assert_rows(summarize_difference_causes(table(spark, schemas.DIFFERENCES, [])), [])


def test_deduplication_key_includes_extra_log_columns(spark):
    rows = [
        ("k", "x", "y", "C", datetime(2024, 1, 1), "s", job_id) for job_id in (1, 1, 2)
    ]
    summary_df = summarize_difference_causes(
        table(spark, f"{schemas.DIFFERENCES}, `job.id` int", rows)
    )
    assert_rows(summary_df, [("s", "C", "other", 2, 1, 1.0)])


def test_recurring_difference_aggregates_to_one_row_after_first_shuffle(
    spark, as_if_large
):
    rows = [
        (str(key), "x", "y", "C", datetime(2024, 1, day), "s")
        for day in range(1, 31)
        for key in range(200)
    ]
    largest_shuffle, *other_shuffles = measure_shuffle_rows(
        spark,
        lambda: summarize_difference_causes(table(spark, schemas.DIFFERENCES, rows)),
    )
    assert largest_shuffle == 6000
    assert sum(other_shuffles) < 300


def test_heavily_duplicated_difference_is_aggregated_before_shuffle(spark, as_if_large):
    rows = [("k", "x", "y", "C", datetime(2024, 1, day), "s") for day in (1, 2)]
    duplicates_df = (
        spark.range(50_000)
        .crossJoin(table(spark, schemas.DIFFERENCES, rows[:1]))
        .drop("id")
    )
    differences_df = duplicates_df.union(table(spark, schemas.DIFFERENCES, rows))
    assert (
        max(
            measure_shuffle_rows(
                spark, lambda: summarize_difference_causes(differences_df)
            )
        )
        < 500
    )
    assert_rows(
        summarize_difference_causes(differences_df), [("s", "C", "other", 2, 1, 1.0)]
    )

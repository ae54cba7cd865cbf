"""Test that approximate and learned results stay within their documented error bounds."""

import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from assayline.operators.learning import propose_mappings
from assayline.queries import estimates, learning
from assayline.queries.shared_sql import REDEMPTIONS, RUN_CTES
from tests.support import assert_rows, connect_duckdb, lines, table


@pytest.fixture(scope="module")
def exact(medium_tables):
    connection = connect_duckdb(medium_tables)
    return lambda sql: connection.execute(sql).fetchall()


def sorted_values(exact, column: str, condition: str = "true") -> list[float]:
    sql = f"SELECT {column}::DOUBLE FROM {REDEMPTIONS} WHERE {column} IS NOT NULL AND {condition} ORDER BY 1"
    return [value for (value,) in exact(sql)]


def is_near(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_cardinality(spark, medium_tables, exact):
    rows = estimates.approx_cardinality(spark, medium_tables).collect()
    assert len(rows) == len(exact("DESCRIBE redemptions"))
    for name, value_count, estimate, proportion in rows:
        [(non_null_count, distinct_count)] = exact(
            f"SELECT count({name}), count(DISTINCT {name}) FROM {REDEMPTIONS}"
        )
        assert (value_count, proportion) == (non_null_count, estimate / non_null_count)
        assert is_near(estimate, distinct_count)
        assert estimate <= non_null_count


def test_quantiles(spark, medium_tables, exact):
    rows = estimates.approx_quantiles(spark, medium_tables).collect()
    assert len(rows) == 20
    for name, quantile, value_count, estimate in rows:
        values = sorted_values(exact, name)
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * len(values) + 1
        assert value_count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_frequent_values(spark, medium_tables, exact):
    rows = estimates.approx_frequent_values(spark, medium_tables).collect()
    for name in ("VOUCHER_ID", "USER_ID", "TENANT_ID", "DETAILS"):
        counts = Counter(
            value
            for (value,) in exact(f"SELECT {name}::VARCHAR FROM redemptions")
            if value is not None
        )
        total = counts.total()
        reported = {row.frequent_value: row for row in rows if row.column_name == name}
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(reported)
        for value, row in reported.items():
            assert row.value_count == total
            assert counts[value] >= 0.005 * total
            assert abs(row.frequency_estimate - counts[value]) <= 0.005 * total


def test_affected_objects(spark, medium_tables, exact):
    expected = exact("""
        SELECT source, day, count(*) FILTER (logged = day), count(DISTINCT object_id) FILTER (logged = day),
            count(DISTINCT object_id) FILTER (logged >= day - 6), count(DISTINCT object_id)
        FROM (SELECT DISTINCT source, timestamp_checked::DATE AS day FROM difference_log)
        JOIN (SELECT *, timestamp_checked::DATE AS logged FROM difference_log) USING (source)
        WHERE logged <= day GROUP BY source, day""")
    actual = sorted(estimates.approx_affected_objects(spark, medium_tables).collect())
    for row, expected_row in zip(actual, sorted(expected), strict=True):
        assert row[:3] == expected_row[:3]
        assert all(map(is_near, row[3:], expected_row[3:]))


def test_learned_bounds_trim_tails_and_are_evaluated_on_holdout(
    spark, medium_tables, exact
):
    rows = learning.learn_rules(spark, medium_tables).collect()
    assert len(rows) == 7
    for name, baseline_count, test_count, low, high, unexpected_count, passed in rows:
        baseline = sorted_values(exact, name, "redeemed_at < '2024-03-01'")
        holdout = sorted_values(exact, name, "redeemed_at >= '2024-03-01'")
        size = len(baseline)
        assert (baseline_count, test_count) == (size, len(holdout))
        assert (
            max(bisect_left(baseline, low), size - bisect_right(baseline, high))
            <= 0.01 * size
        )
        assert (
            min(bisect_right(baseline, low), size - bisect_left(baseline, high))
            >= 0.005 * size
        )
        assert unexpected_count == sum(not low <= value <= high for value in holdout)
        assert passed == (100 * unexpected_count <= 3 * len(holdout))


def test_forecast_beats_naive_baseline_and_is_deterministic(
    spark, medium_tables, exact
):
    naive = exact(f"""
        WITH {RUN_CTES}, observed AS (
            SELECT table_name, run_id, run_time, max(TRY_CAST(observed_value AS DOUBLE)) AS size FROM results
            WHERE expectation_type = 'expect_table_row_count_to_be_between' GROUP BY ALL HAVING size > 0)
        SELECT table_name, run_id, run_time, training_runs, size, abs(last_size - size) / size FROM observed
        JOIN (SELECT table_name, count(*) AS training_runs, arg_max(size, run_time) AS last_size FROM observed
            WHERE run_time < '2024-03-01' GROUP BY ALL) USING (table_name)
        WHERE run_time >= '2024-03-01' AND training_runs >= 5""")
    rows = learning.learn_row_count_forecast(spark, medium_tables).collect()
    assert_rows([row[:5] for row in rows], [row[:5] for row in naive])
    error = statistics.median(
        abs(row.expected - row.observed) / row.observed for row in rows
    )
    assert error < statistics.median(row[5] for row in naive)
    assert all(
        row.is_anomaly == (abs(row.observed - row.expected) > row.expected / 4)
        for row in rows
    )
    assert sorted(
        learning.learn_row_count_forecast(spark, medium_tables).collect()
    ) == sorted(rows)


def test_fully_mapped_table_gets_no_proposals(spark):
    assert propose_mappings(
        lines(spark, ['{"_id":"k"}']), table(spark, "object_id string", [("k",)]), []
    ).isEmpty()

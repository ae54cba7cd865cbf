"""Tests for operators that distribute long sequences and hot keys across tasks, and for the main physical plans."""

import random
import re
from collections import Counter
from datetime import datetime
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from assayline import Check, evaluate
from assayline.operators.alerts import get_alerts_in_window
from assayline.operators.lookup import BROADCAST_THRESHOLD_KEY, LookupTable
from assayline.operators.ordering import (
    find_order_violations,
    compute_order_statistics,
    with_running_totals,
)
from assayline.operators.run_records import select_runs
from assayline.queries.diagnostics import increasing_per_key
from assayline.queries.reconciliation import reconcile_column_agreement
from assayline.queries.row_checks import check_monotonic
from assayline.queries.run_logs import rule_stability
from assayline.queries.table_checks import check_median, check_most_common_value
from assayline.queries.warehouse import REDEMPTION_CHECKS, Warehouse
from assayline.session import settings
from assayline.sources.tables import spread
from tests.support import assert_rows, table


def get_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def get_final_plan(df, capsys) -> str:
    df.collect()
    return get_plan(df, capsys).partition("== Initial Plan ==")[0]


def generate_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(3)
    keys = rng.choices(["hot", "cold", None], weights=[8, 1, 1], k=count)
    return [
        (
            key,
            rng.choice([None, 7, 7, rng.randrange(99)]),
            rng.choice([None, *range(9)]),
        )
        for key in keys
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["-1", "1000000"], ids=["salted", "broadcast"])
def test_lookup_join_matches_null_safe_join(spark, how, limit):
    df = table(
        spark, "key string, a int, b int", generate_skewed_rows(300)
    ).repartition(5)
    lookup_df = table(
        spark, "key string, label string", [("hot", "h"), (None, "n"), ("unused", "u")]
    )
    expected_df = df.join(
        lookup_df.toDF("other", "label"), F.col("key").eqNullSafe(F.col("other")), how
    ).drop("other")
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert_rows(
            LookupTable(lookup_df, ["key"]).join(df, how), expected_df.collect()
        )


def test_large_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_id = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    df = spark.range(64_000, numPartitions=64).withColumn("id", skewed_id)
    joined_df = LookupTable(spark.range(64_000), ["id"]).join(df)
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) < 16_000


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    rows = [
        (key, position, amount or 0)
        for position, (key, amount, _) in enumerate(generate_skewed_rows(400))
    ]
    totals_df = with_running_totals(
        table(spark, "key string, place int, n int", rows),
        ["key"],
        ["place"],
        total=F.col("n"),
    )
    expected = []
    for key in ("hot", "cold", None):
        group = [row for row in rows if row[0] == key]
        expected += [
            (*row, total)
            for row, total in zip(
                group, accumulate(row[2] for row in group), strict=True
            )
        ]
    assert_rows(totals_df, expected)


def test_order_statistics_are_exact(spark, as_if_large):
    rows = [*generate_skewed_rows(500), ("blank", None, None)]
    positions = [
        lambda count, step=step: F.floor((count - 1) * step / 7) for step in range(8)
    ]
    actual_df = compute_order_statistics(
        table(spark, "key string, n int, other int", rows),
        ["key"],
        F.col("n"),
        positions,
    )
    expected = []
    for key, row_count in Counter(row[0] for row in rows).items():
        values = sorted(row[1] for row in rows if row[0] == key and row[1] is not None)
        quantiles = [
            values[(len(values) - 1) * step // 7] if values else None
            for step in range(8)
        ]
        expected.append((key, row_count, len(values), quantiles))
    assert_rows(actual_df, expected)


@pytest.mark.parametrize("direction", [1, -1])
def test_finds_order_violations_within_and_across_range_partitions(
    spark, as_if_large, direction
):
    rows = generate_skewed_rows(300) + [("hot", 7, 3)] * 200
    df = table(spark, "key string, at int, n int", rows).repartition(6)
    with settings(spark, {"spark.sql.shuffle.partitions": "60"}):
        violations_df = find_order_violations(
            df,
            ["key"],
            F.col("at"),
            F.col("n"),
            direction < 0,
            lambda a, b: F.abs(a - b),
        )
        actual = violations_df.collect()
    expected = []
    for key, row_count in Counter(row[0] for row in rows).items():
        sequence = sorted(
            (at, n * direction)
            for row_key, at, n in rows
            if row_key == key and None not in (at, n)
        )
        steps = [
            (current[0], previous[1] - current[1])
            for previous, current in pairwise(sequence)
        ]
        positions, deltas = zip(*(step for step in steps if step[1] > 0), strict=True)
        tie_count = sum(delta == 0 for _, delta in steps)
        expected.append(
            (
                key,
                row_count,
                len(sequence),
                len(deltas),
                tie_count,
                min(positions),
                max(deltas),
            )
        )
    assert_rows(actual, expected)


@pytest.mark.parametrize(
    "query",
    [check_median, increasing_per_key, rule_stability, reconcile_column_agreement],
)
def test_results_are_recomputed_after_shuffle_output_loss(
    spark, medium_tables, as_if_large, query
):
    result_df = query(spark, medium_tables)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert expected
    assert_rows(result_df, expected)


def test_row_checks_and_statistics_share_one_pruned_scan(spark, small_tables, capsys):
    checks = REDEMPTION_CHECKS | {
        "mean": Check("expect_column_mean_to_be_between", "amount", 20, 80)
    }
    plan = get_plan(
        evaluate(Warehouse(spark, small_tables).table("redemptions"), checks), capsys
    )
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<user_id:bigint,channel:string,amount:double>" in plan
    assert "hashpartitioning" not in plan


def test_column_type_determines_whether_regex_runs_per_distinct_value(spark, capsys):
    df = spark.range(3000).selectExpr(
        "string(id div 1000) AS code", "date_from_unix_date(int(id div 1000)) AS day"
    )
    for name, is_preaggregated in [("code", False), ("day", True)]:
        result_df = evaluate(
            df, {1: Check("expect_column_values_to_match_regex", name, "1$")}
        )
        assert ("hashpartitioning" in get_plan(result_df, capsys)) == is_preaggregated
        assert result_df.first().unexpected_count == 2000


def test_frequency_checks_share_one_value_count_aggregation(
    spark, small_tables, capsys
):
    checks = {
        1: Check("expect_column_values_to_be_unique", "voucher_id"),
        2: Check("expect_column_most_common_value_to_be_in_set", "country", ["US"]),
        3: Check("expect_column_distinct_values_to_be_in_set", "channel", ["web"]),
        4: Check(
            "expect_column_values_to_match_strftime_format", "settled_on", "%Y-%m-%d"
        ),
    }
    plan = get_final_plan(
        evaluate(Warehouse(spark, small_tables).table("redemptions"), checks), capsys
    )
    assert plan.count("FileScan") == 1


def test_monotonicity_checks_share_one_full_shuffle(spark, small_tables, capsys):
    plan = get_plan(check_monotonic(spark, small_tables), capsys)
    # The other exchanges follow the first aggregate and shuffle only one row per range partition.
    pre_aggregate_plan = plan.rpartition("Aggregate")[2]
    assert plan.count("FileScan") == pre_aggregate_plan.count("Exchange") == 1


def test_most_common_value_check_does_not_rescan_input(spark, small_tables, capsys):
    assert "FileScan" not in get_plan(
        check_most_common_value(spark, small_tables), capsys
    )


def test_alert_window_start_filter_is_pushed_down(spark, small_tables, capsys):
    log_df = Warehouse(spark, small_tables).table("difference_log")
    get_alerts_in_window(log_df, datetime(2024, 3, 29), datetime(2024, 3, 30)).explain(
        "formatted"
    )
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(timestamp_checked,2024-03-29",
        capsys.readouterr().out,
    )


def test_select_runs_filters_records_before_sort_or_shuffle(
    spark, small_tables, capsys
):
    plan = get_plan(
        select_runs(Warehouse(spark, small_tables).table("validation_raw"), "latest"),
        capsys,
    )
    pre_join_plan = plan.partition("BroadcastHashJoin")[2]
    assert "FileScan" in pre_join_plan
    assert not re.search("Sort|Exchange hash", pre_join_plan)


def test_uniqueness_checks_share_one_shuffle_of_partial_counts(
    spark, small_tables, capsys
):
    checks = {
        name: Check("expect_column_values_to_be_unique", name)
        for name in ("voucher_id", "user_id", "amount")
    }
    plan = get_plan(
        evaluate(Warehouse(spark, small_tables).table("redemptions"), checks), capsys
    )
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_comparison_shuffles_only_candidate_keys_and_joins_them_once(
    spark, small_tables, capsys
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_plan(
            Warehouse(spark, small_tables).comparison("vouchers").differences(), capsys
        )
    operators = re.findall(r"\w+Join|Exchange hashpartitioning", plan)
    assert operators == [
        "SortMergeJoin",
        *["Exchange hashpartitioning", "BroadcastHashJoin"] * 2,
    ]
    assert "Python" not in plan


def test_spread_skips_repartition_when_input_has_enough_files(spark, tmp_path):
    spark.range(
        1000, numPartitions=spark.sparkContext.defaultParallelism
    ).write.parquet(str(tmp_path / "many"))
    df = spark.read.parquet(str(tmp_path / "many"))
    assert spread(df) is df

"""Checks on column statistics, table shape and schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from assayline.checks import Check
from assayline.checks.fields import NUMBER, Bounds, CheckedTable
from assayline.operators.evaluate import evaluate, observed_double
from assayline.operators.profile import most_common_values
from assayline.queries.warehouse import CHANNELS, Warehouse, union_all
from assayline.session import materialize
from assayline.sources.tables import create_literal_df

_CURRENCIES = ["BRL", "EUR", "JPY", "MXN", "USD"]
_TAXONOMY_COLUMNS = (
    "OBJECT_ID PARENT_ID TITLE SLUG SORT_RANK WEIGHT VALID_FROM STYLE LOADED_AT".split()
)
_QUANTILE_RANGES = {
    0.0: [None, 5],
    0.25: [10, 25],
    0.5: [20, 40],
    0.75: [35, None],
    1.0: [100, None],
}


def _run_checks(spark: SparkSession, folder: str, **suites: list[Check]) -> DataFrame:
    return Warehouse(spark, folder).run_checks(suites)


def _value_count() -> Column:
    return (F.col("element_count") - F.col("missing_count")).alias("value_count")


def _detail_column(name: str) -> Column:
    return F.col("details")[name].alias(name)


def _observed_number() -> Column:
    return observed_double().alias("observed_value")


def _observed_string() -> Column:
    return F.parse_json("observed_value").cast("string")


def check_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Check the minimum or maximum of numeric and date columns."""
    checks = {
        1: Check("expect_column_min_to_be_between", "amount", 0),
        2: Check("expect_column_max_to_be_between", "quantity", 1, 100),
        3: Check(
            "expect_column_min_to_be_between", "platform_share", 5, strict_min=True
        ),
        4: Check("expect_column_max_to_be_between", "billed", 100, 1_000_000),
        5: Check(
            "expect_column_max_to_be_between", "redeemed_at", "2024-03-30", "2024-03-31"
        ),
        6: Check("expect_column_min_to_be_between", "settled_on", "2024-01-01"),
    }
    table = CheckedTable(Warehouse(spark, folder).table("redemptions"))
    numeric_check_ids = [
        check_id
        for check_id, check in checks.items()
        if table.field(check.arguments[0]).family == NUMBER
    ]
    is_numeric = F.col("check_id").isin(numeric_check_ids)
    return evaluate(table.frame, checks).select(
        "check_id",
        F.when(is_numeric, observed_double()).alias("observed_number"),
        F.when(~is_numeric, _observed_string()).alias("observed_text"),
        "success",
    )


def check_sum_mean_stdev(spark: SparkSession, folder: str) -> DataFrame:
    """Check column sums, means and sample standard deviations."""
    checks = [
        Check("expect_column_sum_to_be_between", "billed", 0, strict_min=True),
        Check("expect_column_sum_to_be_between", "quantity", 0, 1000),
        Check("expect_column_mean_to_be_between", "amount", 20, 80),
        Check("expect_column_mean_to_be_between", "settled", 0, 20),
        Check("expect_column_stdev_to_be_between", "amount", 1, 25),
        Check("expect_column_stdev_to_be_between", "platform_share", 3, 5),
    ]
    return _run_checks(spark, folder, redemptions=checks).select(
        "check_id", _observed_number(), "success"
    )


def check_median(spark: SparkSession, folder: str) -> DataFrame:
    """Check exact medians, including those of high-cardinality columns."""
    checks = [
        Check("expect_column_median_to_be_between", "amount", 20, 40),
        Check("expect_column_median_to_be_between", "quantity", 1, strict_min=True),
        Check("expect_column_median_to_be_between", "billed", max_value=25),
        Check("expect_column_median_to_be_between", "quota_left", 0),
    ]
    return _run_checks(spark, folder, redemptions=checks).select(
        "check_id", _value_count(), _observed_number(), "success"
    )


def check_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Check exact quantiles of three columns, returning one row per column and quantile.

    A column passes if all of its quantiles are in range.
    """
    ranges = {
        "quantiles": list(_QUANTILE_RANGES),
        "value_ranges": list(_QUANTILE_RANGES.values()),
    }
    checks = {
        column: Check("expect_column_quantile_values_to_be_between", column, ranges)
        for column in ("AMOUNT", "BILLED", "QUANTITY")
    }
    quantile_structs = []
    for index, (quantile, bounds) in enumerate(_QUANTILE_RANGES.items()):
        value = observed_double(f"$.values[{index}]")
        quantile_structs.append(
            F.struct(
                F.lit(quantile),
                value,
                Bounds(NUMBER, *bounds).hold(value, DoubleType()),
            )
        )
    return evaluate(Warehouse(spark, folder).table("redemptions"), checks).select(
        F.col("check_id").alias("column_name"),
        F.inline(F.array(*quantile_structs)).alias(
            "quantile", "observed_value", "in_range"
        ),
        "success",
    )


def check_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Check the exact count or proportion of distinct values in a column."""
    checks = [
        Check("expect_column_unique_value_count_to_be_between", "channel", 1, 4),
        Check("expect_column_unique_value_count_to_be_between", "tenant_id", 10, 400),
        Check("expect_column_unique_value_count_to_be_between", "redeemed_at", 90),
        Check(
            "expect_column_proportion_of_unique_values_to_be_between",
            "redemption_id",
            0.98,
            1,
        ),
        Check(
            "expect_column_proportion_of_unique_values_to_be_between",
            "voucher_id",
            0.5,
            strict_min=True,
        ),
        Check(
            "expect_column_proportion_of_unique_values_to_be_between",
            "amount",
            max_value=0.9,
        ),
    ]
    results_df = _run_checks(spark, folder, redemptions=checks)
    return results_df.select(
        "check_id",
        _value_count(),
        _detail_column("distinct_count"),
        _observed_number(),
        "success",
    )


def check_most_common_value(spark: SparkSession, folder: str) -> DataFrame:
    """Check that a column's mode is in the expected set, returning one row per mode when there are ties."""
    suites = {
        "redemptions": {
            1: Check(
                "expect_column_most_common_value_to_be_in_set", "COUNTRY", ["US", "BR"]
            ),
            2: Check(
                "expect_column_most_common_value_to_be_in_set",
                "CHANNEL",
                ["store"],
                ties_okay=True,
            ),
            3: Check(
                "expect_column_most_common_value_to_be_in_set",
                "VOUCHER_ID",
                ["unknown"],
            ),
        },
        "alert_evaluations": {
            4: Check(
                "expect_column_most_common_value_to_be_in_set", "SOURCE", ["vouchers"]
            ),
            5: Check(
                "expect_column_most_common_value_to_be_in_set",
                "SOURCE",
                ["vouchers"],
                ties_okay=True,
            ),
        },
    }

    def evaluate_modes(df: DataFrame, checks: dict[int, Check]) -> DataFrame:
        modes_df = materialize(
            most_common_values(df, [check.arguments[0] for check in checks.values()])
        )
        config_rows = [
            (key, *check.arguments, check.options.get("ties_okay", False))
            for key, check in checks.items()
        ]
        schema = "check_id int, column_name string, expected array<string>, ties_okay boolean"
        joined_df = modes_df.join(
            F.broadcast(create_literal_df(spark, config_rows, schema)), "column_name"
        )
        is_valid = F.array_contains("expected", F.col("value")) & (
            F.col("ties_okay") | (F.col("mode_count") == 1)
        )
        results_df = joined_df.groupBy("check_id", "column_name").agg(
            (F.count_if(is_valid) > 0).alias("success")
        )
        return modes_df.join(F.broadcast(results_df), "column_name")

    warehouse = Warehouse(spark, folder)
    modes_df = union_all(
        evaluate_modes(warehouse.table(name), checks) for name, checks in suites.items()
    )
    return modes_df.select(
        "check_id",
        F.col("value").alias("mode_value"),
        "frequency",
        "mode_count",
        "success",
    )


def check_kl_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Check the KL divergence of the currency and channel distributions from their expected weights."""
    expectations = [
        (
            "currency",
            {"values": _CURRENCIES, "weights": [0.2, 0.3, 0.05, 0.1, 0.35]},
            0.05,
        ),
        (
            "currency",
            {"values": [*_CURRENCIES, "XTS"], "weights": [0.18] * 5 + [0.1]},
            0.1,
        ),
        ("channel", {"values": CHANNELS, "weights": [0.45, 0.3, 0.2, 0.05]}, 0.1),
    ]
    checks = [
        Check("expect_column_kl_divergence_to_be_less_than", *arguments)
        for arguments in expectations
    ]
    results_df = _run_checks(spark, folder, redemptions=checks)
    return results_df.select(
        "check_id",
        _value_count(),
        _detail_column("unlisted_count"),
        _observed_number(),
        "success",
    )


def check_kl_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Check the KL divergence of numeric column histograms from their expected bin weights."""
    histograms = {
        "amount": {
            "bins": [0, 15, 30, 60, 200],
            "weights": [0.2, 0.32, 0.29, 0.17],
            "tail_weights": [0.005, 0.015],
        },
        "tenant_share": {"bins": [0, 70, 85, 110], "weights": [0.6, 0.3, 0.1]},
        "quantity": {"bins": [1, 2, 20], "weights": [0.55, 0.45]},
    }
    checks = [
        Check("expect_column_kl_divergence_to_be_less_than", *histogram, 0.1)
        for histogram in histograms.items()
    ]
    results_df = _run_checks(spark, folder, redemptions=checks)
    return results_df.select(
        "check_id",
        _value_count(),
        _detail_column("tail_count"),
        _observed_number(),
        "success",
    )


def check_distinct_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Check that a column's distinct values are a subset of, a superset of, or equal to an expected set."""
    checks = [
        Check("expect_column_distinct_values_to_be_in_set", "channel", CHANNELS),
        Check("expect_column_distinct_values_to_contain_set", "channel", CHANNELS),
        Check("expect_column_distinct_values_to_equal_set", "currency", _CURRENCIES),
        Check(
            "expect_column_distinct_values_to_contain_set",
            "country",
            ["US", "BR", "NZ"],
        ),
        Check(
            "expect_column_distinct_values_to_equal_set",
            "currency",
            ["EUR", "USD", "XTS"],
        ),
    ]
    count_columns = map(
        _detail_column, ["distinct_count", "extra_count", "absent_count"]
    )
    return _run_checks(spark, folder, redemptions=checks).select(
        "check_id", *count_columns, "observed_value", "success"
    )


def check_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Check the row and column counts of the redemptions and app_users tables."""
    suites = {
        "redemptions": {
            1: Check("expect_table_row_count_to_be_between", 100),
            2: Check("expect_table_row_count_to_equal", 5000),
            4: Check("expect_table_column_count_to_be_between", 5, 20),
            5: Check("expect_table_column_count_to_equal", 21),
        },
        "app_users": {
            3: Check("expect_table_row_count_to_be_between", 1, 1000),
            6: Check("expect_table_column_count_to_be_between", max_value=13),
        },
    }
    warehouse = Warehouse(spark, folder)
    results_df = union_all(
        evaluate(warehouse.table(name), checks) for name, checks in suites.items()
    )
    return results_df.select(
        "check_id", F.col("observed_value").cast("bigint"), "success"
    )


def check_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Check that tables have the expected columns, in the expected order or positions."""
    return _run_checks(
        spark,
        folder,
        taxonomies=[
            Check("expect_table_columns_to_match_ordered_list", _TAXONOMY_COLUMNS),
            Check(
                "expect_table_columns_to_match_ordered_list", _TAXONOMY_COLUMNS[::-1]
            ),
            Check("expect_table_columns_to_match_set", _TAXONOMY_COLUMNS[::-1]),
        ],
        redemptions=[
            Check("expect_table_columns_to_match_set", ["AMOUNT", "VOUCHER_ID"]),
            Check(
                "expect_table_columns_to_match_set",
                ["AMOUNT", "VOUCHER_ID"],
                exact_match=False,
            ),
            Check("expect_column_to_exist", "VOUCHER_ID", 1),
            Check("expect_column_to_exist", "AMOUNT", 0),
            Check("expect_column_to_exist", "COUPON"),
        ],
    ).select("check_id", "observed_value", "success")


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Check that columns have the expected data types after normalization."""
    return _run_checks(
        spark,
        folder,
        redemptions=[
            Check("expect_column_values_to_be_of_type", "redemption_id", "int64"),
            Check("expect_column_values_to_be_of_type", "quantity", "int64"),
            Check("expect_column_values_to_be_of_type", "redeemed_at", "str"),
            Check(
                "expect_column_values_to_be_in_type_list", "amount", ["int64", "str"]
            ),
            Check(
                "expect_column_values_to_be_in_type_list",
                "billed",
                ["float64", "decimal"],
            ),
            Check("expect_column_values_to_be_of_type", "settled_on", "date"),
        ],
        app_users=[
            Check("expect_column_values_to_be_of_type", "is_verified", "bool"),
            Check("expect_column_values_to_be_of_type", "postal_code", "int64"),
        ],
    ).select("check_id", _observed_string().alias("observed_type"), "success")

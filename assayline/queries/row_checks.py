"""Row-level checks that count failing rows. Each query returns one result row per check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.checks import Check
from assayline.operators.evaluate import evaluate
from assayline.queries.warehouse import CHANNELS, Warehouse

_RESULT_COLUMNS = [
    "check_id",
    "element_count",
    "missing_count",
    "unexpected_count",
    "unexpected_percent",
    "success",
]

_CURRENCY_OF_COUNTRY = [
    ("US", "USD"),
    ("BR", "BRL"),
    ("DE", "EUR"),
    ("ES", "EUR"),
    ("MX", "MXN"),
    ("JP", "JPY"),
]

_PREFERENCES_SCHEMA = {
    "type": "object",
    "required": ["lang", "digest_days"],
    "properties": {
        "lang": {"enum": ["en", "es", "pt", "de"]},
        "digest_days": {"type": "integer", "minimum": 1, "maximum": 30},
        "theme": {"type": "string", "pattern": "^[a-z]+$"},
        "alerts": {"type": "object", "properties": {"email": {"type": "boolean"}}},
    },
}


def _count_failures(
    spark: SparkSession, folder: str, order_by: str | None = None, **suites: list[Check]
) -> DataFrame:
    return (
        Warehouse(spark, folder).run_checks(suites, order_by).select(*_RESULT_COLUMNS)
    )


def check_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null and non-null values in each redemptions column."""
    redemptions = Warehouse(spark, folder).table("redemptions")
    checks = [
        Check(expectation, column.upper())
        for expectation in (
            "expect_column_values_to_not_be_null",
            "expect_column_values_to_be_null",
        )
        for column in redemptions.columns
    ]
    return evaluate(redemptions, dict(enumerate(checks))).select(
        F.lit([check.name for check in checks])[F.col("check_id")].alias("expectation"),
        F.lit([check.arguments[0] for check in checks])[F.col("check_id")].alias(
            "column_name"
        ),
        "element_count",
        "unexpected_count",
        "unexpected_percent",
        "success",
    )


def check_value_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Check values against allowed and forbidden sets, including sets with values of a different type."""
    checks = [
        Check("expect_column_values_to_be_in_set", "channel", CHANNELS),
        Check("expect_column_values_to_be_in_set", "platform_share", [5, 10, 15.0]),
        Check("expect_column_values_to_be_in_set", "amount", ["0", "low"]),
        Check("expect_column_values_to_not_be_in_set", "country", ["", "??", None]),
        Check("expect_column_values_to_not_be_in_set", "currency", ["usd", 840]),
    ]
    return _count_failures(spark, folder, redemptions=checks)


def check_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Check numbers and dates against inclusive, exclusive and one-sided ranges."""
    checks = [
        Check("expect_column_values_to_be_between", "amount", 0, 1000),
        Check("expect_column_values_to_be_between", "amount", 0, strict_min=True),
        Check(
            "expect_column_values_to_be_between", "quantity", 1, 250, strict_max=True
        ),
        Check("expect_column_values_to_be_between", "billed", max_value=500.5),
        Check(
            "expect_column_values_to_be_between",
            "redeemed_at",
            "2024-01-01",
            "2024-03-31",
        ),
        Check(
            "expect_column_values_to_be_between",
            "settled_on",
            "2024-01-01",
            "2024-03-31",
        ),
    ]
    return _count_failures(spark, folder, redemptions=checks)


def check_value_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Check the lengths of account fields, measured in code points."""
    checks = [
        Check("expect_column_value_lengths_to_be_between", "display_name", 2, 40),
        Check("expect_column_value_lengths_to_be_between", "email", max_value=254),
        Check("expect_column_value_lengths_to_equal", "postal_code", 5),
        Check("expect_column_value_lengths_to_equal", "created_at", 10),
    ]
    return _count_failures(spark, folder, app_users=checks)


def check_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Check account fields against required and forbidden regex patterns."""
    checks = [
        Check(
            "expect_column_values_to_match_regex",
            "email",
            r"^[\w.+-]+@[a-z]+\.example$",
        ),
        Check(
            "expect_column_values_to_match_regex",
            "phone",
            r"^\+(?P<country>\d{3})\d{8}$",
        ),
        Check("expect_column_values_to_not_match_regex", "display_name", r"\d"),
        Check("expect_column_values_to_not_match_regex", "tier", "[;,]"),
    ]
    return _count_failures(spark, folder, app_users=checks)


def check_pattern_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Check that account fields match any, all or none of a list of regex patterns."""
    phone_patterns = [r"^\+999[0-9]{8}$", r"^\(999\) [0-9]{4}-[0-9]{4}$"]
    checks = [
        Check("expect_column_values_to_match_regex_list", "phone", phone_patterns),
        Check(
            "expect_column_values_to_match_regex_list",
            "email",
            ["@", r"^\S+$", r"\.example$"],
            "all",
        ),
        Check(
            "expect_column_values_to_not_match_regex_list",
            "display_name",
            [r"^\s", r"\s$", "<[a-z]+>"],
        ),
        Check(
            "expect_column_values_to_not_match_regex_list",
            "postal_code",
            ["[A-Za-z]", "^-"],
        ),
    ]
    return _count_failures(spark, folder, app_users=checks)


def check_date_format(spark: SparkSession, folder: str) -> DataFrame:
    """Check that strings are valid dates or timestamps in a given strftime format."""
    checks = [
        Check(
            "expect_column_values_to_match_strftime_format", "birth_date", "%Y-%m-%d"
        ),
        Check(
            "expect_column_values_to_match_strftime_format", "birth_date", "%m/%d/%Y"
        ),
        Check(
            "expect_column_values_to_match_strftime_format",
            "birth_date",
            "%Y-%m-%dT%H:%M:%S",
        ),
        Check(
            "expect_column_values_to_match_strftime_format", "created_at", "%Y-%m-%d"
        ),
    ]
    return _count_failures(spark, folder, app_users=checks)


def check_date_parseable(spark: SparkSession, folder: str) -> DataFrame:
    """Check that strings parse as valid dates in any common format."""
    checks = [
        Check("expect_column_values_to_be_dateutil_parseable", column)
        for column in ("birth_date", "deleted_on")
    ]
    return _count_failures(spark, folder, app_users=checks)


def check_json_parseable(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each string parses as exactly one JSON value."""
    return _count_failures(
        spark,
        folder,
        app_users=[Check("expect_column_values_to_be_json_parseable", "preferences")],
        redemptions=[Check("expect_column_values_to_be_json_parseable", "details")],
    )


def check_json_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Validate account preferences against their full JSON schema and a permissive one."""
    checks = [
        Check(
            "expect_column_values_to_match_json_schema",
            "preferences",
            _PREFERENCES_SCHEMA,
        ),
        Check(
            "expect_column_values_to_match_json_schema",
            "preferences",
            {"type": ["object", "null"]},
        ),
    ]
    return _count_failures(spark, folder, app_users=checks)


def check_column_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Check equality and ordering constraints between pairs of redemptions columns."""
    checks = [
        Check("expect_column_pair_values_to_be_equal", "billed", "settled"),
        Check(
            "expect_column_pair_values_a_to_be_greater_than_b",
            "billed",
            "settled",
            or_equal=True,
        ),
        Check(
            "expect_column_pair_values_a_to_be_greater_than_b",
            "settled_on",
            "redeemed_at",
            or_equal=True,
        ),
        Check(
            "expect_column_pair_values_a_to_be_greater_than_b",
            "tenant_share",
            "platform_share",
        ),
        Check("expect_column_pair_values_to_be_equal", "loaded_at", "redeemed_at"),
    ]
    return _count_failures(spark, folder, redemptions=checks)


def check_pair_set(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the currency matches the country, both strictly and allowing two pairs that contain a null."""
    checks = [
        Check(
            "expect_column_pair_values_to_be_in_set",
            "country",
            "currency",
            allowed_pairs,
        )
        for allowed_pairs in (
            _CURRENCY_OF_COUNTRY,
            [*_CURRENCY_OF_COUNTRY, ("US", None), (None, "EUR")],
        )
    ]
    return _count_failures(spark, folder, redemptions=checks)


def check_multicolumn_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each redemption's shares sum to 100, with and without the agent share."""
    checks = [
        Check(
            "expect_multicolumn_sum_to_equal",
            ["tenant_share", "agent_share", "platform_share"],
            100,
        ),
        Check(
            "expect_multicolumn_sum_to_equal", ["tenant_share", "platform_share"], 100
        ),
    ]
    return _count_failures(spark, folder, redemptions=checks)


def check_unique_within_record(spark: SparkSession, folder: str) -> DataFrame:
    """Check that selected values are distinct within each redemption, to catch self-referrals and self-approvals."""
    checks = [
        Check(
            "expect_select_column_values_to_be_unique_within_record",
            ["user_id", "referrer_id"],
        ),
        Check(
            "expect_select_column_values_to_be_unique_within_record",
            ["user_id", "referrer_id", "approver_id"],
        ),
        Check(
            "expect_select_column_values_to_be_unique_within_record",
            ["tenant_share", "platform_share"],
        ),
    ]
    return _count_failures(spark, folder, redemptions=checks)


def check_unique_values(spark: SparkSession, folder: str) -> DataFrame:
    """Check individual columns for duplicate values."""
    columns = ("redemption_id", "voucher_id", "redeemed_at")
    return _count_failures(
        spark,
        folder,
        redemptions=[
            Check("expect_column_values_to_be_unique", column) for column in columns
        ],
        app_users=[Check("expect_column_values_to_be_unique", "email")],
    )


def check_compound_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Check that composite keys are unique."""
    return _count_failures(
        spark,
        folder,
        redemptions=[
            Check(
                "expect_compound_columns_to_be_unique",
                ["voucher_id", "user_id", "redeemed_at"],
            ),
            Check(
                "expect_compound_columns_to_be_unique", ["redemption_id", "tenant_id"]
            ),
        ],
        lineitem=[
            Check(
                "expect_compound_columns_to_be_unique", ["l_orderkey", "l_linenumber"]
            )
        ],
    )


def check_monotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Check that columns increase or decrease monotonically across the whole table, ordered by redemption ID."""
    checks = [
        Check("expect_column_values_to_be_increasing", "redeemed_at"),
        Check("expect_column_values_to_be_increasing", "redemption_id"),
        Check("expect_column_values_to_be_increasing", "redemption_id", strictly=True),
        Check("expect_column_values_to_be_decreasing", "quota_left"),
        Check("expect_column_values_to_be_decreasing", "quota_left", strictly=True),
    ]
    return _count_failures(spark, folder, order_by="redemption_id", redemptions=checks)


def check_z_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Check numeric columns for outliers using z-score thresholds."""
    checks = [
        Check(
            "expect_column_value_z_scores_to_be_less_than",
            "amount",
            3,
            double_sided=True,
        ),
        Check(
            "expect_column_value_z_scores_to_be_less_than",
            "quantity",
            4,
            double_sided=True,
        ),
        Check(
            "expect_column_value_z_scores_to_be_less_than",
            "tenant_share",
            1.5,
            double_sided=True,
        ),
        Check("expect_column_value_z_scores_to_be_less_than", "tenant_share", 1.5),
    ]
    return _count_failures(spark, folder, redemptions=checks)

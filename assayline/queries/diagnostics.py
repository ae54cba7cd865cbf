"""Diagnostics for validation results: profiles, failing rows and values, referential integrity and outliers."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.checks import Check
from assayline.operators import failing_rows, profile
from assayline.operators.hierarchy import resolve_ancestry
from assayline.operators.outliers import trim_outliers
from assayline.plans.cleaning import quarantine_rows
from assayline.queries.warehouse import (
    REDEMPTION_CHECKS,
    UNIQUE_ID_CHECK,
    Warehouse,
    union_all,
)
from assayline.session import make_unique_path

# (relationship name, child table, foreign key, parent table, parent key)
_FOREIGN_KEYS = [
    ("voucher", "redemptions", "voucher_id", "vouchers", "object_id"),
    ("user", "redemptions", "user_id", "app_users", "user_id"),
    ("taxonomy", "vouchers", "taxonomy_id", "taxonomies", "object_id"),
]


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize user accounts for validation, converting dates and timestamps to date strings and NaN to null."""
    return profile.normalize_for_checks(Warehouse(spark, folder).table("app_users"))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact statistics and the rule count for each column of ``redemptions``."""
    warehouse = Warehouse(spark, folder)
    return profile.profile_columns(
        warehouse.table("redemptions"),
        warehouse.table("expectation_rules"),
        "redemptions",
    )


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per value in the categorical columns of ``redemptions``, to help define set membership rules."""
    redemptions_df = Warehouse(spark, folder).table("redemptions")
    return profile.value_frequencies(
        redemptions_df, ["channel", "country", "currency", "tenant_id", "voucher_id"]
    )


def quarantine_failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split ``redemptions`` into accepted and quarantined rows, and return the quarantined rows."""
    redemptions_df = Warehouse(spark, folder).table("redemptions")
    split = quarantine_rows(
        redemptions_df,
        REDEMPTION_CHECKS | UNIQUE_ID_CHECK,
        make_unique_path(spark, "quarantine"),
    )
    output_columns = ["redemption_id", "voucher_id", "user_id", "channel", "loaded_at"]
    return split.quarantined.select(*output_columns, "failed_checks", "failed_count")


def top_unexpected_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent unexpected values for each of three checks, to help diagnose their failures."""
    checks = {
        "channel_in_set": REDEMPTION_CHECKS["channel_in_set"],
        "quantity_in_range": Check(
            "expect_column_values_to_be_between", "quantity", 1, 10
        ),
        "voucher_unique": Check("expect_column_values_to_be_unique", "voucher_id"),
    }
    return failing_rows.top_unexpected_values(
        Warehouse(spark, folder).table("redemptions"), checks, limit=20
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find voucher, user and taxonomy foreign keys that have no matching parent row."""
    read_table = cache(Warehouse(spark, folder).table)
    return union_all(
        failing_rows.find_orphan_keys(
            read_table(child), foreign_key, read_table(parent), parent_key
        ).select(F.lit(name).alias("reference"), "*")
        for name, child, foreign_key, parent, parent_key in _FOREIGN_KEYS
    )


def increasing_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find vouchers whose redemption timestamps are out of order when sorted by redemption ID."""
    redemptions_df = Warehouse(spark, folder).table("redemptions")
    return failing_rows.find_out_of_order_timestamps(
        redemptions_df, key="voucher_id", order="redemption_id", time="redeemed_at"
    )


def iterative_z_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amount range per currency after iteratively removing values with an absolute z-score of 3 or more."""
    return trim_outliers(
        Warehouse(spark, folder).table("redemptions"),
        "amount",
        by="currency",
        threshold=3,
    )


def taxonomy_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each taxonomy entry's ancestry ends in a root, a missing parent or a cycle."""
    return resolve_ancestry(
        Warehouse(spark, folder).table("taxonomies"),
        key="object_id",
        parent="parent_id",
    )

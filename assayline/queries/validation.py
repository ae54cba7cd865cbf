"""Queries that validate tables against their stored rules."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.checks import Check
from assayline.operators import rules, run_history
from assayline.operators.evaluate import evaluate, observed_double
from assayline.plans.validation import TableValidation, validate_groups
from assayline.queries.warehouse import (
    REDEMPTION_CHECKS,
    RUN_TIME,
    UNIQUE_ID_CHECK,
    Warehouse,
    union_all,
)
from assayline.session import run_concurrently

_RULE_OUTCOME_COLUMNS = [
    "rule_id",
    "expectation",
    "column_name",
    "outcome",
    "unexpected_count",
]


def validate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Validate ``app_users`` against its stored rules, log the run, and return each rule's outcome."""
    (validation,) = _create_table_validations(spark, folder, ["app_users"])
    return validation.run(RUN_TIME).rules.select(
        *_RULE_OUTCOME_COLUMNS, "observed_value"
    )


def validate_full_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Validate ``redemptions``, ordered by ID, against its stored suite, which covers every check type."""
    (validation,) = _create_table_validations(
        spark, folder, ["redemptions"], order_by="redemption_id"
    )
    return validation.run(RUN_TIME).rules.select(
        *_RULE_OUTCOME_COLUMNS, "observed_number"
    )


def validate_full_catalogue_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full stored suite for ``redemptions`` per tenant, and log each tenant's run."""
    database = spark.catalog.currentCatalog()
    schema = Warehouse(spark, folder).namespace_with_rules(["redemptions"])
    report = validate_groups(
        spark,
        database,
        schema,
        "redemptions",
        "tenant_id",
        RUN_TIME,
        "redemption_id",
        schema,
    )
    return report.rules.select(
        "tenant_id",
        *_RULE_OUTCOME_COLUMNS[:3],
        "element_count",
        *_RULE_OUTCOME_COLUMNS[3:],
        "observed_number"
    )


def validate_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate three tables on two days, resuming one partially written run, and return run statistics from the logs."""
    validations = _create_table_validations(
        spark, folder, ["app_users", "vouchers", "taxonomies"]
    )
    next_day = RUN_TIME + timedelta(days=1)

    def run_both_days(validation: TableValidation) -> None:
        validation.run(RUN_TIME)
        if validation.table == "app_users":
            validation.record(next_day)
        validation.run(next_day)

    run_concurrently(
        spark, [partial(run_both_days, validation) for validation in validations]
    )

    table_names = {
        validation: F.lit(validation.table.upper()) for validation in validations
    }
    raw_df = union_all(
        validation.raw.read().withColumn("table_name", name)
        for validation, name in table_names.items()
    )
    clean_df = union_all(
        validation.clean.read().withColumn("table_name", name)
        for validation, name in table_names.items()
    )
    clean_counts_df = clean_df.groupBy(
        "table_name", F.col("runtime").alias("run_time")
    ).agg(F.count("*").alias("clean_rows"))
    return (
        run_history.compute_run_statistics(raw_df)
        .join(clean_counts_df, ["table_name", "run_time"], "left")
        .drop("run_id", "success", "matches_status")
        .fillna(0, ["clean_rows"])
    )


def validate_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each tenant's redemptions independently to identify tenants with invalid data."""
    median_check = {
        "median_amount": Check("expect_column_median_to_be_between", "amount", 20, 40)
    }
    redemptions_df = Warehouse(spark, folder).table("redemptions")
    return evaluate(
        redemptions_df,
        REDEMPTION_CHECKS | UNIQUE_ID_CHECK | median_check,
        by=["tenant_id"],
    ).select(
        "tenant_id",
        F.col("check_id").alias("check_name"),
        "element_count",
        "unexpected_count",
        observed_double().alias("observed_value"),
        "success",
    )


def lint_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Bind the arguments of every stored rule and flag rules that no validation would evaluate."""
    warehouse = Warehouse(spark, folder)
    columns_by_table = {
        name: warehouse.table(name).columns
        for name in ("redemptions", "app_users", "vouchers", "taxonomies")
    }
    return rules.lint(warehouse.table("expectation_rules"), columns_by_table)


def _create_table_validations(
    spark: SparkSession, folder: str, tables: list[str], order_by: str | None = None
) -> list[TableValidation]:
    schema = Warehouse(spark, folder).namespace_with_rules(tables)
    database = spark.catalog.currentCatalog()
    return [
        TableValidation(spark, database, schema, table, order_by, log_schema=schema)
        for table in tables
    ]

"""Queries that reconcile exported collections against their target tables in the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline import schemas
from assayline.errors import ReconcileError
from assayline.operators import comparison_reports
from assayline.operators.compare import (
    JOIN_KEY,
    column_as_string,
    find_missing_and_duplicate_keys,
)
from assayline.operators.documents import profile_document_fields
from assayline.operators.freshness import compute_load_latency
from assayline.plans import cleaning, setup
from assayline.plans.reconciliation import advance_watermark, raise_on_failure
from assayline.queries.warehouse import (
    COPIED_COLLECTIONS,
    RUN_TIME,
    Warehouse,
    union_all,
)
from assayline.session import make_unique_path
from assayline.sources.exports import read_json_lines, write_json_lines
from assayline.sources.tables import create_literal_df, spread

_DAILY_CALLS = [
    ("vouchers", "vouchers"),
    ("voucher_links", "vouchers"),
    ("voucher_drafts", "vouchers"),
    ("vouchers_archive", "vouchers"),
    ("taxonomies", "taxonomies"),
    ("taxonomies_legacy", "taxonomies"),
]

_FLAT_VOUCHER_COLUMNS = "code status quantity face_value is_active expires_at owner_email taxonomy_id tags note".split()


def init_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize both tables after setup, after loading the historical log and rerunning setup, and after a replace."""
    warehouse = Warehouse(spark, folder)
    namespace = warehouse.new_namespace()
    mappings = warehouse.table("column_mappings")

    def summarize_tables(stage: str, tables: setup.ReconcileTables) -> DataFrame:
        return union_all(
            log.read().agg(
                F.lit(stage).alias("stage"),
                F.lit(name).alias("table_name"),
                F.lit(",".join(spark.table(log.name).columns).lower()).alias(
                    "column_names"
                ),
                F.count("*").alias("row_count"),
            )
            for name, log in tables._asdict().items()
        )

    tables = setup.init_tables(spark, namespace, mappings)
    created_df = summarize_tables("created", tables)
    tables.differences.append("earlier", warehouse.table("difference_log"))
    preserved_df = summarize_tables(
        "kept", setup.init_tables(spark, namespace, mappings)
    )
    replaced_df = summarize_tables(
        "replaced", setup.init_tables(spark, namespace, mappings, replace=True)
    )
    return union_all([created_df, preserved_df, replaced_df])


def reconcile_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the voucher documents with their target table, and return the logged differences."""
    reconciler = Warehouse(spark, folder).new_reconciler()
    reconciler.run("vouchers", "vouchers", RUN_TIME)
    return reconciler.log.read()


def reconcile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each replicated collection, and report its counts of differences and malformed lines."""
    reports = (
        Warehouse(spark, folder)
        .new_reconciler()
        .run_all([(name, name) for name in COPIED_COLLECTIONS], RUN_TIME)
    )
    rows = [
        (
            report.collection,
            report.status,
            report.difference_count,
            report.unreadable_lines,
        )
        for report in reports
    ]
    return create_literal_df(
        spark,
        rows,
        "source string, status string, difference_count bigint, unreadable_lines bigint",
    )


def reconcile_daily_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Run all daily reconciliations with a shared log, and report the status of each."""
    reports = Warehouse(spark, folder).new_reconciler().run_all(_DAILY_CALLS, RUN_TIME)
    # Raise only if the job itself failed. Invalid mappings and empty exports are reported as statuses.
    raise_on_failure(
        report for report in reports if report.status == ReconcileError.status
    )
    rows = [
        (report.collection, report.target_table, report.status, report.difference_count)
        for report in reports
    ]
    schema = "collection_name string, target_table string, status string, difference_count bigint"
    return create_literal_df(spark, rows, schema)


def reconcile_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Compare only the vouchers that changed in the week since the last run, and return the logged differences."""
    warehouse = Warehouse(spark, folder)
    reconciler = warehouse.new_reconciler()
    watermark_log = warehouse.new_log("finished", schemas.FINISHED_RUNS)
    advance_watermark(watermark_log, "vouchers", "vouchers", datetime(2024, 3, 25, 9))
    reconciler.run_incremental("vouchers", "vouchers", RUN_TIME, watermark_log)
    return reconciler.log.read()


def reconcile_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys of each collection that are missing or duplicated in the source or target."""
    warehouse = Warehouse(spark, folder)
    return warehouse.for_each_collection(
        lambda name: find_missing_and_duplicate_keys(
            warehouse.lines(name), warehouse.table(name)
        ).select(F.lit(name).alias("source"), "*")
    )


def reconcile_column_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact matches, lenient matches and mismatches between source and target for each mapped column."""
    warehouse = Warehouse(spark, folder)

    def summarize_agreement(name: str) -> DataFrame:
        return comparison_reports.summarize_column_agreement(
            warehouse.comparison(name)
        ).select(F.lit(name).alias("source"), "*")

    return warehouse.for_each_collection(summarize_agreement)


def copy_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each target table's load latency and the differences that a pending load may explain."""
    warehouse = Warehouse(spark, folder)

    def compute_latency(name: str) -> DataFrame:
        comparison_inputs = (
            warehouse.lines(name),
            warehouse.table(name),
            warehouse.mapping(name),
        )
        return compute_load_latency(
            *comparison_inputs, "updatedAt", "loaded_at"
        ).select(F.lit(name).alias("source"), "*")

    return warehouse.for_each_collection(compute_latency)


def recheck_logged_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each previously logged difference is still present in the current data."""
    warehouse = Warehouse(spark, folder)

    def recheck_collection(name: str) -> DataFrame:
        logged_df = warehouse.table("difference_log").filter(F.col("source") == name)
        return comparison_reports.recheck_differences(
            warehouse.comparison(name), logged_df
        ).select(F.lit(name).alias("source"), "*")

    return warehouse.for_each_collection(recheck_collection)


def sampled_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each voucher column's difference rate from a deterministic 10% sample of the keys."""
    warehouse = Warehouse(spark, folder)
    source_lines = warehouse.lines("vouchers")
    target_df = warehouse.table("vouchers")
    return comparison_reports.estimate_difference_rates(
        source_lines, target_df, warehouse.mapping("vouchers"), fraction=0.1
    )


def difference_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the redemptions and tenants affected by differences in each voucher column, to prioritize fixes."""
    warehouse = Warehouse(spark, folder)
    redemptions = warehouse.table("redemptions")
    return comparison_reports.compute_downstream_impact(
        warehouse.comparison("vouchers"), redemptions, "voucher_id", "tenant_id"
    )


def repair_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Write a repaired copy of the vouchers table, and return an audit of applied and skipped repairs."""
    warehouse = Warehouse(spark, folder)
    source_lines = warehouse.lines("vouchers")
    target_df = warehouse.table("vouchers")
    return cleaning.repair_copy(
        source_lines,
        target_df,
        warehouse.mapping("vouchers"),
        make_unique_path(spark, "repaired"),
    ).audit


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the voucher export from JSON Lines files into a flat table of keys and mapped fields."""
    warehouse = Warehouse(spark, folder)
    mapping = warehouse.mapping("vouchers").select(_FLAT_VOUCHER_COLUMNS)
    export_path = make_unique_path(spark, "export")
    write_json_lines(warehouse.lines("vouchers"), export_path)
    return cleaning.load_documents(
        read_json_lines(spark, export_path), mapping, make_unique_path(spark, "landed")
    ).accepted


def stringify_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target's join key and flat voucher columns as the strings that documents are compared against."""
    vouchers = Warehouse(spark, folder).table("vouchers")
    return vouchers.select(
        *(
            column_as_string(vouchers, name).alias(name)
            for name in (JOIN_KEY, *_FLAT_VOUCHER_COLUMNS)
        )
    )


def document_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and types observed in each collection, and flag unmapped fields."""
    warehouse = Warehouse(spark, folder)
    return profile_document_fields(
        spread(warehouse.table("collection_docs")), warehouse.table("column_mappings")
    )

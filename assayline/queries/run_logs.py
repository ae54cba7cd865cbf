"""Queries that flatten the combined raw run logs and report on run history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline import schemas
from assayline.functions.dates import timestamp_literal
from assayline.operators import run_history
from assayline.operators.run_records import runs
from assayline.plans.flattening import backfill_history, flatten_run
from assayline.queries.warehouse import Warehouse


def flatten_latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Append the results of each table's latest run to a clean log and return its contents."""
    warehouse = Warehouse(spark, folder)
    clean_log = warehouse.new_log("clean", schemas.COMBINED_CLEAN_RESULTS)
    flatten_run(warehouse.table("validation_raw"), clean_log, "latest")
    return clean_log.read()


def flatten_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a history log through February 2024, load the remaining runs, and return its contents."""
    warehouse = Warehouse(spark, folder)
    raw_df = warehouse.raw_runs()
    history_log = warehouse.new_log("history", schemas.RESULT_HISTORY)
    backfill_history(
        runs(raw_df).filter(
            F.col("run_time") < timestamp_literal(datetime(2024, 3, 1))
        ),
        history_log,
    )
    backfill_history(raw_df, history_log)
    return history_log.read()


def evaluated_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each logged validation's reported rule count with its actual result count."""
    return run_history.get_evaluated_counts(Warehouse(spark, folder).raw_runs())


def expectation_types(spark: SparkSession, folder: str) -> DataFrame:
    """List the check types of each table's first run, in order."""
    return run_history.list_check_types(
        Warehouse(spark, folder).table("validation_raw")
    )


def results_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Group the results of each table's first run by check type."""
    return run_history.group_results_by_type(
        Warehouse(spark, folder).table("validation_raw")
    )


def run_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each run's statistics from its results and compare the outcome with its stored status."""
    return run_history.compute_run_statistics(Warehouse(spark, folder).raw_runs()).drop(
        "run_status"
    )


def rule_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Report failures, status changes and failure streaks per rule to identify flaky or persistently failing rules."""
    return run_history.rule_stability(Warehouse(spark, folder).raw_runs())


def suite_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the rules added, removed or changed between consecutive runs of each table."""
    return run_history.suite_changes(Warehouse(spark, folder).raw_runs())


def daily_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate validation runs and logged differences by day, with a rolling pass rate."""
    warehouse = Warehouse(spark, folder)
    return run_history.build_daily_scorecard(
        warehouse.raw_runs(), warehouse.table("difference_log")
    )

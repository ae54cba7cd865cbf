"""Alerts and historical reports built from the difference log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline import schemas
from assayline.operators import alerts, difference_history
from assayline.plans.alerting import raise_alerts, run_day
from assayline.plans.reconciliation import raise_on_failure
from assayline.queries.warehouse import RECIPIENT, RUN_TIME, Warehouse

_ALERT_WINDOW = (datetime(2024, 3, 29, 9, 30), datetime(2024, 3, 30, 9, 30))


def difference_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an alert for each source that logged differences in the one-day alert window."""
    warehouse = Warehouse(spark, folder)
    alert_log = warehouse.new_log("alerts", schemas.ALERTS)
    alerts_df = raise_alerts(
        warehouse.table("difference_log"), alert_log, *_ALERT_WINDOW, RECIPIENT
    )
    return alerts_df.select(
        "source",
        "runs_in_window",
        "timestamp_checked",
        "difference_count",
        "subject",
        "body",
    )


def runs_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs that trigger alerts in the alert window, with the difference count for each run."""
    return alerts.runs_in_window(
        Warehouse(spark, folder).table("difference_log"), *_ALERT_WINDOW
    )


def daily_reconcile_and_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily cycle for ``taxonomies`` on copies of the existing logs, and report on every monitored source."""
    warehouse = Warehouse(spark, folder)
    reconciler = warehouse.new_reconciler()
    evaluation_log = warehouse.new_log("evaluations", schemas.ALERT_EVALUATIONS)
    reconciler.log.append("earlier", warehouse.table("difference_log"))
    evaluation_log.append("earlier", warehouse.table("alert_evaluations"))
    alert_log = warehouse.new_log("alerts", schemas.ALERTS)
    outcome = run_day(
        RUN_TIME.date(),
        reconciler,
        [("taxonomies", "taxonomies")],
        evaluation_log,
        alert_log,
        RECIPIENT,
    )
    raise_on_failure(outcome.reconciliations)
    alert_columns = [
        F.when(F.col("fired"), F.col(name)).alias(name)
        for name in ("difference_count", "subject")
    ]
    return outcome.sources.select(
        "source", "window_start", "fired", *alert_columns, "log_rows"
    )


def latest_difference_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp and difference count of each source's latest logged run.

    This also reveals sources that have stopped logging differences.
    """
    return alerts.get_latest_runs(Warehouse(spark, folder).table("difference_log"))


def latest_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cell-level differences from each source's latest logged run, for alert recipients to review."""
    return alerts.get_latest_differences(
        Warehouse(spark, folder).table("difference_log")
    )


def alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all past alert evaluations. Each window extends back to the last successful evaluation."""
    warehouse = Warehouse(spark, folder)
    return alerts.replay_evaluations(
        warehouse.table("difference_log"), warehouse.table("alert_evaluations")
    )


def difference_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, persisting, recurring and resolved differences for each logged run."""
    return difference_history.count_changes_between_runs(
        Warehouse(spark, folder).table("difference_log")
    )


def difference_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find episodes of consecutive runs in which a cell differed, to show how long differences persist."""
    return difference_history.find_difference_episodes(
        Warehouse(spark, folder).table("difference_log")
    )


def difference_top_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 objects that differ most frequently for each source."""
    return difference_history.get_top_objects(
        Warehouse(spark, folder).table("difference_log"), limit=20
    )


def difference_value_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize logged differences by column and likely cause."""
    return difference_history.summarize_difference_causes(
        Warehouse(spark, folder).table("difference_log")
    )

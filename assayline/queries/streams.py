"""Queries that replay a full table through each streaming job in micro-batches, with a restart partway through."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assayline import schemas
from assayline.queries.warehouse import (
    COPIED_COLLECTIONS,
    RECIPIENT,
    REDEMPTION_CHECKS,
    RUN_TIME,
    Warehouse,
)
from assayline.sources.logs import Log
from assayline.sources.tables import spread
from assayline.streaming import appending, current
from assayline.streaming.replay import replay


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return exactly one alert per logged run with its total difference count, regardless of batching or order."""
    job = partial(current.update_alerts, recipient=RECIPIENT)
    return (
        replay(Warehouse(spark, folder).table("difference_log"), job)
        .read()
        .drop("recipient")
    )


def stream_cell_register(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current record for each mismatched cell."""
    return replay(
        Warehouse(spark, folder).table("difference_log"), current.update_cell_register
    ).read()


def stream_rule_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current status of each logged rule."""
    return replay(
        Warehouse(spark, folder).raw_runs(), current.update_rule_status
    ).read()


def stream_validate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily row-level check results for redemptions, including late-arriving rows."""
    job = partial(
        current.update_daily_results,
        checks=REDEMPTION_CHECKS,
        time_column="redeemed_at",
    )
    results_df = replay(Warehouse(spark, folder).table("redemptions"), job).read()
    return results_df.select(
        "day",
        "check_name",
        "element_count",
        "missing_count",
        "unexpected_count",
        "success",
    )


def stream_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate redemption IDs, regardless of the time between arrivals."""
    job = partial(
        current.update_duplicate_keys, key="redemption_id", time_column="loaded_at"
    )
    return replay(Warehouse(spark, folder).table("redemptions"), job).read()


def stream_flatten_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally flatten raw run records into a history log and return its contents."""

    def run_job(raw_runs_df: DataFrame, destination: str, checkpoint: str) -> Log:
        history_log = Log(spark, destination, schemas.RESULT_HISTORY)
        appending.flatten_run_stream(raw_runs_df, history_log, checkpoint)
        return history_log

    return replay(Warehouse(spark, folder).raw_runs(), run_job).read()


def stream_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile incoming documents against their warehouse tables and return the differences, each logged once."""
    warehouse = Warehouse(spark, folder)
    target_tables = {name: warehouse.table(name) for name in COPIED_COLLECTIONS}

    def run_job(docs_df: DataFrame, destination: str, checkpoint: str) -> Log:
        log = Log(spark, destination, schemas.DIFFERENCES)
        appending.reconcile_document_stream(
            docs_df,
            log,
            checkpoint,
            target_tables,
            warehouse.table("column_mappings"),
            RUN_TIME,
        )
        return log

    differences_df = replay(spread(warehouse.table("collection_docs")), run_job).read()
    return differences_df.select(
        "source", "object_id", "column_difference", "value_source", "value_target"
    )

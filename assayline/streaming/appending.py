"""Streaming jobs that append to logs. Each micro-batch adds only new rows, so batch jobs can write to the same log."""

from collections.abc import Mapping
from datetime import datetime
from functools import cache, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.operators.compare import DIFFERENCE_COLUMNS, JOIN_KEY
from assayline.operators.comparison_reports import compare_subset, prepare_copy
from assayline.operators.lookup import LookupTable
from assayline.operators.mappings import load_mapping
from assayline.plans.flattening import backfill_history
from assayline.plans.reconciliation import to_log_rows
from assayline.session import run_concurrently
from assayline.sources.exports import select_collection_lines
from assayline.sources.logs import Log, make_unique_batch_name
from assayline.streaming.runner import process_available_batches


def flatten_run_stream(raw_runs: DataFrame, history: Log, checkpoint: str) -> None:
    """Flatten each run into ``history`` exactly once, even if its record is duplicated or arrives late."""
    process_available_batches(
        raw_runs, checkpoint, lambda batch_df, _: backfill_history(batch_df, history)
    )


def reconcile_document_stream(
    export_df: DataFrame,
    log: Log,
    checkpoint: str,
    target_dfs: Mapping[str, DataFrame],
    mappings: DataFrame,
    run_time: datetime,
) -> None:
    """Compare incoming documents with their collection's table in ``target_dfs`` and log any new differences.

    Each target is read once, on the first micro-batch. All batches in this call are compared against that snapshot.
    """
    field_mappings = {
        name: load_mapping(mappings, name, target_df.columns)
        for name, target_df in target_dfs.items()
    }

    @cache
    def get_snapshot(collection: str) -> DataFrame:
        return prepare_copy(target_dfs[collection], field_mappings[collection])

    def compare_collection(batch_df: DataFrame, collection: str) -> DataFrame:
        comparison = compare_subset(
            select_collection_lines(batch_df, collection),
            get_snapshot(collection),
            field_mappings[collection],
        )
        return to_log_rows(comparison.differences(), collection, run_time)

    def log_new_differences(batch_df: DataFrame, _: int) -> None:
        diff_df = reduce(
            DataFrame.union,
            run_concurrently(
                log.spark,
                [
                    partial(compare_collection, batch_df, name)
                    for name in field_mappings
                ],
            ),
        )
        if not log.is_empty():
            diff_df = _exclude_logged_differences(
                diff_df, log.read().filter(F.col("source").isin(*field_mappings))
            )
        log.append(
            make_unique_batch_name(), diff_df.sortWithinPartitions("source", JOIN_KEY)
        )

    process_available_batches(export_df, checkpoint, log_new_differences)


def _exclude_logged_differences(diff_df: DataFrame, logged_df: DataFrame) -> DataFrame:
    """Drop already logged differences. Scans only the batch's key range, using a lookup to avoid shuffling the log."""
    lookup = LookupTable(
        diff_df,
        ["source", *DIFFERENCE_COLUMNS],
        first=F.min(JOIN_KEY),
        last=F.max(JOIN_KEY),
    )
    in_range_df = logged_df.filter(
        F.col(JOIN_KEY).between(lookup.measures["first"], lookup.measures["last"])
    )
    duplicates_df = lookup.join(
        in_range_df.select(*lookup.keys), "left_semi"
    ).distinct()
    return lookup.frame.join(duplicates_df, lookup.keys, "left_anti")

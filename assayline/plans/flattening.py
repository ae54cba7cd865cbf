"""Flatten raw run records into clean result logs."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.operators.lookup import LookupTable
from assayline.operators.run_records import RUN_KEY, flatten, flatten_all_runs
from assayline.sources.logs import Log, make_unique_batch_name


def flatten_run(
    raw_df: DataFrame,
    destination: Log,
    which: Literal["latest", "first"] = "latest",
    batch: str | None = None,
) -> int:
    """Append the results of each table's latest or first run, and return the row count.

    A raw log without a ``table_name`` column is treated as belonging to a single table. Every call appends unless it
    reuses an existing ``batch`` name.
    """
    if "table_name" not in map(str.lower, raw_df.columns):
        raw_df = raw_df.withColumn("table_name", F.lit(None).cast("string"))
    return destination.append(batch or make_unique_batch_name(), flatten(raw_df, which))


def backfill_history(raw_df: DataFrame, history_log: Log) -> int:
    """Append the results of runs missing from ``history_log``, regardless of age, and return the row count.

    Runs that are already loaded are filtered out before their records are parsed.
    """
    if not history_log.is_empty():
        # Run IDs start with a timestamp, so for a recent batch this range filter skips nearly all history files.
        min_run_id, max_run_id = raw_df.agg(F.min("run_id"), F.max("run_id")).first()
        existing_runs_df = (
            history_log.read()
            .filter(F.col("run_id").between(min_run_id, max_run_id))
            .select(*RUN_KEY)
            .distinct()
        )
        raw_df = LookupTable(existing_runs_df, RUN_KEY).join(raw_df, "left_anti")
    return history_log.append(make_unique_batch_name(), flatten_all_runs(raw_df))

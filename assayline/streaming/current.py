"""Streaming jobs that incrementally update a table. Each job returns its table, stored under ``destination``.

All are streaming aggregations: tasks pre-aggregate before the shuffle, and a micro-batch updates only its own keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.checks import Check
from assayline.checks.fields import CheckedTable
from assayline.checks.measures import Aggregate, RowCondition
from assayline.errors import RuleError
from assayline.functions.dates import to_utc_date
from assayline.functions.expressions import column_named
from assayline.operators.alerts import RUN_KEY_COLUMNS, logged_runs, with_email_fields
from assayline.operators.difference_history import LOG_CELL_KEY, build_cell_register
from assayline.operators.evaluate import evaluate_measures
from assayline.operators.run_history import get_latest_rule_status
from assayline.operators.run_records import RULE_KEY
from assayline.sources.logs import KeyedLog
from assayline.streaming.runner import upsert_streaming_aggregate


def update_alerts(
    differences: DataFrame, destination: str, checkpoint: str, recipient: str
) -> KeyedLog:
    """Upsert one alert per logged run, updating its count as more of the run's rows arrive."""
    return _maintain_aggregate_table(
        with_email_fields(logged_runs(differences), recipient),
        RUN_KEY_COLUMNS,
        destination,
        checkpoint,
        many_keys=False,
    )


def update_cell_register(
    differences: DataFrame, destination: str, checkpoint: str
) -> KeyedLog:
    """Upsert one record for each cell that has ever had a logged difference."""
    return _maintain_aggregate_table(
        build_cell_register(differences), LOG_CELL_KEY, destination, checkpoint
    )


def update_rule_status(
    raw_runs: DataFrame, destination: str, checkpoint: str
) -> KeyedLog:
    """Upsert each rule's status from the latest run that includes the rule."""
    return _maintain_aggregate_table(
        get_latest_rule_status(raw_runs), RULE_KEY, destination, checkpoint
    )


def update_daily_results(
    rows: DataFrame,
    destination: str,
    checkpoint: str,
    checks: Mapping[str, Check],
    time_column: str,
) -> KeyedLog:
    """Upsert each check's result per day of ``time_column``. Only single-pass checks are supported."""
    event_time = column_named(time_column)
    table = CheckedTable(
        rows.withColumn(
            "_day", to_utc_date(event_time, rows.select(event_time).schema[0].dataType)
        )
    )
    measures = {name: check.bind(table) for name, check in checks.items()}
    for name, measure in measures.items():
        if not isinstance(measure, Aggregate) and not (
            isinstance(measure, RowCondition) and not measure.needs
        ):
            raise RuleError(
                f"{checks[name]!r} needs all rows at once, so it cannot follow a stream"
            )
    results_df = evaluate_measures(table, measures, by=["_day"])
    renamed_df = results_df.withColumnsRenamed(
        {"_day": "day", "check_id": "check_name"}
    )
    return _maintain_aggregate_table(
        renamed_df, ["day", "check_name"], destination, checkpoint, many_keys=False
    )


def update_duplicate_keys(
    rows: DataFrame, destination: str, checkpoint: str, key: str, time_column: str
) -> KeyedLog:
    """Upsert the duplicated values of ``key`` with their row count (``copies``) and first and last event times."""
    key_counts_df = (
        rows.filter(column_named(key).isNotNull())
        .groupBy(column_named(key))
        .agg(
            F.count("*").alias("copies"),
            F.min(column_named(time_column)).alias(f"first_{time_column}"),
            F.max(column_named(time_column)).alias(f"last_{time_column}"),
        )
    )
    return _maintain_aggregate_table(
        key_counts_df.filter(F.col("copies") > 1), [key], destination, checkpoint
    )


def _maintain_aggregate_table(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    destination: str,
    checkpoint: str,
    many_keys: bool = True,
) -> KeyedLog:
    table = KeyedLog(aggregate_df.sparkSession, destination, aggregate_df.schema, keys)
    upsert_streaming_aggregate(aggregate_df, table, checkpoint, many_keys)
    return table

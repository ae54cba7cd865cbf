"""Evaluate alert conditions against the difference log.

A clean reconciliation logs nothing, so a source's latest run means the latest that found differences. The log is
first aggregated to one row per run, regardless of how many rows a source has logged.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.dates import timestamp_literal
from assayline.functions.expressions import sum_or_zero
from assayline.operators.lookup import LookupTable

# Subject line for all alerts. Recipients' email filters depend on it.
ALERT_SUBJECT = "DQ issues"

RUN_KEY_COLUMNS = ["source", "timestamp_checked"]


def logged_runs(log: DataFrame) -> DataFrame:
    """Return each run's ``difference_count``, counting cells rather than objects. ``log`` may be streaming."""
    return log.groupBy(*RUN_KEY_COLUMNS).agg(F.count("*").alias("difference_count"))


def runs_in_window(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the runs between ``start`` and ``end``, inclusive."""
    return logged_runs(log.filter(_checked_between(timestamp_literal(start), end)))


def get_latest_runs(log: DataFrame) -> DataFrame:
    """Return each source's latest run and its ``difference_count``."""
    return logged_runs(log).groupBy("source").agg(*_latest_run_aggregates())


def get_latest_differences(log: DataFrame) -> DataFrame:
    """Return the log rows from each source's latest run."""
    latest_runs = log.groupBy("source").agg(
        F.max("timestamp_checked").alias("timestamp_checked")
    )
    return LookupTable(latest_runs, RUN_KEY_COLUMNS).join(log, "left_semi")


def get_alerts_in_window(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """For each source with a run between ``start`` and ``end``, return its latest run, even if after ``end``."""
    # Earlier rows can be dropped: if a source has a run in the window, its latest run cannot precede the window.
    recent_log = log.filter(F.col("timestamp_checked") >= timestamp_literal(start))
    sources = (
        logged_runs(recent_log)
        .groupBy("source")
        .agg(*_window_aggregates(timestamp_literal(start), end))
    )
    return sources.filter(F.col("runs_in_window") > 0)


def get_scheduled_alerts(
    log: DataFrame, evaluations: DataFrame, now: datetime
) -> DataFrame:
    """Evaluate each monitored source over the period since its last successful evaluation before ``now``."""
    prior_evaluations = evaluations.filter(
        F.col("succeeded") & (F.col("scheduled_time") < timestamp_literal(now))
    )
    windows = prior_evaluations.groupBy("source").agg(
        F.max("scheduled_time").alias("window_start")
    )
    return (
        windows.join(logged_runs(log), "source", "left")
        .groupBy("source", "window_start")
        .agg(
            *_window_aggregates(F.col("window_start"), now),
            sum_or_zero("difference_count").alias("log_rows"),
        )
        .withColumn("fired", F.col("runs_in_window") > 0)
    )


def with_email_fields(alerts: DataFrame, recipient: str) -> DataFrame:
    """Add the ``subject``, ``body`` and ``recipient`` columns needed to send alert emails."""
    body = F.format_string(
        "The collection %s and its warehouse copy disagree in %d cells. The difference log lists them.",
        "source",
        "difference_count",
    )
    return alerts.withColumns(
        {"subject": F.lit(ALERT_SUBJECT), "body": body, "recipient": F.lit(recipient)}
    )


def replay_evaluations(log: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Recompute each successful evaluation against the log as of its scheduled time.

    Runs and evaluations are merged into one timeline per source, so running counts can replace a range join.
    """
    runs = logged_runs(log).withColumn("moment", F.col("timestamp_checked"))
    successful_evals = evaluations.filter("succeeded").select(
        "source", "scheduled_time", F.col("scheduled_time").alias("moment")
    )
    source_window = Window.partitionBy("source").orderBy("moment")
    cumulative_window = source_window.rowsBetween(Window.unboundedPreceding, 0)
    timeline = runs.join(
        successful_evals.distinct(), ["source", "moment"], "full"
    ).select(
        "source",
        "moment",
        "scheduled_time",
        F.col("timestamp_checked").isNotNull().cast("int").alias("runs_now"),
        F.count("timestamp_checked").over(cumulative_window).alias("runs_so_far"),
        F.last("timestamp_checked", ignorenulls=True)
        .over(cumulative_window)
        .alias("latest_checked"),
        F.last("difference_count", ignorenulls=True)
        .over(cumulative_window)
        .alias("difference_count"),
    )
    runs_before_window = F.lag(
        F.col("runs_so_far") - F.col("runs_now"), default=0
    ).over(source_window)
    fired = F.col("runs_in_window") > 0
    return (
        timeline.filter(F.col("scheduled_time").isNotNull())
        .withColumn("window_start", F.lag("scheduled_time").over(source_window))
        .withColumn("runs_in_window", F.col("runs_so_far") - runs_before_window)
        .select(
            "source",
            "scheduled_time",
            "window_start",
            "runs_in_window",
            fired.alias("fired"),
            *(
                F.when(fired, F.col(name)).alias(name)
                for name in ("latest_checked", "difference_count")
            ),
        )
    )


def _checked_between(start: Column, end: datetime) -> Column:
    return F.col("timestamp_checked").between(start, timestamp_literal(end))


def _window_aggregates(start: Column, end: datetime) -> list[Column]:
    return [
        F.count_if(_checked_between(start, end)).alias("runs_in_window"),
        *_latest_run_aggregates(),
    ]


def _latest_run_aggregates() -> list[Column]:
    return [
        F.max("timestamp_checked").alias("timestamp_checked"),
        F.max_by("difference_count", "timestamp_checked").alias("difference_count"),
    ]

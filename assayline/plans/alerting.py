"""Write alerts to a table consumed by a mailer, and run the daily reconciliation and alerting cycle."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, tzinfo
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline import schemas
from assayline.functions.dates import to_naive_utc, timestamp_literal
from assayline.operators.alerts import (
    get_scheduled_alerts,
    get_alerts_in_window,
    with_email_fields,
)
from assayline.plans.reconciliation import Reconciler, ReconcileReport
from assayline.session import materialize
from assayline.sources.logs import Log
from assayline.sources.tables import create_literal_df

# Daily run times, local to the schedule's time zone.
RECONCILE_AT = time(9, 0)
ALERT_AT = time(9, 30)


class DailyOutcome(NamedTuple):
    reconciliations: list[ReconcileReport]
    sources: DataFrame


def raise_alerts(
    log_df: DataFrame,
    alert_log: Log,
    start: datetime,
    end: datetime,
    recipient: str,
    source: str | None = None,
) -> DataFrame:
    """Append and return an alert for each source that logged differences between ``start`` and ``end``.

    If ``source`` is given, only that source is considered.
    """
    source_filter = F.lit(True) if source is None else F.col("source") == source
    alerts_df = with_email_fields(
        get_alerts_in_window(log_df.filter(source_filter), start, end), recipient
    )
    batch_filter = (
        _scheduled_at(end) & (F.col("recipient") == recipient) & source_filter
    )
    batch = alert_log.batch_of(
        batch_filter,
        end,
        to_naive_utc(start).isoformat(),
        recipient,
        *([] if source is None else [source])
    )
    alert_log.append(
        batch, alerts_df.withColumn("scheduled_time", timestamp_literal(end))
    )
    return alert_log.read(batch)


def watch(evaluation_log: Log, source: str, since: datetime) -> None:
    """Register a source for scheduled alerting. Its first evaluation window starts at ``since``."""
    seed_df = create_literal_df(
        evaluation_log.spark,
        [(source, to_naive_utc(since), True)],
        schemas.ALERT_EVALUATIONS,
    )
    evaluation_log.append(
        evaluation_log.batch_of(_scheduled_at(since), since, "watch", source), seed_df
    )


def evaluate_schedule(
    log_df: DataFrame,
    evaluation_log: Log,
    alert_log: Log,
    now: datetime,
    recipient: str,
) -> DataFrame:
    """Alert on differences logged since each monitored source's last successful evaluation.

    Returns one row per source. Alerts are written before the evaluation is recorded, so a failure between the two
    writes only extends the next window.
    """
    sources_df = with_email_fields(
        get_scheduled_alerts(log_df, evaluation_log.read(), now), recipient
    )
    sources_df = materialize(
        sources_df.withColumn("scheduled_time", timestamp_literal(now))
    )
    alert_log.append(
        alert_log.batch_of(_scheduled_at(now), now), sources_df.filter("fired")
    )
    evaluation_log.append(
        evaluation_log.batch_of(_scheduled_at(now), now),
        sources_df.withColumn("succeeded", F.lit(True)),
    )
    return sources_df


def run_day(
    run_date: date,
    reconciler: Reconciler,
    source_target_pairs: Iterable[tuple[str, str]],
    evaluation_log: Log,
    alert_log: Log,
    recipient: str,
    time_zone: tzinfo = UTC,
) -> DailyOutcome:
    """Reconcile with a run time of 09:00, then evaluate alerts as of 09:30. Rerunning a date is idempotent.

    A failed reconciliation does not block the others or the alerts, so inspect ``reconciliations`` or pass it to
    ``raise_on_failure``.
    """
    reports = reconciler.run_all(
        source_target_pairs, datetime.combine(run_date, RECONCILE_AT, time_zone)
    )
    alert_time = datetime.combine(run_date, ALERT_AT, time_zone)
    return DailyOutcome(
        reports,
        evaluate_schedule(
            reconciler.log.read(), evaluation_log, alert_log, alert_time, recipient
        ),
    )


def _scheduled_at(scheduled_time: datetime) -> Column:
    return F.col("scheduled_time") == timestamp_literal(scheduled_time)

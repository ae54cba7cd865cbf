"""Reconcile source collections against their warehouse tables and log cell-level differences."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline import schemas
from assayline.errors import EmptySourceError, ReconcileError
from assayline.functions.dates import to_naive_utc, timestamp_literal
from assayline.operators.compare import Comparison, stringify_rows
from assayline.operators.comparison_reports import compare_incremental
from assayline.operators.documents import parse_export
from assayline.operators.mappings import load_mapping
from assayline.session import run_concurrently
from assayline.sources.logs import Log, make_batch_name
from assayline.sources.tables import create_literal_df

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReconcileReport:
    """The result of one reconciliation. ``status`` is ``clean``, ``differences``, or the category of ``error``."""

    collection: str
    target_table: str
    status: str
    difference_count: int | None = None
    unreadable_lines: int | None = None
    error: str | None = None

    @property
    def message(self) -> str:
        if self.error:
            return f"{self.collection} was not reconciled with {self.target_table}: {self.error}"
        summary = (
            f"differ in {self.difference_count} cells"
            if self.difference_count
            else "agree"
        )
        parse_warning = (
            f" {self.unreadable_lines} lines of the export were unreadable."
            if self.unreadable_lines
            else ""
        )
        return f"{self.collection} and {self.target_table} {summary}.{parse_warning}"


def raise_on_failure(reports: Iterable[ReconcileReport]) -> None:
    """Raise ``ReconcileError`` if any reconciliation failed.

    A failed run logs no differences, so it could otherwise be mistaken for a clean one.
    """
    if failures := [report.message for report in reports if report.error is not None]:
        raise ReconcileError("\n".join(failures))


def to_log_rows(
    differences_df: DataFrame, collection: str, run_time: datetime
) -> DataFrame:
    """Add the run timestamp and source columns required by the difference log."""
    return differences_df.withColumns(
        {"timestamp_checked": timestamp_literal(run_time), "source": F.lit(collection)}
    )


@dataclass(frozen=True)
class Reconciler:
    """Reconciles collections against target tables and writes to a single difference log.

    ``read_collection`` and ``read_table`` load the source and target by name. Each reconciliation logs its differences
    atomically, and is skipped if it has already logged them for the same run time. ``changed_field`` and
    ``changed_column`` name the source and target last-modified timestamps used by incremental runs.
    """

    mappings: DataFrame
    log: Log
    read_collection: Callable[[str], DataFrame]
    read_table: Callable[[str], DataFrame]
    changed_field: str = "updatedAt"
    changed_column: str = "loaded_at"

    def run(
        self,
        collection: str,
        target_table: str,
        run_time: datetime,
        since: datetime | None = None,
    ) -> ReconcileReport:
        """Reconcile a collection, optionally limited to keys changed ``since`` a given timestamp.

        Raises ``ReconcileError`` if the mappings are missing or invalid, or if the export contains no documents.
        """
        batch_filter = (F.col("source") == collection) & (
            F.col("timestamp_checked") == timestamp_literal(run_time)
        )
        batch = self.log.batch_of(batch_filter, run_time, collection, target_table)
        if metadata := self.log.note(batch):
            return ReconcileReport(
                collection,
                target_table,
                "differences",
                self.log.read(batch).count(),
                **metadata,
            )

        target_df = self.read_table(target_table)
        mapping = load_mapping(self.mappings, collection, target_df.columns)
        export = parse_export(
            self.read_collection(collection),
            mapping.fields,
            self.changed_field if since else None,
        )
        if not export.document_count:
            raise EmptySourceError(f"the export holds no document of {collection}")
        if since:
            comparison = compare_incremental(
                export.documents, target_df, mapping.columns, self.changed_column, since
            )
        else:
            comparison = Comparison(
                export.documents,
                stringify_rows(target_df, mapping.columns),
                mapping.columns,
            )

        metadata = {"unreadable_lines": export.unreadable_count}
        count = self.log.append(
            batch,
            to_log_rows(comparison.differences(), collection, run_time),
            note=metadata,
        )
        report = ReconcileReport(
            collection,
            target_table,
            "differences" if count else "clean",
            count,
            **metadata,
        )
        logger.info("%s", report.message)
        return report

    def run_all(
        self, source_target_pairs: Iterable[tuple[str, str]], run_time: datetime
    ) -> list[ReconcileReport]:
        """Reconcile (collection, table) pairs concurrently. A failure is reported without stopping the other pairs."""

        def try_reconcile(collection: str, target_table: str) -> ReconcileReport:
            try:
                return self.run(collection, target_table, run_time)
            except ReconcileError as error:
                return ReconcileReport(
                    collection, target_table, error.status, error=str(error)
                )
            except (PySparkException, Py4JJavaError, OSError) as error:
                logger.exception(
                    "Reconciling %s with %s failed", collection, target_table
                )
                return ReconcileReport(
                    collection, target_table, ReconcileError.status, error=str(error)
                )

        return run_concurrently(
            self.log.spark,
            [
                partial(try_reconcile, *pair)
                for pair in dict.fromkeys(source_target_pairs)
            ],
        )

    def run_incremental(
        self, collection: str, target_table: str, run_time: datetime, watermark_log: Log
    ) -> ReconcileReport:
        """Reconcile only keys that changed in the source or target since the previous run in ``watermark_log``.

        The first run is a full comparison. The watermark advances only after the differences have been logged.
        """
        previous_runs_df = watermark_log.read().filter(
            (F.col("source") == collection)
            & (F.col("target_table") == target_table)
            & (F.col("timestamp_checked") < timestamp_literal(run_time))
        )
        report = self.run(
            collection,
            target_table,
            run_time,
            since=previous_runs_df.agg(F.max("timestamp_checked")).first()[0],
        )
        advance_watermark(watermark_log, collection, target_table, run_time)
        return report


def advance_watermark(
    watermark_log: Log, collection: str, target_table: str, run_time: datetime
) -> None:
    """Mark all changes up to ``run_time`` as reconciled, so the next incremental run starts from that timestamp."""
    watermark_df = create_literal_df(
        watermark_log.spark,
        [(collection, target_table, to_naive_utc(run_time))],
        schemas.FINISHED_RUNS,
    )
    watermark_log.append(
        make_batch_name(run_time, collection, target_table), watermark_df
    )

"""Data cleaning jobs that write to a destination directory without modifying their input.

Each destination is written once. Rerunning a job with the same destination completes any missing output without
creating duplicates.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.checks import Check
from assayline.operators.compare import JOIN_KEY, Comparison
from assayline.operators.documents import extract_document_fields
from assayline.operators.failing_rows import with_failed_checks
from assayline.operators.mappings import ColumnMapping
from assayline.operators.repair import apply_repairs, plan_repairs
from assayline.session import materialize
from assayline.sources.logs import Log, store


class SplitResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


class RepairResult(NamedTuple):
    table: DataFrame
    audit: DataFrame


def load_documents(
    lines_df: DataFrame, mapping: ColumnMapping, destination: str
) -> SplitResult:
    """Write an export's keys and mapped fields as a flat table of strings, and quarantine malformed lines."""
    is_valid = F.col(JOIN_KEY).isNotNull()
    parsed_df = extract_document_fields(lines_df, mapping.fields)
    raw_line = F.col("document") if "document" in parsed_df.columns else F.lit("")
    parsed_df = materialize(
        parsed_df.select(
            JOIN_KEY, "texts", F.when(~is_valid, raw_line).alias("document")
        )
    )
    fields = [
        F.col("texts")[index].alias(column)
        for index, column in enumerate(mapping.columns)
    ]
    return SplitResult(
        store(
            parsed_df.filter(is_valid).select(JOIN_KEY, *fields),
            destination,
            "documents",
        ),
        store(
            parsed_df.filter(~is_valid).select("document"), destination, "quarantine"
        ),
    )


def quarantine_rows(
    df: DataFrame, checks: Mapping[str, Check], destination: str
) -> SplitResult:
    """Split a table into rows that pass all checks and quarantined rows annotated with their failed checks.

    Both partitions are computed in a single pass and committed together, so they always add up to the input.
    """
    checked_df = with_failed_checks(df, checks)
    row_status = F.when(F.col("failed_count") == 0, "accepted").otherwise("quarantined")
    output_log = Log(df.sparkSession, destination, checked_df.schema)
    output_log.append(
        "rows",
        checked_df.withColumn("row_verdict", row_status),
        split_by=["row_verdict"],
    )
    return SplitResult(
        output_log.read("rows/row_verdict=accepted").drop(
            "failed_checks", "failed_count"
        ),
        output_log.read("rows/row_verdict=quarantined"),
    )


def repair_copy(
    lines_df: DataFrame, target_df: DataFrame, mapping: ColumnMapping, destination: str
) -> RepairResult:
    """Write a copy of ``target_df`` updated with source document values where safe, along with an audit table."""
    audit_df = store(
        plan_repairs(Comparison.of(lines_df, target_df, mapping), target_df.schema),
        destination,
        "audit",
    )
    return RepairResult(
        store(
            apply_repairs(target_df, audit_df, list(mapping.columns)),
            destination,
            "table",
        ),
        audit_df,
    )

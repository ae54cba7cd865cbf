"""Incremental, subset and sampled comparisons, and summary reports of comparison results."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.dates import to_utc_ntz, timestamp_literal
from assayline.functions.expressions import column_named, sum_or_zero
from assayline.operators.compare import (
    AGREEMENT_CLASSES,
    CELL_KEY,
    JOIN_KEY,
    Comparison,
    stringify_rows,
)
from assayline.operators.documents import extract_document_fields, parse_export
from assayline.operators.lookup import LookupTable
from assayline.operators.mappings import ColumnMapping
from assayline.session import materialize
from assayline.sources.scratch import store
from assayline.sources.tables import create_literal_df


def compare_incremental(
    source_df: DataFrame,
    table: DataFrame,
    columns: Sequence[str],
    time_column: str,
    since: datetime,
) -> Comparison:
    """Compare only keys with a source ``time`` or target ``time_column`` later than ``since``.

    A null timestamp counts as a change. All documents and rows of a changed key are compared, including older ones.
    """
    row_time = column_named(time_column)
    target_df = stringify_rows(
        table,
        columns,
        keep=[
            to_utc_ntz(row_time, table.select(row_time).schema[0].dataType).alias(
                "time"
            )
        ],
    )
    source_df = source_df.select(*target_df.columns)
    is_recent = F.coalesce(F.col("time") > timestamp_literal(since), F.lit(True))
    changed_keys = LookupTable(
        source_df.unionByName(target_df).filter(is_recent).select(JOIN_KEY).distinct(),
        [JOIN_KEY],
    )
    return Comparison(
        *(
            materialize(changed_keys.join(df, "left_semi"))
            for df in (source_df, target_df)
        ),
        columns,
    )


def prepare_copy(table: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Store the stringified target rows, sorted by key within each file, for reuse by :func:`compare_subset`."""
    return store(stringify_rows(table, mapping.columns).sortWithinPartitions(JOIN_KEY))


def compare_subset(
    export_df: DataFrame, prepared_df: DataFrame, mapping: ColumnMapping
) -> Comparison:
    """Compare a small subset of a collection.

    Only target rows between the subset's minimum and maximum key are read, a narrow range for recent object ids.
    If the subset's keys can be broadcast, the other rows in that range are never shuffled.
    """
    source_df = parse_export(export_df, mapping.fields).documents
    keys = LookupTable(
        source_df.select(JOIN_KEY).distinct(),
        [JOIN_KEY],
        first=F.min(JOIN_KEY),
        last=F.max(JOIN_KEY),
    )
    target_df = prepared_df.filter(
        F.col(JOIN_KEY).between(keys.measures["first"], keys.measures["last"])
    )
    return Comparison(
        source_df,
        materialize(keys.join(target_df, "left_semi")) if keys.is_small else target_df,
        mapping.columns,
    )


def estimate_difference_rates(
    export_df: DataFrame, table: DataFrame, mapping: ColumnMapping, fraction: float
) -> DataFrame:
    """Estimate the proportion of differing keys per column by sampling a ``fraction`` of the keys.

    Sampling by key hash selects the same keys on both sides and in every run, and only the sample is shuffled.
    """
    is_sampled = F.col(JOIN_KEY).isNotNull() & (
        F.shiftrightunsigned(F.xxhash64(JOIN_KEY), 11) < fraction * 2**53
    )
    source_df = materialize(
        extract_document_fields(export_df, mapping.fields)
        .filter(is_sampled)
        .select(JOIN_KEY, "texts")
    )
    comparison = Comparison(
        source_df,
        stringify_rows(table, mapping.columns).filter(is_sampled),
        mapping.columns,
    )
    difference_counts = [
        F.struct(
            F.lit(column).alias("target_column"),
            F.count_if(F.array_contains("differing", column)).alias("keys"),
        )
        for column in mapping.columns
    ]
    paired_keys_df = comparison.differing_columns()
    totals_df = paired_keys_df.agg(
        F.count("*").alias("sampled_keys"), F.array(*difference_counts).alias("columns")
    )
    return totals_df.select("sampled_keys", F.inline("columns")).select(
        "target_column",
        "sampled_keys",
        F.col("keys").alias("differing_keys"),
        F.try_divide("keys", "sampled_keys").alias("rate_estimate"),
    )


def summarize_column_agreement(comparison: Comparison) -> DataFrame:
    """Count the pairs per mapped column that are identical, equal after normalization, both null-like or different."""
    counts_df = _add_placeholder_rows(comparison.agreement(), comparison.columns)
    pair_count = sum(map(F.col, AGREEMENT_CLASSES))
    return (
        counts_df.groupBy(F.col("column_difference").alias("target_column"))
        .agg(*(sum_or_zero(name).alias(name) for name in AGREEMENT_CLASSES))
        .select(
            "target_column",
            pair_count.alias("pair_count"),
            *AGREEMENT_CLASSES,
            F.try_divide(pair_count - F.col("different"), pair_count).alias(
                "agreement"
            ),
        )
    )


def recheck_differences(comparison: Comparison, log_df: DataFrame) -> DataFrame:
    """Return the current status of every cell in a single collection's difference log entries."""
    cells_df = log_df.groupBy(*CELL_KEY).agg(
        F.max("timestamp_checked").alias("last_logged"),
        F.count_distinct("timestamp_checked").alias("logged_runs"),
    )
    status = (
        F.when(~F.col("column_difference").isin(comparison.columns), "unmapped")
        .when(F.col("differing").isNull(), "unpaired")
        .when(F.array_contains("differing", F.col("column_difference")), "differs")
        .otherwise("resolved")
    )
    return cells_df.join(comparison.differing_columns(), JOIN_KEY, "left").select(
        *cells_df.columns, status.alias("status")
    )


def compute_downstream_impact(
    comparison: Comparison,
    downstream_df: DataFrame,
    key_column: str,
    tenant_column: str,
) -> DataFrame:
    """For each column with differences, count the downstream rows and tenants that reference its differing keys."""
    differing_keys = LookupTable(
        comparison.differing_columns().filter(F.size("differing") > 0), [JOIN_KEY]
    )
    reference_counts_df = downstream_df.groupBy(
        column_named(key_column).alias(JOIN_KEY),
        column_named(tenant_column).alias("tenant"),
    ).count()
    # Add one row with a null count per differing key so that unreferenced keys are not dropped.
    impact_df = differing_keys.join(reference_counts_df).unionByName(
        differing_keys.frame, allowMissingColumns=True
    )
    return (
        impact_df.withColumn("column_difference", F.explode("differing"))
        .groupBy("column_difference")
        .agg(
            F.count_if(F.col("count").isNull()).alias("object_count"),
            F.count_distinct(F.when(F.col("count").isNotNull(), F.col(JOIN_KEY))).alias(
                "referenced_objects"
            ),
            sum_or_zero("count").alias("affected_rows"),
            F.count_distinct("tenant").alias("affected_tenants"),
        )
    )


def _add_placeholder_rows(cells_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a null-filled placeholder row per column so that columns without pairs are still reported."""
    placeholders_df = create_literal_df(
        cells_df.sparkSession,
        [[column] for column in columns],
        "column_difference string",
    )
    return cells_df.unionByName(placeholders_df, allowMissingColumns=True)

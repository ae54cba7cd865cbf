"""Jobs that infer configuration from data and store it in the schema that downstream jobs expect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.checks.fields import to_decimal
from assayline.operators import learning
from assayline.operators.compare import JOIN_KEY
from assayline.plans.validation import RuleSuite
from assayline.session import materialize
from assayline.sources.logs import Log


def learn_range_rules(
    baseline_df: DataFrame,
    test_df: DataFrame,
    table_name: str,
    columns: Sequence[str],
    rule_log: Log,
    batch: str,
    tail_fraction: float = 0.0075,
    tolerance: float = 0.03,
) -> DataFrame:
    """Learn per-column bounds from ``baseline_df``, store them as range rules, and validate ``test_df`` against them.

    ``holds`` is true if the fraction of non-null test values that violate the rule is at most ``tolerance``.
    """
    bounds_df = materialize(learning.learn_bounds(baseline_df, columns, tail_fraction))
    rule_log.append(batch, learning.bounds_to_rules(bounds_df, table_name))
    results_df = RuleSuite(test_df, rule_log.read(batch), table_name).evaluate()
    unexpected_count = F.col("unexpected_count")
    return (
        learning.count_non_null_values(test_df, columns)
        .join(bounds_df, "column_name", "left")
        .join(results_df, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("baseline_count", F.lit(0)).alias("baseline_count"),
            F.col("value_count").alias("test_count"),
            "min_value",
            "max_value",
            unexpected_count.alias("test_unexpected"),
            (
                unexpected_count <= F.lit(to_decimal(tolerance)) * F.col("value_count")
            ).alias("holds"),
        )
    )


def learn_distribution(
    baseline_df: DataFrame, column: str, histogram_log: Log, batch: str, bins: int = 10
) -> None:
    """Store a column's baseline histogram for :func:`detect_drift`. Nothing is stored if the baseline is empty."""
    if not histogram_log.has(batch):
        histogram_log.append(batch, learning.learn_histogram(baseline_df, column, bins))


def detect_drift(
    df: DataFrame,
    column: str,
    date_col: Column,
    histogram_log: Log,
    batch: str,
    threshold: float = 0.1,
) -> DataFrame:
    """Return the daily divergence from a stored histogram with a ``drifted`` flag, or no rows if none is stored."""
    histogram = (
        histogram_log.read(batch).filter(F.col("column_name") == column.upper()).first()
    )
    if histogram is None:
        divergence_df = learning.compute_daily_divergence(
            df.limit(0), column, date_col, [], [1.0]
        )
    else:
        divergence_df = learning.compute_daily_divergence(
            df, column, date_col, histogram.cut_points, histogram.weights
        )
    return divergence_df.withColumn("drifted", F.col("divergence") > threshold)


def complete_mappings(
    lines_df: DataFrame,
    target_df: DataFrame,
    collection: str,
    mappings_df: DataFrame,
    proposal_log: Log,
    batch: str,
) -> DataFrame:
    """Infer the source field for each unmapped target column, and store high-confidence matches as mappings."""
    column_names = [
        name.upper() for name in target_df.columns if name.lower() != JOIN_KEY
    ]
    collection_mappings_df = mappings_df.dropna().filter(
        F.col("collection_name") == collection
    )
    target_columns_df = collection_mappings_df.select(
        F.upper("target_column").alias("name")
    )
    mapped_columns = {
        row.name
        for row in target_columns_df.filter(F.col("name").isin(column_names))
        .distinct()
        .collect()
    }
    proposals_df = learning.propose_mappings(
        lines_df,
        target_df,
        [name for name in column_names if name not in mapped_columns],
    )
    proposals_df = materialize(
        proposals_df.select(F.lit(collection).alias("collection_name"), "*")
    )
    proposal_log.append(batch, proposals_df.filter(F.col("source_column").isNotNull()))
    return proposals_df

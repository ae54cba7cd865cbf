"""Infer rules, expected distributions, expected row counts and column mappings from data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.checks.fields import NUMBER, CheckedTable, to_decimal
from assayline.functions.dates import timestamp_literal
from assayline.functions.expressions import (
    column_named,
    finite_or_null,
    kl_divergence,
    sum_or_zero,
)
from assayline.functions.text import canonicalize_text
from assayline.operators.compare import JOIN_KEY, stringify_rows
from assayline.operators.documents import explode_shallow_fields
from assayline.operators.frequencies import unpivot_numeric_fields
from assayline.operators.lookup import LookupTable
from assayline.operators.ordering import compute_order_statistics
from assayline.operators.run_records import RUN_KEY, results, runs
from assayline.session import materialize
from assayline.sources.tables import create_literal_df

_ROW_COUNT_CHECK = "expect_table_row_count_to_be_between"


def learn_bounds(
    baseline_df: DataFrame, columns: Sequence[str], tail_fraction: float
) -> DataFrame:
    """Return each column's tightest bounds that exclude at most ``tail_fraction`` of baseline values on each side."""
    table = CheckedTable(baseline_df)
    fields = [field.require(NUMBER) for field in table.fields(columns)]

    def get_tail_count(count: Column) -> Column:
        return F.floor(F.lit(to_decimal(tail_fraction)) * count)

    positions = [get_tail_count, lambda count: count - 1 - get_tail_count(count)]
    return compute_order_statistics(
        unpivot_numeric_fields(table.frame, fields),
        ["slot"],
        F.col("number"),
        positions,
    ).select(
        F.lit([field.name for field in fields])[F.col("slot")].alias("column_name"),
        F.col("value_count").alias("baseline_count"),
        F.col("values")[0].alias("min_value"),
        F.col("values")[1].alias("max_value"),
    )


def count_non_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values in each column."""
    table = CheckedTable(df)
    counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(field.value).alias("value_count"),
        )
        for field in table.fields(columns)
    ]
    return table.frame.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def bounds_to_rules(bounds_df: DataFrame, table_name: str) -> DataFrame:
    """Convert learned bounds to rule table rows. Infinite bounds are written as null (unbounded)."""
    between = F.array(
        finite_or_null(F.col("min_value")), finite_or_null(F.col("max_value"))
    ).alias("between")
    return bounds_df.filter(F.col("baseline_count") > 0).select(
        F.lit(table_name.upper()).alias("table_name"),
        "column_name",
        F.lit("expect_column_values_to_be_between").alias("expectation"),
        F.to_json(F.struct(F.struct(between).alias("expectedValues"))).alias(
            "parameters"
        ),
    )


def learn_histogram(baseline_df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Return cut points and weights for roughly equal-frequency bins over the baseline's finite values.

    Weights use add-one (Laplace) smoothing so that new values cannot make the divergence infinite. Returns one row,
    or no rows if the baseline has no finite values.
    """
    value = finite_or_null(column_named(column))
    positions = [
        lambda count, bin_index=bin_index: F.floor(bin_index * count / num_bins)
        for bin_index in range(1, num_bins)
    ]
    quantiles = compute_order_statistics(baseline_df, [], value, positions).first()[
        "values"
    ]
    cut_points = sorted({point for point in quantiles if point is not None})
    smoothed_total = F.count(value) + len(cut_points) + 1
    return (
        baseline_df.agg(
            F.count(value).alias("value_count"),
            F.array(
                *(
                    (count + 1) / smoothed_total
                    for count in _bin_counts(value, cut_points)
                )
            ).alias("weights"),
        )
        .filter(F.col("value_count") > 0)
        .select(
            F.lit(column.upper()).alias("column_name"),
            F.lit(cut_points).cast("array<double>").alias("cut_points"),
            "weights",
        )
    )


def compute_daily_divergence(
    df: DataFrame,
    column: str,
    day: Column,
    cut_points: Sequence[float],
    weights: Sequence[float],
) -> DataFrame:
    """Compute the KL divergence of each day's finite values from a learned histogram."""
    value = finite_or_null(column_named(column))
    divergence = kl_divergence(
        F.array(*_bin_counts(value, cut_points)), F.lit(list(weights))
    )
    grouped_by_day = df.filter(value.isNotNull()).groupBy(day.alias("day"))
    return grouped_by_day.agg(
        F.count("*").alias("value_count"), divergence.alias("divergence")
    )


def _bin_counts(value: Column, cut_points: Sequence[float]) -> list[Column]:
    """Return a count expression per bin. Bins are right-inclusive, and the first and last are unbounded."""
    bin_index = sum(
        ((value > point).cast("int") for point in cut_points),
        F.when(value.isNotNull(), 0),
    )
    return [F.count_if(bin_index == index) for index in range(len(cut_points) + 1)]


def forecast_row_counts(
    raw_df: DataFrame, cutoff: datetime, min_runs: int = 5, tolerance: float = 0.25
) -> DataFrame:
    """Forecast row counts for runs at or after ``cutoff`` from each table's earlier runs, and flag anomalies.

    Models exponential growth with a least-squares fit to the log counts. Partial and duplicate loads would distort
    the fit, so only runs within a factor of 1.5 of the table's median are used.
    """
    observed = finite_or_null(F.col("observed_value").try_cast("double"))
    counts_df = results(runs(raw_df)).filter(
        F.col("expectation_type") == _ROW_COUNT_CHECK
    )
    days_since_cutoff = (
        F.timestamp_diff("SECOND", timestamp_literal(cutoff), F.col("run_time"))
        / 86_400
    )
    history_df = materialize(
        counts_df.groupBy(*RUN_KEY, "run_time")
        .agg(F.max(observed).alias("observed"))
        .filter(F.col("observed") > 0)
        .withColumns({"day": days_since_cutoff, "level": F.ln("observed")})
    )
    is_training = F.col("run_time") < timestamp_literal(cutoff)
    models_df = _fit_growth_trend(history_df.filter(is_training)).filter(
        F.col("training_runs") >= min_runs
    )
    log_forecast = F.col("intercept") + F.col("slope") * F.col("day")
    # Clamp the exponent so the forecast stays a positive, finite double at any horizon.
    expected = F.exp(F.greatest(F.lit(-700.0), F.least(log_forecast, F.lit(700.0))))
    return (
        LookupTable(models_df, ["table_name"])
        .join(history_df.filter(~is_training))
        .select(
            *RUN_KEY,
            "run_time",
            "training_runs",
            "observed",
            expected.alias("expected"),
        )
        .withColumn(
            "is_anomaly",
            F.abs(F.col("observed") - F.col("expected"))
            > tolerance * F.col("expected"),
        )
    )


def _fit_growth_trend(training_df: DataFrame) -> DataFrame:
    stats_df = compute_order_statistics(
        training_df, ["table_name"], F.col("level"), [lambda count: F.floor(count / 2)]
    )
    medians_df = stats_df.select(
        "table_name",
        F.col("row_count").alias("training_runs"),
        F.col("values")[0].alias("median"),
    )
    is_inlier = F.abs(F.col("level") - F.col("median")) <= F.ln(F.lit(1.5))
    inliers_df = (
        LookupTable(medians_df, ["table_name"]).join(training_df).filter(is_inlier)
    )

    def mean(term: Column) -> Column:
        # Decimal sums are independent of row order, which keeps the fit deterministic across reruns.
        return F.sum(term.cast("decimal(28,10)")).cast("double") / F.count("*")

    day, log_count = F.col("day"), F.col("level")
    # Adding 1 to the variance regularizes the slope when a table's runs span only a day or two.
    slope = (mean(day * log_count) - mean(day) * mean(log_count)) / (
        mean(day * day) - mean(day) * mean(day) + 1
    )
    return inliers_df.groupBy("table_name", "training_runs").agg(
        slope.alias("slope"), (mean(log_count) - slope * mean(day)).alias("intercept")
    )


def propose_mappings(
    export_df: DataFrame, target_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each of the target ``columns``, find the source field that matches it in the most document-row pairs.

    ``support`` counts the pairs in which the column has a value. ``source_column`` is null unless the field matches in
    more than half of them. Both sides are pre-aggregated by key and text, so the join never expands individual pairs.
    """
    # Also count every document and non-empty cell under an empty-string sentinel. Matches on it give the support.
    is_document = F.col("names").isNull()
    source_counts_df = (
        explode_shallow_fields(export_df)
        .groupBy(JOIN_KEY, "names", canonicalize_text(F.col("text")).alias("text"))
        .agg(F.count("*").alias("documents"))
        .withColumn("is_support", is_document)
    )
    target_names = [column.upper() for column in columns]
    named_values = F.arrays_zip(
        F.lit(target_names).alias("target_column"), F.col("texts").alias("text")
    )
    target_counts_df = (
        stringify_rows(target_df, columns)
        .select(JOIN_KEY, F.inline(named_values))
        .withColumn("text", canonicalize_text(F.col("text")))
        .filter(F.col("text") != "")
        .withColumn("text", F.explode(F.array("text", F.lit(""))))
        .groupBy(JOIN_KEY, "target_column", "text")
        .agg(F.count("*").alias("rows"))
        .withColumn("is_support", F.col("text") == "")
    )
    matches_df = (
        source_counts_df.join(target_counts_df, [JOIN_KEY, "text", "is_support"])
        .groupBy("target_column", "names")
        .agg(F.sum(F.col("documents") * F.col("rows")).alias("pairs"))
    )
    all_columns_df = create_literal_df(
        target_df.sparkSession,
        [[name] for name in target_names],
        "target_column string",
    )
    candidate = F.struct(
        (-F.col("pairs")).alias("loss"), F.array_join("names", ".").alias("path")
    )
    best_match = F.min(F.when(~is_document, candidate))
    return (
        matches_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("target_column")
        .agg(
            best_match["path"].alias("source_column"),
            sum_or_zero(F.when(is_document, F.col("pairs"))).alias("support"),
            F.coalesce(-best_match["loss"], F.lit(0)).alias("agreeing"),
        )
        .withColumn(
            "source_column",
            F.when(2 * F.col("agreeing") > F.col("support"), F.col("source_column")),
        )
    )

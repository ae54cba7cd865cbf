"""Approximate statistics from fixed-size sketches, computed in one scan without shuffling input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.checks.fields import NUMBER, CheckedTable
from assayline.sources.tables import coalesce_input

# 2^14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and its estimated count and proportion of distinct values."""
    table = CheckedTable(df)
    agg_exprs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(field.value).alias("value_count"),
            F.hll_sketch_estimate(_distinct_sketch(field.value)).alias(
                "distinct_estimate"
            ),
        )
        for field in table.fields(table.names)
    ]
    return (
        _aggregate_to_rows(table.frame, agg_exprs)
        .withColumn("distinct_estimate", F.least("distinct_estimate", "value_count"))
        .withColumn(
            "proportion_estimate", F.try_divide("distinct_estimate", "value_count")
        )
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate the ``quantiles`` of each column, with a relative rank error of at most ``rank_error``."""
    table = CheckedTable(df)
    probabilities = F.lit([float(quantile) for quantile in quantiles])
    agg_exprs = [
        F.struct(
            F.lit(field.require(NUMBER).name).alias("column_name"),
            F.count(field.value).alias("value_count"),
            F.percentile_approx(
                field.value.cast("double"), probabilities, round(1 / rank_error)
            ).alias("estimates"),
        )
        for field in table.fields(columns)
    ]
    exploded_df = _aggregate_to_rows(table.frame, agg_exprs).select(
        "*", F.posexplode(probabilities).alias("place", "quantile")
    )
    return exploded_df.select(
        "column_name",
        "quantile",
        "value_count",
        F.col("estimates")[F.col("place")].alias("estimate"),
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return every value that makes up at least ``share`` of its column's non-null values, and none below half that."""
    table = CheckedTable(df)
    # The sketch overcounts by at most 3.5 / max_tracked of the values, which is under a quarter of the share.
    top_k = round(2 / share) + 1
    max_tracked = round(20 / share)
    agg_exprs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(field.value).alias("value_count"),
            F.call_function(
                "approx_top_k",
                F.when(field.value.isNotNull(), field.as_text()),
                F.lit(top_k),
                F.lit(max_tracked),
            ).alias("top"),
        )
        for field in table.fields(columns)
    ]
    return (
        _aggregate_to_rows(table.frame, agg_exprs)
        .select(
            "column_name",
            "value_count",
            F.inline("top").alias("frequent_value", "frequency_estimate"),
        )
        .filter(F.col("frequent_value").isNotNull())
        .filter(F.col("frequency_estimate") >= 0.75 * share * F.col("value_count"))
        .select("column_name", "frequent_value", "value_count", "frequency_estimate")
    )


def approx_affected_objects(difference_log_df: DataFrame) -> DataFrame:
    """Estimate each source's daily, rolling seven-day and cumulative counts of distinct objects with differences.

    Daily sketches are merged, so the log is read once regardless of how many periods a row belongs to.
    """
    daily_df = difference_log_df.groupBy(
        "source", F.col("timestamp_checked").cast("date").alias("day")
    ).agg(
        F.count("*").alias("difference_count"),
        _distinct_sketch(F.col("object_id")).alias("sketch"),
    )
    source_window = Window.partitionBy("source").orderBy(F.unix_date("day"))

    def estimate_objects_since(start_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(source_window.rangeBetween(start_offset, 0))
        )

    return daily_df.select(
        "source",
        "day",
        "difference_count",
        F.hll_sketch_estimate("sketch").alias("objects_day"),
        estimate_objects_since(-6).alias("objects_7d"),
        estimate_objects_since(Window.unboundedPreceding).alias("objects_to_date"),
    )


def _distinct_sketch(value: Column) -> Column:
    """Build an HLL sketch from hashed values, because the sketch supports few types and would ignore empty strings."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
    )


def _aggregate_to_rows(df: DataFrame, agg_exprs: list[Column]) -> DataFrame:
    return (
        coalesce_input(df)
        .agg(F.array(*agg_exprs).alias("entries"))
        .select(F.inline("entries"))
    )

"""Approximate statistics with documented error bounds, for tables where exact checks are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from assayline.operators import sketches
from assayline.queries.warehouse import Warehouse


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count and distinct ratio of each redemptions column, with error well under 5%."""
    return sketches.approx_cardinality(Warehouse(spark, folder).table("redemptions"))


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate five quantiles for each of four numeric columns, with a rank error of at most 0.1%."""
    columns = ["amount", "billed", "quantity", "quota_left"]
    redemptions = Warehouse(spark, folder).table("redemptions")
    return sketches.approx_quantiles(
        redemptions, columns, [0.01, 0.25, 0.5, 0.75, 0.99]
    )


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys in high-cardinality columns, using a 1% frequency threshold."""
    columns = ["voucher_id", "user_id", "tenant_id", "details"]
    return sketches.approx_frequent_values(
        Warehouse(spark, folder).table("redemptions"), columns, share=0.01
    )


def approx_affected_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative counts of differing objects per source, with error well under 5%."""
    return sketches.approx_affected_objects(
        Warehouse(spark, folder).table("difference_log")
    )

"""Queries that learn rules, distributions, row counts and column mappings from historical warehouse data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline import schemas
from assayline.functions.dates import timestamp_literal
from assayline.operators.learning import forecast_row_counts
from assayline.plans import learning
from assayline.queries.warehouse import Warehouse
from assayline.sources.logs import make_batch_name

_FEBRUARY = datetime(2024, 2, 1)
_MARCH = datetime(2024, 3, 1)


def learn_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Learn range rules from redemptions before March, store them, and evaluate them on later redemptions."""
    warehouse = Warehouse(spark, folder)
    columns = [
        "amount",
        "billed",
        "settled",
        "quantity",
        "tenant_share",
        "agent_share",
        "platform_share",
    ]
    baseline_df, holdout_df = _split_by_time(warehouse.table("redemptions"), _MARCH)
    rules_log = warehouse.new_log("rules", schemas.RULES)
    return learning.learn_range_rules(
        baseline_df,
        holdout_df,
        "redemptions",
        columns,
        rules_log,
        make_batch_name(_MARCH),
    )


def learn_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Learn and store a baseline distribution of January's amounts, then flag later days that drift from it."""
    warehouse = Warehouse(spark, folder)
    baseline_df, current_df = _split_by_time(warehouse.table("redemptions"), _FEBRUARY)
    histogram_log = warehouse.new_log("histograms", schemas.HISTOGRAMS)
    batch_name = make_batch_name(_FEBRUARY, "amount")
    learning.learn_distribution(baseline_df, "amount", histogram_log, batch_name)
    return learning.detect_drift(
        current_df,
        "amount",
        F.col("redeemed_at").cast("date"),
        histogram_log,
        batch_name,
    )


def learn_row_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each table's row counts from its runs before March, and flag volume anomalies in later runs."""
    return forecast_row_counts(Warehouse(spark, folder).raw_runs(), cutoff=_MARCH)


def learn_column_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the source document field for each unmapped column, and store the matches as mappings."""
    warehouse = Warehouse(spark, folder)
    mappings = warehouse.table("column_mappings")
    proposal_log = warehouse.new_log("mappings", schemas.MAPPINGS)

    def infer_mappings(name: str) -> DataFrame:
        return learning.complete_mappings(
            warehouse.lines(name),
            warehouse.table(name),
            name,
            mappings,
            proposal_log,
            name,
        )

    return warehouse.for_each_collection(infer_mappings)


def _split_by_time(
    redemptions: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("redeemed_at") < timestamp_literal(cutoff)
    return redemptions.filter(is_before_cutoff), redemptions.filter(~is_before_cutoff)

"""Measure replication lag between a source collection and its warehouse table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.dates import to_utc_ntz, epoch_micros
from assayline.functions.expressions import column_named
from assayline.operators.compare import JOIN_KEY, Comparison, stringify_rows
from assayline.operators.documents import parse_export
from assayline.operators.lookup import LookupTable, join_null_safe
from assayline.operators.mappings import ColumnMapping
from assayline.operators.ordering import compute_order_statistics
from assayline.sources.scratch import store


def compute_load_latency(
    export_df: DataFrame,
    target_df: DataFrame,
    mapping: ColumnMapping,
    updated_at_field: str,
    loaded_at_col: str,
) -> DataFrame:
    """Count missing, loaded and pending keys and compute load latency, grouped by the day of each key's last update.

    A key's update time is the latest ``updated_at_field`` across its documents. The key counts as loaded once a target
    row's ``loaded_at_col`` is at or after that time. Load lag may explain a mismatch for a pending key, but not for a
    loaded key. Keys without an update time are grouped under a null day.
    """
    documents_df = parse_export(export_df, mapping.fields, updated_at_field).documents
    loaded_at = column_named(loaded_at_col)
    target_rows_df = stringify_rows(
        target_df,
        mapping.columns,
        [
            to_utc_ntz(loaded_at, target_df.select(loaded_at).schema[0].dataType).alias(
                "at"
            )
        ],
    )
    update_lookup = LookupTable(
        documents_df.groupBy(JOIN_KEY).agg(F.max("time").alias("update")), [JOIN_KEY]
    )
    lag_micros = epoch_micros(F.col("at")) - epoch_micros(F.col("update"))
    lags_df = (
        update_lookup.join(target_rows_df.select(JOIN_KEY, "at"))
        .groupBy(JOIN_KEY)
        .agg(F.min(F.when(lag_micros >= 0, lag_micros)).alias("lag"))
    )
    matched_df = (
        Comparison(documents_df, target_rows_df, mapping.columns)
        .differing_columns()
        .join(lags_df, JOIN_KEY)
    )
    keys_df = store(
        update_lookup.frame.join(matched_df, JOIN_KEY, "left")
        .withColumn("day", F.col("update").cast("date"))
        .drop(JOIN_KEY)
    )

    is_missing = F.col("differing").isNull()
    is_loaded = F.col("lag").isNotNull()
    has_mismatch = F.size("differing") > 0
    is_pending = ~is_missing & ~is_loaded
    counts_df = keys_df.groupBy("day").agg(
        F.count("*").alias("key_count"),
        F.count_if(is_missing).alias("missing_keys"),
        F.count_if(is_loaded).alias("loaded_keys"),
        F.count_if(is_pending).alias("pending_keys"),
        F.count_if(is_loaded & has_mismatch).alias("loaded_differing"),
        F.count_if(is_pending & has_mismatch).alias("pending_differing"),
    )
    positions = [
        lambda count: F.floor((count - 1) / 2),
        lambda count: F.floor(count / 2),
        lambda count: count - 1,
    ]
    median_low, median_high, max_lag = (F.col("values")[index] for index in range(3))
    return join_null_safe(
        counts_df,
        compute_order_statistics(keys_df, ["day"], F.col("lag"), positions),
        ["day"],
    ).select(
        *counts_df.columns,
        ((median_low + median_high) / 2e6).alias("median_lag_seconds"),
        (max_lag / 1e6).alias("max_lag_seconds")
    )

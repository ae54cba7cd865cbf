"""Join large, potentially skewed DataFrames to lookup tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from assayline.functions.expressions import all_of, column_named, sum_or_zero
from assayline.session import materialize_with_metrics
from assayline.sources.tables import coalesce_input

BROADCAST_THRESHOLD_KEY = "spark.assayline.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20

# A key is hot if it accounts for at least this fraction of rows, so there can be at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001
_NUM_SALT_BUCKETS = 512
_HASHABLE_TYPES = (NumericType, StringType, DateType, TimestampType, TimestampNTZType)


class LookupTable:
    """A table with one row per key, materialized once with size metrics for choosing a safe join strategy.

    A small table is broadcast to avoid shuffling the other side. Otherwise both sides are shuffled, and hot keys are
    salted to spread them across tasks. Joins are null-safe. ``measures`` are additional aggregates to collect during
    materialization.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], **measures: Column):
        self.keys = list(keys)
        self.frame, self.measures = materialize_with_metrics(
            df,
            rows=F.count("*"),
            bytes=sum_or_zero(_estimate_row_bytes(df.schema)),
            **measures,
        )

    @property
    def is_empty(self) -> bool:
        return self.measures["rows"] == 0

    @property
    def is_small(self) -> bool:
        threshold = self.frame.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
        return self.measures["bytes"] <= int(threshold)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti`` joins."""
        if self.is_small:
            return join_null_safe(df, F.broadcast(self.frame), self.keys, how)

        key_hash = F.xxhash64(*map(column_named, self.keys))
        hot_hashes = (
            coalesce_input(df.select(key_hash.alias("hash")))
            .freqItems(["hash"], _HOT_KEY_FRACTION)
            .first()[0]
        )
        is_hot = key_hash.isin(hot_hashes)
        # Include the partition ID in the salt to spread duplicate rows too. The salt is deterministic on task retry.
        hashable_cols = [
            column_named(field.name)
            for field in df.schema
            if isinstance(field.dataType, _HASHABLE_TYPES)
        ]
        salt = F.pmod(
            F.hash(F.spark_partition_id(), *hashable_cols), F.lit(_NUM_SALT_BUCKETS)
        )
        salted_df = df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
        salt_values = F.sequence(
            F.lit(0), F.when(is_hot, _NUM_SALT_BUCKETS - 1).otherwise(0)
        )
        replicated_df = self.frame.withColumn("_salt", F.explode(salt_values))
        return join_null_safe(
            salted_df, replicated_df, [*self.keys, "_salt"], how
        ).drop("_salt")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's join key columns."""
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = all_of(
        column_named(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row. Avoids a window, which would process an entire group in one task."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if keys:
        return LookupTable(
            df.groupBy(*map(column_named, keys)).agg(*agg_exprs), keys
        ).join(df)
    totals = df.agg(F.struct(*agg_exprs)).scalar()
    return df.withColumn("_totals", totals).select("*", "_totals.*").drop("_totals")


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in a hash table as a fixed overhead plus the length of its variable-width fields."""
    size = F.lit(32 + 16 * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += F.coalesce(
                F.octet_length(column_named(field.name).cast("string")), F.lit(0)
            )
    return size

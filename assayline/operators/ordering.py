"""Order-dependent operations on groups too large for a single task.

A standard window sorts all rows for a key in one task. These operators instead split the rows into range partitions
of roughly equal size, process each independently, and then combine one summary row per range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from assayline.functions.expressions import any_of, column_named, let, sum_or_zero
from assayline.operators.lookup import LookupTable, join_null_safe
from assayline.session import materialize, get_shuffle_partitions

_RANGE_COLUMN = "_range"
_SAMPLES_PER_RANGE = 100
# Minimum sample count for a hot key, and the cap on hot keys. Any key outside the top 1,000 has under 0.1% of rows.
_HOT_SAMPLES, _HOT_KEYS = 10, 1000
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

Position = Callable[[Column], Column]


def plan_range_partitions(df: DataFrame) -> tuple[int, DataFrame]:
    """Return the number of range partitions for ``df`` and a sample large enough to estimate their bounds.

    Sampled bounds produce uneven ranges. Using two ranges per shuffle partition keeps even the largest smaller than
    a regular partition. Small DataFrames get fewer ranges.
    """
    row_count = df.count()
    num_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = _SAMPLES_PER_RANGE * num_partitions / max(row_count, 1)
    return min(2 * num_partitions, row_count // _SAMPLES_PER_RANGE + 1), df.sample(
        min(1.0, fraction), seed=0
    )


def partition_by_range(
    df: DataFrame,
    num_ranges: int,
    sample_df: DataFrame,
    order_by: Sequence[str],
    range_col: str,
) -> DataFrame:
    """Range-partition ``df`` on ``order_by``, using bounds that split ``sample_df`` evenly.

    Tied rows share a range. The range ID is stored in ``range_col``; groups and windows keyed on it need no further shuffle.
    """
    return _repartition_by_sampled_bounds(
        df, num_ranges, sample_df, [*map(column_named, order_by)], []
    ).withColumnRenamed(_RANGE_COLUMN, range_col)


def deduplicate_hot_keys(
    df: DataFrame, sample_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate rows whose keys are hot in ``sample_df``, so that no task has to sort all of their duplicates.

    Rows with other keys are neither shuffled nor deduplicated, so downstream steps must still handle duplicates.
    """
    key_hash = F.xxhash64(*map(column_named, keys))
    hot_keys_df = (
        sample_df.groupBy(key_hash.alias("hash"))
        .count()
        .filter(F.col("count") >= _HOT_SAMPLES)
    )
    hot_hashes = [
        row["hash"] for row in hot_keys_df.orderBy(F.desc("count")).take(_HOT_KEYS)
    ]
    if not hot_hashes:
        return df
    is_hot = key_hash.isin(hot_hashes)
    return df.filter(~is_hot).unionByName(df.filter(is_hot).distinct())


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    cut_by: str | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add a per-key running total of each amount, including the current row. ``order_by`` must have no ties.

    If :func:`partition_by_range` has already partitioned the rows by key and sort order, pass its range ID column as
    ``cut_by``. This avoids another shuffle, and ``order_by`` then only needs to order rows within a range.
    """
    group_cols = [column_named(key) for key in keys]
    amounts_df = df.withColumns(amounts)
    partitioned_df = (
        amounts_df.withColumn(_RANGE_COLUMN, column_named(cut_by))
        if cut_by
        else _repartition_with_range_id(amounts_df, group_cols, order_by)
    )
    running_window = (
        Window.partitionBy(*group_cols, _RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = {
        f"{name}_inside": F.sum(name).over(running_window) for name in amounts
    }
    local_totals_df, offsets_df = _compute_range_offsets(
        partitioned_df.withColumns(local_totals), group_cols, list(amounts)
    )
    totals = [
        (F.zeroifnull(f"{name}_before") + F.col(f"{name}_inside")).alias(name)
        for name in amounts
    ]
    # Only a range's first key can start in an earlier range, so at most one row per range has a nonzero offset.
    nonzero_offsets_df = offsets_df.filter(
        any_of(F.col(f"{name}_before") != 0 for name in amounts)
    )
    joined_df = join_null_safe(
        local_totals_df, F.broadcast(nonzero_offsets_df), [*keys, _RANGE_COLUMN], "left"
    )
    return joined_df.select(*map(column_named, df.columns), *totals)


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value: Column, positions: Sequence[Position]
) -> DataFrame:
    """Return the exact values at the given positions in each key's ascending sort order.

    Each position maps the key's non-null value count to a zero-based rank. Equal values are pre-aggregated before
    the shuffle, and only ranges containing a requested rank are sorted. Returns the keys, ``row_count``,
    ``value_count`` and ``values``, which has one element per position (null if the key has no non-null values).
    """
    group_cols = [column_named(key) for key in keys]
    counts_df = df.groupBy(*group_cols, value.alias("_value")).agg(
        F.count("*").alias("_rows")
    )
    counts_df = counts_df.withColumn(
        "_values", F.when(F.col("_value").isNull(), 0).otherwise(F.col("_rows"))
    )
    partitioned_df, offsets_df = _compute_range_offsets(
        _repartition_with_range_id(counts_df, group_cols, ["_value"]),
        group_cols,
        ["_rows", "_values"],
    )

    offset = F.col("_values_before")
    total = F.col("_values_total")
    ranks = [position(total) for position in positions]
    contains_rank = F.exists(
        F.array(*ranks),
        lambda rank: rank.between(offset, offset + F.col("_values_here") - 1),
    )
    candidates_df = LookupTable(
        offsets_df.filter(contains_rank | (total == 0)), [*keys, _RANGE_COLUMN]
    ).join(partitioned_df)

    running_window = (
        Window.partitionBy(*group_cols, _RANGE_COLUMN)
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    values_at_ranks = [
        F.min(F.when(F.col("_reached") > rank, F.col("_value"))) for rank in ranks
    ]
    return (
        candidates_df.withColumn(
            "_reached", offset + F.sum("_values").over(running_window)
        )
        .groupBy(*group_cols)
        .agg(
            F.max("_rows_total").alias("row_count"),
            F.max(total).alias("value_count"),
            F.array(*values_at_ranks).alias("values"),
        )
    )


def find_order_violations(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    value: Column,
    descending: bool = False,
    distance: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Check monotonicity per key by comparing each value with the previous one when sorted by ``order_by``.

    Rows with a null ``order_by`` or ``value`` are not compared, and ties in ``order_by`` are sorted in the expected
    direction. Returns the keys, ``row_count``, ``value_count``, ``reversals`` (steps in the wrong direction), ``ties``
    (equal consecutive values), ``first_reversal_at`` (an ``order_by`` value) and ``largest_reversal`` (the maximum
    ``distance(previous, value)`` among reversals).
    """
    return find_order_violations_multi(
        df, keys, order_by, [(value, descending)], distance
    ).drop("_slot")


def find_order_violations_multi(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    value_specs: Sequence[tuple[Column, bool]],
    distance: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Like :func:`find_order_violations`, for multiple ``(value, descending)`` pairs in one shuffle, indexed by ``_slot``."""
    group_cols = [*map(column_named, keys), F.col("_slot")]
    desc_by_col = {
        f"_value_{slot}": descending for slot, (_, descending) in enumerate(value_specs)
    }

    def build_slot_struct(slot: int, value: Column) -> Column:
        is_comparable = order_by.isNotNull() & value.isNotNull()
        value_cols = [
            (F.when(is_comparable, value) if index == slot else F.lit(None)).alias(name)
            for index, name in enumerate(desc_by_col)
        ]
        return F.struct(
            F.lit(slot).alias("_slot"),
            F.when(is_comparable, order_by).alias("_at"),
            *value_cols,
        )

    structs = F.array(
        *(build_slot_struct(slot, value) for slot, (value, _) in enumerate(value_specs))
    )
    # Duplicate rows can be in any order, so the source partition ID can safely split a long run of them across ranges.
    columns = [
        *group_cols[:-1],
        F.spark_partition_id().alias("_origin"),
        F.inline(structs),
    ]
    num_ranges = get_shuffle_partitions(df.sparkSession)
    fraction = _SAMPLES_PER_RANGE * num_ranges / max(df.count() * len(value_specs), 1)
    unpivoted_df = df.select(*columns)
    sample_df = df.sample(min(1.0, fraction), seed=0).select(*columns)
    asc_cols = [
        F.col("_at"),
        *(F.col(name) for name in desc_by_col if not desc_by_col[name]),
    ]
    desc_cols = [F.col(name) for name in desc_by_col if desc_by_col[name]]
    partitioned_df = _repartition_by_sampled_bounds(
        unpivoted_df,
        num_ranges,
        sample_df,
        group_cols + asc_cols,
        [*desc_cols, F.col("_origin")],
    )

    pairs = {name: (F.col(f"{name}_previous"), F.col(name)) for name in desc_by_col}
    is_reversal = any_of(
        current > previous if desc_by_col[name] else current < previous
        for name, (previous, current) in pairs.items()
    )
    is_tie = any_of(current == previous for previous, current in pairs.values())
    distances = (
        [distance(*pair) for pair in pairs.values()]
        if distance
        else [F.lit(None).cast("bigint")]
    )
    reversal_distance = F.when(is_reversal, F.coalesce(*distances))

    local_window = Window.partitionBy(*group_cols, _RANGE_COLUMN).orderBy(
        *asc_cols, *map(F.desc, desc_cols)
    )
    is_last = F.lead("_at").over(local_window).isNull()
    boundary_cols = {
        f"{name}_first": F.when(previous.isNull(), current)
        for name, (previous, current) in pairs.items()
    }
    boundary_cols |= {
        f"{name}_last": F.when(F.col("_is_last"), F.col(name)) for name in desc_by_col
    }
    agg_specs = {
        "_rows": (F.sum, F.lit(1)),
        "_values": (F.sum, F.when(F.col("_at").isNotNull(), 1)),
        "_reversals": (F.sum, F.when(is_reversal, 1)),
        "_ties": (F.sum, F.when(is_tie, 1)),
        "_first_reversal": (F.min, F.when(is_reversal, F.col("_at"))),
        "_largest": (F.max, reversal_distance),
        "_at": (F.min, F.col("_at")),
    }
    # Pass boundary values through the first aggregation as grouping keys: aggregating strings makes Spark sort all rows.
    range_stats_df = (
        partitioned_df.withColumns(
            {f"{name}_previous": F.lag(name).over(local_window) for name in desc_by_col}
            | {"_is_last": is_last}
        )
        .groupBy(
            *group_cols,
            _RANGE_COLUMN,
            *(value.alias(name) for name, value in boundary_cols.items()),
        )
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in agg_specs.items()
            )
        )
        .groupBy(*group_cols, _RANGE_COLUMN)
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()),
            *(F.max(name).alias(name.removesuffix("_first")) for name in boundary_cols),
        )
    )

    # Check across range boundaries by comparing each range's last value with the next range's first.
    cross_range_window = Window.partitionBy(*group_cols).orderBy(_RANGE_COLUMN)
    boundaries_df = range_stats_df.withColumns(
        {
            f"{name}_previous": F.lag(f"{name}_last").over(cross_range_window)
            for name in desc_by_col
        }
    )
    return boundaries_df.groupBy(*group_cols).agg(
        sum_or_zero("_rows").alias("row_count"),
        sum_or_zero("_values").alias("value_count"),
        (sum_or_zero("_reversals") + F.count_if(is_reversal)).alias("reversals"),
        (sum_or_zero("_ties") + F.count_if(is_tie)).alias("ties"),
        F.min(F.least("_first_reversal", F.when(is_reversal, F.col("_at")))).alias(
            "first_reversal_at"
        ),
        F.max(F.greatest("_largest", reversal_distance)).alias("largest_reversal"),
    )


def _repartition_by_sampled_bounds(
    df: DataFrame,
    num_ranges: int,
    sample_df: DataFrame,
    asc_cols: list[Column],
    desc_cols: list[Column],
) -> DataFrame:
    """Assign each row a range ID, ordered by ``asc_cols`` and then ``desc_cols``, and repartition by that ID.

    Bounds are computed from the sample and binary-searched in a column expression. With Spark's ``repartitionByRange``,
    a window over the ranges would shuffle every row again. Range IDs never decrease in sort order, regardless of the bounds.
    """

    def to_struct(columns: list[Column]) -> Column:
        return F.struct(
            *(column.alias(f"_{index}") for index, column in enumerate(columns))
        )

    def precedes(left: Column, right: Column) -> Column:
        return (left["up"] < right["up"]) | (
            (left["up"] == right["up"]) & (left["down"] > right["down"])
        )

    def compare(left: Column, right: Column) -> Column:
        return precedes(right, left).cast("int") - precedes(left, right).cast("int")

    def select_bounds(sorted_keys: Column) -> Column:
        indices = F.sequence(F.lit(1).cast("bigint"), F.lit(max(1, num_ranges - 1)))
        return F.transform(
            indices,
            lambda index: F.get(
                sorted_keys, (index * F.size(sorted_keys) / num_ranges).cast("int")
            ),
        )

    sort_key = F.struct(
        to_struct(asc_cols).alias("up"), to_struct(desc_cols).alias("down")
    )
    keyed_df = df.withColumn("_place", sort_key)
    sorted_sample = F.array_sort(F.collect_list(sort_key), compare)
    bounds_json = sample_df.agg(
        F.to_json(let(sorted_sample, select_bounds), _MICROSECOND_TIMESTAMP_OPTIONS)
    ).first()[0]
    bounds = F.from_json(
        F.lit(bounds_json),
        ArrayType(keyed_df.schema["_place"].dataType),
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )

    ranged_df = keyed_df.withColumn(_RANGE_COLUMN, F.lit(0))
    for bit in reversed(range((num_ranges - 1).bit_length())):
        candidate_id = F.col(_RANGE_COLUMN) + (1 << bit)
        exceeds_bound = precedes(F.get(bounds, candidate_id - 1), F.col("_place"))
        ranged_df = ranged_df.withColumn(
            _RANGE_COLUMN,
            F.when(exceeds_bound, candidate_id).otherwise(F.col(_RANGE_COLUMN)),
        )
    return ranged_df.drop("_place").repartitionById(num_ranges, _RANGE_COLUMN)


def _repartition_with_range_id(
    df: DataFrame, group_cols: Sequence[Column], order_by: Sequence[str]
) -> DataFrame:
    """Apply Spark's ``repartitionByRange`` and add the partition ID as the range ID."""
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        _RANGE_COLUMN, F.spark_partition_id()
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, group_cols: Sequence[Column], amount_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized rows and the sums of each amount per key and range.

    The sum columns are suffixed ``_here`` (this range), ``_before`` (preceding ranges) and ``_total`` (all ranges).
    """
    # Range bounds are sampled, so materialize the rows to ensure both outputs see the same partitioning.
    materialized_df = materialize(partitioned_df)
    range_sums_df = materialized_df.groupBy(*group_cols, _RANGE_COLUMN).agg(
        *(F.sum(name).alias(f"{name}_here") for name in amount_cols)
    )
    cross_range_window = Window.partitionBy(*group_cols).orderBy(_RANGE_COLUMN)
    preceding_window = cross_range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = cross_range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        f"{name}_before": F.coalesce(
            F.sum(f"{name}_here").over(preceding_window), F.lit(0)
        )
        for name in amount_cols
    }
    totals = {
        f"{name}_total": F.sum(f"{name}_here").over(full_window) for name in amount_cols
    }
    return materialized_df, range_sums_df.withColumns(offsets | totals)

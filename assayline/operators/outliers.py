"""Iterative z-score outlier removal (sigma clipping), so that extreme outliers do not mask smaller ones.

The retained values always form an interval. One scan summarizes them in a fixed-size histogram per group, and trim
iterations then run on the histogram as long as the bounds fall between bins. Only a bound that falls inside a bin
requires another scan, so the result is exact and takes far fewer scans than iterations.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import column_named, finite_or_null, let
from assayline.operators.lookup import LookupTable

_BINS = 32_768
_MAX_TRIMS_PER_SCAN = 100
_OCTAVES_PER_UNIT = 300


def trim_outliers(
    df: DataFrame, column: str, by: str, threshold: float = 3.0
) -> DataFrame:
    """Iteratively remove finite values that are ``threshold`` or more standard deviations from their group's mean.

    Returns one row per group with the number of ``rounds`` that removed values and statistics of the retained values.
    """
    if threshold < 1:
        raise ValueError("a threshold below 1 could remove every value")
    value, state = F.col("value"), F.col("state")
    values_df = df.select(
        column_named(by).alias("group"),
        finite_or_null(column_named(column)).alias("value"),
    )
    values_df = values_df.filter(value.isNotNull())

    remaining_df = values_df.withColumn("state", _initial_state())
    converged_dfs = []
    while True:
        states = LookupTable(
            _run_trim_pass(remaining_df, threshold),
            ["group"],
            open=F.count_if(state["status"] != "done"),
        )
        converged_dfs.append(states.frame.filter(state["status"] == "done"))
        if not states.measures["open"]:
            break
        needs_rescan = (
            (state["status"] != "done")
            & (value > state["lower"])
            & (value < state["upper"])
        )
        remaining_df = states.join(values_df).filter(needs_rescan)

    kept = state["kept"]
    return reduce(DataFrame.union, converged_dfs).select(
        F.col("group").alias(by),
        state["cuts"].alias("rounds"),
        kept["count"].alias("kept_count"),
        (state["total"] - kept["count"]).alias("removed_count"),
        kept["mean"].alias("mean"),
        _sample_stddev(kept).alias("stdev"),
        kept["least"].alias("min_kept"),
        kept["greatest"].alias("max_kept"),
    )


def _run_trim_pass(remaining_df: DataFrame, threshold: float) -> DataFrame:
    """Build per-group histograms in one scan and run as many trim iterations on them as possible."""
    value, state = F.col("value"), F.col("state")
    low = F.greatest(state["lower"], state["kept"]["least"])
    high = F.least(state["upper"], state["kept"]["greatest"])
    # Values whose squares would overflow or underflow are binned separately and scaled by a power of two.
    exponent = F.when(value == 0, 0).otherwise(
        (F.log2(F.abs(value)) / _OCTAVES_PER_UNIT).cast("int")
    )
    scale = F.col("unit")
    mean = F.avg(value / scale) * scale
    stddev = F.stddev_pop(value / scale) * scale
    bin_stats = _moments_struct(F.min(value), F.max(value), F.count("*"), mean, stddev)
    histograms_df = (
        remaining_df.withColumn("unit", F.pow(2.0, exponent * _OCTAVES_PER_UNIT))
        .groupBy("group", "state", "unit", F.width_bucket(value, low, high, _BINS))
        .agg(bin_stats.alias("bin"))
        # Histograms are small but expensive to process, so prevent Spark from coalescing their partitions.
        .repartition(remaining_df.sparkSession.sparkContext.defaultParallelism, "group")
        .groupBy("group", "state")
        .agg(F.sort_array(F.collect_list("bin")).alias("bins"))
    )

    def advance_state(acc: Column, _: Column) -> Column:
        def trim_or_rescan(active_bins: Column) -> Column:
            splits_bin = F.exists(
                active_bins, lambda b: (b["least"] <= lower) | (b["greatest"] >= upper)
            )
            kept = F.aggregate(
                F.slice(active_bins, 2, _BINS + 2), active_bins[0], _merge_moments
            )
            next_state = let(
                kept, lambda moments: _apply_trim_step(acc, moments, threshold)
            )
            return F.when(
                splits_bin, acc.withField("status", F.lit("rescan"))
            ).otherwise(next_state)

        lower, upper = acc["lower"], acc["upper"]
        overlapping_bins = F.filter(
            "bins", lambda b: (b["greatest"] > lower) & (b["least"] < upper)
        )
        return F.when(
            acc["status"] == "cut", let(overlapping_bins, trim_or_rescan)
        ).otherwise(acc)

    steps = F.sequence(F.lit(1), F.lit(_MAX_TRIMS_PER_SCAN))
    return histograms_df.select(
        "group",
        F.aggregate(
            steps, state.withField("status", F.lit("cut")), advance_state
        ).alias("state"),
    )


def _apply_trim_step(state: Column, kept: Column, threshold: float) -> Column:
    """Return the state after one z-score check of the values summarized by ``kept``."""
    margin = threshold * finite_or_null(_sample_stddev(kept))
    lower = kept["mean"] - margin
    upper = kept["mean"] + margin
    has_variance = (
        (kept["least"] < kept["greatest"])
        & (lower < kept["mean"])
        & (kept["mean"] < upper)
    )
    has_outliers = F.coalesce(
        has_variance & ((kept["least"] <= lower) | (kept["greatest"] >= upper)),
        F.lit(False),
    )
    return _state_struct(
        F.greatest(state["lower"], lower),
        F.least(state["upper"], upper),
        state["cuts"] + has_outliers.cast("int"),
        F.when(has_outliers, "cut").otherwise("done"),
        F.coalesce(state["total"], kept["count"]),
        kept,
    )


def _state_struct(
    lower: Column,
    upper: Column,
    cuts: Column,
    status: Column,
    total: Column,
    kept: Column,
) -> Column:
    """Build a group's state. ``lower`` and ``upper`` are exclusive bounds; ``kept`` summarizes the last trim's input.

    ``status`` is the next action: trim again (``cut``), scan again (``rescan``) or stop (``done``).
    """
    fields = {
        "lower": lower,
        "upper": upper,
        "cuts": cuts,
        "status": status,
        "total": total,
        "kept": kept,
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _initial_state() -> Column:
    null_double = F.lit(None).cast("double")
    null_long = F.lit(None).cast("bigint")
    null_moments = _moments_struct(
        null_double, null_double, null_long, null_double, null_double
    )
    return _state_struct(
        F.lit(float("-inf")),
        F.lit(float("inf")),
        F.lit(0),
        F.lit("cut"),
        null_long,
        null_moments,
    )


def _moments_struct(
    least: Column, greatest: Column, count: Column, mean: Column, spread: Column
) -> Column:
    """Build a struct of summary statistics. ``spread`` is the population standard deviation."""
    fields = {
        "least": least,
        "greatest": greatest,
        "count": count,
        "mean": mean,
        "spread": spread,
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _merge_moments(left: Column, right: Column) -> Column:
    """Merge two summaries with the Chan-Golub-LeVeque pairwise update. Stable far from zero, and avoids squaring."""
    count = left["count"] + right["count"]
    half_delta = right["mean"] / 2 - left["mean"] / 2
    left_weight = left["count"] / count
    right_weight = right["count"] / count
    within_stddev = F.hypot(
        left["spread"] * F.sqrt(left_weight), right["spread"] * F.sqrt(right_weight)
    )
    return _moments_struct(
        F.least(left["least"], right["least"]),
        F.greatest(left["greatest"], right["greatest"]),
        count,
        (left["mean"] / 2 + half_delta * right_weight) * 2,
        F.hypot(within_stddev, half_delta * F.sqrt(4 * left_weight * right_weight)),
    )


def _sample_stddev(moments: Column) -> Column:
    return moments["spread"] * F.sqrt(
        F.try_divide(moments["count"], moments["count"] - 1)
    )

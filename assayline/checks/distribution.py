"""Checks on column-level statistics. They ignore nulls and fail when the statistic is undefined."""

from functools import partial
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, LongType

from assayline.checks.fields import (
    BOOLEAN,
    NUMBER,
    TEXT,
    Bounds,
    Field,
    parse_list,
    as_number,
    to_decimal,
    get_type_family,
    parse_bool,
)
from assayline.checks.measures import (
    Aggregate,
    ValueCountRow,
    Frequencies,
    Modes,
    Outcome,
    Ranks,
)
from assayline.checks.registry import check
from assayline.errors import RuleError
from assayline.functions.expressions import (
    all_of,
    array_sum,
    finite_or_null,
    kl_divergence,
)


def _build_bounds_check(
    field: Field, statistic: Column, data_type: DataType, bounds: Bounds
) -> Aggregate:
    missing_count = F.count_if(field.value.isNull())
    outcome = Outcome(
        bounds.hold(statistic, data_type), missing_count, observed=statistic
    )
    return Aggregate(outcome, holds_text=field.family == TEXT)


@check
def expect_column_min_to_be_between(
    table, column, min_value=None, max_value=None, strict_min=False, strict_max=False
):
    field = table.field(column).require(NUMBER, TEXT, BOOLEAN)
    bounds = Bounds(field.family, min_value, max_value, strict_min, strict_max)
    return _build_bounds_check(field, F.min(field.value), field.data_type, bounds)


@check
def expect_column_max_to_be_between(
    table, column, min_value=None, max_value=None, strict_min=False, strict_max=False
):
    field = table.field(column).require(NUMBER, TEXT, BOOLEAN)
    bounds = Bounds(field.family, min_value, max_value, strict_min, strict_max)
    return _build_bounds_check(field, F.max(field.value), field.data_type, bounds)


@check
def expect_column_sum_to_be_between(
    table, column, min_value=None, max_value=None, strict_min=False, strict_max=False
):
    """Check the column sum. Integers and decimals are summed exactly, with 38 digits of precision."""
    field = table.field(column).require(NUMBER)
    bounds = Bounds(NUMBER, min_value, max_value, strict_min, strict_max)
    if field.type_name == "float64":
        return _build_bounds_check(
            field, finite_or_null(F.sum(field.value)), DoubleType(), bounds
        )
    sum_type = DecimalType(38, getattr(field.data_type, "scale", 0))
    return _build_bounds_check(
        field, F.try_sum(field.value.cast(sum_type)), sum_type, bounds
    )


@check
def expect_column_mean_to_be_between(
    table, column, min_value=None, max_value=None, strict_min=False, strict_max=False
):
    field = table.field(column).require(NUMBER)
    bounds = Bounds(NUMBER, min_value, max_value, strict_min, strict_max)
    return _build_bounds_check(
        field, finite_or_null(F.avg(field.value.cast("double"))), DoubleType(), bounds
    )


@check
def expect_column_stdev_to_be_between(
    table, column, min_value=None, max_value=None, strict_min=False, strict_max=False
):
    """Check the sample standard deviation (n - 1 denominator)."""
    field = table.field(column).require(NUMBER)
    bounds = Bounds(NUMBER, min_value, max_value, strict_min, strict_max)
    return _build_bounds_check(
        field,
        finite_or_null(F.stddev_samp(field.value.cast("double"))),
        DoubleType(),
        bounds,
    )


@check
def expect_column_median_to_be_between(
    table, column, min_value=None, max_value=None, strict_min=False, strict_max=False
):
    """Check the exact median, averaging the two middle values when the count is even."""
    bounds = Bounds(NUMBER, min_value, max_value, strict_min, strict_max)

    def evaluate_median(middle_values: list[Column]) -> tuple[Column, Column]:
        median = F.nanvl(middle_values[0] / 2 + middle_values[1] / 2, F.lit(None))
        return bounds.hold(median, DoubleType()), median

    positions = [
        lambda count: F.floor((count - 1) / 2),
        lambda count: F.floor(count / 2),
    ]
    return Ranks(table.field(column).require(NUMBER), positions, evaluate_median)


@check
def expect_column_quantile_values_to_be_between(table, column, quantile_ranges):
    """Check exact quantiles. Quantile q of n sorted values is at index q * (n - 1), rounded half to even."""
    if not isinstance(quantile_ranges, dict):
        raise RuleError("expected an object with quantiles and value_ranges")
    quantiles = [
        as_number(quantile)
        for quantile in parse_list(quantile_ranges.get("quantiles"), allow_empty=False)
    ]
    limits = [
        parse_list(pair) for pair in parse_list(quantile_ranges.get("value_ranges"))
    ]
    if [len(pair) for pair in limits] != [2] * len(quantiles) or not all(
        0 <= quantile <= 1 for quantile in quantiles
    ):
        raise RuleError(
            "every quantile must lie from 0 to 1 and have a range with two ends"
        )
    ranges = [Bounds(NUMBER, *pair) for pair in limits]

    def evaluate_quantiles(values: list[Column]) -> tuple[Column, Column]:
        in_range = all_of(
            bounds.hold(value, DoubleType())
            for bounds, value in zip(ranges, values, strict=True)
        )
        return in_range, F.struct(
            F.lit(quantiles).alias("quantiles"), F.array(*values).alias("values")
        )

    def get_index(quantile: float, count: Column) -> Column:
        return F.bround(F.lit(str(quantile)).cast("decimal(17,16)") * (count - 1))

    return Ranks(
        table.field(column).require(NUMBER),
        [partial(get_index, q) for q in quantiles],
        evaluate_quantiles,
    )


@check
def expect_column_unique_value_count_to_be_between(
    table, column, min_value=None, max_value=None, strict_min=False, strict_max=False
):
    bounds = Bounds(NUMBER, min_value, max_value, strict_min, strict_max)

    def build_outcome(values: ValueCountRow) -> Outcome:
        distinct_count = F.count_if(values.present)
        return _build_frequency_outcome(
            values, bounds.hold(distinct_count, LongType()), distinct_count
        )

    return Frequencies([table.field(column).require_equality()], build_outcome)


@check
def expect_column_proportion_of_unique_values_to_be_between(
    table, column, min_value=None, max_value=None, strict_min=False, strict_max=False
):
    bounds = Bounds(NUMBER, min_value, max_value, strict_min, strict_max)

    def build_outcome(values: ValueCountRow) -> Outcome:
        proportion = F.try_divide(
            F.count_if(values.present), values.rows_where(values.present)
        )
        return _build_frequency_outcome(
            values, bounds.hold(proportion, DoubleType()), proportion
        )

    return Frequencies([table.field(column).require_equality()], build_outcome)


@check
def expect_column_most_common_value_to_be_in_set(
    table, column, value_set, ties_okay=False
):
    """Check that at least one mode is in ``value_set``. The mode must be unique unless ``ties_okay`` is set."""
    expected, ties_okay = parse_list(value_set), parse_bool(ties_okay)

    def build_outcome(values: ValueCountRow) -> Outcome:
        is_mode = values.present & (values.frequency == F.col("top_frequency"))
        mode_count = F.count_if(is_mode)
        success = (F.count_if(is_mode & values.field.is_in(expected)) > 0) & (
            F.lit(ties_okay) | (mode_count == 1)
        )
        return _build_frequency_outcome(
            values,
            success,
            _collect_sorted_values(values, is_mode),
            mode_count=mode_count,
        )

    return Modes([table.field(column).require(NUMBER, TEXT, BOOLEAN)], build_outcome)


@check
def expect_column_distinct_values_to_be_in_set(table, column, value_set):
    return _build_distinct_values_check(
        table, column, value_set, forbidden=["extra_count"]
    )


@check
def expect_column_distinct_values_to_contain_set(table, column, value_set):
    return _build_distinct_values_check(
        table, column, value_set, forbidden=["absent_count"]
    )


@check
def expect_column_distinct_values_to_equal_set(table, column, value_set):
    return _build_distinct_values_check(
        table, column, value_set, forbidden=["extra_count", "absent_count"]
    )


def _build_distinct_values_check(
    table, column, value_set, forbidden: list[str]
) -> Frequencies:
    """Count extra and missing distinct values against ``value_set``. The counts named in ``forbidden`` must be zero."""
    expected = [member for member in parse_list(value_set) if member is not None]
    set_size = len(
        {
            to_decimal(member) if get_type_family(member) == NUMBER else repr(member)
            for member in expected
        }
    )

    def build_outcome(values: ValueCountRow) -> Outcome:
        matched_count = F.count_if(values.present & values.field.is_in(expected))
        counts = {
            "extra_count": F.count_if(values.present) - matched_count,
            "absent_count": set_size - matched_count,
        }
        observed = _collect_sorted_values(values, values.present)
        return _build_frequency_outcome(
            values, all_of(counts[name] == 0 for name in forbidden), observed, **counts
        )

    return Frequencies(
        [table.field(column).require(NUMBER, TEXT, BOOLEAN)], build_outcome
    )


def _build_frequency_outcome(
    values: ValueCountRow, success: Column, observed: Column, **details: Column
) -> Outcome:
    details = {"distinct_count": F.count_if(values.present), **details}
    return Outcome(
        success, values.rows_where(values.absent), observed=observed, details=details
    )


def _collect_sorted_values(values: ValueCountRow, condition: Column) -> Column:
    """Collect all matching values into a sorted array.

    For results too large for a single cell, ``operators.profile`` returns the values as rows.
    """
    return F.sort_array(F.collect_list(F.when(condition, values.field.value)))


@check
def expect_column_kl_divergence_to_be_less_than(
    table, column, partition_object, threshold
):
    """Check the KL divergence from the expected weights of categorical ``values`` or numeric ``bins``.

    An observed value with no weight makes the divergence infinite.
    """
    if not isinstance(partition_object, dict):
        raise RuleError("expected an object with weights and either values or bins")
    field = table.field(column)
    weights = _parse_weights(partition_object.get("weights"))
    if "bins" in partition_object:
        counts = _bin_counts(field.require(NUMBER), partition_object["bins"])
        tail_weights = _parse_weights(partition_object.get("tail_weights") or [0, 0])
        weights = tail_weights[:1] + weights + tail_weights[1:]
        details = {"tail_count": counts[0] + counts[-1]}
    else:
        categories = parse_list(partition_object.get("values"))
        if any(
            category in categories[:index] for index, category in enumerate(categories)
        ):
            raise RuleError("a value is listed twice")
        counts = [F.count_if(field.is_in([category])) for category in categories]
        counts.append(F.count(field.value) - F.count_if(field.is_in(categories)))
        weights = [*weights, 0.0]
        zero_weight_counts = [
            count for count, weight in zip(counts, weights, strict=False) if weight == 0
        ]
        details = {"unlisted_count": array_sum(F.array(*zero_weight_counts))}
    if len(counts) != len(weights):
        raise RuleError("there must be one weight for each value, bin and tail")
    divergence = kl_divergence(F.array(*counts), F.lit(weights))
    success = F.coalesce(divergence <= as_number(threshold), F.lit(False))
    return Aggregate(
        Outcome(
            success,
            F.count_if(field.value.isNull()),
            observed=divergence,
            details=details,
        )
    )


def _parse_weights(argument: object) -> list[float]:
    weights = [as_number(weight) for weight in parse_list(argument, allow_empty=False)]
    if min(weights) < 0:
        raise RuleError("a weight is negative")
    return weights


def _bin_counts(field: Field, edges: object) -> list[Column]:
    """Return counts for the lower tail, each bin and the upper tail.

    Each bin includes its lower edge. The last bin also includes its upper edge.
    """
    numeric_edges = [as_number(edge) for edge in parse_list(edges)]
    if len(numeric_edges) < 2 or any(
        low >= high for low, high in pairwise(numeric_edges)
    ):
        raise RuleError("bins need at least two edges, in ascending order")
    conditions = [field.at_least(edge, strict=False) for edge in edges[:-1]] + [
        field.at_least(edges[-1], strict=True)
    ]
    cumulative_counts = [
        F.count(field.value),
        *(F.count(F.when(cond, field.value)) for cond in conditions),
        F.lit(0),
    ]
    return [count - next_count for count, next_count in pairwise(cumulative_counts)]

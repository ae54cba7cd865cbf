"""Trace failed checks to the rows and values that caused them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.checks import Check
from assayline.checks.fields import CheckedTable
from assayline.checks.measures import RowCondition, Uniqueness
from assayline.errors import RuleError
from assayline.functions.dates import epoch_micros
from assayline.functions.expressions import any_of, column_named
from assayline.operators.lookup import LookupTable, with_group_aggregates
from assayline.operators.ordering import find_order_violations


def with_failed_checks(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Add ``failed_checks`` (sorted, comma-separated check names) and ``failed_count`` to every row."""
    checked_df, measures = _bind_row_checks(df, checks)
    flagged_df, failed_names = checked_df, []
    for index, (name, measure) in enumerate(sorted(measures.items())):
        if isinstance(measure, Uniqueness):
            keys = {
                f"_unique_{index}_{position}": field.value
                for position, field in enumerate(measure.fields)
            }
            keyed_df = checked_df.withColumns(keys).filter(
                any_of(F.col(key).isNotNull() for key in keys)
            )
            duplicate_flags_df = keyed_df.groupBy(*keys).agg(
                (F.count("*") > 1).alias(f"_repeated_{index}")
            )
            is_failure = F.col(f"_repeated_{index}")
            flagged_df = LookupTable(
                duplicate_flags_df.filter(is_failure), list(keys)
            ).join(flagged_df.withColumns(keys), "left")
        else:
            is_failure = measure.fails
        failed_names.append(F.when(is_failure, name))
    return flagged_df.select(
        *map(column_named, df.columns),
        F.concat_ws(",", *failed_names).alias("failed_checks"),
        sum((name.isNotNull().cast("int") for name in failed_names), F.lit(0)).alias(
            "failed_count"
        ),
    )


def top_unexpected_values(
    df: DataFrame, checks: Mapping[str, Check], limit: int
) -> DataFrame:
    """Return the ``limit`` most frequent unexpected values per row-level check, with their share of its failing rows."""
    checked_df, measures = _bind_row_checks(df, checks)
    candidates = []
    for name, measure in measures.items():
        # For uniqueness checks, every non-null value is a candidate; those that occur once are dropped after counting.
        is_uniqueness_check = isinstance(measure, Uniqueness)
        is_candidate = (
            any_of(field.value.isNotNull() for field in measure.fields)
            if is_uniqueness_check
            else measure.fails
        )
        value = F.concat_ws(", ", *(field.as_text() for field in measure.fields))
        candidate = F.struct(
            F.lit(name).alias("check_name"),
            value.alias("unexpected_value"),
            F.lit(is_uniqueness_check).alias("unique"),
        )
        candidates.append(F.when(is_candidate, candidate))
    unexpected_df = (
        checked_df.select(F.inline(F.array(*candidates)))
        .filter(F.col("check_name").isNotNull())
        .groupBy("check_name", "unexpected_value", "unique")
        .agg(F.count("*").alias("frequency"))
        .filter(~F.col("unique") | (F.col("frequency") > 1))
    )
    frequency_window = Window.partitionBy("check_name").orderBy(
        F.desc("frequency"), "unexpected_value"
    )
    top_df = unexpected_df.withColumn(
        "rank", F.row_number().over(frequency_window)
    ).filter(F.col("rank") <= limit)
    check_totals_df = unexpected_df.groupBy("check_name").agg(
        F.sum("frequency").alias("total")
    )
    return top_df.join(F.broadcast(check_totals_df), "check_name").select(
        "check_name",
        "rank",
        "unexpected_value",
        "frequency",
        (F.col("frequency") / F.col("total")).alias("share"),
    )


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return ``foreign_key`` values with no matching parent ``key``, as ``missing_key`` with their ``row_count``."""
    child_keys_df = child_df.select(
        column_named(foreign_key).alias("key"), F.lit(False).alias("is_parent")
    )
    parent_keys_df = parent_df.select(column_named(key), F.lit(True))
    return (
        child_keys_df.union(parent_keys_df)
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.count("*").alias("row_count"), F.bool_or("is_parent").alias("has_parent")
        )
        .filter(~F.col("has_parent"))
        .select(F.col("key").cast("string").alias("missing_key"), "row_count")
    )


def find_out_of_order_timestamps(
    df: DataFrame, key: str, order: str, time: str
) -> DataFrame:
    """Return keys whose timezone-naive ``time`` ever decreases when sorted by ``order``, with the largest decrease."""
    violations_df = find_order_violations(
        df.dropna(subset=[key, order, time]),
        [key],
        column_named(order),
        column_named(time),
        distance=lambda previous, current: epoch_micros(previous)
        - epoch_micros(current),
    )
    return violations_df.filter(F.col("reversals") > 0).select(
        column_named(key),
        F.col("value_count").alias("element_count"),
        F.col("reversals").alias("unexpected_count"),
        F.col("first_reversal_at").alias("first_unexpected_id"),
        F.col("largest_reversal").alias("max_step_back_us"),
    )


def _bind_row_checks(
    df: DataFrame, checks: Mapping[str, Check]
) -> tuple[DataFrame, dict]:
    """Bind row-level checks and return the DataFrame with any aggregates they require, along with their measures."""
    table = CheckedTable(df)
    measures = {name: check.bind(table) for name, check in checks.items()}
    required_aggs: dict[str, Column] = {}
    for name, measure in measures.items():
        if isinstance(measure, RowCondition):
            required_aggs |= measure.needs
        elif not isinstance(measure, Uniqueness):
            raise RuleError(f"{checks[name]!r} does not single out rows")
    return (
        with_group_aggregates(table.frame, [], required_aggs)
        if required_aggs
        else table.frame
    ), measures

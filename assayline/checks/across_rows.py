"""Checks that compare each row with other rows in the table."""

from pyspark.sql import functions as F

from assayline.checks.fields import BOOLEAN, NUMBER, TEXT, as_number, parse_bool
from assayline.checks.measures import (
    ValueCountRow,
    Monotonic,
    Outcome,
    RowCondition,
    Uniqueness,
)
from assayline.checks.registry import check
from assayline.functions.expressions import finite_or_null


@check
def expect_column_values_to_be_unique(table, column):
    return expect_compound_columns_to_be_unique(table, [column])


@check
def expect_compound_columns_to_be_unique(table, column_list):
    """Fail all rows with a duplicate composite key, including the first. Key comparison is null-safe."""

    def build_outcome(values: ValueCountRow) -> Outcome:
        is_duplicate = values.present & (values.frequency > 1)
        return Outcome.of_rows(
            values.rows_where(values.absent), values.rows_where(is_duplicate)
        )

    return Uniqueness(
        [field.require_equality() for field in table.fields(column_list)], build_outcome
    )


@check
def expect_column_values_to_be_increasing(table, column, strictly=False):
    field = table.field(column).require(NUMBER, TEXT, BOOLEAN)
    return Monotonic(
        field, table.order(), descending=False, strictly=parse_bool(strictly)
    )


@check
def expect_column_values_to_be_decreasing(table, column, strictly=False):
    field = table.field(column).require(NUMBER, TEXT, BOOLEAN)
    return Monotonic(
        field, table.order(), descending=True, strictly=parse_bool(strictly)
    )


@check
def expect_column_value_z_scores_to_be_less_than(
    table, column, threshold, double_sided=False
):
    """Check z-scores. Without a finite, positive standard deviation they are undefined, so every value fails."""
    field = table.field(column).require(NUMBER)
    value = field.value.cast("double")
    column_index = table.names.index(field.name)
    mean_alias = f"_mean_{column_index}"
    stddev_alias = f"_deviation_{column_index}"
    z_score = F.try_divide(value - F.col(mean_alias), F.col(stddev_alias))
    return RowCondition(
        [field],
        passes=(F.abs(z_score) if parse_bool(double_sided) else z_score)
        < as_number(threshold),
        needs={
            mean_alias: F.avg(value),
            stddev_alias: finite_or_null(F.stddev_samp(value)),
        },
    )

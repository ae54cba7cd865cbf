"""Checks on a table's row count and schema. Column names are compared case-insensitively."""

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from assayline.checks.fields import (
    NUMBER,
    Bounds,
    as_number,
    parse_string_list,
    parse_bool,
)
from assayline.checks.measures import Aggregate, Outcome, SchemaResult
from assayline.checks.registry import check


def _build_schema_result(success: bool, observed: object = None) -> SchemaResult:
    return SchemaResult(
        Outcome(F.lit(success), observed=None if observed is None else F.lit(observed))
    )


@check
def expect_table_row_count_to_be_between(table, min_value=None, max_value=None):
    row_count = F.count("*")
    return Aggregate(
        Outcome(
            Bounds(NUMBER, min_value, max_value).hold(row_count, LongType()),
            observed=row_count,
        )
    )


@check
def expect_table_row_count_to_equal(table, value):
    row_count = F.count("*")
    return Aggregate(Outcome(row_count == as_number(value), observed=row_count))


@check
def expect_table_column_count_to_be_between(table, min_value=None, max_value=None):
    count = F.lit(len(table.names))
    return SchemaResult(
        Outcome(
            Bounds(NUMBER, min_value, max_value).hold(count, IntegerType()),
            observed=count,
        )
    )


@check
def expect_table_column_count_to_equal(table, value):
    return _build_schema_result(len(table.names) == as_number(value), len(table.names))


@check
def expect_table_columns_to_match_ordered_list(table, column_list):
    return _build_schema_result(
        table.names == [name.upper() for name in parse_string_list(column_list)],
        table.names,
    )


@check
def expect_table_columns_to_match_set(table, column_set, exact_match=True):
    """Check column names against ``column_set``. Extra columns are allowed when ``exact_match`` is false."""
    expected = {name.upper() for name in parse_string_list(column_set)}
    actual = set(table.names)
    return _build_schema_result(
        (
            expected == actual
            if parse_bool(exact_match, default=True)
            else expected <= actual
        ),
        table.names,
    )


@check
def expect_column_to_exist(table, column, column_index=None):
    """Check that the column exists, at the zero-based ``column_index`` if given."""
    indexes = [
        index
        for index, name in enumerate(table.names)
        if isinstance(column, str) and name == column.upper()
    ]
    return _build_schema_result(
        bool(indexes) if column_index is None else as_number(column_index) in indexes
    )


@check
def expect_column_values_to_be_of_type(table, column, type_):
    return expect_column_values_to_be_in_type_list(table, column, [type_])


@check
def expect_column_values_to_be_in_type_list(table, column, type_list):
    """Check that the column's type is in ``type_list``.

    Type names are int64, float64, decimal, bool, str and other. Dates and timestamps are already normalized to date
    strings, so their type is str.
    """
    type_name = table.field(column).type_name
    return _build_schema_result(
        type_name in [name.lower() for name in parse_string_list(type_list)], type_name
    )

"""Checks that validate each row independently.

Rows where all checked columns are null are skipped, except by the null and not-null checks.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from assayline.checks.fields import (
    BOOLEAN,
    NUMBER,
    TEXT,
    Bounds,
    Field,
    parse_list,
    as_number,
    parse_string_list,
    parse_bool,
)
from assayline.checks.measures import RowCondition, TextCondition
from assayline.checks.registry import check
from assayline.errors import RuleError
from assayline.functions.dates import matches_date_format, is_common_date
from assayline.functions.expressions import all_of, any_of
from assayline.functions.json_schema import text_matches_schema
from assayline.functions.json_text import is_json
from assayline.functions.patterns import contains_pattern


@check
def expect_column_values_to_not_be_null(table, column):
    field = table.field(column)
    return RowCondition([field], field.value.isNotNull(), judges_nulls=True)


@check
def expect_column_values_to_be_null(table, column):
    field = table.field(column)
    return RowCondition([field], field.value.isNull(), judges_nulls=True)


@check
def expect_column_values_to_be_in_set(table, column, value_set):
    field = table.field(column)
    return RowCondition([field], field.is_in(parse_list(value_set)))


@check
def expect_column_values_to_not_be_in_set(table, column, value_set):
    field = table.field(column)
    return RowCondition([field], ~field.is_in(parse_list(value_set)))


@check
def expect_column_values_to_be_between(
    table, column, min_value=None, max_value=None, strict_min=False, strict_max=False
):
    field = table.field(column)
    bounds = Bounds(field.family, min_value, max_value, strict_min, strict_max)
    return RowCondition([field], bounds.hold(field.value, field.data_type))


@check
def expect_column_value_lengths_to_be_between(
    table, column, min_value=None, max_value=None
):
    field = table.field(column)
    return RowCondition(
        [field],
        Bounds(NUMBER, min_value, max_value).hold(
            F.length(field.as_text()), IntegerType()
        ),
    )


@check
def expect_column_value_lengths_to_equal(table, column, value):
    field = table.field(column)
    return RowCondition([field], F.length(field.as_text()) == as_number(value))


@check
def expect_column_values_to_match_regex(table, column, regex):
    return expect_column_values_to_match_regex_list(table, column, [regex])


@check
def expect_column_values_to_not_match_regex(table, column, regex):
    return expect_column_values_to_not_match_regex_list(table, column, [regex])


@check
def expect_column_values_to_match_regex_list(table, column, regex_list, match_on="any"):
    if match_on not in ("any", "all", None):
        raise RuleError(f"match_on must be 'any' or 'all', not {match_on!r}")
    combine = all_of if match_on == "all" else any_of
    return TextCondition.of(
        table.field(column), lambda text: combine(_matches(text, regex_list))
    )


@check
def expect_column_values_to_not_match_regex_list(table, column, regex_list):
    return TextCondition.of(
        table.field(column), lambda text: ~any_of(_matches(text, regex_list))
    )


def _matches(text: Column, regex_list: object) -> list[Column]:
    return [
        contains_pattern(text, regex)
        for regex in parse_list(regex_list, allow_empty=False)
    ]


@check
def expect_column_values_to_match_strftime_format(table, column, strftime_format):
    (date_format,) = parse_string_list([strftime_format])
    return TextCondition.of(
        table.field(column).require(TEXT),
        lambda text: matches_date_format(text, date_format),
    )


@check
def expect_column_values_to_be_dateutil_parseable(table, column):
    return TextCondition.of(table.field(column).require(TEXT), is_common_date)


@check
def expect_column_values_to_be_json_parseable(table, column):
    return TextCondition.of(table.field(column).require(TEXT), is_json)


@check
def expect_column_values_to_match_json_schema(table, column, json_schema):
    field = table.field(column).require(TEXT)
    return TextCondition.of(field, lambda text: text_matches_schema(text, json_schema))


@check
def expect_column_pair_values_to_be_equal(table, column_a, column_b):
    left, right = table.fields([column_a, column_b])
    return RowCondition([left, right], left.same_as(right))


@check
def expect_column_pair_values_a_to_be_greater_than_b(
    table, column_a, column_b, or_equal=False
):
    left = table.field(column_a).require(NUMBER, TEXT, BOOLEAN)
    right = table.field(column_b).require(left.family)
    return RowCondition(
        [left, right],
        left.value >= right.value if parse_bool(or_equal) else left.value > right.value,
    )


@check
def expect_column_pair_values_to_be_in_set(table, column_a, column_b, value_pairs_set):
    """Check that each pair is in ``value_pairs_set``. A null in an allowed pair matches a null in that column."""
    left, right = table.fields([column_a, column_b])
    pairs = [parse_list(pair) for pair in parse_list(value_pairs_set)]
    if any(len(pair) != 2 for pair in pairs):
        raise RuleError("every allowed pair must have two values")

    def matches_value(field: Field, constant: object) -> Column:
        return field.value.isNull() if constant is None else field.is_in([constant])

    return RowCondition(
        [left, right],
        any_of(matches_value(left, a) & matches_value(right, b) for a, b in pairs),
    )


@check
def expect_multicolumn_sum_to_equal(table, column_list, sum_total):
    """Check the row-wise sum, treating nulls as zero. Integers are widened first to prevent overflow."""
    fields = [field.require(NUMBER) for field in table.fields(column_list)]
    as_number(sum_total)

    def build_sum_term(field: Field) -> Column:
        if field.type_name != "int64":
            return F.coalesce(field.value, F.lit(0).cast(field.data_type))
        return F.coalesce(field.value, F.lit(0)).cast(
            "decimal(20,0)" if field.data_type == LongType() else "bigint"
        )

    total = reduce(F.try_add, map(build_sum_term, fields))
    total_type = table.frame.select(total).schema[0].dataType
    return RowCondition(fields, Field("sum", total, total_type).is_in([sum_total]))


@check
def expect_select_column_values_to_be_unique_within_record(table, column_list):
    """Check that the columns have distinct values within each row. Two nulls count as duplicates."""
    fields = table.fields(column_list)
    return RowCondition(
        fields, ~any_of(left.same_as(right) for left, right in combinations(fields, 2))
    )

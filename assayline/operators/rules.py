"""Convert the rows of a rule table into checks, and detect rules that can never take effect."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.checks import CATALOGUE, Check
from assayline.errors import RuleError
from assayline.functions import exact_json
from assayline.functions.json_text import is_json
from assayline.functions.python_text import apply_text_udf

# Sentinel ``column_name`` for table-level rules and rules that specify their columns in their parameters.
NO_COLUMN = "NONE"

_RULE_ORDER = ["expectation", "column_name", "parameters"]


@dataclass(frozen=True)
class Rule:
    """A rule that is stored ``copies`` times, with consecutive ids starting at ``rule_id``."""

    rule_id: int
    expectation: str | None
    column_name: str | None
    arguments: str | None
    copies: int = 1

    def check(self) -> Check:
        if self.arguments is None:
            raise RuleError(
                "the parameters are not a JSON object of the expected shape"
            )
        try:
            return Check(self.expectation, *json.loads(self.arguments))
        except (RecursionError, ValueError) as error:
            raise RuleError(f"no check can use such arguments: {error}") from error


def bind_arguments(rules_df: DataFrame) -> DataFrame:
    """Assign rule ids within each table and add each rule's ``arguments``; see :func:`positional_arguments`."""
    table_window = Window.partitionBy("table_name").orderBy(*_RULE_ORDER)
    rule_json = F.to_json(F.array("column_name", _valid_parameters()))
    arguments = apply_text_udf(
        lambda payload: positional_arguments(*json.loads(payload)), rule_json
    ).alias("arguments")
    numbered_df = rules_df.withColumn("rule_id", F.row_number().over(table_window))
    return numbered_df.select(
        "table_name", "rule_id", "expectation", "column_name", arguments
    )


def positional_arguments(column_name: str | None, parameters: str | None) -> str | None:
    """Return a rule's arguments as a compact JSON array, or None if ``parameters`` (valid JSON) has the wrong shape.

    The column comes first. The remaining arguments come from the first of these keys found in ``expectedValues``:
    ``value`` (its elements, or the value itself if it is not an array), ``between`` (its elements) or ``list`` (the
    whole array as one argument, unless empty or null).
    """
    config = exact_json.parse(parameters or "null")
    match config.get("expectedValues", {}) if isinstance(config, dict) else None:
        case {"value": value}:
            extra_args = value if isinstance(value, list) else [value]
        case {"between": bounds}:
            extra_args = bounds
        case {"list": values} if values not in (None, []):
            extra_args = [values] if isinstance(values, list) else None
        case expected:
            extra_args = [] if isinstance(expected, dict) else None
    if not isinstance(extra_args, list):
        return None
    return exact_json.compact(
        extra_args if column_name == NO_COLUMN else [column_name, *extra_args]
    )


def load_rules(rules_df: DataFrame, table_name: str) -> list[Rule]:
    """Load the distinct rules whose table name exactly matches the upper-cased ``table_name``, ordered by id."""
    table_rules_df = (
        rules_df.filter(F.col("table_name") == table_name.upper())
        .groupBy(*_RULE_ORDER)
        .count()
    )
    rows = table_rules_df.withColumn("valid", _valid_parameters()).collect()
    rows.sort(
        key=lambda row: [(row[name] is not None, row[name]) for name in _RULE_ORDER]
    )
    rule_ids = accumulate((row["count"] for row in rows), initial=1)
    return [
        Rule(
            rule_id,
            row.expectation,
            row.column_name,
            positional_arguments(row.column_name, row.valid),
            row["count"],
        )
        for rule_id, row in zip(rule_ids, rows, strict=False)
    ]


def lint(rules_df: DataFrame, tables: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return every rule with its arguments and first ``problem``, if any. ``tables`` maps tables to column names."""
    known_columns = {
        table.upper(): [name.upper() for name in columns]
        for table, columns in tables.items()
    }
    columns = F.from_json(
        F.lit(json.dumps(known_columns)), "map<string,array<string>>"
    )[F.col("table_name")]
    is_valid_column = (F.col("column_name") == NO_COLUMN) | F.array_contains(
        columns, F.upper("column_name")
    )
    problem = (
        F.when(F.col("arguments").isNull(), "bad_parameters")
        .when(~F.col("expectation").isin(*CATALOGUE).eqNullSafe(True), "unknown_check")
        .when(columns.isNull(), "unknown_table")
        .when(~is_valid_column.eqNullSafe(True), "unknown_column")
    )
    return bind_arguments(rules_df).withColumn("problem", problem)


def _valid_parameters() -> Column:
    return F.when(is_json(F.col("parameters")), F.col("parameters"))

"""Repair mismatched cells in a target table so that they match the source documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.functions.expressions import any_of, column_named
from assayline.functions.text import (
    NULL_TEXT,
    parse_from_text,
    is_null_like,
    values_equivalent,
)
from assayline.operators.compare import CELL_KEY, JOIN_KEY, Comparison, column_as_string
from assayline.operators.lookup import LookupTable


def plan_repairs(comparison: Comparison, schema: StructType) -> DataFrame:
    """Return each difference with a safe repair ``action`` and the cell's resulting value as a string.

    A cell is ``ambiguous`` if it has no join key or its documents conflict, ``cleared`` if the document has no value,
    ``updated`` if the document's value converts losslessly to the column's type, and otherwise ``unconvertible``.
    """
    duplicate_keys = LookupTable(
        comparison.documents.groupBy(JOIN_KEY).count().filter(F.col("count") > 1),
        [JOIN_KEY],
    )
    versions_df = comparison.cells(
        duplicate_keys.join(comparison.documents, "left_semi")
    )
    conflicts_df = (
        versions_df.groupBy(*CELL_KEY)
        .agg((F.min("text") != F.max("text")).alias("disputed"))
        .filter("disputed")
    )

    column_types = {field.name.lower(): field.dataType for field in schema}
    source_value = F.col("value_source")
    action = F.col("action")
    is_convertible = any_of(
        (F.col("column_difference") == column)
        & parse_from_text(source_value, column_types[column.lower()]).isNotNull()
        for column in comparison.columns
    )
    action_expr = (
        F.when((F.col(JOIN_KEY) == NULL_TEXT) | F.col("disputed"), "ambiguous")
        .when(is_null_like(source_value), "cleared")
        .when(is_convertible, "updated")
        .otherwise("unconvertible")
    )
    value_after = (
        F.when(action == "cleared", NULL_TEXT)
        .when(action == "updated", source_value)
        .otherwise(F.col("value_target"))
    )
    return (
        LookupTable(conflicts_df, CELL_KEY)
        .join(comparison.differences(), "left")
        .select(*CELL_KEY, source_value, "value_target", action_expr.alias("action"))
        .withColumn("value_after", value_after)
    )


def apply_repairs(
    target_df: DataFrame, repairs_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Apply the planned repairs to ``columns`` of ``target_df``, preserving its rows, types and matching cells."""
    # Each key has at most one change per column, because the plan marks conflicting cells as ambiguous.
    change = F.struct(F.lower("column_difference"), "value_source")
    changes_df = (
        repairs_df.filter(F.col("action").isin("cleared", "updated"))
        .groupBy(F.col(JOIN_KEY).alias("_object"))
        .agg(F.map_from_entries(F.collect_set(change)).alias("_changes"))
    )
    joined_df = LookupTable(changes_df, ["_object"]).join(
        target_df.withColumn("_object", column_as_string(target_df, JOIN_KEY)), "left"
    )

    repaired_cols = {}
    mapped_names = {column.lower() for column in columns}
    for field in target_df.schema:
        if field.name.lower() in mapped_names:
            source_value = F.col("_changes")[field.name.lower()]
            new_value = F.when(
                ~is_null_like(source_value),
                parse_from_text(source_value, field.dataType),
            )
            needs_update = source_value.isNotNull() & ~values_equivalent(
                source_value, column_as_string(target_df, field.name)
            )
            repaired_cols[field.name] = F.when(needs_update, new_value).otherwise(
                column_named(field.name)
            )
    return joined_df.withColumns(repaired_cols).drop("_object", "_changes")

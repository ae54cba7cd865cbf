"""Create the tables required for reconciliation."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from assayline import schemas
from assayline.sources.catalog import (
    ExistingTable,
    TableLog,
    create_namespace,
    open_log,
)


class ReconcileTables(NamedTuple):
    differences: TableLog | ExistingTable
    mappings: TableLog | ExistingTable


def open_tables(
    spark: SparkSession, namespace: str, replace: bool = False
) -> ReconcileTables:
    """Open a namespace's ``differences`` and ``mappings`` tables, creating empty ones if they do not exist."""
    return ReconcileTables(
        open_log(spark, namespace, "differences", schemas.DIFFERENCES, replace),
        open_log(spark, namespace, "mappings", schemas.MAPPINGS, replace),
    )


def init_tables(
    spark: SparkSession, namespace: str, mappings_df: DataFrame, replace: bool = False
) -> ReconcileTables:
    """Create both tables and seed ``mappings`` if it is empty. Existing data is preserved unless ``replace`` is set."""
    create_namespace(spark, namespace)
    tables = open_tables(spark, namespace, replace)
    if tables.mappings.is_empty():
        tables.mappings.append("initial", mappings_df)
    return tables

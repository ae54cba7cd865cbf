"""Logs registered as catalog tables so that users and dashboards can query them by name."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from assayline.functions.dates import epoch_micros, zoned_to_utc_ntz
from assayline.functions.expressions import any_of, column_named, quote
from assayline.sources.folders import Folder
from assayline.sources.logs import Log, make_batch_name, cast_columns
from assayline.sources.scratch import store, store_with_metric


def qualified_name(*names: str) -> str:
    """Build a multi-part table or namespace identifier, quoting parts where needed."""
    return ".".join(
        name if name.isascii() and name.isidentifier() else quote(name)
        for name in names
    )


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create ``namespace`` if it does not exist. If ``location`` is omitted, the catalog default applies."""
    escaped_location = location and location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace}"
        + (f" LOCATION '{escaped_location}'" if location else "")
    )


def open_log(
    spark: SparkSession, namespace: str, table: str, schema: str, replace: bool = False
) -> "TableLog | ExistingTable":
    """Open a log table, creating it if needed. A table created outside this library is appended to as is.

    With ``replace``, the table is recreated in a new, empty directory and the old files are left in place. Only
    tables created by this library can be replaced.
    """
    name = f"{namespace}.{qualified_name(table)}"
    if spark.catalog.tableExists(name):
        path = _get_log_table_location(spark, name)
        if not replace:
            return (
                TableLog(spark, name, path, schema)
                if path
                else ExistingTable(spark, name, schema)
            )
        if not path:
            raise ValueError(
                f"{name} exists but is not a log table of this library, so it is not replaced"
            )
        spark.sql(f"DROP TABLE {name}")
    path = f"{spark.catalog.getDatabase(namespace).locationUri}/{table.lower()}-{uuid.uuid4().hex}"
    Folder(spark, path).create()
    spark.catalog.createTable(
        name, path, "parquet", StructType.fromDDL(schema), recursiveFileLookup="true"
    )
    return TableLog(spark, name, path, schema)


class TableLog(Log):
    """A log that is registered as an external table."""

    def __init__(self, spark: SparkSession, name: str, path: str, schema: str):
        super().__init__(spark, path, schema)
        self.name = name

    def append(
        self,
        batch: str,
        df: DataFrame,
        split_by: Sequence[str] = (),
        note: Mapping | None = None,
    ) -> int:
        row_count = super().append(batch, df, split_by, note)
        self.spark.catalog.refreshTable(self.name)
        return row_count


class ExistingTable:
    """An adapter that exposes any catalog table as a :class:`Log`, using inserts instead of directory renames.

    Columns are matched by name, ignoring case and underscores, falling back to position. Extra table columns are left
    null, and JSON may be stored as a variant. A batch is identified by the filter passed to :meth:`batch_of`. Appends
    are idempotent: only missing rows are inserted, so a retried or partially written run completes without duplicates.
    """

    def __init__(self, spark: SparkSession, name: str, schema: str):
        self.spark = spark
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self._stored = spark.table(name).schema
        self._conditions: dict[str, Column] = {}
        fields_by_name = {
            _normalize_column_name(field.name): field for field in self._stored
        }
        matched_fields = [
            fields_by_name.get(_normalize_column_name(field.name))
            for field in self.schema
        ]
        if None in matched_fields:
            has_position_mismatch = any(
                match not in (None, field)
                for match, field in zip(matched_fields, self._stored, strict=False)
            )
            if has_position_mismatch or len(self._stored) != len(self.schema):
                raise ValueError(
                    f"{name} is not a log table: it lacks the columns {self.schema.names}"
                )
            matched_fields = list(self._stored)
        self._pairs = list(zip(self.schema, matched_fields, strict=True))

    def batch_of(self, batch_filter: Column, run_time: datetime, *labels: str) -> str:
        self._conditions[batch := make_batch_name(run_time, *labels)] = batch_filter
        return batch

    def has(self, batch: str) -> bool:
        return not self.read(batch).isEmpty()

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def note(self, batch: str) -> None:
        """Return None, since a plain table cannot store batch metadata."""

    def read(self, *batches: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name).select(
            *(
                _cast_to_target(table_field, log_field)
                for log_field, table_field in self._pairs
            )
        )
        return (
            df.filter(
                any_of(self._conditions.get(batch, F.lit(False)) for batch in batches)
            )
            if batches
            else df
        )

    def read_since(self, start_time: datetime) -> DataFrame:
        """Return all rows. Pruning relies on the caller's timestamp filter."""
        return self.read()

    def append(self, batch: str, df: DataFrame, note: Mapping | None = None) -> int:
        typed_df, row_count = store_with_metric(
            df.select(*cast_columns(self.schema)), F.count("*")
        )
        missing_df = (
            store(typed_df.exceptAll(self.read(batch))) if self.has(batch) else typed_df
        )
        cast_exprs = {
            table_field.name: _cast_to_target(log_field, table_field)
            for log_field, table_field in self._pairs
        }
        columns = [
            cast_exprs.get(field.name, F.lit(None).cast(field.dataType))
            for field in self._stored
        ]
        if not missing_df.isEmpty():
            missing_df.select(*columns).write.insertInto(self.name, overwrite=False)
        return row_count


def _cast_to_target(source: StructField, target: StructField) -> Column:
    value = column_named(source.name)
    types = (source.dataType, target.dataType)
    if types == (StringType(), VariantType()):
        value = F.parse_json(value)
    elif types == (VariantType(), StringType()):
        value = F.to_json(value)
    elif types == (TimestampNTZType(), TimestampType()):
        value = F.timestamp_micros(epoch_micros(value))
    elif types == (TimestampType(), TimestampNTZType()):
        value = zoned_to_utc_ntz(value)
    return value.cast(target.dataType).alias(target.name)


def _normalize_column_name(name: str) -> str:
    return name.lower().replace("_", "")


def _get_log_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the location of a table created by :func:`open_log`, or None for any other table."""
    table_metadata = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    options = table_metadata.get("Storage Properties", "").lower()
    is_log_table = (
        table_metadata.get("Type") == "EXTERNAL"
        and "recursivefilelookup=true" in options
    )
    return table_metadata["Location"] if is_log_table else None

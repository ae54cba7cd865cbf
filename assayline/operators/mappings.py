"""Mappings from a source collection's document fields to target table columns."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.errors import InvalidMappingsError, NoMappingsError


@dataclass(frozen=True)
class ColumnMapping:
    """Maps ``fields[i]`` (a name or dotted path) to ``columns[i]``. Fields are case-sensitive; columns are not."""

    collection: str
    fields: tuple[str, ...]
    columns: tuple[str, ...]

    def select(self, columns: Iterable[str]) -> "ColumnMapping":
        """Return the mappings for ``columns``, preserving the given order and casing."""
        columns = tuple(columns)
        field_by_column = {
            column.lower(): field
            for field, column in zip(self.fields, self.columns, strict=True)
        }
        if missing := [
            column for column in columns if column.lower() not in field_by_column
        ]:
            raise InvalidMappingsError(
                f"{self.collection} has no mapping for {missing}"
            )
        return ColumnMapping(
            self.collection,
            tuple(field_by_column[column.lower()] for column in columns),
            columns,
        )


def load_mapping(
    mappings_df: DataFrame,
    collection: str,
    available_columns: Sequence[str] | None = None,
) -> ColumnMapping:
    """Load the distinct, non-null mappings whose collection name exactly matches ``collection``.

    Raises if there are none, if they conflict, or if a target column is not in ``available_columns`` (when given).
    """
    collection_mappings_df = (
        mappings_df.filter(F.col("collection_name") == collection)
        .select("source_column", "target_column")
        .dropna()
    )
    field = F.col("source_column")
    column = F.lower("target_column")
    is_known = (
        F.lit(True)
        if available_columns is None
        else column.isin([name.lower() for name in available_columns])
    )
    # Aggregate to one row per case variant of an available column, plus a single row for all unknown columns.
    summary_df = collection_mappings_df.groupBy(
        F.when(is_known, F.col("target_column")).alias("column")
    ).agg(
        F.min(field).alias("field"),
        F.max(field).alias("last_field"),
        F.min("target_column").alias("example"),
    )
    rows = summary_df.collect()
    if not rows:
        raise NoMappingsError(f"the collection {collection} has no column mappings")
    if unknown := [row.example for row in rows if row.column is None]:
        raise InvalidMappingsError(
            f"{collection} is mapped to columns that its copy lacks, such as {unknown[0]}"
        )
    pairs = {
        (name, row.column.lower())
        for row in rows
        for name in (row.field, row.last_field)
    }
    if any(len(set(names)) < len(pairs) for names in zip(*pairs, strict=True)):
        raise InvalidMappingsError(
            f"{collection} maps a field to two columns, or two fields to one column"
        )
    fields, columns = zip(*sorted((row.field, row.column) for row in rows), strict=True)
    return ColumnMapping(collection, fields, columns)

"""Key and field extraction, and field profiling, for schemaless documents."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

from assayline.functions.dates import to_utc_ntz
from assayline.functions.documents import (
    field_to_string,
    field_to_timestamp,
    may_have_ambiguous_types,
    object_entries,
    reparse_fields,
    read_fields,
    parse_variant_if_ambiguous,
)
from assayline.functions.expressions import (
    built_once,
    column_named,
    pushdown_barrier,
    let,
    with_staged_columns,
)
from assayline.functions.json_text import members, sanitize_json, parse_strict_variant
from assayline.functions.text import format_as_text
from assayline.operators.lookup import LookupTable
from assayline.session import materialize
from assayline.sources.scratch import store

ID_FIELD = "_id"


class ParsedExport(NamedTuple):
    documents: DataFrame
    document_count: int
    unreadable_count: int


def extract_document_fields(
    export_df: DataFrame, fields: Sequence[str], time_field: str | None = None
) -> DataFrame:
    """Extract each ``document``'s id as ``object_id`` and its ``fields`` (names or dotted paths) as the array ``texts``.

    Values are formatted as strings, and both columns are null for lines that are not JSON objects. If ``time_field``
    is given, its timestamp is added as ``time``. A DataFrame with an ``_id`` column is treated as a typed source with
    one document per row; only the requested fields are read from it, and only the new columns are returned.
    """
    paths, time_paths = _split_field_paths(fields, time_field)
    if ID_FIELD in export_df.columns:
        key, *text_cols = (
            format_as_text(*_resolve_nested_field(export_df, path)) for path in paths
        )
        time_cols = [
            to_utc_ntz(*_resolve_nested_field(export_df, path)).alias("time")
            for path in time_paths
        ]
        return export_df.select(
            key.alias("object_id"),
            F.array(*text_cols).cast("array<string>").alias("texts"),
            *time_cols,
        )

    parsed_df = with_staged_columns(
        export_df, _build_parsing_steps(tuple(fields), time_field)
    )
    text_cols = [
        F.col("_texts")[0].alias("object_id"),
        F.slice("_texts", 2, len(fields)).alias("texts"),
    ]
    return parsed_df.select(
        *export_df.columns,
        *text_cols,
        *(F.col("_time").alias("time") for _ in time_paths),
    )


@built_once
def _build_parsing_steps(
    fields: tuple[str, ...], time_field: str | None
) -> list[dict[str, Column]]:
    """Build the staged expressions that parse a ``document`` into ``_texts`` (its id and fields) and ``_time``."""
    paths, time_paths = _split_field_paths(fields, time_field)
    document = F.col("document")
    all_paths = paths + time_paths
    reparsed = F.col("_again")
    lacks_types = F.col("_imitates") & F.col("_typed").isNull()
    values = F.coalesce(reparsed["values"], "_values")
    variant = F.when(reparsed.isNull(), F.col("_typed"))

    def stringify_value(value: Column, index: Column) -> Column:
        return F.coalesce(
            reparsed["strings"][index],
            field_to_string(value, F.lit(all_paths)[index], variant),
        )

    raw_timestamp = F.when(reparsed["strings"][len(paths)].isNull(), values[len(paths)])
    return [
        {
            "_values": read_fields(document, all_paths),
            "_imitates": may_have_ambiguous_types(document),
        },
        {"_typed": F.when(F.col("_imitates"), parse_strict_variant(document))},
        {
            "_again": pushdown_barrier(
                reparse_fields(document, all_paths, F.col("_values"), lacks_types)
            )
        },
        {
            "_texts": pushdown_barrier(
                F.when(values.isNotNull(), F.transform(values, stringify_value))
            )
        },
        *(
            {"_time": field_to_timestamp(raw_timestamp, F.lit(path), variant)}
            for path in time_paths
        ),
    ]


def _split_field_paths(
    fields: Sequence[str], time_field: str | None
) -> tuple[list[list[str]], list[list[str]]]:
    return [field.split(".") for field in (ID_FIELD, *fields)], (
        [time_field.split(".")] if time_field else []
    )


def parse_export(
    export_df: DataFrame, fields: Sequence[str], time_field: str | None = None
) -> ParsedExport:
    """Parse an export once and store the result, so later passes read only ``texts`` or its ``digest``."""
    parsed_df = extract_document_fields(export_df, fields, time_field).select(
        "object_id", "texts", *(["time"] if time_field else [])
    )
    observation = Observation()
    observed_df = parsed_df.observe(
        observation,
        F.count("*").alias("lines"),
        F.count("object_id").alias("documents"),
    )
    documents_df = store(observed_df.withColumn("digest", F.xxhash64("texts"))).filter(
        F.col("object_id").isNotNull()
    )
    counts = observation.get
    return ParsedExport(
        documents_df, counts["documents"], counts["lines"] - counts["documents"]
    )


def explode_shallow_fields(export_df: DataFrame) -> DataFrame:
    """Explode each document's fields, up to two levels deep, into rows of ``object_id``, ``names`` and ``text``.

    Each document has one row with null ``names`` in place of its id field.
    """
    document = F.col("document")

    def get_child_fields(parent: Column) -> Column:
        def build_child_structs(entries: Column) -> Column:
            child_fields = F.transform(
                entries,
                lambda entry: _field_struct(
                    F.array(parent["key"], entry["key"]), entry["value"]
                ),
            )
            return F.when(
                _wrapper_type(entries["key"]).isNull(), child_fields
            ).otherwise(F.array())

        return let(object_entries(parent["value"]), build_child_structs)

    def flatten_two_levels(entries: Column) -> Column:
        objects = F.filter(entries, lambda entry: entry["value"].startswith("{"))
        top_level = F.transform(
            entries, lambda entry: _field_struct(F.array(entry["key"]), entry["value"])
        )
        return F.concat(
            F.array(F.lit(None)),
            top_level,
            F.flatten(F.transform(objects, get_child_fields)),
        )

    fields = let(
        F.filter(object_entries(document), lambda entry: entry["key"] != ID_FIELD),
        flatten_two_levels,
    )
    return (
        extract_document_fields(
            export_df.withColumn("document", pushdown_barrier(sanitize_json(document))),
            [],
        )
        .filter(F.col("object_id").isNotNull())
        .withColumn("typed", parse_variant_if_ambiguous(document))
        .select("object_id", "typed", F.inline(fields))
        .select(
            "object_id",
            "names",
            field_to_string(F.col("value"), F.col("names"), F.col("typed")).alias(
                "text"
            ),
        )
    )


def profile_document_fields(export_df: DataFrame, mappings_df: DataFrame) -> DataFrame:
    """Count documents by collection, field path and JSON type, and flag whether each path is mapped.

    Documents with the same schema share paths and types, so they are counted first and only one of them is traversed.
    """
    document = F.col("document")
    # The schema cannot distinguish very long integers from very long doubles, so group those documents by content.
    long_number_key = F.when(document.rlike(r":\s*+-?\d{19}"), document)
    schemas_df = (
        export_df.withColumn("document", pushdown_barrier(sanitize_json(document)))
        .withColumn(
            "shape",
            pushdown_barrier(F.schema_of_variant(parse_strict_variant(document))),
        )
        .filter(F.col("shape").startswith("OBJECT"))
        .groupBy("collection_name", "shape", long_number_key)
        .agg(F.count("*").alias("documents"), F.any_value(document).alias("document"))
    )

    def describe_field(field: Column) -> Column:
        return F.struct(
            F.array_join(field["names"], ".").alias("field_path"),
            _json_type(field).alias("json_type"),
        )

    fields = _flatten_fields(
        parse_strict_variant(document),
        depth_bound=F.regexp_count("shape", F.lit("OBJECT<")),
    )
    # Append a null entry to get the total document count.
    field_types = F.array_append(
        F.array_distinct(F.transform(fields, describe_field)), F.lit(None)
    )
    counts_df = materialize(
        schemas_df.select("collection_name", "documents", F.inline(field_types))
        .groupBy("collection_name", "field_path", "json_type")
        .agg(F.sum("documents").alias("document_count"))
    )
    is_total = F.col("field_path").isNull()
    totals_df = counts_df.filter(is_total).select(
        "collection_name", F.col("document_count").alias("total")
    )
    mapped_paths_df = (
        mappings_df.dropna()
        .select("collection_name", F.col("source_column").alias("field_path"))
        .distinct()
    )
    return (
        LookupTable(totals_df, ["collection_name"])
        .join(counts_df.filter(~is_total))
        .join(
            mapped_paths_df.withColumn("mapped", F.lit(True)),
            ["collection_name", "field_path"],
            "left",
        )
        .select(
            *counts_df.columns,
            (F.col("document_count") / F.col("total")).alias("share"),
            F.col("mapped").isNotNull().alias("is_mapped"),
        )
    )


def _resolve_nested_field(
    df: DataFrame, path: Sequence[str]
) -> tuple[Column, DataType]:
    """Return the value and type at a case-sensitive path through structs and maps. Missing fields resolve to null."""
    value, data_type = None, df.schema
    for name in path:
        if isinstance(data_type, StructType) and name in data_type.names:
            value = column_named(name) if value is None else value[name]
            data_type = data_type[name].dataType
        elif isinstance(data_type, MapType) and data_type.keyType == StringType():
            value = value[name]
            data_type = data_type.valueType
        else:
            return F.lit(None).cast("string"), StringType()
    return value, data_type


def _field_struct(path: Column, value: Column) -> Column:
    return F.struct(path.alias("names"), value.alias("value"))


def _wrapper_type(keys: Column) -> Column:
    """Return the type of the Extended JSON wrapper with these keys, or null if they match no supported wrapper."""
    return F.when(keys == F.lit(["$oid"]), "object_id").when(
        keys == F.lit(["$date"]), "date"
    )


def _object_type(value: Column) -> Column:
    return let(
        F.map_keys(members(value)),
        lambda keys: _wrapper_type(keys).when(keys.isNotNull(), "object"),
    )


def _flatten_fields(document: Column, depth_bound: Column) -> Column:
    """Collect all nested fields of a variant breadth-first, without descending into arrays or Extended JSON wrappers."""

    def get_child_fields(field: Column) -> Column:
        entries = F.map_entries(members(field["value"]))
        return F.transform(
            entries,
            lambda entry: _field_struct(
                F.array_append(field["names"], entry["key"]), entry["value"]
            ),
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        objects = F.filter(
            F.element_at(levels, -1),
            lambda field: _object_type(field["value"]) == "object",
        )
        return F.array_append(levels, F.flatten(F.transform(objects, get_child_fields)))

    top_level = get_child_fields(
        _field_struct(F.array().cast("array<string>"), document)
    )
    return F.flatten(
        F.aggregate(
            F.sequence(F.lit(1), depth_bound), F.array(top_level), append_next_level
        )
    )


def _json_type(field: Column) -> Column:
    def get_child_json(parent: Column, name: Column) -> Column:
        return F.map_from_entries(object_entries(parent))[name]

    spark_type = F.schema_of_variant(field["value"])
    raw_json = F.aggregate(field["names"], F.col("document"), get_child_json)
    non_object_type = (
        F.when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.isin("STRING", "BOOLEAN"), F.lower(spark_type))
        .when(spark_type == "VOID", "null")
        .when((spark_type == "BIGINT") | raw_json.rlike(r"^-?\d+$"), "integer")
        .otherwise("double")
    )
    return F.coalesce(_object_type(field["value"]), non_object_type)

"""Read tables stored as ``<folder>/<name>.parquet`` and build small DataFrames from config values."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from assayline.sources.folders import get_input_file_sizes

# Approximate default size of a Parquet row group, the smallest unit a scan can be split into.
_ROW_GROUP_BYTES = 128 << 20
_FILE_COUNT_THRESHOLD = 16
_TARGET_TASK_COUNT = 4096


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table, inferring the schema unless ``schema`` is given."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        table_path(folder, name)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too few and too small to use them all.

    Use this before expensive per-row work such as JSON parsing. Large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = (
        []
        if df.isStreaming
        else get_input_file_sizes(
            df, limit=min(parallelism // 2, _FILE_COUNT_THRESHOLD)
        )
    )
    return (
        df.repartition(parallelism)
        if file_sizes and max(file_sizes) <= _ROW_GROUP_BYTES
        else df
    )


def coalesce_input(df: DataFrame) -> DataFrame:
    """Cap the partition count of a very large input without a shuffle, while still using the whole cluster.

    Use this before sketch aggregations, where a single task merges the sketches from every partition.
    """
    return df.coalesce(
        max(_TARGET_TASK_COUNT, df.sparkSession.sparkContext.defaultParallelism)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of config or result rows. Unlike ``createDataFrame``, this needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )

"""Shared Spark helpers for text columns, Arrow batch processing, sampling and skew-safe joins."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayline.functions.expressions import pushdown_barrier
from assayline.llm.arrays import batch_by_size
from assayline.sources.scratch import distribute_package

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size to bound Python worker memory. Call this at the start of a job."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def text_bytes(col_name: str = "text") -> Column:
    return text_or_empty(col_name).cast("binary")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Return a hash key that identifies a document across scans, even if its id is null or duplicated."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), text_or_empty())


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_col, pushdown_barrier(struct))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_text_annotations(
    docs: DataFrame,
    func: Callable[[list[bytes]], Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of UTF-8 texts and add the resulting columns. Only the text is sent to Python."""
    distribute_package(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_texts(texts: pa.Array) -> pa.Array:
        blocks = batch_by_size(texts.to_pylist(), block_bytes)
        return pa.concat_arrays(
            [
                _to_record_batch(func(block), arrow_schema).to_struct_array()
                for block in blocks
            ]
        )

    return expand_struct(docs, F.arrow_udf(annotate_texts, spark_schema)(text_bytes()))


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It takes Arrow batches and yields each batch as a sequence of columns."""
    distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(map_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` takes and yields tuples. Best suited to expensive per-row work."""

    def row_size(row: tuple) -> int:
        return sum(
            memoryview(value).nbytes if isinstance(value, (bytes, np.ndarray)) else 32
            for value in row
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows in batch_by_size(func(iter_rows(batches)), BATCH_BYTES, row_size):
            yield list(zip(*rows, strict=True))

    return map_batches(df, map_partition, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def compress_texts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with a Zstandard-compressed ``packed`` column, which cuts its shuffle size by a third."""

    def compress(texts: list[bytes]) -> list:
        return [list(map(zstandard.ZstdCompressor(level=1).compress, texts))]

    return with_text_annotations(docs, compress, "packed binary").drop("text")


def make_text_decompressor() -> Callable[[bytes], bytes]:
    """Return a function that decompresses the output of :func:`compress_texts`. Create one per task."""
    return zstandard.ZstdDecompressor().decompress


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, letting adaptive query execution (AQE) split hot keys.

    AQE only handles skew when both sides are shuffled for the join. Recomputing the join key forces that shuffle by
    hiding from the planner that the aggregate is already partitioned by it.
    """
    return df.join(agg_df.withColumn(key, pushdown_barrier(F.col(key))), key, how)


def bottom_k_by_hash(df: DataFrame, hash_col: str, k: int) -> DataFrame:
    """Return one row for each of the ``k`` smallest 64-bit hashes in ``hash_col``.

    A plain top-k would fetch ``k`` rows from every task, so an approximate distinct count is used to prefilter the
    input to about ``2 * k`` hashes.
    """
    fraction = min(
        1.0, (2 * k + 50) / max(df.agg(F.approx_count_distinct(hash_col)).first()[0], 1)
    )
    candidates = df.where(
        F.col(hash_col) <= min(int(fraction * 2**64), 2**64 - 1) - 2**63
    )
    return candidates.dropDuplicates([hash_col]).orderBy(hash_col).limit(k)


def sample_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct ``text`` values by hash. Duplicates do not affect the sampling probability."""
    hashed = docs.select("text", F.xxhash64(text_or_empty()).alias("draw"))
    return (
        bottom_k_by_hash(hashed, "draw", size)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .drop("draw")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` labelled documents by hash and return their ``text`` and 0/1 ``label``.

    Rows with a null id or label are dropped. Texts are deduplicated, keeping the minimum label.
    """
    valid_labels = labels.select(
        doc_id(), F.col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels = bottom_k_by_hash(
        valid_labels.withColumn("draw", F.xxhash64("doc_id", "label")), "draw", size
    )
    sampled_docs = docs.select(doc_id(), text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("text").agg(F.min("label").alias("label"))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)

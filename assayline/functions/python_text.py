"""Python UDF fallback for the few strings that Spark's built-in parsers and regex engine cannot handle."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from assayline.sources.scratch import distribute_package


def apply_text_udf(
    func: Callable[[str], object], text: Column, return_type: str = "string"
) -> Column:
    """Apply ``func`` to each string using an Arrow UDF. Nulls pass through at negligible cost.

    Spark does not allow the returned column inside the lambda of a higher-order function.
    """
    distribute_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        if batch.null_count == len(batch):
            return pa.nulls(len(batch), arrow_type)
        results = [
            None if raw is None else func(raw.decode(errors="replace"))
            for raw in batch.to_pylist()
        ]
        return pa.array(results, arrow_type)

    return F.arrow_udf(process_batch, spark_type)(text.cast("binary"))

"""Replay a static table through a streaming job, to backfill its output or test it before deployment."""

import math
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.session import make_unique_path
from assayline.sources.folders import Folder
from assayline.sources.logs import Log

Output = TypeVar("Output")


def replay(
    df: DataFrame, job: Callable[[DataFrame, str, str], Output], num_batches: int = 3
) -> Output:
    """Stream all rows to ``job(stream, destination, checkpoint)`` in random batches and return its final result.

    The job runs twice to simulate scheduled runs: it processes all but the last batch, then restarts from its
    checkpoint to process the last one.
    """
    spark = df.sparkSession
    work_dir = Folder(spark, make_unique_path(spark, "replay"))
    staging_dir = work_dir / "pending"
    df.withColumn("delivery", F.floor(F.rand(0) * num_batches)).write.partitionBy(
        "delivery"
    ).parquet(staging_dir.path)
    source_log = Log(spark, (work_dir / "inbox").path, df.schema)
    source_log.folder.create()

    partitions = staging_dir.names()
    for new_partitions in (partitions[:-1], partitions[-1:]):
        file_count = sum(len((staging_dir / name).names()) for name in new_partitions)
        for name in new_partitions:
            (staging_dir / name).move_to(source_log.folder / name.replace("=", "-"))
        stream_df = source_log.stream(
            files_per_batch=(
                math.ceil(file_count / len(new_partitions)) if new_partitions else None
            )
        )
        output = job(
            stream_df, (work_dir / "output").path, (work_dir / "checkpoint").path
        )
    return output

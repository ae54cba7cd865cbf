"""Temporary files that a job writes to shared storage. They are deleted when the application exits."""

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from assayline.session import make_unique_path
from assayline.sources.folders import Folder

_CONTEXTS_WITH_PACKAGE = weakref.WeakSet()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    folder = Folder(spark, make_unique_path(spark, purpose))
    folder.create_temporary()
    return folder


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back, so the result survives executor loss.

    Unlike a checkpoint, the Parquet copy supports column pruning and gives the planner size statistics.
    """
    path = (create_scratch_folder(df.sparkSession, "table") / "rows").path
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Like :func:`store`, but also return a count or sum over the stored data (0 if it is empty)."""
    stored_df = store(df)
    return stored_df, stored_df.agg(metric).first()[0] or 0


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not need to be installed there."""
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    # A package imported from an archive was already submitted with the job.
    if context in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_file = (
        create_scratch_folder(spark, "library")
        / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    zip_file.write(buffer.getvalue())
    context.addPyFile(zip_file.uri())
    _CONTEXTS_WITH_PACKAGE.add(context)

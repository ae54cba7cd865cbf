"""Document store I/O: exported JSON lines in a single ``document`` column, or typed rows from a connector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.errors import EmptySourceError


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file or directory, optionally compressed, as text so malformed lines can be quarantined."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).toDF(
        "document"
    )


def write_json_lines(lines_df: DataFrame, path: str) -> None:
    """Write one document per line. Embedded LFs become CRs, which JSON treats the same but which do not split lines."""
    lines_df.select(F.replace("document", F.lit("\n"), F.lit("\r"))).write.text(
        path, lineSep="\n"
    )


def select_collection_lines(export_df: DataFrame, collection: str) -> DataFrame:
    """Filter an export by ``collection_name`` and return its ``document`` column."""
    return export_df.filter(F.col("collection_name") == collection).select("document")


def read_connector(
    spark: SparkSession, source_format: str, **options: str
) -> DataFrame:
    """Read typed documents from any Spark data source, such as a document store connector, using ``options``.

    A comparison selects only ``_id`` and the mapped fields, so the source can omit all other fields.
    """
    documents_df = spark.read.format(source_format).options(**options).load()
    if "_id" not in documents_df.columns:
        raise EmptySourceError(
            f"the {source_format} source has no documents with an _id"
        )
    return documents_df

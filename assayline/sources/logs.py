"""Parquet logs with idempotent writes, so interrupted jobs can be retried safely."""

import hashlib
import json
import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.functions.dates import to_naive_utc
from assayline.functions.expressions import column_named, quote
from assayline.sources.folders import Folder

_METADATA_FILE = "_note.json"
_RUN_TIMESTAMP_PATTERN = re.compile(r"\d{8}T\d{12}")
_CHANGES_PER_SNAPSHOT = 16


def make_batch_name(run_time: datetime, *labels: str) -> str:
    """Build the directory name for a run's output. A hash distinguishes labels that differ only in case or symbols."""
    parts = [
        f"{to_naive_utc(run_time):%Y%m%dT%H%M%S%f}",
        *(re.sub(r"[^A-Za-z0-9]+", "_", label)[:60] for label in labels),
    ]
    if labels:
        parts.append(hashlib.sha256(repr(labels).encode()).hexdigest()[:12])
    return "-".join(parts)


def make_unique_batch_name() -> str:
    """Build a unique directory name for an append that does its own deduplication and may hold rows from any run."""
    return f"added-{make_batch_name(datetime.now(UTC))}-{uuid.uuid4().hex[:12]}"


def cast_columns(schema: StructType) -> list[Column]:
    return [
        column_named(field.name).cast(field.dataType).alias(field.name)
        for field in schema
    ]


class Log:
    """An append-only table with one subdirectory per named batch.

    Each batch is written to a hidden staging directory and committed atomically by renaming it. A batch name is
    committed only once, which makes appends idempotent. The file system must support atomic directory renames, and
    only one job at a time may write a given batch name.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def path(self) -> str:
        return self.folder.path

    def batch_of(self, batch_filter: Column, run_time: datetime, *labels: str) -> str:
        """Return a run's batch name. Only logs without batch directories use ``batch_filter`` to identify its rows."""
        return make_batch_name(run_time, *labels)

    def has(self, batch: str) -> bool:
        return (self.folder / batch).exists()

    def batches(self) -> list[str]:
        return self.folder.names()

    def is_empty(self) -> bool:
        return not self.batches()

    def note(self, batch: str) -> dict | None:
        """Return the metadata stored with a batch, if any."""
        metadata_file = self.folder / batch / _METADATA_FILE
        return json.loads(metadata_file.read()) if metadata_file.exists() else None

    def append(
        self,
        batch: str,
        df: DataFrame,
        split_by: Sequence[str] = (),
        note: Mapping | None = None,
    ) -> int:
        """Write ``df`` as ``batch`` unless it exists, and return the batch's row count. Empty input creates no batch.

        ``split_by`` names extra columns to partition the batch by. ``note`` is metadata committed with the rows.
        """
        if self.has(batch):
            return self.read(batch).count()
        observation = Observation()
        typed_df = df.select(*cast_columns(self.schema), *split_by).observe(
            observation, F.count("*").alias("rows")
        )
        with self.folder.staging() as staging_dir:
            typed_df.write.partitionBy(list(split_by)).parquet(staging_dir.path)
            row_count = observation.get["rows"]
            if note is not None:
                (staging_dir / _METADATA_FILE).write(json.dumps(note).encode())
            if row_count:
                staging_dir.move_to(self.folder / batch)
        return row_count

    def read(self, *batches: str) -> DataFrame:
        """Read the given batches, or the whole log if none are given, as of the time of the call."""
        return self._scan(
            [batch for batch in batches if self.has(batch)]
            if batches
            else self.batches()
        )

    def read_since(self, start_time: datetime) -> DataFrame:
        """Read runs from ``start_time`` on, plus batches with no run timestamp. Earlier runs are pruned before file listing."""
        start_batch = make_batch_name(start_time)
        return self._scan(
            [
                batch
                for batch in self.batches()
                if batch >= start_batch or not _RUN_TIMESTAMP_PATTERN.match(batch)
            ]
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of existing and newly appended batches."""
        self.folder.create()
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        # Raise maxFileAge so that files written long before their batch was committed are not skipped as too old.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.path)

    def _scan(self, batches: Sequence[str]) -> DataFrame:
        # Pass each batch path explicitly because Spark assumes two scans of the same directory return the same rows.
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(f"{self.path}/{batch}" for batch in batches))


def store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the table ``folder/name`` unless it exists, then read the table back."""
    log = Log(df.sparkSession, folder, df.schema)
    log.append(name, df)
    return log.read(name)


class KeyedLog:
    """A table with one current row per key, stored as a versioned change log.

    Upserts write only the changed rows. Reads return the latest version of each key, starting from the most recent
    snapshot. Every sixteenth upsert compacts the log into a snapshot, so reads do not slow down as changes accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
    ):
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._log = Log(spark, path, StructType(list(fields)).add("_version", "long"))

    def is_empty(self) -> bool:
        return self._log.is_empty()

    def has(self, version: int) -> bool:
        return self._log.has(f"{version:012d}")

    def upsert(self, version: int, df: DataFrame) -> int:
        """Upsert ``df``, which must have one row per key. Versions must increase; repeating a version is a no-op."""
        row_count = self._log.append(
            f"{version:012d}", df.withColumn("_version", F.lit(version))
        )
        if len(self._live_batches()) > _CHANGES_PER_SNAPSHOT:
            self.compact()
        return row_count

    def read(self) -> DataFrame:
        return self._newest(self._live_batches()).drop("_version")

    def compact(self) -> None:
        """Snapshot the current rows. Subsequent reads skip all earlier batch directories, which can be archived."""
        batches = self._live_batches()
        if len(batches) > 1:
            self._log.append(f"{batches[-1]}-snapshot", self._newest(batches))

    def _live_batches(self) -> list[str]:
        batches = self._log.batches()
        start = max(
            (index for index, name in enumerate(batches) if name.endswith("-snapshot")),
            default=0,
        )
        return batches[start:]

    def _newest(self, batches: list[str]) -> DataFrame:
        versions_df = self._log.read(*batches)
        value_columns = [
            quote(name) for name in versions_df.columns if name not in self.keys
        ]
        key_columns = [quote(name) for name in self.keys]
        latest_df = versions_df.groupBy(*key_columns).agg(
            F.max_by(F.struct(*value_columns), "_version").alias("_newest")
        )
        return latest_df.select(*key_columns, "_newest.*").select(
            *map(quote, versions_df.columns)
        )

"""Run streaming queries until all available data is processed (``availableNow`` trigger)."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from assayline.session import settings, get_shuffle_partitions
from assayline.sources.folders import Folder
from assayline.sources.logs import KeyedLog

# The default state store uses the JVM heap, which cannot hold an entry for every key of a large table.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SMALL_STATE_PARTITIONS = 64

_QUERY_START_LOCK = threading.Lock()


def process_available_batches(
    stream_df: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    conf_overrides: Mapping[str, str] | None = None,
) -> None:
    """Call ``batch_fn`` on each micro-batch not committed to ``checkpoint``. A restart may replay the last batch."""
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
    )
    # A streaming query clones the session when it starts, so the overrides must be set at that point.
    with _QUERY_START_LOCK, settings(stream_df.sparkSession, conf_overrides or {}):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, table: KeyedLog, checkpoint: str, many_keys: bool
) -> None:
    """Upsert each micro-batch's updated aggregate rows into ``table``.

    There is no watermark, so late data is never dropped. Batch IDs serve as table versions, which couples the table
    to its checkpoint: to start over, use a new table and a new checkpoint. Set ``many_keys`` when key cardinality
    grows with the row count.
    """
    spark = aggregate_df.sparkSession
    if not table.is_empty() and not (Folder(spark, checkpoint) / "offsets").exists():
        raise ValueError(
            f"the table already has rows, but {checkpoint} is not the checkpoint that wrote them"
        )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark commits a batch's state only when its rows are computed, so a replayed batch must still run.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, updates_df)

    process_available_batches(
        aggregate_df,
        checkpoint,
        upsert_batch,
        "update",
        _ROCKSDB_STATE_SETTINGS if many_keys else _get_small_state_settings(spark),
    )


def _get_small_state_settings(spark: SparkSession) -> dict[str, str]:
    """Cap shuffle partitions for low-cardinality state, since every state partition writes files in every batch."""
    num_partitions = min(
        get_shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
        _SMALL_STATE_PARTITIONS,
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions)}

"""Exact substring deduplication using a distributed suffix array.

1. Splitters are chosen from a sample of the corpus to range-partition the suffixes by their leading tokens.
2. Each bucket is sorted with multikey quicksort, which makes equal strings adjacent.
3. Splitters break ties by location, so a very frequent substring can span multiple buckets instead of causing skew.
   To detect duplicates across boundaries, each bucket is also compared with its lower splitter, which is the last
   string of the previous bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import sum_or_zero
from assayline.llm.arrays import batch_by_size, merge_ranges
from assayline.llm.frames import (
    doc_id,
    map_batches,
    map_rows,
    compress_texts,
    iter_rows,
    text_bytes,
    make_text_decompressor,
)
from assayline.llm.suffixes import LOCATION_DTYPE, WindowLayout, Splitters, Suffixes

_CHUNK_BYTES = 128 << 10
_SHUFFLE_BATCH_BYTES = 24 << 20
_SAMPLES_PER_BUCKET = 64
_MAX_ID = (1 << 63) - 1


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 100, bucket_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings never cross document boundaries, may
    overlap, and are matched against the original input. They are compared byte for byte, never by hash.
    ``bucket_bytes`` is the amount of text whose suffixes one task sorts; a task needs about 25 times that in memory.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges, and the ``kept``
    bytes, which may split a multi-byte character. Other columns are ignored. Empty input returns an empty DataFrame.
    Nothing is removed from null or short texts, and long texts are processed in overlapping chunks. Null ids sort
    last. Rows with the same id and text are treated as one document and get the same result; different texts with
    the same id are ordered by hash.
    """
    if not 1 <= min_length <= 10_000:
        raise ValueError("min_length must be from 1 to 10,000")
    layout = WindowLayout(min_length)
    sc = docs.sparkSession.sparkContext
    keyed_df, n_windows = _assign_document_keys(docs, layout)
    n_buckets = max(-(-n_windows // bucket_bytes), sc.defaultParallelism)
    sample = _sample_windows(
        keyed_df, layout, step=max(1, n_windows // (n_buckets * _SAMPLES_PER_BUCKET))
    )
    splitters = sc.broadcast(Splitters(sample, n_buckets, layout))

    suffixes_df = map_rows(
        keyed_df.select("doc", "variant", text_bytes()),
        partial(_partition_suffixes, layout, splitters),
        "bucket int, places binary, context binary",
    )
    ranges_df = map_batches(
        suffixes_df.repartitionById(n_buckets, "bucket"),
        partial(_find_duplicate_ranges, layout, splitters),
        "doc long, variant long, range long",
    )
    doc_ranges_df = ranges_df.groupBy("doc", "variant").agg(
        F.collect_list("range").alias("ranges")
    )
    joined_df = compress_texts(keyed_df).join(doc_ranges_df, ["doc", "variant"], "left")
    return map_rows(
        joined_df.select("doc_id", "packed", "ranges"),
        _remove_ranges,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _assign_document_keys(
    docs: DataFrame, layout: WindowLayout
) -> tuple[DataFrame, int]:
    """Return the texts with their ``doc`` and ``variant`` sort keys, and the total number of windows."""
    keyed_df = docs.select(doc_id(), "text").withColumn(
        "doc", F.coalesce("doc_id", F.lit(_MAX_ID))
    )
    n_windows = F.greatest(F.length(text_bytes()) - layout.length + 1, F.lit(0))
    counts_df = keyed_df.groupBy("doc").agg(
        F.sum(n_windows).alias("windows"), F.count("*").alias("rows")
    )
    total_windows, n_duplicate_ids = counts_df.agg(
        sum_or_zero("windows"), F.count_if(F.col("rows") > 1)
    ).first()
    # Every suffix carries its variant. Keep it constant when ids are unique so it compresses away in the shuffle.
    return (
        keyed_df.withColumn(
            "variant",
            F.xxhash64(text_bytes()) if n_duplicate_ids else F.lit(0).cast("bigint"),
        ),
        total_windows,
    )


def _sample_windows(
    keyed_df: DataFrame, layout: WindowLayout, step: int
) -> list[tuple]:
    """Collect every ``step``-th window of the corpus."""
    first_start = F.pmod(F.xxhash64("doc", "variant"), F.lit(step))
    last_start = F.length(text_bytes()) - layout.length
    sample_df = keyed_df.filter(first_start <= last_start).withColumn(
        "start", F.explode(F.sequence(first_start, last_start, F.lit(step)))
    )
    content = F.substring(text_bytes(), (F.col("start") + 1).cast("int"), layout.length)
    return [
        tuple(row)
        for row in sample_df.select("doc", "variant", "start", content)
        .distinct()
        .collect()
    ]


def _partition_suffixes(
    layout: WindowLayout, splitters: Broadcast, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Bucket and compress a partition's suffixes. Known duplicates come last in each row and need no context."""
    chunks = (
        (doc, variant, offset, text[offset : offset + _CHUNK_BYTES + layout.length - 1])
        for doc, variant, text in rows
        for offset in range(0, len(text) - layout.length + 1, _CHUNK_BYTES)
    )
    blocks = batch_by_size(chunks, _CHUNK_BYTES, lambda chunk: len(chunk[-1]))
    bucketed_suffixes = (
        Suffixes.of(block, layout).partitioned(splitters.value) for block in blocks
    )
    compress = zstandard.ZstdCompressor(level=3).compress
    for parts in batch_by_size(
        bucketed_suffixes, _SHUFFLE_BATCH_BYTES, lambda part: part[0].context.nbytes
    ):
        suffixes = Suffixes.joined([suffixes for suffixes, _ in parts])
        buckets = np.concatenate([buckets for _, buckets in parts])
        parts.clear()
        is_duplicate = suffixes.are_copies()
        order = np.lexsort([is_duplicate, buckets])
        for indices in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
            # Transpose into byte planes so that the integers' many zero bytes are contiguous and compress well.
            byte_planes = (
                suffixes.places[indices].view(np.uint8).reshape(len(indices), -1).T
            )
            context = suffixes.context[indices[~is_duplicate[indices]]]
            yield int(buckets[indices[0]]), compress(byte_planes.tobytes()), compress(
                context.tobytes()
            )


def _find_duplicate_ranges(
    layout: WindowLayout, splitters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the byte ranges of one bucket's duplicate windows, each encoded as ``start << 32 | end``."""

    def encode_ranges(locations: np.ndarray) -> list:
        position = locations["position"].astype(np.int64)
        packed_ranges = (position - locations["high"]) << 32 | (
            position - locations["low"] + layout.length
        )
        return [locations["doc"].copy(), locations["variant"].copy(), packed_ranges]

    decompress = zstandard.ZstdDecompressor().decompress
    parts, duplicate_locations = [], []
    for bucket, compressed_locations, compressed_context in iter_rows(batches):
        byte_planes = np.frombuffer(decompress(compressed_locations), np.uint8).reshape(
            LOCATION_DTYPE.itemsize, -1
        )
        locations = np.frombuffer(byte_planes.T.tobytes(), LOCATION_DTYPE)
        context = np.frombuffer(decompress(compressed_context), np.uint8).reshape(
            -1, layout.width
        )
        if not parts:
            parts.append(splitters.value.before(bucket))
        parts.append(Suffixes(layout, locations[: len(context)], context))
        duplicate_locations.append(locations[len(context) :])
    if parts:
        yield encode_ranges(np.concatenate(duplicate_locations))
        suffixes = Suffixes.joined(parts)
        parts.clear()
        yield from map(encode_ranges, suffixes.repeats())


def _remove_ranges(rows: Iterator[tuple]) -> Iterator[tuple]:
    decompress = make_text_decompressor()
    for document_id, compressed_text, ranges in rows:
        text = decompress(compressed_text)
        if ranges is None:
            yield document_id, len(text), [], text
            continue
        starts, ends = (
            bounds.tolist()
            for bounds in merge_ranges(*np.divmod(np.array(ranges), 1 << 32))
        )
        deduplicated_text = b"".join(
            text[start:end]
            for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
        )
        yield document_id, len(text), list(
            zip(starts, ends, strict=True)
        ), deduplicated_text

"""Byte-pair encoding and decoding, with chunk deduplication so that shared passages are encoded only once.

Texts are split by content-defined chunking on a rolling hash, so a passage gets the same boundaries wherever it
appears. Spark counts the chunk fingerprints, assigns each shared chunk to one owner document for encoding, and joins
the token ids back to the other documents. A chunk boundary may fall inside a word, so the text around each boundary
is then re-encoded. The result is identical to encoding each text as a whole.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.arrays import sliding_hashes
from assayline.llm.frames import (
    with_text_annotations,
    doc_id,
    map_rows,
    compress_texts,
    row_key,
    make_text_decompressor,
)
from assayline.llm.vocabulary import Vocabulary
from assayline.sources.scratch import distribute_package

_HASH_WINDOW_BYTES = 16


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = 1024,
    decode: bool = False,
) -> DataFrame:
    """Encode each text as token ids. ``chunk_bytes`` is the mean chunk size and does not affect the ids.

    Returns one row per input row with ``doc_id``, ``ids`` and ``shared_bytes``, the number of bytes whose encoding
    was shared across documents. Null and empty texts produce no tokens, and texts are never truncated. Invalid UTF-8
    is replaced with U+FFFD. Duplicate rows and rows with null or duplicate document ids are encoded normally. Other
    columns are ignored, and empty input produces empty output.

    ``decode`` adds the ``text`` column of :func:`decode_documents` in the same pass, avoiding a second Python worker.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = docs.select(doc_id(), row_key().alias("key"), "text")
    doc_chunks = with_text_annotations(
        texts, partial(_fingerprints, chunk_bytes), "chunks array<binary>"
    )
    doc_chunks = doc_chunks.select("key", F.explode("chunks").alias("chunk"))
    chunk_counts = doc_chunks.groupBy("chunk").agg(
        F.min("key").alias("key"), F.count("*").alias("uses")
    )
    assignments = (
        chunk_counts.filter(F.col("uses") > 1)
        .groupBy("key")
        .agg(F.collect_list("chunk").alias("chunks"))
    )

    # Both joins read the same columns of this DataFrame, so the texts are shuffled only once.
    compressed = (
        compress_texts(texts).select("key", "doc_id", "packed").repartition("key")
    )
    owners = compressed.join(assignments.hint("shuffle_hash"), "key")
    encoded = map_rows(
        owners,
        partial(_encode_shared_chunks, shipped, chunk_bytes),
        "chunk binary, ids binary",
    )
    shared_ids = (
        doc_chunks.join(encoded, "chunk")
        .groupBy("key")
        .agg(F.collect_list(F.struct("chunk", "ids")).alias("known"))
    )
    joined = compressed.join(shared_ids.hint("shuffle_hash"), "key", "left").select(
        "doc_id", "packed", "known"
    )
    schema = "doc_id long, ids array<int>, shared_bytes long"
    assemble = partial(_assemble_encodings, shipped, chunk_bytes)
    if not decode:
        return map_rows(joined, assemble, schema)

    def assemble_and_decode(documents: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*row, _decode_ids(shipped.value, row[1])) for row in assemble(documents)
        )

    return map_rows(joined, assemble_and_decode, f"{schema}, text string")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``text`` column by decoding ``ids``.

    Special tokens are rendered as text, and invalid UTF-8 is replaced with U+FFFD. Null and out-of-vocabulary ids
    are skipped, and a null array decodes to an empty string.
    """
    distribute_package(encoded.sparkSession)
    shipped = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        rows = np.split(
            ids, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )[:-1]
        return pa.array([_decode_ids(shipped.value, row) for row in rows], pa.string())

    return encoded.withColumn("text", F.arrow_udf(decode_ids, "string")("ids"))


def split_into_chunks(text: bytes, chunk_bytes: int) -> list[bytes]:
    """Split text into content-defined chunks at UTF-8 character boundaries. All but the last have a minimum size."""
    min_bytes = max(1, chunk_bytes // 4)
    threshold = np.uint64(((1 << 64) - 1) // max(1, chunk_bytes - min_bytes))
    boundaries = [0]
    for pos in (
        np.flatnonzero(sliding_hashes(text[:-1], _HASH_WINDOW_BYTES) <= threshold)
        + _HASH_WINDOW_BYTES
    ).tolist():
        if pos - boundaries[-1] >= min_bytes and text[pos] & 0xC0 != 0x80:
            boundaries.append(pos)
    return [
        text[start:end]
        for start, end in pairwise([*boundaries, len(text)])
        if start < end
    ]


def merge_encodings(segments: list[np.ndarray], vocabulary: Vocabulary) -> np.ndarray:
    """Merge consecutive, independently encoded segments into the token ids of the full text."""
    if len(segments) < 2:
        return segments[0] if segments else np.empty(0, np.int32)
    merged, left, middle = [], segments[0], []
    for segment_number, right in enumerate(segments[1:], 2):
        boundaries = vocabulary.firm_boundaries(right)
        if len(boundaries) < 2 and segment_number < len(segments):
            middle.append(right)
        else:
            prefix, left = _reencode_boundary(
                left, middle, right, boundaries, vocabulary
            )
            merged.append(prefix)
            middle = []
    return np.concatenate([*merged, left])


def _reencode_boundary(
    left: np.ndarray,
    middle: list[np.ndarray],
    right: np.ndarray,
    boundaries: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray]:
    """Re-encode a window around a segment boundary, doubling it until the outermost words' ids are unchanged.

    Returns the ids before the re-encoded window, and all ids from the start of that window onward.
    """
    left_bounds = [*vocabulary.firm_boundaries(left)[::-1].tolist(), 0]
    right_bounds = [*boundaries.tolist(), len(right)]
    n_words = 1
    while True:
        inner_left, start = (
            left_bounds[min(step, len(left_bounds) - 1)]
            for step in (n_words - 1, n_words)
        )
        inner_right, end = (
            right_bounds[min(step, len(right_bounds) - 1)]
            for step in (n_words - 1, n_words)
        )
        reencoded = vocabulary.encode(
            vocabulary.decode(np.concatenate([left[start:], *middle, right[:end]]))
        )
        id_bytes = reencoded.tobytes()
        if id_bytes.startswith(left[start:inner_left].tobytes()) and id_bytes.endswith(
            right[inner_right:end].tobytes()
        ):
            return left[:start], np.concatenate([reencoded, right[end:]])
        n_words *= 2


def _decode_ids(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    return vocabulary.decode(ids[(ids >= 0) & (ids < len(vocabulary))]).decode(
        errors="replace"
    )


def _fingerprint_chunks(text: bytes, chunk_bytes: int) -> list[tuple[bytes, bytes]]:
    valid_utf8 = text if text.isascii() else text.decode(errors="replace").encode()
    return [
        (xxhash.xxh3_128_digest(chunk), chunk)
        for chunk in split_into_chunks(valid_utf8, chunk_bytes)
    ]


def _fingerprints(chunk_bytes: int, texts: list[bytes]) -> list:
    return [[list(dict(_fingerprint_chunks(text, chunk_bytes))) for text in texts]]


def _encode_shared_chunks(
    shipped: Broadcast, chunk_bytes: int, owners: Iterator[tuple]
) -> Iterator[tuple]:
    decompress = make_text_decompressor()
    compress = zstandard.ZstdCompressor(level=1).compress
    seen_keys = set()
    id_dtype = np.min_scalar_type(len(shipped.value))
    for key, _, compressed_text, assigned_fingerprints in owners:
        if key not in seen_keys:
            seen_keys.add(key)
            chunks = dict(_fingerprint_chunks(decompress(compressed_text), chunk_bytes))
            for fingerprint in filter(chunks.__contains__, assigned_fingerprints):
                yield fingerprint, compress(
                    shipped.value.encode(chunks[fingerprint]).astype(id_dtype).tobytes()
                )


def _assemble_encodings(
    shipped: Broadcast, chunk_bytes: int, documents: Iterator[tuple]
) -> Iterator[tuple]:
    """Build each document's ids, reusing shared chunk encodings and encoding each run of other chunks in one call."""
    vocabulary = shipped.value
    decompress = make_text_decompressor()
    id_dtype = np.min_scalar_type(len(vocabulary))
    for document_id, compressed_text, shared_chunks in documents:
        shared_ids = {entry["chunk"]: entry["ids"] for entry in shared_chunks or []}
        segments, pending_chunks, shared_bytes = [], [], 0
        for fingerprint, chunk in _fingerprint_chunks(
            decompress(compressed_text), chunk_bytes
        ):
            if fingerprint not in shared_ids:
                pending_chunks.append(chunk)
                continue
            if pending_chunks:
                segments.append(vocabulary.encode(b"".join(pending_chunks)))
                pending_chunks = []
            segments.append(
                np.frombuffer(decompress(shared_ids[fingerprint]), id_dtype).astype(
                    np.int32
                )
            )
            shared_bytes += len(chunk)
        if pending_chunks:
            segments.append(vocabulary.encode(b"".join(pending_chunks)))
        yield document_id, merge_encodings(segments, vocabulary), shared_bytes

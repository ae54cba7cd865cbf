"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

An archive is a folder. ``bundles/`` holds standard ``.warc.zst`` files, written by the executors, and ``index/`` is a
Parquet table that maps each record id to its bundle, its frame, and its offset within that frame. Each task attempt
writes bundles under unique names, and only the successful attempt's index rows are committed, so a lost executor
leaves at most an orphaned file behind.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.arrays import batch_by_size
from assayline.llm.frames import map_rows, text_bytes
from assayline.llm.seekable import create_bundle, open_bundle
from assayline.session import get_shuffle_partitions
from assayline.sources.folders import Folder
from assayline.sources.scratch import store

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset int, length int"
)
RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to long, refers_to_record string, "
    "payload_bytes long, payload_digest string, payload binary"
)

# The standard WARC profile for a record whose payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_URL_ESCAPES = {code: quote(chr(code)) for code in [*range(0x21), 0x7F]}
_HEADER_TERMINATOR = b"\r\n\r\n"


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")

    def records(self) -> DataFrame:
        """Read all records and verify their payload digests. Revisit records have a null ``payload``."""
        return self._read(self.index())

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up the records in the ``record_id`` column of ``record_ids``, reading only their frames."""
        return self._read(self.index().join(record_ids, "record_id", "left_semi"))

    def _read(self, entries: DataFrame) -> DataFrame:
        # Index rows are far smaller than their records, so set a partition count to stop Spark from coalescing.
        num_partitions = max(
            get_shuffle_partitions(self.spark),
            self.spark.sparkContext.defaultParallelism,
        )
        partitioned = entries.repartitionByRange(
            num_partitions, "bundle", "frame", "offset"
        )
        ordered = partitioned.select(
            "bundle", "frame", "offset", "length"
        ).sortWithinPartitions("bundle", "frame")
        return map_rows(
            ordered,
            partial(_read_records, Folder(self.spark, f"{self.path}/bundles").uri()),
            RECORD_SCHEMA,
        )


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
) -> Archive:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``path``, which must not already exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the others as revisits of it. A frame is closed once it reaches ``frame_bytes``, and may exceed that because
    records are never split. A bundle is closed once it reaches ``bundle_bytes``.

    Null html becomes an empty payload. A null URL is written as ``about:blank``, and spaces and control characters in
    URLs are percent-encoded. Null ids sort last, and rows that tie for the smallest id are all responses. Duplicate
    rows produce duplicate records with the same record id. Other columns are ignored, and empty input produces an
    empty archive.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.exists():
        raise FileExistsError(path)
    (folder / "bundles").create()

    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    rows = pages.select(
        F.col("page_id").cast("bigint"), url, text_bytes("html").alias("body")
    )
    rows = rows.withColumn("content", F.unhex(F.sha2("body", 256)))
    first_page = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    groups = rows.filter(F.length("body") >= min_revisit_bytes).groupBy("content")
    duplicates = groups.agg(
        first_page.alias("first"), F.count("*").alias("pages")
    ).filter(F.col("pages") > 1)
    # Materialise this table so the planner knows its size. The pages are shuffled only if it is too large to
    # broadcast, in which case adaptive query execution handles the skew from very common payloads.
    joined = rows.join(store(duplicates.select("content", "first")), "content", "left")
    original = F.when(
        ~F.col("first.page_id").eqNullSafe(F.col("page_id")), F.col("first")
    ).alias("original")

    date = (
        captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    ).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_bundles, (folder / "bundles").uri(), date, frame_bytes, bundle_bytes
    )
    map_rows(
        joined.select("page_id", "url", "body", original), write_partition, INDEX_SCHEMA
    ).write.parquet((folder / "index").path)
    return Archive(pages.sparkSession, folder.path)


def _write_bundles(
    folder: str, date: str, frame_bytes: int, bundle_bytes: int, pages: Iterator
) -> Iterator[tuple]:
    """Write the bundles for one partition and yield an index row per record."""
    frames = batch_by_size(
        (_build_record(date, *page) for page in pages),
        frame_bytes,
        lambda record: len(record[-1]),
    )
    for first_frame in frames:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        with create_bundle(f"{folder}/{bundle_name}") as bundle:
            for records in chain([first_frame], frames):
                frame_index, offset = (
                    bundle.add_frame(b"".join(content for _, _, content in records)),
                    0,
                )
                for record_id, page_id, content in records:
                    yield record_id, page_id, bundle_name, frame_index, offset, len(
                        content
                    )
                    offset += len(content)
                if bundle.size >= bundle_bytes:
                    break


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> tuple:
    """Return a page's record id, page id and serialized record. Revisits keep the HTTP headers but omit the body."""
    digest = _payload_digest(payload)
    record_id = _record_id(page_id, url, digest)
    block = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        record_id,
        page_id,
        _serialize_headers("WARC/1.1", headers) + block + _HEADER_TERMINATOR,
    )


def _read_records(folder: str, entries: Iterator[tuple]) -> Iterator[tuple]:
    for bundle_name, bundle_entries in groupby(entries, itemgetter(0)):
        with open_bundle(f"{folder}/{bundle_name}") as bundle:
            for frame_index, frame_entries in groupby(bundle_entries, itemgetter(1)):
                frame = bundle.frame(frame_index)
                for _, _, offset, length in frame_entries:
                    yield _parse_record(frame[offset : offset + length])


def _parse_record(record: bytes) -> tuple:
    headers, rest = _parse_headers(record)
    http_headers, payload = _parse_headers(rest[: int(headers["Content-Length"])])
    record_id = headers["WARC-Record-ID"]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    record_type = headers["WARC-Type"]
    size = int(http_headers["Content-Length"])
    if record_type == "revisit":
        payload = None
    elif (len(payload), _payload_digest(payload)) != (size, digest):
        raise ValueError(
            f"the payload of {record_id} does not match its length and digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    url = headers["WARC-Target-URI"]
    refers_to_record = headers.get("WARC-Refers-To")
    return (
        record_id,
        page_id,
        url,
        record_type,
        refers_to,
        refers_to_record,
        size,
        digest,
        payload,
    )


def _serialize_headers(first_line: str, headers: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, rest = message.partition(_HEADER_TERMINATOR)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        rest,
    )


def _to_target_uri(url: str | None) -> str:
    return url.translate(_URL_ESCAPES) if url else _PLACEHOLDER_URL


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Derive a deterministic id from the page, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_to_target_uri(url)} {page_id} {digest}').urn}>"

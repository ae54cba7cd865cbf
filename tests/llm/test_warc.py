import base64
import hashlib
import io
from datetime import datetime

import pytest
import zstandard

from assayline.llm.seekable import open_bundle
from assayline.llm.warc import write_archive
from tests.llm.support import LONG_TEXT, generate_text
from tests.support import assert_rows, table

PAGES_SCHEMA = "page_id long, url string, html string, body int, first int"
NOW = datetime(2024, 4, 1)


def write_test_archive(spark, tmp_path, rows, **options):
    pages_df = table(
        spark, PAGES_SCHEMA, [(*row, 0, None) for row in rows]
    ).repartition(2)
    return write_archive(pages_df, str(tmp_path / "é 100%"), NOW, **options)


def test_archive_round_trips_pages_and_deduplicates_payloads(
    spark, tmp_path, as_if_large
):
    # Synthetic test data: a page and a URL that mimic WARC record framing.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    cases = [
        ((3, "http://c", warc_like_html), "revisit", 1),
        ((1, "http://a\r\nWARC-Type: revisit", warc_like_html), "response", None),
        ((None, "http://n", warc_like_html), "revisit", 1),
        ((None, "http://m", "only without an id"), "response", None),
        ((4, None, None), "response", None),
        ((5, "", ""), "revisit", 4),
        *[((6, "http://twice", LONG_TEXT), "response", None)] * 2,
    ]
    records = (
        write_test_archive(spark, tmp_path, [page for page, _, _ in cases])
        .records()
        .collect()
    )

    expected = []
    for (page_id, _, html), record_type, refers_to in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                record_type,
                refers_to,
                len(payload),
                digest,
                payload if record_type == "response" else None,
            )
        )
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert_rows(([row[name] for name in columns] for row in records), expected)
    page_id_by_record_id = {row.record_id: row.page_id for row in records}
    assert all(
        page_id_by_record_id.get(row.refers_to_record) == row.refers_to
        for row in records
    )
    assert {"about:blank", "http://a%0D%0AWARC-Type:%20revisit"} < {
        row.url for row in records
    }


def test_payload_preserves_invalid_utf8(spark, tmp_path):
    # Synthetic test data: deliberately invalid UTF-8.
    pages_df = spark.sql(
        "SELECT 1 AS page_id, string(x'61FF') AS url, string(x'FFC3') AS html"
    )
    records_df = write_archive(pages_df, str(tmp_path / "archive"), NOW).records()
    assert_rows(records_df.select("url", "payload"), [("a\ufffd", b"\xff\xc3")])


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(n, "http://a", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    records_df = write_test_archive(
        spark, tmp_path, rows, min_revisit_bytes=3
    ).records()
    assert_rows(
        records_df.select("page_id", "refers_to"),
        [(0, None), (1, None), (2, None), (3, 2)],
    )


def test_bundles_are_valid_zstandard_with_random_access_by_frame(spark, tmp_path):
    rows = [(n, f"http://{n}", generate_text(n, 100)) for n in range(60)]
    archive = write_test_archive(
        spark, tmp_path, rows, frame_bytes=3000, bundle_bytes=5000
    )
    bundles = list(tmp_path.glob("*/bundles/*.warc.zst"))
    compressed = io.BytesIO(b"".join(bundle.read_bytes() for bundle in bundles))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(bundles) > 2
    assert decompressed.count(b"WARC/1.1\r\n") == 60

    index_entries_df = archive.index().filter("frame = 1 AND offset > 0")
    for bundle in bundles:
        bundle.write_bytes(bytes(100) + bundle.read_bytes()[100:])
    expected = [
        (row.page_id, generate_text(row.page_id, 100).encode())
        for row in index_entries_df.collect()
    ]
    assert expected
    assert_rows(archive.fetch(index_entries_df).select("page_id", "payload"), expected)


def test_empty_archive_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    archive = write_test_archive(spark, tmp_path, [])
    orphan_path = tmp_path / "é 100%" / "bundles" / "lost-attempt.warc.zst"
    orphan_path.write_bytes(b"cut off")
    assert archive.records().isEmpty()
    with pytest.raises(ValueError, match="seek table"), open_bundle(str(orphan_path)):
        pass
    with pytest.raises(FileExistsError):
        write_test_archive(spark, tmp_path, [])

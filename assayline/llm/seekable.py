"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame."""

import os
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import quote, urlparse

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem

# Magic numbers and record layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM_FLAG = 0x80


class BundleWriter:
    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compress = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress
        self._entries: list[bytes] = []
        self.size = 0

    def add_frame(self, content: bytes) -> int:
        """Append ``content`` as a compressed frame and return the frame index."""
        frame = self._compress(content)
        self.size += self._stream.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        return len(self._entries) - 1

    def add_seek_table(self) -> None:
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class BundleReader:
    """Random-access reader that loads the seek table from the end of a file and reads frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        footer_start = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, footer_start)
            if footer_start >= 0
            else bytes(_FOOTER.size)
        )
        n_frames, descriptor, magic = _FOOTER.unpack(footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        entry_size = _ENTRY.size + (4 if descriptor & _CHECKSUM_FLAG else 0)
        seek_table = file.read_at(
            n_frames * entry_size, footer_start - n_frames * entry_size
        )
        self._starts = [
            0,
            *accumulate(
                _ENTRY.unpack_from(seek_table, i * entry_size)[0]
                for i in range(n_frames)
            ),
        ]

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return self._decompress(self._file.read_at(end - start, start))


@contextmanager
def create_bundle(location: str, level: int = 3) -> Iterator[BundleWriter]:
    filesystem, path = _resolve_filesystem(location)
    with filesystem.open_output_stream(path, compression=None) as stream:
        writer = BundleWriter(stream, level)
        yield writer
        writer.add_seek_table()


@contextmanager
def open_bundle(location: str) -> Iterator[BundleReader]:
    filesystem, path = _resolve_filesystem(location)
    with filesystem.open_input_file(path) as file:
        yield BundleReader(file)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (unescaped, with ``s3a`` for S3) to an Arrow filesystem and path."""
    if not urlparse(location).scheme:
        return FileSystem.from_uri(os.path.abspath(location))
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )

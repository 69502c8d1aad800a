"""Task-level WARC file I/O: per-record recompression and random access to gzip members."""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

CHUNK_BYTES = 2**20
MAX_HEAD_BYTES = 2**26
GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"

HEADER_FIELD_PATTERN = re.compile(rb"\n([^:\s]+):[ \t]*([^\r\n]*)")
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def normalise_archive(archive_uri: str, output_dir: str, level: int) -> None:
    """Rewrite an archive to ``output_dir`` with one gzip member per record and a sidecar index."""
    source_fs, source_path = _resolve_uri(archive_uri)
    target_fs, target_dir = _resolve_uri(output_dir)
    # Append a hash of the URI because archives in different directories may share a name.
    stem = posixpath.basename(source_path).partition(".")[0]
    target_path = f"{target_dir}/{stem}-{hashlib.sha256(archive_uri.encode()).hexdigest()[:16]}.warc.gz"
    with (
        source_fs.open_input_stream(source_path, None, CHUNK_BYTES) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as stream,
        _atomic_write(target_fs, f"{target_path}.idx") as index_file,
        _atomic_write(target_fs, target_path) as warc_file,
    ):
        offset = 0
        while header := _read_header(stream):
            fields = _fields(header)
            compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
            length = warc_file.write(compressor.compress(header))
            for chunk in _read_block(stream, int(fields["content-length"])):
                length += warc_file.write(compressor.compress(chunk))
            length += warc_file.write(
                compressor.compress(BLANK_LINE) + compressor.flush()
            )
            entry = {
                "offset": offset,
                "length": length,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
            }
            index_file.write(json.dumps(entry).encode() + b"\n")
            offset += length


def read_members(
    archive_uri: str, byte_ranges: Iterable[tuple[int, int]]
) -> Iterator[dict]:
    """Yield the WARC header, HTTP header and payload of the record at each ``(offset, length)``."""
    fs, path = _resolve_uri(archive_uri)
    with fs.open_input_file(path) as warc_file:
        for offset, length in byte_ranges:
            record = zlib.decompress(warc_file.read_at(length, offset), GZIP_WBITS)
            header, block = HEADER_END_PATTERN.split(
                record.removesuffix(BLANK_LINE), maxsplit=1
            )
            http_header = b""
            if _fields(header).get("content-type", "").startswith("application/http"):
                http_header, *body = HEADER_END_PATTERN.split(block, maxsplit=1)
                block = b"".join(body)
            yield {
                "warc_head": header.decode(errors="replace"),
                "http_head": http_header.decode("latin-1"),
                "payload": block,
            }


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its trailing blank line. Return ``b""`` at EOF."""
    line = b"\n"
    while line.isspace():
        line = stream.readline(CHUNK_BYTES)
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
    header = bytearray(line)
    while header and not header.endswith((b"\n\r\n", b"\n\n")):
        line = stream.readline(CHUNK_BYTES)
        if not line or len(header) > MAX_HEAD_BYTES:
            raise EOFError("A WARC header does not end")
        header += line
    return bytes(header)


def _read_block(stream: BinaryIO, n_bytes: int) -> Iterator[bytes]:
    while n_bytes > 0:
        chunk = stream.read(min(n_bytes, CHUNK_BYTES))
        if not chunk:
            raise EOFError("A WARC record is shorter than its Content-Length")
        n_bytes -= len(chunk)
        yield chunk


def _fields(header: bytes) -> dict[str, str]:
    return {
        name.decode("latin-1").lower(): value.decode(errors="replace")
        for name, value in HEADER_FIELD_PATTERN.findall(header)
    }


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@%"))


@contextmanager
def _atomic_write(system: FileSystem, path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file that readers ignore, then rename it to ``path`` on success."""
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    with system.open_output_stream(temp_path, None, CHUNK_BYTES) as stream:
        yield stream
    system.move(temp_path, path)

from __future__ import annotations

import gzip
import hashlib
import json
import zlib
from collections import Counter

import pytest

from crashlens.llm import queries, queries_sql, warc, warc_files
from crashlens.sources.tables import create_local_table
from tests.llm.samples import prose, with_conflicting_columns
from tests.support import assert_matches_sql, sorted_rows

# Synthetic pages (one with a body that looks like a WARC record) and synthetic third-party records.
EMBEDDED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
PAGES_AND_ORIGINALS = [
    ((5, "http://a.test/", "é" * 50), -2),
    ((-2, "http://a.test/x\r\nWARC-Type: revisit", "é" * 50), None),
    ((6, None, "é" * 50), -2),
    ((6, None, "é" * 50), -2),
    ((None, "http://a.test/", "é" * 50), -2),
    ((7, "", "x" * 99), None),
    ((8, "", "x" * 99), None),
    ((9, "http://b.test/", None), None),
    ((10, "http://b.test/", ""), None),
    ((11, "http://b.test/", EMBEDDED_WARC_RECORD), None),
    ((12, "http://b.test/long", prose(0, 600_000)), None),
]
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 4\r\n\r\n\xff\x00\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def write_and_normalise_archives(spark, rows, output_dir):
    pages_df = with_conflicting_columns(
        create_local_table(spark, rows, "page_id long, url string, html string")
    )
    warc.write_archives(pages_df.repartition(2), f"{output_dir}/whole")
    return warc.normalise_archives(
        spark, f"{output_dir}/whole", f"{output_dir}/seekable"
    )


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    index_df = write_and_normalise_archives(
        spark, [page for page, _ in PAGES_AND_ORIGINALS], tmp_path / "100% odd"
    )
    expected = Counter()
    for (page_id, _, html), original_id in PAGES_AND_ORIGINALS:
        payload = (html or "").encode()
        record_type = "response" if original_id is None else "revisit"
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        ] += 1
    assert (
        Counter(sorted_rows(warc.audit_pages(warc.read_records(index_df)))) == expected
    )

    filtered_index_df = index_df.where(
        "record_id LIKE '%:11>' OR record_type = 'revisit'"
    )
    payloads = sorted_rows(warc.read_records(filtered_index_df).select("payload"))
    assert payloads == [(b"",)] * 4 + [(EMBEDDED_WARC_RECORD.encode(),)]


def test_writes_each_record_as_gzip_member_at_indexed_offset(tmp_path):
    (tmp_path / "in.warc.gz").write_bytes(
        gzip.compress(b"".join(EXTERNAL_WARC_RECORDS))
    )
    (output_dir := tmp_path / "out").mkdir()
    for _attempt in range(2):
        warc_files.normalise_archive(
            str(tmp_path / "in.warc.gz"), str(output_dir), level=6
        )

    archive, sidecar = sorted(output_dir.iterdir())
    assert gzip.decompress(archive.read_bytes()) == b"".join(EXTERNAL_WARC_RECORDS)
    for line, record in zip(
        sidecar.read_text().splitlines(), EXTERNAL_WARC_RECORDS, strict=True
    ):
        entry = json.loads(line)
        decompressor = zlib.decompressobj(warc_files.GZIP_WBITS)
        remaining = archive.read_bytes()[entry["offset"] :]
        assert decompressor.decompress(remaining) == record
        assert len(remaining) - len(decompressor.unused_data) == entry["length"]


# Deliberately corrupted archives.
@pytest.mark.parametrize(
    "content",
    [gzip.compress(EXTERNAL_WARC_RECORDS[0][:end]) for end in (30, -6)]
    + [gzip.compress(EXTERNAL_WARC_RECORDS[0])[:-9], gzip.compress(b"<html>")],
    ids=["cut header", "cut block", "cut stream", "no record"],
)
def test_corrupt_archive_raises_and_leaves_no_output(tmp_path, content):
    (tmp_path / "in.gz").write_bytes(content)
    with pytest.raises((EOFError, ValueError)):
        warc_files.normalise_archive(str(tmp_path / "in.gz"), str(tmp_path), level=1)
    assert not list(tmp_path.glob("*.warc.gz*"))


def test_handles_empty_input_and_refuses_to_overwrite_output(spark, tmp_path):
    assert warc.read_records(
        write_and_normalise_archives(spark, [], tmp_path)
    ).isEmpty()
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, f"{tmp_path}/whole", f"{tmp_path}/seekable")


def test_query_matches_reference_sql(spark, small_dir):
    result_df = queries.warc_round_trip(spark, small_dir)
    assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGES, small_dir)

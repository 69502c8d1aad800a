"""Write WARC archives, recompress them for random access, and read records by index.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
:func:`normalise_archives` decompresses it once, rewrites each record as a separate gzip member, and
stores the member offsets in a sidecar index. Any task can then read any record.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import storage
from crashlens.llm import warc_files
from crashlens.llm.corpus import look_up, string_or_empty, checkpoint_to_storage

MIN_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 100_000
READ_BATCH_BYTES = 4 * 2**20

# Values defined by the WARC 1.1 and HTTP specifications.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

PAGE_URN = "urn:crashlens:page:"
INDEX_SCHEMA = (
    "offset long, length long, record_id string, record_type string, url string"
)
RECORD_SCHEMA = pa.schema(
    {"warc_head": pa.string(), "http_head": pa.string(), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row of ``pages`` to whole-file gzip archives in a new ``output_dir``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as a
    response, and the rest as revisit records that refer to it and omit the payload. Null HTML is
    written as an empty payload, and a null URL as an empty target URI. Duplicate rows produce
    duplicate records. A row with a null id is never referenced. Empty input produces an archive
    with no records.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"),
        string_or_empty("url").alias("url"),
        string_or_empty("html").alias("html"),
    ).selectExpr("*", "octet_length(html) AS n_bytes", "sha2(html, 256) AS digest")
    originals = (
        payloads.where(F.col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    resolved = look_up(
        payloads,
        checkpoint_to_storage(originals, "payloads"),
        ["digest"],
        "left",
        ["page_id"],
    )
    resolved = resolved.withColumn("original", F.nullif("original", "page_id"))
    options = {
        "maxRecordsPerFile": RECORDS_PER_ARCHIVE,
        "zlib.compress.level": "BEST_SPEED",
    }
    writer = resolved.select(_format_record(captured_at)).write.options(**options)
    writer.text(output_dir, compression="gzip", lineSep="\r\n\r\n")


def normalise_archives(
    spark: SparkSession, source_dir: str, output_dir: str, compression_level: int = 1
) -> DataFrame:
    """Recompress ``*.gz`` archives from ``source_dir`` to a new ``output_dir``; return the index.

    Each archive produces ``NAME.warc.gz`` and a sidecar ``NAME.warc.gz.idx`` with one JSON line per
    record. Records are preserved byte for byte and streamed, so neither an archive nor a record
    needs to fit in memory. Files get their final name only once complete, and task retries are
    idempotent. A truncated or malformed archive fails the job.

    Both directories must also be accessible to PyArrow: a shared mount, HDFS, S3, GCS or Azure.
    """
    if storage.children(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    target_dir = storage.make_folder(spark, output_dir)

    def rewrite_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                warc_files.normalise_archive(path, target_dir, compression_level)
            yield batch

    source_files = spark.read.load(
        source_dir, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    processed = source_files.selectExpr("_metadata.file_path AS path").mapInArrow(
        rewrite_archives, "path string"
    )
    processed.write.save(format="noop", mode="append")
    storage.mark_finished(spark, output_dir)
    return read_index(spark, output_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes of normalized archives: each record's location, id, type and URL."""
    if not storage.is_finished(spark, archive_dir):
        raise FileNotFoundError(
            f"{archive_dir} holds no finished set of normalised archives"
        )
    entries = spark.read.json(
        archive_dir, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter="*.idx"
    )
    return entries.withColumn(
        "archive", F.regexp_replace("_metadata.file_path", r"\.idx$", "")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by rows of :func:`read_index`; filter the index to read a subset.

    The result has ``record_id``, ``record_type``, ``url``, the raw headers ``warc_head`` and
    ``http_head``, and ``payload``. If a record has no HTTP message, its whole body is the payload.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        records, n_bytes = [], 0
        for archive, members in groupby(entries, key=lambda entry: entry["archive"]):
            byte_ranges = ((member["offset"], member["length"]) for member in members)
            for record in warc_files.read_members(archive, byte_ranges):
                records.append(record)
                n_bytes += sum(map(len, record.values()))
                if n_bytes >= READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    raw_records = index.select("archive", "offset", "length").mapInArrow(
        fetch_records, "warc_head string, http_head string, payload binary"
    )
    return raw_records.select(
        _extract_header_field("warc_head", "WARC-Record-ID").alias("record_id"),
        _extract_header_field("warc_head", "WARC-Type").alias("record_type"),
        _extract_header_field("warc_head", "WARC-Target-URI").alias("url"),
        "*",
    )


def audit_pages(records: DataFrame) -> DataFrame:
    """Return the page id, payload size and SHA-256 of each record from :func:`write_archives`.

    For a response, the size and digest are computed from the payload that was read. For a revisit,
    they come from its headers and describe the original payload.
    """

    def parse_page_id(urn: Column) -> Column:
        return F.regexp_extract(urn, f"{PAGE_URN}(-?[0-9]+)", 1).try_cast("long")

    is_revisit = F.col("record_type") == "revisit"
    declared_bytes = _extract_header_field("http_head", "Content-Length").cast("long")
    declared_digest = F.substring_index(
        _extract_header_field("warc_head", "WARC-Payload-Digest"), ":", -1
    )
    return records.select(
        parse_page_id(F.col("record_id")).alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        parse_page_id(_extract_header_field("warc_head", "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def _extract_header_field(header_col: str, field_name: str) -> Column:
    return F.nullif(
        F.regexp_extract(header_col, rf"(?i)\n{field_name}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def _format_record(captured_at: str) -> Column:
    """Format a page as a WARC record, without the trailing blank lines."""

    def concat_str(*parts: str | Column) -> Column:
        return F.concat(*(F.lit(part).cast("string") for part in parts))

    is_revisit = F.col("original").isNotNull()
    http_header = concat_str(HTTP_HEAD, F.col("n_bytes"), "\r\n\r\n")
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    urn_suffix = F.coalesce(
        F.col("page_id").cast("string"), concat_str("unnumbered-", F.col("digest"))
    )
    target_uri = F.col("url")
    for character in "\r\n\t ":
        target_uri = F.replace(
            target_uri, F.lit(character), F.lit(f"%{ord(character):02X}")
        )
    warc_header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        concat_str("WARC-Type: ", F.when(is_revisit, "revisit").otherwise("response")),
        concat_str(f"WARC-Record-ID: <{PAGE_URN}", urn_suffix, ">"),
        concat_str("WARC-Date: ", captured_at),
        concat_str("WARC-Target-URI: ", target_uri),
        concat_str("WARC-Payload-Digest: sha256:", F.col("digest")),
        F.when(is_revisit, f"WARC-Profile: {REVISIT_PROFILE}"),
        F.when(
            is_revisit,
            concat_str(f"WARC-Refers-To: <{PAGE_URN}", F.col("original"), ">"),
        ),
        F.lit("Content-Type: application/http; msgtype=response"),
        concat_str(
            "Content-Length: ", F.octet_length(http_header) + F.octet_length(payload)
        ),
    )
    return concat_str(warc_header, "\r\n\r\n", http_header, payload)

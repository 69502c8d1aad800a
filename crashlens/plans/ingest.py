"""Ingestion queries over raw API pages and CSV lines in the landing zone."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.accidents import RECORD_TYPES, SEVERITY
from crashlens.jobs import ingest
from crashlens.operators import paging
from crashlens.operators.cells import typed_columns
from crashlens.plans.wiring import resolve_output_folder
from crashlens.sources import csv_lines, pages
from crashlens.sources.download import ACCIDENTS, Download
from crashlens.sources.tables import table, write_table
from crashlens.sources.year_store import YearPartitionedStore
from crashlens.storage import generate_temp_path


def ingest_yearly_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full ingest job and return the combined CSV output as a DataFrame."""
    download = Download.in_folder(spark, data_dir)
    return ingest.ingest(download, output_dir or generate_temp_path(spark, "ingest"))


def resume_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a failure before the last year is committed, rerun, and count the stored records."""
    download = Download.in_folder(spark, data_dir).of_kind(ACCIDENTS)
    store = YearPartitionedStore(
        spark, output_dir or generate_temp_path(spark, "records")
    )

    def fail_before_last_year(year: int, years_left: int) -> None:
        if years_left == 1:
            raise InterruptedError(f"Stopped before {year}")

    with suppress(InterruptedError):
        ingest.store_records(download, store, fail_before_last_year)
    ingest.store_records(download, store)
    return (
        store.read()
        .groupBy("resource_id", "year_source")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr(
                f"count_if(record['{SEVERITY.upper()}'] IN ('1', '2')) AS n_serious"
            ),
        )
    )


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records of every listed resource as strings, using each resource's own schema."""
    return Download.in_folder(spark, data_dir).own_cells().drop("fields")


def page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid accident pages into typed rows, regardless of field order or value format."""
    return (
        Download.in_folder(spark, data_dir)
        .of_kind(ACCIDENTS)
        .typed_landed_records(RECORD_TYPES)
    )


def union_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all downloaded years into one typed accident table without an intermediate CSV."""
    download = Download.in_folder(spark, data_dir).of_kind(ACCIDENTS)
    conformed_df = download.conformed_cells([name.upper() for name in RECORD_TYPES])
    return typed_columns(conformed_df, RECORD_TYPES).selectExpr(
        *RECORD_TYPES, "year_source"
    )


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the download progress log: page sizes, running counts and whether totals were met."""
    return paging.build_progress_log(
        pages.get_latest_valid_pages(table(spark, data_dir, "api_pages"))
    )


def page_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid API responses and return them with their rejection reasons."""
    download = Download.in_folder(spark, data_dir)
    invalid_df = pages.find_invalid_pages(download.pages, download.resources)
    quarantined_df = write_table(
        invalid_df, resolve_output_folder(spark, output_dir, "page_quarantine")
    )
    return quarantined_df.select(
        "page_id", "resource_id", "page_offset", "reason", "recovered"
    )


def download_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each resource's download ended, to detect silent truncation."""
    return Download.in_folder(spark, data_dir).completeness()


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each resource's missing, extra or reordered columns against the latest year's schema."""
    download = Download.in_folder(spark, data_dir).of_kind(ACCIDENTS)
    return paging.detect_schema_drift(
        download.with_years(download.index), download.anchor() or []
    )


def codebook_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the codebook to CSV using its declared fields, then read it back."""
    download = Download.in_folder(spark, data_dir)
    return ingest.export_codebooks(
        download, resolve_output_folder(spark, output_dir, "codebook")
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse yearly CSV files with differing headers into one typed table and log dropped counts."""
    accidents_df, _ = ingest.scan_csv_lines(table(spark, data_dir, "csv_lines"))
    return accidents_df


def csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine CSV records that fail accident schema validation, with their rejection reasons."""
    checked_df = csv_lines.check_records(
        table(spark, data_dir, "csv_lines"), RECORD_TYPES
    )
    quarantine_dir = resolve_output_folder(spark, output_dir, "csv_quarantine")
    return write_table(csv_lines.bad_records(checked_df), quarantine_dir)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file, for use when no schema is declared."""
    return csv_lines.infer_types(table(spark, data_dir, "csv_lines"))

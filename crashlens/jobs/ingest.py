"""Ingest landed API pages, CSV lines and update feeds into the accident table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import storage
from crashlens.accidents import RECORD_TYPES, ROW_KEY, SEVERITY
from crashlens.functions.parsing import NULL_TOKENS, null_if_token
from crashlens.operators.cells import typed_columns
from crashlens.operators.joins import lookup_join
from crashlens.operators.partitioning import materialize
from crashlens.operators.updates import to_revisions, fold_revisions, upsert_accidents
from crashlens.session import run_concurrently
from crashlens.sources import csv_files, csv_lines
from crashlens.sources.download import ACCIDENTS, CODEBOOK, Download
from crashlens.sources.tables import create_local_table, write_table
from crashlens.sources.versioned import VersionedTable
from crashlens.sources.year_store import PublishHook, YearPartitionedStore

log = logging.getLogger(__name__)

CODEBOOK_FOLDER = "codebook"
YEARLY_FOLDER = "yearly"
COMBINED_FOLDER = "combined"
INCOMPLETE_FOLDER = "incomplete"
ROW_COUNTS_FILE = "row_counts.json"

# Duplicate records are numbered in chunks of this size to avoid one array as long as their count.
COPIES_PER_ROW = 100_000


def ingest(download: Download, output_dir: str) -> DataFrame:
    """Write the codebook, per-year CSVs and the combined CSV, and return the combined CSV read back.

    The schema drifts between years, so every year is conformed to the latest schema. Resources
    that were not read up to their declared total are logged and listed in the ``incomplete``
    directory. The combined directory is marked finished only after all other output is written.
    """
    spark, download = download.pages.sparkSession, download.indexed()
    combined_dir = f"{output_dir}/{COMBINED_FOLDER}"
    reference_fields, *_ = run_concurrently(
        spark,
        [
            lambda: _write_accidents(download.of_kind(ACCIDENTS), output_dir),
            lambda: export_codebooks(download, f"{output_dir}/{CODEBOOK_FOLDER}"),
            lambda: _report_incomplete(download, f"{output_dir}/{INCOMPLETE_FOLDER}"),
        ],
    )
    storage.mark_finished(spark, combined_dir)
    return csv_files.read_cells(
        spark, combined_dir, reference_fields, "year_source int"
    )


def _report_incomplete(download: Download, output_dir: str) -> None:
    incomplete_df = download.completeness().where("NOT is_complete").drop("is_complete")
    csv_files.write_csv(incomplete_df, output_dir)
    n_resources = csv_files.read_csv(
        incomplete_df.sparkSession, output_dir, incomplete_df.schema
    ).count()
    if n_resources:
        log.warning(
            "Resources not read up to their declared total: %d, in %s",
            n_resources,
            output_dir,
        )


def _write_accidents(accidents: Download, output_dir: str) -> list[str]:
    spark = accidents.pages.sparkSession
    reference_fields = accidents.anchor()
    if reference_fields is None:
        raise ValueError(
            "No listed accident resource has a usable first page to take columns from"
        )
    conformed_df = materialize(accidents.conformed_cells(reference_fields))
    yearly_dir = f"{output_dir}/{YEARLY_FOLDER}"
    combined_dir = f"{output_dir}/{COMBINED_FOLDER}"
    years = sorted(accidents.resources.agg(F.collect_set("year_source")).first()[0])
    year_counts, *_ = run_concurrently(
        spark,
        [
            conformed_df.groupBy("year_source").count().collect,
            lambda: csv_files.write_partitioned_cells(
                conformed_df, reference_fields, yearly_dir, "year_source", years
            ),
            lambda: csv_files.write_cells(conformed_df, reference_fields, combined_dir),
        ],
    )
    row_counts = (
        dict.fromkeys(years, 0)
        | dict(year_counts)
        | {"total": sum(n for _, n in year_counts)}
    )
    storage.write_json(spark, f"{output_dir}/{ROW_COUNTS_FILE}", row_counts)
    log.info("Rows written: %s", row_counts)
    return reference_fields


def export_codebooks(download: Download, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with each codebook as CSV in its own schema, and return them read back.

    A codebook without records is written as a header only. One without a first page is skipped.
    """
    spark = download.pages.sparkSession
    codebooks = download.of_kind(CODEBOOK)
    header_only_df = codebooks.index.where(
        "page_offset = 0 AND n_records = 0"
    ).selectExpr("resource_id", "fields", "0L AS record_no")
    records_df = (
        codebooks.own_cells()
        .drop("page_id")
        .unionByName(header_only_df, allowMissingColumns=True)
    )
    csv_files.write_tables(records_df, output_dir, "resource_id")
    widest_header = codebooks.headers.selectExpr(
        "max_by(fields, array_size(fields))"
    ).first()[0]
    if widest_header is None:
        schema = "resource_id string, header array<string>, cells array<string>"
        return create_local_table(spark, [], schema)
    stored_df = csv_files.read_cells(
        spark, output_dir, widest_header, "resource_id string"
    )
    return lookup_join(stored_df, codebooks.headers, ["resource_id"]).selectExpr(
        "resource_id",
        "fields AS header",
        "slice(cells, 1, array_size(fields)) AS cells",
    )


def load_combined(
    spark: SparkSession, combined_dir: str, output_path: str
) -> DataFrame:
    """Convert a combined CSV to a typed Parquet table with a ``row_id``, and return the table.

    Each accident column maps to the CSV field with its upper-case name; columns without a field
    are omitted. Severity is truncated to an integer. Cells that cannot be cast to their column's
    numeric type become null and are counted per column in a warning; the load job rejects such
    records.

    The surrogate key is a hash of a record's cells and its sequence number among duplicates, so
    it does not depend on how the records are partitioned across files and tasks.
    """
    header, records_df = csv_files.read_schemaless_csv(spark, combined_dir)
    column_to_field = {
        **{name: name.upper() for name in RECORD_TYPES},
        "year_source": "year_source",
    }
    present_columns = [
        name for name, field in column_to_field.items() if field in header
    ]
    if SEVERITY not in present_columns:
        raise ValueError(f"{combined_dir} has no {column_to_field[SEVERITY]} column")

    column_types = {**RECORD_TYPES, "year_source": "int", SEVERITY: "double"}
    cells_sql = ", ".join(
        f"cells[{header.index(column_to_field[name])}]" for name in present_columns
    )
    keyed_df = (
        records_df.groupBy("cells")
        .count()
        .selectExpr("*", f"explode(sequence(1, count, {COPIES_PER_ROW})) AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {COPIES_PER_ROW - 1}, count))) n",
        )
        .selectExpr(
            f"xxhash64(to_json(cells), n) AS {ROW_KEY}", f"array({cells_sql}) AS cells"
        )
    )
    severity_expr = (
        f"int(sign({SEVERITY}) * least(abs({SEVERITY}), {2**31 - 1})) AS {SEVERITY}"
    )
    column_types = {name: column_types[name] for name in present_columns}
    select_exprs = (
        severity_expr if name == SEVERITY else name for name in present_columns
    )
    typed_df = typed_columns(keyed_df, column_types).selectExpr(ROW_KEY, *select_exprs)
    raw_df = records_df.selectExpr(f"array({cells_sql}) AS cells")
    stored_df, uncastable_counts = run_concurrently(
        spark,
        [
            lambda: write_table(typed_df, output_path),
            lambda: _count_uncastable_cells(raw_df, column_types),
        ],
    )
    if uncastable_counts:
        log.warning(
            "Cells of %s that fit no number and were read as null: %s",
            combined_dir,
            uncastable_counts,
        )
    return stored_df


def _count_uncastable_cells(
    records_df: DataFrame, column_types: Mapping[str, str]
) -> dict[str, int]:
    """Count the non-null ``cells`` that fail to cast per column, omitting columns with no failures."""
    count_exprs = (
        f"count_if({name} IS NULL AND {null_if_token(f'given[{index}]', NULL_TOKENS)} IS NOT NULL)"
        for index, name in enumerate(column_types)
    )
    counts_df = typed_columns(
        records_df.selectExpr("cells", "cells AS given"), column_types
    ).selectExpr(*count_exprs)
    return {
        name: n for name, n in zip(column_types, counts_df.first(), strict=True) if n
    }


def store_records(
    download: Download,
    store: YearPartitionedStore,
    on_publish: PublishHook | None = None,
) -> None:
    """Write the download's accident records to ``store``, skipping finished year partitions.

    An interrupted run can safely be restarted, wherever it stopped.
    """
    pending = download.of_kind(ACCIDENTS)
    if finished_years := store.finished_years():
        log.info("Keeping finished years %s", finished_years)
        pending = pending.where(
            f"year_source NOT IN ({', '.join(map(str, finished_years))})"
        )
    store.add_years(pending.records(), on_publish)


def scan_csv_lines(lines_df: DataFrame) -> tuple[DataFrame, int]:
    """Parse landed CSV lines and return the typed accidents and the number of rejected records."""
    validated_df = csv_lines.check_records(lines_df, RECORD_TYPES)
    n_rejected = validated_df.selectExpr("count(reason)").first()[0]
    log.log(
        logging.WARNING if n_rejected else logging.INFO,
        "CSV records left out: %d",
        n_rejected,
    )
    return csv_lines.good_records(validated_df, RECORD_TYPES), n_rejected


def apply_updates(
    accidents_df: DataFrame, updates_df: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert ``updates_df`` into the table under ``output_dir``, initialised from ``accidents_df``.

    Each feed creates a new table version, so the previous version stays readable until the write
    completes. Versions after the first are deltas that hold only the feed's deduplicated updates,
    until enough accumulate for compaction. Updates with a null ``accident_id`` go to ``quarantine``.
    """
    spark = accidents_df.sparkSession
    table = VersionedTable(spark, f"{output_dir}/accidents", fold_revisions)

    def merge_updates() -> None:
        if table.exists():
            table.upsert(to_revisions(updates_df))
        else:
            table.replace(upsert_accidents(accidents_df, updates_df))

    quarantine_dir = f"{output_dir}/quarantine"
    null_key_df = updates_df.where("accident_id IS NULL").dropDuplicates(["update_id"])
    if storage.exists(spark, quarantine_dir):
        quarantined_df = spark.read.schema(updates_df.schema).parquet(quarantine_dir)
        null_key_df = null_key_df.join(quarantined_df, "update_id", "anti")
    run_concurrently(
        spark,
        [
            merge_updates,
            lambda: null_key_df.write.parquet(quarantine_dir, mode="append"),
        ],
    )
    return table.read()

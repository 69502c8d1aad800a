"""Queries that write the accident table and compute their results from the written data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.accidents import RECORD_TYPES, ROW_KEY, SEVERITY
from crashlens.functions.cleaning import is_serious
from crashlens.jobs.ingest import apply_updates
from crashlens.operators.partitioning import spread
from crashlens.operators.profiling import IS_LATE
from crashlens.plans.wiring import resolve_output_folder
from crashlens.sources.csv_files import read_csv, write_csv
from crashlens.sources.tables import table
from crashlens.sources.year_store import YearPartitionedStore
from crashlens.storage import generate_temp_path


def yearly_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the accidents as CSV partitioned by source year, then read back reconciliation counts."""
    output_path = resolve_output_folder(spark, output_dir, "yearly")
    accidents_df = spread(table(spark, data_dir, "accidents"), ROW_KEY)
    records_df = accidents_df.selectExpr(*RECORD_TYPES, "year_source")
    write_csv(records_df, output_path, partition_by=["year_source"])
    return (
        read_csv(spark, output_path, records_df.schema)
        .groupBy("year_source")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count({SEVERITY}) AS n_labelled"),
            F.expr("count(x, y) AS n_located"),
            F.expr("count(location_note) AS n_notes"),
            F.expr("coalesce(sum(length(location_note)), 0) AS note_chars"),
        )
    )


def combined_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the combined accident table as CSV, then read it back with the same schema."""
    output_path = resolve_output_folder(spark, output_dir, "combined")
    accidents_df = table(spark, data_dir, "accidents")
    write_csv(spread(accidents_df, ROW_KEY), output_path)
    return read_csv(spark, output_path, accidents_df.schema)


def load_new_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition the accidents by year, load the new extract twice to check idempotency, and count rows."""
    store = YearPartitionedStore(
        spark, output_dir or generate_temp_path(spark, "accidents")
    )
    store.replace_years(table(spark, data_dir, "accidents"))
    new_df = table(spark, data_dir, "new_accidents")
    for _ in range(2):
        store.replace_years(new_df)
    return (
        store.read()
        .groupBy("year_source")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count({SEVERITY}) AS n_labelled"),
            F.expr(f"count_if({is_serious()}) AS n_serious"),
            F.expr(f"count_if({IS_LATE}) AS n_late"),
        )
    )


def merge_accident_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrected and late-registered accidents, and return the stored table."""
    accidents_df = table(spark, data_dir, "accidents")
    updates_df = table(spark, data_dir, "accident_updates")
    merged_df = apply_updates(
        accidents_df, updates_df, output_dir or generate_temp_path(spark, "merged")
    )
    return merged_df.drop("revised_at")

"""Queries that profile the accident table: data quality, codes and severity distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.accidents import (
    ALL_FEATURES,
    CODE_COLUMNS,
    NUMERIC_COLUMNS,
    ROW_KEY,
    SEVERITY,
)
from crashlens.features.vocabulary import MIN_FREQUENT_ROWS
from crashlens.operators import decoding, exploration, interactions, profiling
from crashlens.plans.wiring import resolve_output_folder, load_training_rows
from crashlens.sources.tables import table, write_table


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, late-arriving and unlabelled rows per source year and in total."""
    return profiling.count_loaded_rows(table(spark, data_dir, "accidents"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feature and source year, to detect columns absent from an extract."""
    accidents_df = table(spark, data_dir, "accidents")
    return profiling.profile_missing_values(
        accidents_df, (SEVERITY, *ALL_FEATURES.columns)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cardinality per feature and source year, for sizing encoders."""
    accidents_df = table(spark, data_dir, "accidents")
    return profiling.profile_distinct_values(
        accidents_df, ("accident_id", *ALL_FEATURES.columns)
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the numeric training columns in one pass, for imputation and binning."""
    return profiling.compute_approx_percentiles(
        load_training_rows(spark, data_dir), NUMERIC_COLUMNS
    )


def validate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in the accident table that are missing from the code lookup table."""
    accidents_df = table(spark, data_dir, "accidents")
    code_labels_df = table(spark, data_dir, "code_labels")
    return profiling.find_unknown_codes(
        accidents_df, code_labels_df, (SEVERITY, *CODE_COLUMNS)
    )


def unseen_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the codes in the new extract that are frequent, rare or unseen in the training data."""
    train_df = load_training_rows(spark, data_dir)
    new_df = table(spark, data_dir, "new_accidents")
    return profiling.compute_category_coverage(
        train_df, new_df, CODE_COLUMNS, MIN_FREQUENT_ROWS
    )


def severity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fatal, severe and light accidents per year."""
    return exploration.count_severities_by_year(table(spark, data_dir, "accidents"))


def serious_rate_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serious-accident rate for each value of each code column."""
    return exploration.compute_serious_rates(
        load_training_rows(spark, data_dir), CODE_COLUMNS
    )


def preconception_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare serious-accident rates by risk factor: night, non-urban road, pedestrian or head-on collision."""
    return exploration.risk_factor_cube(load_training_rows(spark, data_dir))


def code_pair_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the joint and individual mutual information with severity for each pair of code columns."""
    return interactions.compute_pairwise_mutual_information(
        load_training_rows(spark, data_dir), CODE_COLUMNS
    )


def decode_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_on_unknown: bool = False,
) -> DataFrame:
    """Decode each accident's severity, and write rows with an unknown code to an error output."""
    accidents_df = table(spark, data_dir, "accidents")
    errors_path = resolve_output_folder(spark, output_dir, "unknown_severities")
    write_table(decoding.unknown_severities(accidents_df), errors_path)
    return decoding.decode_severities(
        accidents_df.selectExpr(ROW_KEY, SEVERITY), stop_on_unknown
    )


def decode_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each accident's codes with their labels, falling back to the code if there is no label."""
    codes_df = table(spark, data_dir, "accidents").selectExpr(ROW_KEY, *CODE_COLUMNS)
    return decoding.with_code_labels(
        codes_df, table(spark, data_dir, "code_labels"), CODE_COLUMNS
    )

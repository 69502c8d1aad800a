"""Queries that build rankings, manifests and chart data from earlier runs' model comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.accidents import ALL_FEATURES
from crashlens.jobs.manifest import manifests, publish_manifests
from crashlens.jobs.reporting import BAR_FIGURES, build_report
from crashlens.operators import comparisons
from crashlens.operators.preparation import class_sizes
from crashlens.operators.split import ClassQuotas
from crashlens.plans.wiring import resolve_output_folder, load_training_rows
from crashlens.sources.csv_files import read_csv, write_csv
from crashlens.sources.tables import read_optional_table, table, table_path
from crashlens.storage import generate_temp_path


def build_report_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data for the five report figures, and return all chart points."""
    return build_report(
        table(spark, data_dir, "accidents"),
        read_optional_table(spark, data_dir, "model_comparisons"),
        read_optional_table(spark, data_dir, "model_specs"),
        output_dir or generate_temp_path(spark, "report"),
    )


def run_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a JSON manifest for each run, then read back its main fields."""
    train_df = load_training_rows(spark, data_dir)
    manifests_df = manifests(
        table(spark, data_dir, "model_comparisons"),
        ClassQuotas.of(class_sizes(train_df)),
        ALL_FEATURES.among(train_df.columns),
        source=table_path(data_dir, "accidents"),
    )
    published_df = publish_manifests(
        manifests_df, resolve_output_folder(spark, output_dir, "manifests")
    )
    return published_df.drop("cleaning", "target", "source", "model_artifacts")


def comparison_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's model comparison as CSV in display order, then read it back."""
    output_path = resolve_output_folder(spark, output_dir, "comparisons")
    comparisons_df = comparisons.with_display_order(
        *_load_comparisons_and_specs(spark, data_dir)
    )
    write_csv(comparisons_df.orderBy("run_id", "place"), output_path)
    return read_csv(spark, output_path, comparisons_df.schema)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models by macro-F1, excluding the baseline."""
    return comparisons.build_leaderboard(table(spark, data_dir, "model_comparisons"))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the non-baseline model with the highest macro-F1 in each run."""
    return comparisons.select_best_models(table(spark, data_dir, "model_comparisons"))


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bar chart data for macro-F1, ROC-AUC and serious-class F1."""
    return comparisons.build_metric_bars(
        *_load_comparisons_and_specs(spark, data_dir), BAR_FIGURES
    )


def accuracy_vs_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy and macro-F1 with a shortened display name."""
    return comparisons.build_accuracy_vs_f1_bars(
        *_load_comparisons_and_specs(spark, data_dir)
    )


def _load_comparisons_and_specs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "model_comparisons"), table(
        spark, data_dir, "model_specs"
    )

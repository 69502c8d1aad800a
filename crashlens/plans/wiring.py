"""Shared helpers for loading query inputs and resolving output paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.preparation import get_labelled_rows, with_label
from crashlens.sources.tables import table
from crashlens.storage import generate_temp_path


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical accidents that have a severity, adding their ``label``."""
    return get_labelled_rows(table(spark, data_dir, "accidents"))


def load_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest extract, adding a ``label`` where the severity is known."""
    return with_label(table(spark, data_dir, "new_accidents"))


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return a path safe to overwrite: a subfolder of ``output_dir``, or a temp path if unset."""
    return f"{output_dir}/{name}" if output_dir else generate_temp_path(spark, name)

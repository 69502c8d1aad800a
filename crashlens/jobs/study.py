"""End-to-end study pipeline: ingest, training and reporting, chained through their output files."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from crashlens import storage
from crashlens.accidents import YEAR
from crashlens.jobs import ingest, training
from crashlens.jobs.reporting import build_report
from crashlens.operators.preparation import get_labelled_rows
from crashlens.sources.download import Download

log = logging.getLogger(__name__)


def run_study(
    download: Download,
    specs: DataFrame | None,
    output_dir: str,
    models: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Run the unfinished stages in ``output_dir``, and return a summary of the published output.

    Ingest is skipped whenever a complete combined CSV exists. If it has to run, all downstream
    stages rerun too, because their input is new.
    """
    spark = download.pages.sparkSession
    data_dir = f"{output_dir}/data"
    training_dir = f"{output_dir}/training"
    combined_dir = f"{data_dir}/{ingest.COMBINED_FOLDER}"
    parquet_path = f"{data_dir}/accidents.parquet"
    progress_file = f"{output_dir}/finished_stages.json"

    finished_stages: list[str] = []
    if not storage.is_finished(spark, combined_dir):
        storage.write_json(spark, progress_file, finished_stages)
        ingest.ingest(download, data_dir)
    elif storage.exists(spark, progress_file):
        finished_stages = storage.read_json(spark, progress_file)

    def run_split() -> None:
        accidents_df = ingest.load_combined(spark, combined_dir, parquet_path)
        training.TrainingRun.open(get_labelled_rows(accidents_df), training_dir)

    def run_training() -> None:
        accidents_df = spark.read.parquet(parquet_path)
        training.train_and_compare(
            accidents_df, training_dir, specs, models, combined_dir, resume=True
        )

    def run_report() -> None:
        accidents_df = spark.read.parquet(parquet_path)
        if YEAR not in accidents_df.columns:
            accidents_df = accidents_df.selectExpr("*", f"int(NULL) AS {YEAR}")
        comparison_df = training.to_run_history(
            training.read_comparison(spark, training_dir)
        )
        build_report(accidents_df, comparison_df, specs, f"{output_dir}/report")

    for name, run_stage in {
        "split": run_split,
        "train": run_training,
        "report": run_report,
    }.items():
        if name in finished_stages:
            log.info("Stage %s is already finished", name)
            continue
        run_stage()
        finished_stages.append(name)
        storage.write_json(spark, progress_file, finished_stages)

    manifest_df = spark.read.json(f"{training_dir}/{training.MANIFEST_FOLDER}")
    return manifest_df.selectExpr(
        f"{spark.read.parquet(parquet_path).count()}L AS n_rows",
        "n_train + n_test AS n_labelled",
        "n_train",
        "n_test",
        "pos_rate",
        "array_size(story) AS n_models",
        "best_model",
        "best_macro_f1",
    )

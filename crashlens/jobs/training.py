"""Training job that compares models on one split, publishes the comparison and saves the best model.

Output directory layout:

    split.json      the split and a checksum of its rows, so that a resumed run uses the same split
    encoding.json   the duration in seconds of the preprocessing shared by all models
    models/<name>/  each fitted model with its preprocessing and evaluation result
    best_model/     a copy of the best model, at a stable path for scoring jobs
    class_report/, ranking/, manifest/
    comparison/     one CSV row per model; written last, after all other output
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from crashlens import storage
from crashlens.accidents import ALL_FEATURES, ROW_KEY, SEVERITY
from crashlens.functions.hashing import DEFAULT_SEED
from crashlens.functions.literals import literal, quoted
from crashlens.jobs.experiments import (
    HEADLINE_METRICS,
    Result,
    assess,
    evaluate_together,
    results_table,
    timed,
)
from crashlens.jobs.manifest import MODELS_FOLDER, manifests, publish_manifests
from crashlens.models.base import Classifier, scores, shared_designs
from crashlens.models.catalogue import build_study_models
from crashlens.models.designs import DesignMatrices
from crashlens.models.linear import LinearClassifier
from crashlens.operators import comparisons, confusion
from crashlens.operators.preparation import class_sizes, get_labelled_rows, with_label
from crashlens.operators.split import HoldoutSplit, ClassQuotas, stratified_holdout
from crashlens.persistence import load_model, save_model
from crashlens.session import run_concurrently
from crashlens.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)

BEST_MODEL_FOLDER = "best_model"
COMPARISON_FOLDER = "comparison"
MANIFEST_FOLDER = "manifest"
_RESULT_FILE = "result.json"

COMPARISON_TYPES = {
    "model": "string",
    "place": "int",
    "family": "string",
    "act": "string",
    "n_train": "bigint",
    "n_test": "bigint",
    **dict.fromkeys((*HEADLINE_METRICS, "roc_auc", "train_seconds"), "double"),
    "is_best": "boolean",
}


def train_and_compare(
    accidents_df: DataFrame,
    output_dir: str,
    specs: DataFrame | None = None,
    models: Mapping[str, Estimator] | None = None,
    source: str = "",
    resume: bool = False,
) -> DataFrame:
    """Run the training job and return the published comparison.

    ``specs`` supplies each model's ``family`` and ``act``. With ``resume``, an interrupted run in
    ``output_dir`` continues, reusing its split and finished models.
    """
    run = TrainingRun.open(get_labelled_rows(accidents_df), output_dir, resume=resume)
    return run.publish(run.fit(models or build_study_models()), specs, source)


def read_comparison(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in COMPARISON_TYPES.items()
    )
    return read_csv(spark, f"{output_dir}/{COMPARISON_FOLDER}", schema)


def to_run_history(comparison_df: DataFrame, run_id: int = 1) -> DataFrame:
    """Convert one job's comparison to the run history schema, with ``run_id`` and ``line_no``."""
    numbered_df = comparison_df.selectExpr(
        f"{run_id}L AS run_id", "place + 1L AS line_no", "*"
    )
    return numbered_df.drop("place")


def score_with_saved_model(model_dir: str, df: DataFrame) -> DataFrame:
    """Score raw rows with a model saved by a training run, such as its ``best_model``."""
    spark = df.sparkSession
    model = load_model(spark, model_dir)
    model_name = storage.read_json(spark, f"{model_dir}/{_RESULT_FILE}")["result"][
        "model"
    ]
    df = (
        with_label(df)
        if SEVERITY in df.columns
        else df.selectExpr("*", "int(NULL) label")
    )
    return scores(
        model.transform(df), ROW_KEY, f"{literal(model_name)} AS model", "label"
    )


@dataclass(frozen=True)
class TrainingRun:
    """A training run with one holdout split and one output directory.

    ``token`` distinguishes its models from those of earlier runs in the same directory.
    """

    holdout: HoldoutSplit
    folder: str
    token: str

    @classmethod
    def open(
        cls,
        df: DataFrame,
        output_dir: str,
        seed: int = DEFAULT_SEED,
        resume: bool = False,
    ) -> TrainingRun:
        spark = df.sparkSession
        split_path = f"{output_dir}/split.json"
        checksum = _checksum(df)
        if resume and storage.exists(spark, split_path):
            metadata = storage.read_json(spark, split_path)
            quotas = ClassQuotas.of(class_sizes(df))
            if (
                dict(metadata["class_sizes"]) != quotas.sizes
                or metadata.get("checksum") != checksum
            ):
                raise ValueError(
                    f"The input has changed since the run in {output_dir} began"
                )
            holdout = HoldoutSplit(
                df, quotas, dict(metadata["cutoffs"]), metadata["seed"]
            )
            return cls(holdout, output_dir, metadata["token"])

        run = cls(stratified_holdout(df, seed=seed), output_dir, uuid.uuid4().hex)
        metadata = {
            "token": run.token,
            "seed": seed,
            "checksum": checksum,
            "class_sizes": list(run.holdout.quotas.sizes.items()),
            "cutoffs": list(run.holdout.cutoffs.items()),
        }
        storage.write_json(spark, split_path, metadata)
        return run

    @property
    def spark(self) -> SparkSession:
        return self.holdout.rows.sparkSession

    def model_dir(self, name: str) -> str:
        return f"{self.folder}/{MODELS_FOLDER}/{name}"

    def fit(self, models: Mapping[str, Estimator]) -> list[Result]:
        """Fit, evaluate and save the models that this run has not finished yet."""
        return list(self.fit_in_turn(models))

    def fit_in_turn(self, models: Mapping[str, Estimator]) -> Iterator[Result]:
        """Fit, evaluate and save models sequentially, so that nothing else runs while a fit is timed.

        Each encoding is built once up front and excluded from the models' training times.
        """
        saved_results = {name: self._finished_result(name) for name in models}
        pending_classifiers = [
            m
            for n, m in models.items()
            if isinstance(m, Classifier) and not saved_results[n]
        ]
        designs = self._encode(pending_classifiers) if pending_classifiers else None
        for name, estimator in models.items():
            if saved_results[name]:
                yield replace(saved_results[name], reused=True)
                continue
            if estimator in pending_classifiers:
                estimator = replace(estimator, designs=designs)
            yield self._finish(name, *timed(partial(estimator.fit, self.holdout.train)))

    def fit_linear(self, classifiers: Mapping[str, LinearClassifier]) -> list[Result]:
        """Like :meth:`fit`, but in shared passes over the data: faster, without per-model timings."""
        models, results = evaluate_together(
            classifiers, self.holdout.train, self.holdout.test
        )
        save_tasks = (
            partial(self._save, models[r.model], r, self.model_dir(r.model))
            for r in results
        )
        run_concurrently(self.spark, save_tasks)
        return results

    def promote(self, results: Sequence[Result]) -> str | None:
        """Save a copy of the model with the highest macro-F1 as ``best_model``, and return its name.

        The same holdout set is used to select and evaluate the model, so its score is optimistic.
        """
        history_df = to_run_history(results_table(self.spark, results)).coalesce(1)
        best_name = comparisons.select_best_models(history_df).first().best_model
        if best_name is not None:
            result = next(result for result in results if result.model == best_name)
            model = load_model(self.spark, self.model_dir(best_name))
            self._save(model, result, f"{self.folder}/{BEST_MODEL_FOLDER}")
        return best_name

    def publish(
        self,
        results: Sequence[Result],
        specs: DataFrame | None = None,
        source: str = "",
    ) -> DataFrame:
        """Promote the best model, write the reports and return the comparison read back."""
        best_name = self.promote(results)
        results_df = results_table(self.spark, results).coalesce(1)
        features = ALL_FEATURES.among(self.holdout.rows.columns)
        history_df = to_run_history(results_df)
        holdout = self.holdout
        manifest_df = manifests(
            history_df, holdout.quotas, features, source, holdout.seed
        )
        report_df = confusion.class_report(results_df, ["model"])
        ranking_df = comparisons.build_leaderboard(history_df)
        run_concurrently(
            self.spark,
            [
                lambda: write_csv(report_df, f"{self.folder}/class_report"),
                lambda: write_csv(
                    ranking_df.drop("run_id", "line_no"), f"{self.folder}/ranking"
                ),
                lambda: publish_manifests(
                    manifest_df, f"{self.folder}/{MANIFEST_FOLDER}"
                ),
            ],
        )
        flagged_df = add_model_metadata(results_df, specs).selectExpr(
            "*", f"model <=> {literal(best_name)} AS is_best"
        )
        sorted_df = (
            flagged_df.selectExpr(*COMPARISON_TYPES)
            .coalesce(1)
            .sortWithinPartitions("place")
        )
        write_csv(sorted_df, f"{self.folder}/{COMPARISON_FOLDER}")
        return read_comparison(self.spark, self.folder)

    def _encode(self, classifiers: Sequence[Classifier]) -> DesignMatrices:
        designs, profile_seconds = timed(
            partial(shared_designs, classifiers, self.holdout.train)
        )
        _, encoding_seconds = timed(
            lambda: [classifier.encode(designs) for classifier in classifiers]
        )
        timings = {
            "profile_seconds": profile_seconds,
            "encoding_seconds": encoding_seconds,
        }
        storage.write_json(self.spark, f"{self.folder}/encoding.json", timings)
        return designs

    def _finish(self, name: str, model: Model, train_seconds: float) -> Result:
        result = assess(name, model, train_seconds, self.holdout)
        self._save(model, result, self.model_dir(name))
        return result

    def _save(self, model: Model, result: Result, model_dir: str) -> None:
        save_model(model, model_dir)
        metadata = {"token": self.token, "result": asdict(result)}
        storage.write_json(self.spark, f"{model_dir}/{_RESULT_FILE}", metadata)
        storage.mark_finished(self.spark, model_dir)
        log.info("Saved %s (ROC-AUC %s) to %s", result.model, result.roc_auc, model_dir)

    def _finished_result(self, name: str) -> Result | None:
        if not storage.is_finished(self.spark, self.model_dir(name)):
            return None
        metadata = storage.read_json(
            self.spark, f"{self.model_dir(name)}/{_RESULT_FILE}"
        )
        return Result(**metadata["result"]) if metadata["token"] == self.token else None


def _checksum(df: DataFrame) -> str:
    """Compute a checksum of the keys, labels and features that is independent of row order."""
    columns = (ROW_KEY, "label", *ALL_FEATURES.among(df.columns).columns)
    # xxhash64 skips nulls, so add null flags to detect a value that moves to the next column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return str(
        df.selectExpr(f"sum(cast(xxhash64({hash_inputs}) AS decimal(28, 0)))").first()[
            0
        ]
    )


def add_model_metadata(results_df: DataFrame, specs: DataFrame | None) -> DataFrame:
    """Add each model's ``family`` and ``act``, which are null for models missing from ``specs``."""
    if specs is None:
        return results_df.selectExpr(
            "*", "string(NULL) AS family", "string(NULL) AS act"
        )
    return results_df.join(specs.select("model", "family", "act"), "model", "left")

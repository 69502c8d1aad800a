"""Queries that evaluate the predictions logged by earlier runs, per run and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.jobs.experiments import HEADLINE_METRICS
from crashlens.operators import confusion, roc
from crashlens.operators.comparisons import BASELINE
from crashlens.sources.tables import table

RUN_MODEL_KEY = ["run_id", "model"]


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, balanced accuracy, macro-F1 and serious-class F1."""
    return confusion.with_metrics(
        _load_confusion_counts(spark, data_dir), *HEADLINE_METRICS
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    return confusion.class_report(
        _load_confusion_counts(spark, data_dir), RUN_MODEL_KEY
    )


def accuracy_trap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each run's best model by macro-F1, and models that rank higher by accuracy than by macro-F1."""
    return confusion.accuracy_trap(_load_confusion_counts(spark, data_dir), BASELINE)


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for macro-F1, to distinguish real differences from noise."""
    return confusion.macro_f1_intervals(
        _load_confusion_counts(spark, data_dir), RUN_MODEL_KEY
    )


def metrics_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute serious-class recall and macro-F1 by model, district and road type, across all runs."""
    counts_df = confusion.confusion_counts_by_category(
        _load_class_predictions(spark, data_dir),
        table(spark, data_dir, "accidents"),
        {"district": "mahoz", "road_type": "sug_dereh"},
    )
    return confusion.with_metrics(counts_df, "recall_serious", "macro_f1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC from probabilities, falling back to margins if a model has none."""
    return roc.area_under_curve(
        _load_threshold_counts(spark, data_dir), [*RUN_MODEL_KEY, "score_kind"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC-AUC to within 0.001, for holdout sets too large for a full sort."""
    candidate_scores_df = roc.candidate_scores(
        _load_scores(spark, data_dir), RUN_MODEL_KEY
    )
    estimates_df = roc.approximate_area(candidate_scores_df, [*RUN_MODEL_KEY, "kind"])
    return roc.preferred_kind(estimates_df, RUN_MODEL_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true and false positive rates at every score threshold."""
    return roc.curve(_load_threshold_counts(spark, data_dir), RUN_MODEL_KEY)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes macro-F1, the model selection metric."""
    return roc.best_threshold(_load_threshold_counts(spark, data_dir), RUN_MODEL_KEY)


def _load_deduplicated_predictions(
    spark: SparkSession, data_dir: str, condition: str, *columns: str
) -> DataFrame:
    """Load the logged predictions that match ``condition``, dropping duplicates."""
    predictions_df = table(spark, data_dir, "holdout_scores").where(condition)
    return predictions_df.selectExpr(
        *confusion.PREDICTION_KEY, "label", *columns
    ).distinct()


def _load_class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_deduplicated_predictions(
        spark, data_dir, confusion.HAS_VALID_PREDICTION, "prediction"
    )


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_deduplicated_predictions(
        spark, data_dir, "label IN (0, 1)", "probability", "margin"
    )


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion.confusion_counts(
        _load_class_predictions(spark, data_dir), RUN_MODEL_KEY
    )


def _load_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.preferred_cuts(_load_scores(spark, data_dir), RUN_MODEL_KEY)

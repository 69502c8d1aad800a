"""Queries that fit a model on all labelled accidents or apply saved models."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from crashlens.accidents import ALL_FEATURES, BASELINE_FEATURES, ROW_KEY
from crashlens.models.base import Classifier, MajorityClassifier, scores
from crashlens.models.boosting import (
    BoostedTreesClassifier,
    CategoricalBoostingClassifier,
)
from crashlens.models.calibration import fit_calibration, apply_calibration
from crashlens.models.designs import DesignMatrices
from crashlens.models.forest import ForestClassifier
from crashlens.models.linear import LogisticClassifier, SvmClassifier
from crashlens.models.weight_tables import score_with_weights
from crashlens.operators.confusion import confusion_counts, with_metrics
from crashlens.persistence import load_model, save_model
from crashlens.plans.wiring import (
    load_new_rows,
    resolve_output_folder,
    load_training_rows,
)
from crashlens.session import run_concurrently
from crashlens.sources.tables import table, write_table
from crashlens.storage import generate_temp_path


def majority_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new extract with the baseline, which always predicts the majority class."""
    return _fit_and_score(MajorityClassifier(), spark, data_dir)


def small_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new extract with logistic regression on six hand-picked features."""
    return _fit_and_score(LogisticClassifier(BASELINE_FEATURES), spark, data_dir)


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new extract with logistic regression on all features."""
    return _fit_and_score(LogisticClassifier(), spark, data_dir)


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new extract with a squared-hinge linear SVM, using margins as scores."""
    return _fit_and_score(SvmClassifier(), spark, data_dir)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new extract with a random forest of 200 trees with maximum depth 20."""
    return _fit_and_score(ForestClassifier(), spark, data_dir)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new extract with boosted trees on ordinal features, using early stopping."""
    return _fit_and_score(BoostedTreesClassifier(), spark, data_dir)


def categorical_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new extract with 600 boosted symmetric trees on raw categorical features."""
    return _fit_and_score(CategoricalBoostingClassifier(), spark, data_dir)


def boosting_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the losses per boosting iteration, until the validation loss stops improving."""
    return (
        BoostedTreesClassifier().fit(load_training_rows(spark, data_dir)).loss_trace()
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all features, log convergence and return the coefficients."""
    return LogisticClassifier().fit(load_training_rows(spark, data_dir)).coefficients()


def svm_weight_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the linear SVM and export it as a weight table for the scoring jobs."""
    weights_df = (
        SvmClassifier()
        .fit(load_training_rows(spark, data_dir))
        .weight_table("linear_svm")
    )
    saved_df = write_table(
        weights_df, resolve_output_folder(spark, output_dir, "linear_weights.parquet")
    )
    return saved_df.selectExpr(
        "feature",
        "coalesce(category, '') AS category",
        "weight",
        "fill",
        "center",
        "spread",
    )


def model_save_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the new extract before and after saving and reloading one model per preprocessing type.

    This checks persistence rather than accuracy, so the ensembles are kept small.
    """
    models_dir = output_dir or generate_temp_path(spark, "models")
    train_df = load_training_rows(spark, data_dir)
    new_df = load_new_rows(spark, data_dir)
    design_matrices = DesignMatrices(train_df, ALL_FEATURES)
    classifiers = {
        "logistic_regression": LogisticClassifier(designs=design_matrices),
        "random_forest": ForestClassifier(
            designs=design_matrices, n_trees=24, max_depth=10
        ),
        "categorical_boosting": CategoricalBoostingClassifier(
            designs=design_matrices, n_trees=24, depth=6
        ),
    }

    def score_before_and_after_reload(name: str, classifier: Classifier) -> DataFrame:
        model = classifier.fit(train_df)
        save_model(model, f"{models_dir}/{name}")
        before_df = model.transform(new_df).selectExpr(
            *new_df.columns, "probability AS score_before"
        )
        after_df = load_model(spark, f"{models_dir}/{name}").transform(before_df)
        return after_df.selectExpr(
            f"'{name}' AS model",
            ROW_KEY,
            "score_before",
            "probability AS score_after",
            "prediction",
        )

    scored_dfs = run_concurrently(
        spark,
        [partial(score_before_and_after_reload, *item) for item in classifiers.items()],
    )
    return reduce(DataFrame.union, scored_dfs)


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every new accident with each saved linear model."""
    new_df = table(spark, data_dir, "new_accidents")
    weights_df = table(spark, data_dir, "linear_weights")
    return score_with_weights(new_df, weights_df).selectExpr(
        "model", ROW_KEY, "margin", "probability", "score", "prediction"
    )


def calibrate_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write a probability calibration per saved model, then apply it to the new extract."""
    weights_df = table(spark, data_dir, "linear_weights")

    def compute_margins(df: DataFrame) -> DataFrame:
        scored_df = score_with_weights(df, weights_df)
        return scored_df.selectExpr(
            "model", ROW_KEY, "label", "round(margin, 9) AS margin"
        )

    calibration_df = fit_calibration(
        compute_margins(load_training_rows(spark, data_dir))
    )
    saved_df = write_table(
        calibration_df, resolve_output_folder(spark, output_dir, "calibration")
    )
    return apply_calibration(
        compute_margins(load_new_rows(spark, data_dir)), saved_df, ROW_KEY
    )


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved linear model on all labelled accidents, per source year."""
    weights_df = table(spark, data_dir, "linear_weights")
    scored_df = score_with_weights(load_training_rows(spark, data_dir), weights_df)
    return with_metrics(
        confusion_counts(scored_df, ["model", "year_source"]), "macro_f1"
    )


def _fit_and_score(
    classifier: Estimator, spark: SparkSession, data_dir: str
) -> DataFrame:
    model = classifier.fit(load_training_rows(spark, data_dir))
    return scores(model.transform(load_new_rows(spark, data_dir)), ROW_KEY, "label")

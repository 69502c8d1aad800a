"""Feature engineering queries: labels, train/test split, weights and fitted encodings.

Encoders are fitted on labelled accidents only. When an encoder is applied to both the training
data and the new extract, the ``origin`` column marks each row as ``train`` or ``new``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crashlens.accidents import (
    ALL_FEATURES,
    CODE_COLUMNS,
    BASELINE_FEATURES,
    NUMERIC_COLUMNS,
    ROW_KEY,
    FeatureSet,
)
from crashlens.features.numeric import fit_numerics, transform_numerics
from crashlens.features.profile import TrainingProfile
from crashlens.features.target_rates import OrderedTargetEncoder
from crashlens.features.vocabulary import UNSEEN_INDEX, Vocabulary
from crashlens.models.bootstrap import compute_bag_weights
from crashlens.operators import preparation
from crashlens.operators.split import ClassQuotas, stratified_holdout
from crashlens.plans.wiring import load_new_rows, load_training_rows
from crashlens.sources.tables import create_local_table, table


def prepare_training_table(
    spark: SparkSession, data_dir: str, features: FeatureSet = ALL_FEATURES
) -> DataFrame:
    """Return labelled accidents with the given features, using a placeholder for missing codes."""
    return preparation.build_training_table(
        table(spark, data_dir, "accidents"), features
    )


def feature_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline model's training table, pruning the scan to its six features."""
    return prepare_training_table(spark, data_dir, BASELINE_FEATURES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled accident to a deterministic, stratified 80/20 train/test split."""
    holdout = stratified_holdout(load_training_rows(spark, data_dir))
    return holdout.tagged().selectExpr(ROW_KEY, "label", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split sizes and class balance. Quotas are exact, so only class counts are needed."""
    quotas = ClassQuotas.of(
        preparation.class_sizes(load_training_rows(spark, data_dir))
    )
    serious_counts = (quotas.train.get(1, 0), quotas.test.get(1, 0))
    return create_local_table(
        spark,
        [(quotas.n_train, quotas.n_test, *serious_counts, quotas.pos_rate)],
        "n_train bigint, n_test bigint, train_serious bigint, test_serious bigint, pos_rate double",
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's balanced class weight on both scales used by the models."""
    labels_df = load_training_rows(spark, data_dir).selectExpr(ROW_KEY, "label")
    return preparation.with_class_weights(labels_df)


def bootstrap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's 200 bootstrap samples and the balanced class weights for each."""
    return compute_bag_weights(load_training_rows(spark, data_dir))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing years and coordinates with the training medians."""
    return _preprocess_numerics(spark, data_dir, scale=False)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the numeric features, then centre and scale them using training statistics."""
    return _preprocess_numerics(spark, data_dir, scale=True)


def pool_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot vocabulary of each code column, with rare categories sharing an index."""
    vocabulary = Vocabulary.fit(load_training_rows(spark, data_dir), CODE_COLUMNS)
    return vocabulary.table.selectExpr(
        "feature", "category", "n_rows", "is_rare", "slot"
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's active one-hot indices, omitting unseen categories."""
    train_df, combined_df = _load_training_and_combined(spark, data_dir, CODE_COLUMNS)
    vocabulary = Vocabulary.fit(train_df, CODE_COLUMNS)
    return vocabulary.one_hot(combined_df).selectExpr(
        "origin",
        ROW_KEY,
        f"{vocabulary.width} AS width",
        f"array_remove(slots, {UNSEEN_INDEX}) AS slots",
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each code as its index in the training vocabulary, or -1 if unseen."""
    train_df, combined_df = _load_training_and_combined(spark, data_dir, CODE_COLUMNS)
    return Vocabulary.fit(train_df, CODE_COLUMNS).ordinal(combined_df)


def linear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the linear models' sparse design matrix for the new extract, one row per entry."""
    profile = TrainingProfile.fit(load_training_rows(spark, data_dir))
    return profile.linear_entries(load_new_rows(spark, data_dir), ROW_KEY)


def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tree models' dense design matrix: ordinal codes followed by imputed numerics."""
    train_df, combined_df = _load_training_and_combined(
        spark, data_dir, ("label", *ALL_FEATURES.columns)
    )
    design_df = TrainingProfile.fit(train_df).tree_design(combined_df)
    return design_df.selectExpr("origin", ROW_KEY, "label", "features")


def ordered_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each training row's codes using only preceding rows in a seeded permutation."""
    train_df = load_training_rows(spark, data_dir).selectExpr(
        ROW_KEY, "label", *CODE_COLUMNS
    )
    encoded_df = OrderedTargetEncoder(CODE_COLUMNS).transform(train_df)
    return encoded_df.selectExpr(ROW_KEY, "label", "order_key", *CODE_COLUMNS)


def target_stats_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the new extract's codes with smoothed positive rates from all training rows."""
    vocabulary = Vocabulary.fit(load_training_rows(spark, data_dir), CODE_COLUMNS)
    return vocabulary.target_rates(
        load_new_rows(spark, data_dir).selectExpr(ROW_KEY, *CODE_COLUMNS)
    )


def _preprocess_numerics(spark: SparkSession, data_dir: str, scale: bool) -> DataFrame:
    train_df, combined_df = _load_training_and_combined(
        spark, data_dir, NUMERIC_COLUMNS
    )
    return transform_numerics(
        combined_df, NUMERIC_COLUMNS, fit_numerics(train_df, NUMERIC_COLUMNS), scale
    )


def _load_training_and_combined(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the training rows, and their union with the new extract projected to ``columns``."""
    train_df = load_training_rows(spark, data_dir)
    new_df = load_new_rows(spark, data_dir).selectExpr("'new'", ROW_KEY, *columns)
    return train_df, train_df.selectExpr("'train' AS origin", ROW_KEY, *columns).union(
        new_df
    )

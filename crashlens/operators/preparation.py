"""Build labelled, class-weighted training data from the combined accident table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from crashlens.accidents import ALL_FEATURES, ROW_KEY, SEVERITY, FeatureSet
from crashlens.functions.cleaning import category, finite, is_labelled, label
from crashlens.functions.literals import literal


def with_label(df: DataFrame, severity_col: str = SEVERITY) -> DataFrame:
    """Add a ``label`` column: 1 for serious, 0 for light, null if severity is missing."""
    return df.selectExpr("*", f"{label(severity_col)} AS label")


def get_labelled_rows(df: DataFrame, severity_col: str = SEVERITY) -> DataFrame:
    """Filter to rows that have a severity and add the ``label`` column."""
    return with_label(df.where(is_labelled(severity_col)), severity_col)


def build_training_table(
    df: DataFrame,
    features: FeatureSet = ALL_FEATURES,
    severity_col: str = SEVERITY,
    key_col: str = ROW_KEY,
) -> DataFrame:
    """Select the key, label and whichever of the requested features exist in ``df``.

    Categorical features are cast to strings and numeric features to finite doubles.
    """
    available_features = features.among(df.columns)
    return get_labelled_rows(df, severity_col).selectExpr(
        key_col,
        "label",
        *(f"{category(name)} AS {name}" for name in available_features.categorical),
        *(f"{finite(name)} AS {name}" for name in available_features.numeric),
    )


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count per label, omitting labels with no rows."""
    counts = df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    return {class_id: count for class_id, count in enumerate(counts) if count}


def balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return balanced class weights, scaled so the mean row weight is 1."""
    nonzero_counts = {
        class_id: count for class_id, count in class_counts.items() if count
    }
    return {
        class_id: sum(class_counts.values()) / (len(nonzero_counts) * count)
        for class_id, count in nonzero_counts.items()
    }


def max_scaled_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return balanced class weights, scaled so the majority class has weight 1."""
    return {
        class_id: max(class_counts.values()) / count
        for class_id, count in class_counts.items()
    }


def value_by_label_sql(values_by_label: Mapping[int, float | int]) -> str:
    """Return a SQL expression that maps each row's ``label`` to its value."""
    return f"if(label = 1, {literal(values_by_label.get(1))}, {literal(values_by_label.get(0))})"


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add balanced class weights as ``weight`` and ``max_scaled_weight`` columns."""
    class_counts = class_sizes(df)
    return df.selectExpr(
        "*",
        f"double({value_by_label_sql(balanced_weights(class_counts))}) AS weight",
        f"double({value_by_label_sql(max_scaled_weights(class_counts))}) AS max_scaled_weight",
    )

"""Registry of the study's models, in reporting order."""

from __future__ import annotations

from pyspark.ml import Estimator

from crashlens.accidents import BASELINE_FEATURES
from crashlens.models.base import MajorityClassifier
from crashlens.models.boosting import (
    BoostedTreesClassifier,
    CategoricalBoostingClassifier,
)
from crashlens.models.forest import ForestClassifier
from crashlens.models.linear import LogisticClassifier, SvmClassifier
from crashlens.operators.comparisons import BASELINE


def build_study_models(*names: str) -> dict[str, Estimator]:
    """Return the named estimators with the study's hyperparameters, or all seven by default."""
    models = {
        BASELINE: MajorityClassifier(),
        "naive_logreg": LogisticClassifier(BASELINE_FEATURES),
        "logistic_regression": LogisticClassifier(),
        "linear_svm": SvmClassifier(),
        "random_forest": ForestClassifier(),
        "hist_gradient_boosting": BoostedTreesClassifier(),
        "categorical_boosting": CategoricalBoostingClassifier(),
    }
    return {name: models[name] for name in names or models}

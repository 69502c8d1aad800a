"""Classifier base classes, shared helpers and the majority-class baseline.

A classifier is fitted on rows with a ``label``, a unique key and the raw feature columns. The
fitted model includes its preprocessing and adds a ``prediction`` column, along with
``probability``, ``margin`` or both.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.accidents import ALL_FEATURES, ROW_KEY, FeatureSet
from crashlens.features.stages import Stage
from crashlens.functions.hashing import DEFAULT_SEED
from crashlens.models.binning import MAX_BINS, Edges
from crashlens.models.designs import DesignMatrices
from crashlens.operators.preparation import class_sizes
from crashlens.operators.split import stratified_holdout
from crashlens.persistence import PersistableModel


@dataclass(eq=False)
class Classifier(Stage):
    """Base class for classifiers.

    Pass ``designs`` to reuse existing design matrices. They must be built from the training rows.
    """

    features: FeatureSet = ALL_FEATURES
    key: str = ROW_KEY
    designs: DesignMatrices | None = field(default=None, repr=False)

    def designs_of(self, rows: DataFrame) -> DesignMatrices:
        return self.designs or DesignMatrices(rows, self.features)

    @abstractmethod
    def encode(self, designs: DesignMatrices) -> object:
        """Return the encoded training data that this classifier is fitted on."""


@dataclass(eq=False)
class TreeClassifier(Classifier):
    """Base class for tree models, which split on at most ``max_bins`` bins per feature.

    Training sets larger than ``max_rows`` are downsampled to a seeded, stratified sample of
    exactly that size; ``None`` disables the limit. Encodings are always fitted on all rows.
    """

    seed: int = DEFAULT_SEED
    max_bins: int = MAX_BINS
    max_rows: int | None = 10_000_000

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 2 <= self.max_bins <= MAX_BINS:
            raise ValueError(f"max_bins must be from 2 to {MAX_BINS}")

    def encode(self, designs: DesignMatrices) -> tuple[Edges, DataFrame]:
        return designs.ordinal_bins(self.features, self.max_bins, self.key)

    def within_bound(
        self, rows: DataFrame, class_counts: Mapping[int, int]
    ) -> tuple[DataFrame, Mapping[int, int]]:
        """Return the training rows, downsampled to ``max_rows`` if needed, and class counts."""
        n_rows = sum(class_counts.values())
        if self.max_rows is None or n_rows <= self.max_rows:
            return rows, class_counts
        drop_fraction = Fraction(n_rows - self.max_rows, n_rows)
        sample = stratified_holdout(
            rows, drop_fraction, self.seed, self.key, purpose="row bound"
        )
        return sample.train, {label: n for label, n in sample.quotas.train.items() if n}


def shared_designs(
    classifiers: Collection[Classifier],
    rows: DataFrame,
    counts: DataFrame | None = None,
) -> DesignMatrices:
    """Build design matrices from ``rows`` for the union of the classifiers' features."""
    features = FeatureSet.union([classifier.features for classifier in classifiers])
    return DesignMatrices(rows, features, counts)


@dataclass(eq=False)
class MajorityClassifier(Stage):
    """Baseline that always predicts the majority training class. Ties go to class 0 (light)."""

    def _fit(self, rows: DataFrame) -> MajorityModel:
        class_counts = class_sizes(rows)
        return MajorityModel(int(class_counts.get(1, 0) > class_counts.get(0, 0)))


@dataclass(eq=False, repr=False)
class MajorityModel(PersistableModel):
    commonest: int

    def _transform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "*",
            f"double({self.commonest}) AS probability",
            f"{self.commonest} AS prediction",
        )


def predict_from_margin(rows: DataFrame, is_log_odds: bool = True) -> DataFrame:
    """Derive ``prediction`` from ``margin``, plus ``probability`` if the margin is log odds."""
    probability_exprs = ["1 / (1 + exp(-margin)) AS probability"] if is_log_odds else []
    return rows.selectExpr("*", *probability_exprs, "int(margin > 0) AS prediction")


def scores(predictions: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, a scalar ``score`` and an integer ``prediction`` from model output.

    The score is the probability of class 1 if available, otherwise the margin, otherwise null.
    """
    dtypes = dict(predictions.dtypes)
    source_col = next(
        (c for c in ("probability", "margin", "rawPrediction") if c in dtypes), None
    )
    if source_col is None:
        score = F.expr("double(NULL)")
    elif dtypes[source_col] == "vector":
        score = vector_to_array(source_col)[1]
    else:
        score = F.expr(source_col)
    return predictions.withColumn("score", score).selectExpr(
        *keep_cols, "score", "int(prediction) AS prediction"
    )

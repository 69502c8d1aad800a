"""The study's preprocessing as pipeline stages, to put in front of any ``pyspark.ml`` classifier.

    Pipeline(stages=[LinearFeatures(), ClassWeights(), LinearSVC(weightCol="weight")])

The stock stages of similar names compute something else: an approximate median, the sample
deviation, and an indicator of its own for unseen values.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.accidents import ALL_FEATURES, FeatureSet
from crashlens.features.profile import TrainingProfile
from crashlens.features.vocabulary import MIN_FREQUENT_ROWS
from crashlens.functions.literals import quoted
from crashlens.operators.preparation import (
    balanced_weights,
    class_sizes,
    value_by_label_sql,
)
from crashlens.persistence import PersistableModel


@dataclass(eq=False)
class Stage(Estimator):
    """An estimator whose settings are dataclass fields.

    ``getParam`` gives a field's ``Param``, for ``ParamGridBuilder`` and ``fit(rows, params)``.
    """

    def __post_init__(self) -> None:
        super().__init__()

    @property
    def params(self) -> list[Param]:
        return [Param(self, field.name, str(field.type)) for field in fields(self)]

    def hasParam(self, paramName: str) -> bool:
        return any(param.name == paramName for param in self.params)

    def getParam(self, paramName: str) -> Param:
        return {param.name: param for param in self.params}[paramName]

    def getOrDefault(self, param: str | Param) -> object:
        return getattr(self, self._resolveParam(param).name)

    def copy(self, extra: dict[Param, object] | None = None) -> Self:
        changes = {
            param.name: extra[param] for param in self.params if param in (extra or {})
        }
        changed = replace(self, **changes)
        changed.uid = self.uid
        return changed


@dataclass(eq=False)
class LinearFeatures(Stage):
    """Adds the sparse vector ``features``: one-hot blocks, then standardized numerics."""

    features: FeatureSet = ALL_FEATURES
    min_rows: int = MIN_FREQUENT_ROWS

    def _fit(self, rows: DataFrame) -> LinearFeaturesModel:
        return LinearFeaturesModel(
            TrainingProfile.fit(rows, self.features, self.min_rows)
        )


@dataclass(eq=False, repr=False)
class LinearFeaturesModel(PersistableModel):
    profile: TrainingProfile

    def _transform(self, rows: DataFrame) -> DataFrame:
        vocabulary = self.profile.vocabulary
        encoded, slots = vocabulary.lookup("slot").attach(rows, vocabulary.columns)
        # An unseen category takes one more slot, the last, which the encoder drops.
        indices = [
            F.expr(f"coalesce({slots[name]}, {n_slots})").alias(
                f"{name}__slot",
                metadata={"ml_attr": {"type": "nominal", "num_vals": n_slots + 1}},
            )
            for name, n_slots in vocabulary.n_slots.items()
        ]
        numbers = [
            F.expr(stats.standardized(name)).alias(f"{name}__part")
            for name, stats in self.profile.numerics.items()
        ]
        encoded = encoded.select("*", *indices, *numbers)
        parts = [f"{name}__part" for name in self.profile.features.columns]
        if slots:
            encoder = OneHotEncoder(
                inputCols=[f"{name}__slot" for name in slots],
                outputCols=parts[: len(slots)],
            )
            encoded = encoder.fit(encoded).transform(encoded)
        assembled = VectorAssembler(inputCols=parts, outputCol="features").transform(
            encoded
        )
        return assembled.select(*map(quoted, rows.columns), "features")


@dataclass(eq=False)
class TreeFeatures(Stage):
    """Adds the dense vector ``features``: codes as ordered numbers, then filled numerics."""

    features: FeatureSet = ALL_FEATURES

    def _fit(self, rows: DataFrame) -> TreeFeaturesModel:
        return TreeFeaturesModel(TrainingProfile.fit(rows, self.features))


@dataclass(eq=False, repr=False)
class TreeFeaturesModel(PersistableModel):
    profile: TrainingProfile

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self.profile.tree_design(rows).withColumn(
            "features", array_to_vector("features")
        )


@dataclass(eq=False)
class ClassWeights(Stage):
    """Adds the class-balancing ``weight`` to rows that have a label column."""

    def _fit(self, rows: DataFrame) -> ClassWeightsModel:
        return ClassWeightsModel(balanced_weights(class_sizes(rows)))


@dataclass(eq=False, repr=False)
class ClassWeightsModel(PersistableModel):
    weights: dict[int, float]

    def _transform(self, rows: DataFrame) -> DataFrame:
        if "label" not in rows.columns:
            return rows
        return rows.selectExpr("*", f"{value_by_label_sql(self.weights)} AS weight")

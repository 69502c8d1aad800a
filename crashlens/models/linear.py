"""Logistic regression and squared-hinge SVM on the one-hot design matrix.

Both minimise ``|coefficients|^2 / 2 + C * sum(row weight * loss)``. Hierarchical categories such as
district, subdistrict and locality make the design matrix nearly collinear, so a plain quasi-Newton
solver needs hundreds of passes. One pass to compute the Gram matrix (slot co-occurrence counts)
provides a preconditioner that reduces this to about a dozen.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.accidents import FeatureSet
from crashlens.features.numeric import NumericStats
from crashlens.features.profile import TrainingProfile
from crashlens.features.vocabulary import Vocabulary
from crashlens.functions.literals import constant, literal, quoted
from crashlens.models.base import Classifier, predict_from_margin
from crashlens.models.descent import LbfgsOptimizer, make_cholesky_solver
from crashlens.models.designs import DesignMatrices
from crashlens.models.linear_passes import (
    GramMatrix,
    CoefficientLayout,
    Loss,
    log_loss,
    squared_hinge,
)
from crashlens.models.passes import to_weight_array, load_cached_blocks, total
from crashlens.operators.categories import CategoryLookup
from crashlens.operators.partitioning import materialize_summary
from crashlens.operators.preparation import balanced_weights
from crashlens.persistence import PersistableModel
from crashlens.session import run_concurrently
from crashlens.sources.tables import create_local_table

log = logging.getLogger(__name__)

INTERCEPT = "intercept"
RARE = "__RARE__"

# Up to this many categories, weights are inlined in the query plan as a literal to avoid a join.
MAX_INLINE_WEIGHTS = 16_384


@dataclass(eq=False)
class LinearClassifier(Classifier):
    """Base class for L2-regularised linear classifiers.

    ``c`` is the inverse regularisation strength. If ``balanced`` is false, every row has weight 1.
    """

    c: float = 1.0
    balanced: bool = True
    max_iterations: int = 2000

    # Defined by subclasses. ``curvature`` is the second derivative of the loss at margin zero.
    loss: ClassVar[Loss]
    curvature: ClassVar[float]
    link: ClassVar[str]
    intercept_penalty: ClassVar[float]

    def encode(self, designs: DesignMatrices) -> tuple[CoefficientLayout, DataFrame]:
        return designs.one_hot(self.features)

    def _fit(self, rows: DataFrame) -> LinearModel:
        return fit_linear_models([self], self.designs_of(rows))[0]


@dataclass(eq=False)
class LogisticClassifier(LinearClassifier):
    """Logistic regression with an unregularised intercept. Outputs probabilities."""

    loss = staticmethod(log_loss)
    curvature = 0.25
    link = "logit"
    intercept_penalty = 0.0


@dataclass(eq=False)
class SvmClassifier(LinearClassifier):
    """Squared-hinge SVM with a regularised intercept. Outputs margins but no probabilities."""

    max_iterations: int = 4000

    loss = staticmethod(squared_hinge)
    curvature = 2.0
    link = "none"
    intercept_penalty = 1.0


@dataclass(eq=False, repr=False)
class LinearModel(PersistableModel):
    """Fitted linear model.

    ``categories`` has the columns ``feature``, ``category``, ``n_rows``, ``is_rare`` and ``weight``.
    """

    code_columns: tuple[str, ...]
    categories: DataFrame
    numerics: dict[str, NumericStats]
    numeric_weights: dict[str, float]
    intercept: float
    link: str
    n_rows: int
    iterations: int
    converged: bool

    def _transform(self, rows: DataFrame) -> DataFrame:
        weight_lookup = CategoryLookup(
            self.categories.selectExpr("*", "weight AS value")
        )
        enriched_df, weight_exprs = weight_lookup.attach(rows, self.code_columns)
        terms = [
            literal(self.intercept),
            *(f"coalesce({weight}, 0d)" for weight in weight_exprs.values()),
            *(
                f"{literal(weight)} * ({self.numerics[name].standardized(name)})"
                for name, weight in self.numeric_weights.items()
            ),
        ]
        margins_df = enriched_df.selectExpr(
            *map(quoted, rows.columns), f"{' + '.join(terms)} AS margin"
        )
        return predict_from_margin(margins_df, is_log_odds=self.link == "logit")

    def coefficients(self) -> DataFrame:
        """Return each term's coefficient and training row count. Rare categories share one term."""
        indicators_df = self.categories.groupBy(
            "feature", F.expr(f"if(is_rare, '{RARE}', category) AS category")
        ).agg(F.expr("sum(n_rows) AS n_rows"), F.expr("max(weight) AS coefficient"))
        other_terms_df = self._other_terms().selectExpr(
            "feature", "''", f"{self.n_rows}L", "weight"
        )
        return indicators_df.union(other_terms_df)

    def weight_table(self, name: str) -> DataFrame:
        """Export the weights and preprocessing parameters in the ``score_with_weights`` schema."""
        terms_df = self.categories.select("feature", "category", "weight").unionByName(
            self._other_terms(), allowMissingColumns=True
        )
        return terms_df.selectExpr(
            f"{literal(name)} AS model", f"'{self.link}' AS link", "*"
        )

    def _other_terms(self) -> DataFrame:
        terms = [
            (name, self.numeric_weights[name], stats.fill, stats.center, stats.spread)
            for name, stats in self.numerics.items()
        ]
        return create_local_table(
            self.categories.sparkSession,
            [*terms, (INTERCEPT, self.intercept, None, None, None)],
            "feature string, weight double, fill double, center double, spread double",
        )


def fit_linear_models(
    classifiers: Sequence[LinearClassifier], designs: DesignMatrices
) -> list[LinearModel]:
    """Fit several linear models on the same rows, sharing the encoding and every pass.

    They may differ in loss, weighting and features; ``designs`` must cover all of the features.
    """
    features = FeatureSet.union([classifier.features for classifier in classifiers])
    profile, (layout, encoded_df) = designs.profile.restricted_to(
        features
    ), designs.one_hot(features)
    blocks = load_cached_blocks(encoded_df)
    try:
        class_weights = _get_class_weights(profile, balanced=True)
        gram = layout.gram(
            total(blocks, lambda block: layout.products(block, class_weights))
        )
        problems = [
            _OptimizationProblem(classifier, profile, layout, gram)
            for classifier in classifiers
        ]
        while active_problems := [
            problem for problem in problems if not problem.is_finished
        ]:
            _advance(active_problems, blocks, layout)
    finally:
        blocks.unpersist()
    return run_concurrently(
        encoded_df.sparkSession, [problem.model for problem in problems]
    )


class _OptimizationProblem:
    """Optimisation state for one classifier, restricted to the coefficients of its features."""

    def __init__(
        self,
        classifier: LinearClassifier,
        profile: TrainingProfile,
        layout: CoefficientLayout,
        gram: GramMatrix,
    ) -> None:
        self.classifier = classifier
        self.profile = profile.restricted_to(
            profile.features.among(classifier.features.columns)
        )
        self.row_weights = classifier.c * _get_class_weights(
            profile, classifier.balanced
        )

        self.used = layout.covers(self.profile.vocabulary.columns)
        self.used[layout.numbers] = [
            *(name in self.profile.numerics for name in profile.numerics),
            True,
        ]
        self.penalty = np.append(
            np.ones(self.used.sum() - 1), classifier.intercept_penalty
        )
        self.descent = LbfgsOptimizer(len(self.penalty), self._preconditioner(gram))

    def _preconditioner(self, gram: GramMatrix) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that applies the inverse Hessian at the initial point (zero margins)."""
        curvature = self.classifier.c * self.classifier.curvature
        # Add relative jitter: with trillions of rows, the penalty alone would be lost to rounding.
        diagonal = (1 + 1e-10) * curvature * gram.diagonal[self.used] + self.penalty
        is_used = self.used[gram.is_dense]
        is_dense = gram.is_dense[self.used]
        hessian = curvature * gram.dense[np.ix_(is_used, is_used)]
        np.fill_diagonal(hessian, diagonal[is_dense])
        solve_dense = make_cholesky_solver(hessian)

        def solve(vector: np.ndarray) -> np.ndarray:
            solution = vector / diagonal
            solution[is_dense] = solve_dense(vector[is_dense])
            return solution

        return solve

    @property
    def is_finished(self) -> bool:
        return (
            self.descent.converged
            or self.descent.iterations >= self.classifier.max_iterations
        )

    def trial(self) -> tuple[Loss, np.ndarray, np.ndarray]:
        coefficients = np.zeros(len(self.used))
        coefficients[self.used] = self.descent.trial
        return self.classifier.loss, self.row_weights, coefficients

    def observe(self, loss: float, gradient: np.ndarray) -> None:
        penalty_gradient = self.penalty * self.descent.trial
        self.descent.observe(
            loss + penalty_gradient @ self.descent.trial / 2,
            gradient[self.used] + penalty_gradient,
        )

    def model(self) -> LinearModel:
        vocabulary = self.profile.vocabulary
        optimizer = self.descent
        log.log(
            logging.INFO if optimizer.converged else logging.WARNING,
            "%s %s after %d iterations",
            type(self.classifier).__name__,
            "converged" if optimizer.converged else "did not converge",
            optimizer.iterations,
        )
        slot_weights, (*numeric_weights, intercept) = np.split(
            optimizer.point, [vocabulary.width]
        )
        return LinearModel(
            code_columns=tuple(vocabulary.columns),
            categories=_build_category_weights(vocabulary, slot_weights),
            numerics=self.profile.numerics,
            numeric_weights=dict(
                zip(self.profile.numerics, map(float, numeric_weights), strict=True)
            ),
            intercept=float(intercept),
            link=self.classifier.link,
            n_rows=self.profile.n_rows,
            iterations=optimizer.iterations,
            converged=optimizer.converged,
        )


def _build_category_weights(
    vocabulary: Vocabulary, slot_weights: np.ndarray
) -> DataFrame:
    categories_df = vocabulary.table.selectExpr(
        "*", f"{vocabulary.overall_slot} AS overall_slot"
    )
    if sum(vocabulary.n_categories.values()) <= MAX_INLINE_WEIGHTS:
        weights = constant(slot_weights.tolist(), "array<double>")
        categories_df = categories_df.coalesce(1).selectExpr(
            "*", f"{weights}[overall_slot] AS weight"
        )
    else:
        weights = pa.table(
            {"overall_slot": np.arange(len(slot_weights)), "weight": slot_weights}
        )
        weights = categories_df.sparkSession.createDataFrame(weights)
        categories_df = categories_df.join(weights, "overall_slot")
    return materialize_summary(
        categories_df.select("feature", "category", "n_rows", "is_rare", "weight")
    )


def _advance(
    problems: Sequence[_OptimizationProblem], blocks: RDD, layout: CoefficientLayout
) -> None:
    trials = [problem.trial() for problem in problems]
    losses, gradients = total(blocks, lambda block: layout.objectives(block, trials))
    for problem, loss, gradient in zip(problems, losses, gradients, strict=True):
        problem.observe(loss, gradient)


def _get_class_weights(profile: TrainingProfile, balanced: bool) -> np.ndarray:
    return (
        to_weight_array(balanced_weights(profile.class_sizes))
        if balanced
        else np.ones(2)
    )

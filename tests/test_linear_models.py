from __future__ import annotations

import json
import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression

from crashlens.accidents import ALL_FEATURES, BASELINE_FEATURES, FeatureSet
from crashlens.features import vocabulary
from crashlens.features.stages import ClassWeights, LinearFeatures
from crashlens.models import linear_passes
from crashlens.models.base import scores
from crashlens.models.boosting import CategoricalBoostingClassifier
from crashlens.models.linear import LogisticClassifier
from crashlens.plans import models
from crashlens.plans.wiring import load_training_rows
from crashlens.sources.tables import table
from tests.exact_linear import ReferenceLinearModel, accidents
from tests.support import to_sorted_pandas, macro_f1, pairwise_auc

SMALL_FEATURE_SET = FeatureSet(("sug_dereh", "yom_layla"), ("x",))


def assert_metrics_match_reference(
    row, reference: ReferenceLinearModel, test_pdf
) -> None:
    margins = reference.margins(test_pdf)
    assert row.roc_auc == pytest.approx(
        pairwise_auc(test_pdf.label, margins), abs=0.001
    )
    assert row.macro_f1 == pytest.approx(
        macro_f1(test_pdf.label, margins > 0), abs=0.005
    )


@pytest.mark.parametrize(
    ("query", "features", "hinge"),
    [
        (models.small_logistic, BASELINE_FEATURES, False),
        (models.logistic_model, ALL_FEATURES, False),
        (models.linear_svm, ALL_FEATURES, True),
    ],
)
def test_scores_match_reference_model(spark, awkward_dir, query, features, hinge):
    reference = ReferenceLinearModel(accidents(awkward_dir), features, hinge)
    expected_margins = reference.margins(
        accidents(awkward_dir, "new_accidents", labelled=False)
    )
    scored = to_sorted_pandas(query(spark, awkward_dir), "row_id")
    actual_margins = (
        scored.score if hinge else np.log(scored.score / (1 - scored.score))
    )
    assert np.abs(actual_margins - expected_margins).max() < 0.002
    assert (scored.prediction == (actual_margins > 0)).all()


def test_coefficients_minimise_the_objective(spark, small_dir):
    reference = ReferenceLinearModel(accidents(small_dir))
    terms = to_sorted_pandas(models.logistic_coefficients(spark, small_dir), "feature")
    assert len(terms) == reference.design.shape[1]
    terms = terms.set_index(["feature", "category"]).loc[reference.design.columns]
    min_objective = reference.objective(reference.solution)
    assert reference.objective(terms.coefficient.to_numpy()) == pytest.approx(
        min_objective, rel=1e-8
    )
    assert terms.n_rows.tolist() == (reference.design != 0).sum().tolist()


def test_fit_on_wide_design_matrix_matches_mllib(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(linear_passes, "MAX_DENSE_WIDTH", 4)
    df = load_training_rows(spark, tiny_dir)
    mllib_lr = LogisticRegression(
        weightCol="weight", regParam=1 / df.count(), standardization=False, tol=1e-10
    )
    pipeline = Pipeline(
        stages=[LinearFeatures(SMALL_FEATURE_SET), ClassWeights(), mllib_lr]
    )
    actual, expected = (
        to_sorted_pandas(scores(estimator.fit(df).transform(df), "row_id"), "row_id")
        for estimator in (LogisticClassifier(SMALL_FEATURE_SET), pipeline)
    )
    assert np.abs(actual.score - expected.score).max() < 0.001


def test_fit_logs_non_convergence_at_max_iterations(spark, tiny_dir, caplog):
    model = LogisticClassifier(SMALL_FEATURE_SET, max_iterations=2).fit(
        load_training_rows(spark, tiny_dir)
    )
    assert (model.iterations, model.converged) == (2, False)
    assert "did not converge" in caplog.text


def test_fit_accepts_single_class_and_rejects_empty_input(spark, tiny_dir):
    df = load_training_rows(spark, tiny_dir)
    model = LogisticClassifier(FeatureSet(numeric=("x",))).fit(df.where("label = 1"))
    assert model.transform(df).where("prediction = 0").isEmpty()
    with pytest.raises(ValueError, match="no labelled rows"):
        LogisticClassifier(SMALL_FEATURE_SET).fit(df.where("label = 2"))


def test_bundled_features_match_dense_gram_matrix_and_gradient():
    cardinalities = {"a": 3, "b": 1, "c": 7, "d": 300, "e": 2}
    rng = np.random.default_rng(0)
    layout = linear_passes.CoefficientLayout.of(cardinalities, 1)
    slots = np.array(
        [rng.integers(span.start, span.stop, 90) for span in layout.codes.values()]
    ).T
    numerics = rng.normal(size=(90, 1))
    label = rng.integers(0, 2, 90)
    input_batch = pa.record_batch(
        {"label": label, "slots": slots.tolist(), "numbers": numerics.tolist()}
    )
    (block,) = (
        pickle.loads(batch["block"][0].as_py())
        for batch in layout.pack(iter([input_batch]))
    )
    assert len(block.slots) == 2

    design = np.eye(layout.width)[slots].sum(axis=1)
    design[:, -2], design[:, -1] = numerics[:, 0], 1
    class_weights = np.array([1.0, 3.0])
    coefficients = rng.normal(size=layout.width)
    gram = layout.gram(layout.products(block, class_weights))
    np.testing.assert_allclose(
        gram.dense, design.T * class_weights[label] @ design, atol=1e-10
    )
    _, (gradient,) = layout.objectives(
        block, [(linear_passes.log_loss, class_weights, coefficients)]
    )
    residual = class_weights[label] * (1 / (1 + np.exp(-design @ coefficients)) - label)
    np.testing.assert_allclose(gradient, residual @ design, atol=1e-10)

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from crashlens.jobs.training import to_run_history
from crashlens.plans import metrics, metrics_sql, profiles
from tests.exact_linear import accidents
from tests.support import assert_same_rows, to_sorted_pandas, macro_f1, run_sql

# Confusion matrix counts (tp, fp, fn, tn) from a study on 9,989 held-out accidents, with the
# reported accuracy, balanced accuracy, macro-F1 and serious-class F1.
KNOWN_RESULTS = {
    "majority_baseline": ((0, 0, 2588, 7401), (0.740915, 0.500000, 0.425589, 0.000000)),
    "naive_logreg": ((1679, 2979, 909, 4422), (0.610772, 0.623125, 0.579028, 0.463428)),
    "logistic_regression": (
        (1639, 1877, 949, 5524),
        (0.717089, 0.689847, 0.666667, 0.537025),
    ),
    "linear_svm": ((1630, 1810, 958, 5591), (0.722895, 0.692634, 0.671193, 0.540810)),
    "random_forest": (
        (1067, 529, 1521, 6872),
        (0.794774, 0.670405, 0.690121, 0.510038),
    ),
    "hist_gradient_boosting": (
        (1589, 1546, 999, 5855),
        (0.745220, 0.702548, 0.688385, 0.555303),
    ),
    "categorical_boosting": (
        (1533, 1386, 1055, 6015),
        (0.755631, 0.702539, 0.694032, 0.556746),
    ),
}


def test_approx_roc_auc_is_close_to_exact_for_all_logged_runs(spark, awkward_dir):
    exact = to_sorted_pandas(
        run_sql(metrics_sql.AREA_UNDER_CURVE, awkward_dir), "run_id", "model"
    )
    estimated = to_sorted_pandas(
        metrics.approx_roc_auc(spark, awkward_dir), "run_id", "model"
    )
    expected = exact.drop(columns="score_kind").rename(
        columns={"roc_auc": "auc_estimate"}
    )
    pd.testing.assert_frame_equal(estimated, expected, rtol=0, atol=0.001)


def test_metric_intervals_are_deterministic_with_valid_bounds(spark, awkward_dir):
    intervals_df = metrics.metric_intervals(spark, awkward_dir)
    assert_same_rows(intervals_df, metrics.metric_intervals(spark, awkward_dir))
    valid_df = intervals_df.where(
        "lower_bound BETWEEN 0 AND upper_bound AND upper_bound <= 1"
    )
    assert (
        valid_df.count() == run_sql(metrics_sql.HEADLINE_METRICS, awkward_dir).num_rows
    )


def test_approx_percentiles_are_within_rank_error(spark, small_dir):
    pdf = accidents(small_dir)
    estimates = to_sorted_pandas(
        profiles.approx_numeric_quantiles(spark, small_dir), "feature", "pct"
    )
    assert len(estimates) == 3 * 99
    for feature, quantiles in estimates.groupby("feature"):
        values = np.sort(pdf[feature][np.isfinite(pdf[feature])])
        assert (quantiles.n_values == len(values)).all()
        assert quantiles.estimate.is_monotonic_increasing
        assert quantiles.estimate.isin(values).all()
        n_below = np.searchsorted(values, quantiles.estimate, "left")
        n_at_or_below = np.searchsorted(values, quantiles.estimate, "right")
        assert (n_below <= (quantiles.pct / 100 + 0.001) * len(values) + 1).all()
        assert (n_at_or_below >= (quantiles.pct / 100 - 0.001) * len(values) - 1).all()


def test_approx_distinct_counts_are_within_five_percent(spark, small_dir):
    pdf = accidents(small_dir, labelled=False)
    estimates = profiles.approx_distinct_profile(spark, small_dir).collect()
    assert len(estimates) == 29 * (pdf.year_source.nunique() + 1)
    for row in estimates:
        subset = (
            pdf if row.loaded_from == "total" else pdf.query(f"year_source == {row[0]}")
        )
        assert row.n_values == subset[row.column_name].count()
        assert row.n_distinct == pytest.approx(
            subset[row.column_name].nunique(), rel=0.05
        )

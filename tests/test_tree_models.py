from __future__ import annotations

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from crashlens.accidents import ALL_FEATURES, FeatureSet
from crashlens.features.target_rates import OrderedTargetEncoder
from crashlens.models import boosting_passes, forest, forest_levels, passes
from crashlens.models.base import scores
from crashlens.models.binning import to_bin_matrix, to_bins
from crashlens.models.boosting import (
    BoostedTreesClassifier,
    CategoricalBoostingClassifier,
)
from crashlens.models.bootstrap import bootstrap_hash, bootstrap_counts
from crashlens.models.designs import DesignMatrices
from crashlens.models.forest import ForestClassifier
from crashlens.models.forest_levels import ROOT
from crashlens.models.tree_nodes import NODE_DTYPE
from crashlens.models.tree_shapes import assign_leaves
from crashlens.operators.split import stratified_holdout
from crashlens.plans import models
from crashlens.plans.wiring import load_new_rows, load_training_rows
from tests.support import to_sorted_pandas, macro_f1, pairwise_auc, sorted_rows


@pytest.fixture(scope="module")
def designs(spark, tiny_dir):
    return DesignMatrices(load_training_rows(spark, tiny_dir), ALL_FEATURES)


@pytest.fixture
def boosting_jobs(monkeypatch):
    """Record the block RDD that each boosting pass aggregates."""
    jobs = []

    def spy_total(blocks, map_func):
        jobs.append(blocks)
        return passes.total(blocks, map_func)

    monkeypatch.setattr(boosting_passes, "total", spy_total)
    return jobs


def enumerate_split_masks(bins: np.ndarray) -> list[np.ndarray]:
    return [column > threshold for column in bins for threshold in np.unique(column)]


def assert_matches_brute_force(
    model, bins, label, weight, classifier, get_candidates
) -> None:
    """Assert that each split has the best gain of all candidates and leaves are Newton steps."""
    margin = np.zeros(len(label))
    for tree_no, (steps, values) in enumerate(
        zip(model.ensemble.steps, model.ensemble.values), 1
    ):
        probability = 1 / (1 + np.exp(-margin))
        derivatives = weight * (probability - label), weight * probability * (
            1 - probability
        )

        def compute_gain(leaf_ids, derivatives=derivatives):
            gradient, hessian = (np.bincount(leaf_ids, deriv) for deriv in derivatives)
            return np.sum(gradient**2 / (hessian + classifier.l2))

        for step in range(len(steps)):
            best_gain = max(
                map(compute_gain, get_candidates(assign_leaves(bins, steps[:step])))
            )
            assert compute_gain(
                assign_leaves(bins, steps[: step + 1])
            ) == pytest.approx(best_gain)
        leaf_ids = assign_leaves(bins, steps)
        gradient, hessian = (
            np.bincount(leaf_ids, deriv, len(values)) for deriv in derivatives
        )
        newton_step = -classifier.rate * gradient / (hessian + classifier.l2)
        assert values == pytest.approx(newton_step, abs=1e-7)
        margin += values[leaf_ids]
        loss = np.average(np.logaddexp(0, margin) - label * margin, weights=weight)
        assert model.losses[tree_no, 0] == pytest.approx(loss)


def fit_across_block_counts(classifier, designs):
    n_rows = designs.profile.n_rows
    first, *others = (
        replace(classifier, designs=designs, block_rows=-(-n_rows // n)).fit(
            designs.rows
        )
        for n in (1, 2, 8)
    )
    for other in others:
        assert np.array_equal(other.ensemble.steps, first.ensemble.steps)
        assert np.array_equal(other.ensemble.values, first.ensemble.values)
    return first


def test_best_first_trees_match_brute_force_for_any_block_count(designs):
    classifier = BoostedTreesClassifier(max_trees=2)
    model = fit_across_block_counts(classifier, designs)
    train_df = stratified_holdout(designs.rows, 0.1, purpose="validation").train
    design = model.profile.tree_design(train_df).toArrow()
    bins = to_bins(design["features"], model.ensemble.edges)
    label = design["label"].to_numpy()
    splits = np.array(enumerate_split_masks(bins))

    def get_candidates(leaf_ids):
        yield leaf_ids
        for leaf in range(leaf_ids.max() + 1):
            n_right = splits[:, leaf_ids == leaf].sum(axis=1)
            in_leaf = leaf_ids == leaf
            for right_mask in splits[
                np.minimum(n_right, in_leaf.sum() - n_right) >= 20
            ]:
                yield np.where(right_mask & in_leaf, leaf_ids.max() + 1, leaf_ids)

    weight = len(label) / (2 * np.bincount(label))[label]
    assert_matches_brute_force(model, bins, label, weight, classifier, get_candidates)

    shallow_model = replace(classifier, designs=designs, max_depth=2).fit(designs.rows)
    assert len(set(assign_leaves(bins, shallow_model.ensemble.steps[0]))) == 4


def test_symmetric_trees_match_brute_force_for_any_block_count(designs):
    classifier = CategoricalBoostingClassifier(n_trees=3)
    features = designs.profile.features
    model = fit_across_block_counts(classifier, designs)
    edges, df = classifier.encode(designs)
    encoded = OrderedTargetEncoder(features.categorical).transform(df).toArrow()
    bins = to_bins(encoded.select(features.columns), edges)
    label = encoded["label"].to_numpy()
    splits = enumerate_split_masks(bins)
    weight = (np.bincount(label).max() / np.bincount(label))[label]
    assert_matches_brute_force(
        model,
        bins,
        label,
        weight,
        classifier,
        lambda leaf_ids: (2 * leaf_ids + m for m in splits),
    )


@pytest.mark.parametrize(
    "classifier",
    [
        BoostedTreesClassifier(max_trees=1, max_leaves=3),
        CategoricalBoostingClassifier(n_trees=1, depth=3),
    ],
    ids=["best_first", "symmetric"],
)
def test_small_table_is_aggregated_across_multiple_partitions(
    designs, monkeypatch, classifier
):
    nonempty_partition_counts = []

    def spy_total(blocks, map_func):
        nonempty_partition_counts.append(blocks.glom().filter(bool).count())
        return passes.total(blocks, map_func)

    monkeypatch.setattr(boosting_passes, "total", spy_total)
    replace(classifier, designs=designs).fit(designs.rows)
    # Three histogram passes, plus a loss pass before and after the tree.
    assert len(nonempty_partition_counts) == 5
    assert min(nonempty_partition_counts) >= 2


def test_boosting_recomputes_evicted_blocks(designs, monkeypatch):
    def total_then_unpersist(blocks, map_func):
        sums = passes.total(blocks, map_func)
        blocks.unpersist(blocking=True)
        return sums

    classifier = BoostedTreesClassifier(designs=designs, max_trees=12, max_leaves=2)
    expected = classifier.fit(designs.rows).ensemble
    monkeypatch.setattr(boosting_passes, "total", total_then_unpersist)
    actual = replace(classifier, block_rows=1_000).fit(designs.rows).ensemble
    assert np.array_equal(actual.values, expected.values)


def test_max_rows_downsamples_only_larger_tables_to_exact_size(designs):
    class_sizes = designs.profile.class_sizes
    n_rows = designs.profile.n_rows
    for max_rows, expected_count in ((None, n_rows), (n_rows, n_rows), (500, 500)):
        sample_df, sample_sizes = ForestClassifier(max_rows=max_rows).within_bound(
            designs.rows, class_sizes
        )
        assert dict(sorted_rows(sample_df.groupBy("label").count())) == sample_sizes
        assert sum(sample_sizes.values()) == expected_count
        assert sample_sizes[1] == pytest.approx(
            expected_count * class_sizes[1] / n_rows, abs=1
        )


def test_bin_counts_are_configurable_and_edges_are_independent_of_partitioning(designs):
    repartitioned = DesignMatrices(designs.rows.repartition(7), ALL_FEATURES)
    for classifier, expected_max_bins in (
        (ForestClassifier(max_bins=16), 16),
        (CategoricalBoostingClassifier(max_bins=4, rate_bins=9), 9),
    ):
        edges, repartitioned_edges = (
            classifier.encode(d)[0] for d in (designs, repartitioned)
        )
        assert max(map(len, edges)) + 1 == expected_max_bins
        assert all(map(np.array_equal, edges, repartitioned_edges))


def get_trees_with_samples(classifier, designs):
    """Yield each tree's nodes with the bins, labels and weights of its bootstrap sample."""
    model = replace(classifier, designs=designs).fit(designs.rows)
    hash_expr = f"{bootstrap_hash('row_id', classifier.seed)} AS draw"
    rows = classifier.encode(designs)[1].selectExpr("*", hash_expr).toArrow()
    bins = to_bin_matrix(rows["bins"])
    label = rows["label"].to_numpy()
    for tree_id, nodes in sorted_rows(model.trees):
        counts = bootstrap_counts(rows["draw"].to_numpy(), tree_id)
        weight = counts / np.bincount(label, counts)[label]
        in_bag = counts > 0
        yield np.frombuffer(nodes, NODE_DTYPE), bins[in_bag], label[in_bag], weight[
            in_bag
        ]


def assert_optimal_subtree(
    classifier, tree_id, nodes, bins, label, weight, node_id=0, path=1
) -> None:
    """Assert that each split minimizes Gini over the node's first non-constant feature subset."""

    def gini(right_mask: np.ndarray) -> float:
        sums = np.bincount(2 * right_mask + label, weight, 4).reshape(2, 2)
        return (sums.prod(axis=1) / sums.sum(axis=1)).sum()

    node = nodes[node_id]
    levels = classifier.levels(np.ones((1, 2)), bins.shape[1])
    assert node["value"] == pytest.approx(np.average(label, weights=weight))
    feature_subsets = levels.candidates(tree_id, path * ROOT + np.arange(bins.shape[1]))
    features = next(
        (subset for subset in feature_subsets if np.ptp(bins[:, subset], axis=0).any()),
        [],
    )
    valid_splits = [
        m
        for m in enumerate_split_masks(bins.T[features])
        if min(m.sum(), (~m).sum()) >= 2
    ]
    can_split = (
        valid_splits and path < 2 ** classifier.max_depth and len(set(label)) == 2
    )
    assert (node["left"] != node_id) == bool(can_split)
    if can_split:
        right_mask = bins[:, node["feature"]] > node["threshold"]
        assert node["feature"] in features
        assert gini(right_mask) == pytest.approx(min(map(gini, valid_splits)), rel=1e-9)
        for side, mask in enumerate((~right_mask, right_mask)):
            child_args = (
                bins[mask],
                label[mask],
                weight[mask],
                node["left"] + side,
                2 * path + side,
            )
            assert_optimal_subtree(classifier, tree_id, nodes, *child_args)


def test_forest_splits_are_optimal_on_bootstrap_sample_for_any_block_size(designs):
    classifier = ForestClassifier(n_trees=3, max_depth=8, n_candidates=2)
    trees = list(get_trees_with_samples(classifier, designs))
    for tree_id, tree_data in enumerate(trees):
        assert_optimal_subtree(classifier, tree_id, *tree_data)
    sharded_trees = get_trees_with_samples(replace(classifier, block_rows=700), designs)
    assert [tree_data[0].tobytes() for tree_data in sharded_trees] == [
        tree_data[0].tobytes() for tree_data in trees
    ]


def test_forest_root_splits_are_independent_on_large_table(spark):
    rng = np.random.default_rng(0)
    columns = {name: rng.integers(0, 40, 150_000) for name in "abcd"}
    label = (rng.random(150_000) * 1_000 < 200 + sum(columns.values())).astype(np.int32)
    df = spark.createDataFrame(
        pa.table({"row_id": range(150_000), "label": label, **columns})
    )
    classifier = ForestClassifier(
        FeatureSet(numeric=tuple(columns)), n_trees=24, max_depth=1
    )
    root_splits = set()
    for tree_id, tree_data in enumerate(
        get_trees_with_samples(classifier, DesignMatrices(df, classifier.features))
    ):
        assert_optimal_subtree(classifier, tree_id, *tree_data)
        root_splits.add(tree_data[0][1:].tobytes())
    assert len(root_splits) == 24


def test_boosting_stops_early_at_first_validation_plateau(spark, tiny_dir):
    history = to_sorted_pandas(models.boosting_early_stop(spark, tiny_dir), "round_no")
    assert history.round_no.tolist() == list(range(len(history)))
    assert history.loc[0, ["fit_loss", "validation_loss"]].tolist() == pytest.approx(
        [np.log(2)] * 2
    )
    assert history.fit_loss.diff().max() < 0
    plateaued = (
        history.validation_loss.rolling(10).min()
        >= history.validation_loss.shift(10) - 1e-7
    )
    assert (
        plateaued.tolist()
        == history.is_last.tolist()
        == [False] * (len(history) - 1) + [True]
    )


@pytest.mark.parametrize(
    "query", [models.random_forest, models.boosted_trees, models.categorical_boosting]
)
def test_holdout_metrics_with_study_hyperparameters(spark, small_dir, query):
    scored = to_sorted_pandas(query(spark, small_dir), "row_id")
    assert len(scored) == load_new_rows(spark, small_dir).count()
    assert scored.score.between(0, 1).all()
    assert (scored.prediction == (scored.score > 0.5)).all()
    labeled = scored.dropna(subset="label")
    assert 0.74 < pairwise_auc(labeled.label, labeled.score) < 0.90
    assert macro_f1(labeled.label, labeled.prediction) > 0.64


@pytest.mark.parametrize("row_id", range(3))
def test_boosting_builds_all_trees_from_single_row(spark, row_id):
    df = spark.range(1).selectExpr(f"{row_id}L AS row_id", "1 AS label", "2.5d AS x")
    model = CategoricalBoostingClassifier(FeatureSet(numeric=("x",)), n_trees=3).fit(df)
    assert len(model.ensemble.steps) == 3


def test_categorical_boosting_learns_from_missing_numeric_values(spark):
    df = spark.range(600).selectExpr(
        "id AS row_id",
        "int(id % 3 = 0) AS label",
        "if(id % 3 = 0, array(NULL, double('nan'), double('inf'))[id % 9 div 3], id % 5) AS x",
        "id AS unique_code",
    )
    classifier = CategoricalBoostingClassifier(
        FeatureSet(("unique_code",), ("x",)), n_trees=4
    )
    model = classifier.fit(df)
    assert model.transform(df).where("prediction != label").isEmpty()
    assert np.array_equal(
        model.ensemble.steps, classifier.fit(df.repartition(3)).ensemble.steps
    )


def test_forest_scores_duplicate_and_null_keys_consistently_across_tree_batches(
    spark, tiny_dir, designs
):
    model = ForestClassifier(designs=designs, n_trees=20, max_depth=8).fit(designs.rows)
    new_df = load_new_rows(spark, tiny_dir).selectExpr(
        "* EXCEPT (row_id)", "nullif(row_id % 3, 0) row_id"
    )
    unbatched_scores = scores(model.transform(new_df), "row_id", "label").toArrow()
    assert len(unbatched_scores) == new_df.count()
    labeled = to_sorted_pandas(unbatched_scores, "score").dropna(subset="label")
    assert pairwise_auc(labeled.label, labeled.score) > 0.62
    model.tree_bytes[:] = 2**24
    assert sorted_rows(
        scores(model.transform(new_df), "row_id", "label")
    ) == sorted_rows(unbatched_scores)


def test_rows_with_identical_features_form_one_leaf(spark):
    df = spark.range(3_000).selectExpr(
        "id AS row_id",
        "if(id < 2900, 0, id % 2 + 1) AS code",
        "int(id % 4 = 0) AS label",
    )
    model = ForestClassifier(FeatureSet(("code",)), n_trees=4, max_depth=3).fit(df)
    by_code = to_sorted_pandas(
        model.transform(df).select("code", "probability").distinct(), "code"
    )
    assert by_code.probability[0] == pytest.approx(0.5, abs=0.01)
    assert by_code.probability[1] > 0.6
    assert by_code.probability[2] == 0


def test_reloaded_models_score_edge_case_rows_identically(spark, awkward_dir, tmp_path):
    comparison = to_sorted_pandas(
        models.model_save_reload(spark, awkward_dir, str(tmp_path)), "model", "row_id"
    )
    assert len(comparison) == 3 * load_new_rows(spark, awkward_dir).count()
    assert comparison.score_after.between(0, 1).all()
    assert (comparison.score_before == comparison.score_after).all()
    assert (comparison.groupby("model").score_after.nunique() > 100).all()


def test_boosting_reuses_compact_blocks_across_trees(designs, boosting_jobs):
    CategoricalBoostingClassifier(designs=designs, n_trees=3, depth=1).fit(designs.rows)
    assert len({blocks.id() for blocks in boosting_jobs}) == 1
    assert (
        boosting_jobs[-1].map(pickle.dumps).map(len).sum() < 40 * designs.profile.n_rows
    )


def test_boosting_is_independent_of_cache_and_checkpoint_intervals(
    designs, monkeypatch
):
    classifier = CategoricalBoostingClassifier(designs=designs, n_trees=5, depth=2)
    expected = classifier.fit(designs.rows)
    monkeypatch.setattr(boosting_passes, "TREES_PER_CACHE", 2)
    monkeypatch.setattr(boosting_passes, "CACHES_PER_CHECKPOINT", 2)
    actual = classifier.fit(designs.rows)
    assert np.array_equal(actual.ensemble.values, expected.ensemble.values)
    assert np.array_equal(actual.losses, expected.losses, equal_nan=True)


def test_best_first_tree_takes_one_pass_per_level(designs, boosting_jobs):
    model = BoostedTreesClassifier(designs=designs, max_trees=1, max_depth=4).fit(
        designs.rows
    )
    assert np.count_nonzero(model.ensemble.values) > 8
    # One pass for the root and one per level (four), plus a loss pass before and after the tree.
    assert len(boosting_jobs) == 7


def test_loss_tracking_adds_no_pass_between_trees(designs, boosting_jobs):
    model = BoostedTreesClassifier(designs=designs, max_trees=4, max_leaves=2).fit(
        designs.rows
    )
    assert len(model.losses) == 5
    # Initial loss and root passes, then two per tree: its split, and its loss with the next root.
    assert len(boosting_jobs) == 2 + 4 * 2


def test_forest_training_in_bounded_batches_produces_same_trees(designs, monkeypatch):
    classifier = ForestClassifier(designs=designs, n_trees=5, max_depth=2)
    expected = sorted_rows(classifier.fit(designs.rows).trees)
    cached_tree_counts = []

    def spy_cached(rdd):
        tree_ids = passes.cached(rdd).flatMap(
            lambda item: getattr(item[1], "walks", ())
        )
        cached_tree_counts.append(len(set(tree_ids.collect())))
        return rdd

    monkeypatch.setattr(forest_levels, "cached", spy_cached)
    monkeypatch.setattr(forest_levels, "WALKED_PER_TASK", designs.profile.n_rows // 4)
    assert sorted_rows(classifier.fit(designs.rows).trees) == expected
    assert 1 <= max(cached_tree_counts) <= 2


def test_local_training_of_small_nodes_produces_same_trees(designs, monkeypatch):
    classifier = ForestClassifier(
        designs=designs, n_trees=3, max_depth=14, block_rows=700
    )
    monkeypatch.setattr(forest_levels, "CACHE_SIZED_ROWS", 50)
    locally_trained = sorted_rows(classifier.fit(designs.rows).trees)
    monkeypatch.setattr(forest, "SMALL_NODE_SHARE", 0)
    assert sorted_rows(classifier.fit(designs.rows).trees) == locally_trained

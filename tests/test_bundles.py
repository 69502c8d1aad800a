from __future__ import annotations

import numpy as np
import pytest

from crashlens.accidents import FeatureSet
from crashlens.models import boosting, passes
from crashlens.models.boosting_passes import pack_block
from crashlens.models.bundles import BundledBins, bundle_features
from crashlens.models.tree_shapes import ALL_LEAVES, assign_leaves

N_POPULATED_BINS = (1, 2, 256, 3, 16, 16, 200, 5)


def random_bins(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(n_rows)
    populated_bins = (rng.permutation(256)[:n] for n in N_POPULATED_BINS)
    return np.array(
        [rng.choice(feature_bins, n_rows) for feature_bins in populated_bins], np.uint8
    )


def test_packs_low_cardinality_features_into_shared_bytes():
    bins = np.random.default_rng(0).integers(20, 24, (28, 50_000), np.uint8)
    block = pack_block(bins, bins[0] % 2, np.zeros(50_000, bool))
    # The per-row size covers seven bundles of four features, plus the run and the margin.
    assert len(block["block"][0].as_py()) < 17 * 50_000


@pytest.mark.parametrize("n_rows", [1, 256, 257, 20_000])
def test_bundling_is_lossless(n_rows):
    bins = random_bins(n_rows)
    unpacked = BundledBins(*bundle_features(bins))
    assert np.array_equal([unpacked[feature] for feature in range(len(bins))], bins)


def test_sparse_block_histograms_sum_to_global_histogram(spark):
    blocks = []
    expected = np.zeros((len(N_POPULATED_BINS), 256, 3, 3))
    populated_mask = np.zeros(expected.shape[:2], bool)
    for n_rows in (1, 40, 300, 9_000):
        bins, indices = random_bins(n_rows), np.arange(1, n_rows, 2)
        blocks.append((bundle_features(bins), indices))
        populated_mask |= [np.isin(np.arange(256), column) for column in bins]
        row_stats = np.column_stack([indices, -indices / 4, np.ones(len(indices))])
        for feature_histogram, column in zip(expected, bins, strict=True):
            np.add.at(feature_histogram, (column[indices], indices % 3), row_stats)

    def compute_histogram(block):
        bundled, indices = block
        return (
            BundledBins(*bundled)
            .take(indices)
            .by_cell(indices * (1 - 0.25j), indices % 3, 3, True),
        )

    (sparse_histogram,) = passes.total(
        spark.sparkContext.parallelize(blocks, 2), compute_histogram
    )
    assert np.array_equal(sparse_histogram[0], populated_mask)
    dense_histogram = passes.padded(sparse_histogram, np.ones_like(populated_mask))
    assert np.array_equal(dense_histogram.reshape(expected.shape), expected)


def test_leaf_indices_can_exceed_uint8_range():
    bins = np.array([[0, 1]], np.uint8)
    for depth in (8, 9):
        splits = np.array([(ALL_LEAVES, 0, 0)] * depth)
        assert assign_leaves(bins, splits).tolist() == [0, 2**depth - 1]
    for n_splits in (255, 256):
        splits = np.array([(leaf, 0, 0) for leaf in range(n_splits)])
        assert assign_leaves(bins, splits).tolist() == [0, n_splits]


def test_packing_initial_rows_separately_produces_same_trees(spark, monkeypatch):
    df = spark.range(900).selectExpr(
        "id AS row_id", "int(id % 7 < id % 5) label", "id % 5 code"
    )
    classifier = boosting.CategoricalBoostingClassifier(
        FeatureSet(("code",)), n_trees=2, depth=3
    )
    baseline = classifier.fit(df).ensemble
    monkeypatch.setattr(boosting, "UNSETTLED_ROWS", 20)
    assert np.array_equal(classifier.fit(df).ensemble.values, baseline.values)

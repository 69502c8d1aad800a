"""Distributed histogram-based gradient boosting with log loss.

Each split is chosen using all training rows at their current margins, which requires one pass over
the blocks per tree level. Derivatives are quantised to a power-of-two grid so that their sums are
exact in any order. As a result, the trees do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.models.binning import Edges, to_bins
from crashlens.models.bundles import N_CODES, BundledBins, bundle_features
from crashlens.models.passes import (
    Block,
    PrepickledFunction,
    SparseSums,
    cached,
    load_cached_blocks,
    serialize_block,
    padded,
    total,
)
from crashlens.models.tree_shapes import (
    BestFirstTrees,
    SplitCandidates,
    SplitStep,
    SymmetricTrees,
    assign_leaves,
    apply_split_step,
)

# Matches single-precision resolution and keeps sums exact over half a billion rows.
DERIVATIVE_GRID = 2.0**-24

# Trees added since the last cache refresh are sent to the executors with every pass.
TREES_PER_CACHE = 5

# Each cache refresh extends the RDD lineage, which must be replayed to recompute a lost block.
CACHES_PER_CHECKPOINT = 20

# The split steps and leaf values of each tree.
Trees = tuple[tuple[np.ndarray, np.ndarray], ...]


@dataclass(frozen=True)
class Ensemble:
    """An additive tree ensemble over binned features, as split ``steps`` and leaf ``values``."""

    edges: Edges
    steps: np.ndarray
    values: np.ndarray

    def margins(self, features: pa.Array) -> pa.Array:
        bins = to_bins(features, self.edges)
        margin = np.zeros(len(features))
        for steps, leaf_values in zip(self.steps, self.values, strict=True):
            margin += leaf_values[assign_leaves(bins, steps)]
        return pa.array(margin)


@dataclass(frozen=True)
class Booster:
    """Gradient boosting trainer.

    If ``patience`` is set, training stops after that many trees without a lower validation loss.
    """

    shape: BestFirstTrees | SymmetricTrees
    edges: Edges
    n_trees: int
    rate: float
    l2: float
    patience: int | None = None
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if self.l2 <= 0:
            raise ValueError(
                "The leaf penalty must be positive, because a leaf can be empty"
            )

    def fit(
        self, packed_blocks: DataFrame, class_weights: np.ndarray
    ) -> tuple[Ensemble, np.ndarray]:
        """Fit an ensemble on a DataFrame of blocks produced by :func:`pack_block`.

        Also returns the class-balanced mean training and validation losses, before the first
        tree and after each one.
        """
        with DistributedAggregator(
            packed_blocks, class_weights, splits_from_edges(self.edges)
        ) as aggregator:
            steps, leaf_values, losses = self.boost(aggregator)
        return Ensemble(self.edges, steps, leaf_values), losses

    def boost(
        self, aggregator: DistributedAggregator
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        splits = splits_from_edges(self.edges)
        steps = []
        leaf_values = []
        losses = [_balanced_mean_losses(*aggregator.losses())]
        while len(steps) < self.n_trees and not self._has_stalled(losses):
            tree_steps, leaf_sums = self.shape.grow(aggregator, splits, self.l2)
            steps.append(tree_steps)
            leaf_values.append(-self.rate * leaf_sums.real / (leaf_sums.imag + self.l2))
            aggregator = aggregator.with_tree(tree_steps, leaf_values[-1])
            losses.append(
                _balanced_mean_losses(
                    *aggregator.losses_with_root(self.shape.counts_rows)
                )
            )
        return np.array(steps), np.array(leaf_values), np.array(losses)

    def _has_stalled(self, losses: list[np.ndarray]) -> bool:
        if not self.patience or len(losses) <= self.patience:
            return False
        reference_loss, *recent_losses = (
            val_loss for _, val_loss in losses[-self.patience - 1 :]
        )
        return min(recent_losses) >= reference_loss - self.tolerance


def splits_from_edges(edges: Edges) -> SplitCandidates:
    return SplitCandidates([len(upper_bounds) + 1 for upper_bounds in edges])


def pack_block(
    bins: np.ndarray, label: np.ndarray, is_validation: np.ndarray
) -> pa.Table:
    """Serialise rows into a block with zero margins.

    Every pass reads the block, so it stores no derived data. A row's ``run`` is its label, plus 2
    for validation rows. Rows are sorted by ``run``, so training rows come first.
    """
    run = (2 * is_validation + label).astype(np.uint8)
    order = np.argsort(run, kind="stable")
    bins = bundle_features(bins.take(order, axis=1))
    return serialize_block(Block(bins=bins, run=run[order], margin=np.zeros(len(run))))


@dataclass(frozen=True)
class BlockAggregator:
    """Computes a block's partial aggregates after adding the ``latest`` trees to its margins."""

    class_weights: np.ndarray

    def caught_up(self, block: Block, latest: Trees) -> Block:
        margin = self._margins(BundledBins(*block.bins), block.margin, latest)
        return Block(bins=block.bins, run=block.run, margin=margin)

    def losses(self, block: Block, latest: Trees) -> tuple[np.ndarray]:
        return (_sum_losses(self.caught_up(block, latest).margin, block.run),)

    def losses_and_root(
        self, block: Block, latest: Trees, counted: bool
    ) -> tuple[np.ndarray, SparseSums]:
        margin = self.caught_up(block, latest).margin
        n_train = np.count_nonzero(block.run < 2)
        derivatives = self._derivatives(margin[:n_train], block.run[:n_train])
        bins = BundledBins(*block.bins).head(n_train)
        root_histogram = bins.by_cell(derivatives, np.zeros(n_train, int), 1, counted)
        return _sum_losses(margin, block.run), root_histogram

    def histograms(
        self,
        block: Block,
        latest: Trees,
        steps: np.ndarray,
        leaves: np.ndarray,
        counted: bool,
    ) -> tuple[SparseSums]:
        """Build a derivative histogram for each of ``leaves``, with row counts if ``counted``."""
        bins = BundledBins(*block.bins)
        leaf_ids = assign_leaves(bins.head(np.count_nonzero(block.run < 2)), steps)
        leaf_to_group = np.full(leaf_ids.max(initial=leaves.max()) + 1, -1)
        leaf_to_group[leaves] = np.arange(len(leaves))
        group_ids = leaf_to_group.take(leaf_ids, mode="wrap")
        row_indices = np.flatnonzero(group_ids >= 0)
        bins = bins.take(row_indices)
        margin = self._margins(bins, block.margin[row_indices], latest)
        derivatives = self._derivatives(margin, block.run[row_indices])
        return (
            bins.by_cell(derivatives, group_ids[row_indices], len(leaves), counted),
        )

    def _margins(
        self, bins: BundledBins, margin: np.ndarray, latest: Trees
    ) -> np.ndarray:
        for steps, leaf_values in latest:
            margin = margin + leaf_values.take(assign_leaves(bins, steps), mode="wrap")
        return margin

    def _derivatives(self, margin: np.ndarray, label: np.ndarray) -> np.ndarray:
        probability = (1 + np.tanh(margin * 0.5)) * 0.5
        weight = (self.class_weights / DERIVATIVE_GRID).take(
            label.astype(np.intp), mode="wrap"
        )
        derivatives = np.empty((len(label), 2))
        np.multiply(weight, probability - label, out=derivatives[:, 0])
        weight *= probability
        np.multiply(weight, 1 - probability, out=derivatives[:, 1])
        np.rint(derivatives, out=derivatives)
        derivatives *= DERIVATIVE_GRID
        return derivatives.view(complex).ravel()


class DistributedAggregator:
    """Runs each :class:`BlockAggregator` aggregation as one Spark job over the cached blocks."""

    def __init__(
        self,
        packed_blocks: DataFrame,
        class_weights: np.ndarray,
        splits: SplitCandidates,
    ) -> None:
        self._held = [load_cached_blocks(packed_blocks)]
        self._sums = BlockAggregator(class_weights)
        self._splits = splits
        self._cells = np.arange(N_CODES) < np.diff(splits.starts)[:, None]
        self._sum_root = PrepickledFunction(self._sums.losses_and_root)
        self._sum_leaves = PrepickledFunction(self._sums.histograms)
        self._n_caches = 0
        self._root = None
        self._latest = ()

    def __enter__(self) -> DistributedAggregator:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for rdd in self._held:
            rdd.unpersist()

    def with_tree(
        self, steps: np.ndarray, leaf_values: np.ndarray
    ) -> DistributedAggregator:
        self._root, self._latest = None, (*self._latest, (steps, leaf_values))
        if len(self._latest) == TREES_PER_CACHE:
            update_margins, self._latest = (
                partial(self._sums.caught_up, latest=self._latest),
                (),
            )
            self._held.append(cached(self._held[-1].map(update_margins)))
            self._n_caches += 1
            if self._n_caches % CACHES_PER_CHECKPOINT == 0:
                self._held[-1].checkpoint()
        return self

    def losses(self) -> np.ndarray:
        return self._total(self._sums.losses)[0]

    def losses_with_root(self, counted: bool) -> np.ndarray:
        """Return the losses, and precompute the next tree's root histogram in the same pass."""
        losses, root_histogram = self._total(partial(self._sum_root, counted=counted))
        self._root = self._accumulated(root_histogram, counted)
        return losses

    def of_leaves(self, steps: list[SplitStep], leaves: list[int]) -> np.ndarray:
        return self._histograms(steps, np.array(leaves), counted=True)

    def of_level(self, steps: list[SplitStep], moved: np.ndarray) -> np.ndarray:
        n_leaves = 2 ** max(0, len(steps) - 1)
        return self._histograms(
            steps, np.arange(n_leaves) + moved * n_leaves, counted=False
        )

    def _histograms(
        self, steps: list[SplitStep], leaves: np.ndarray, counted: bool
    ) -> np.ndarray:
        if not steps and self._root is not None:
            return self._root.copy()
        (sums,) = self._total(
            partial(
                self._sum_leaves, steps=np.array(steps), leaves=leaves, counted=counted
            )
        )
        return self._accumulated(sums, counted)

    def _accumulated(self, cell_sums: SparseSums, counted: bool) -> np.ndarray:
        gradient, hessian, *n_rows = padded(cell_sums, self._cells).T
        sums = np.empty(gradient.shape, complex)
        sums.real, sums.imag = gradient, hessian
        return self._splits.accumulated(
            np.stack([sums, *n_rows], axis=1) if counted else sums
        )

    def _total(self, aggregate_fn: Callable[[Block], tuple]) -> tuple:
        sums = total(self._held[-1], partial(aggregate_fn, latest=self._latest))
        while len(self._held) > 1:
            self._held.pop(0).unpersist()
        return sums


def _sum_losses(margin: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Return stacked loss sums and row counts, each by split (train, validation) and class."""
    loss = (
        np.log1p(np.exp(-np.abs(margin))) + np.maximum(margin, 0) - margin * (run & 1)
    )
    groups = np.split(loss, np.searchsorted(run, np.arange(1, 4, dtype=run.dtype)))
    return np.reshape([[g.sum() for g in groups], [len(g) for g in groups]], (2, 2, 2))


def _balanced_mean_losses(loss_sums: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return each split's loss, macro-averaged over the classes present, or NaN if it is empty."""
    n_classes = (class_sizes > 0).sum(axis=-1)
    class_means = loss_sums / np.maximum(class_sizes, 1)
    return class_means.sum(axis=-1) / np.where(n_classes > 0, n_classes, np.nan)

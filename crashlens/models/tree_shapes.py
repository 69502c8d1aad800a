"""Histogram-based split finding for a single gradient boosting tree.

A tree is an array of steps ``(leaf, feature, threshold)``. A step moves the rows of ``leaf`` whose
bin exceeds the threshold to a new leaf; with ``ALL_LEAVES`` it splits all leaves at once.

Split finding uses only histograms aggregated over all rows. For each candidate split, a histogram
holds the left child's sum of ``gradient + hessian * 1j``, so one array operation handles both.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np

from crashlens.models.bundles import BundledBins

ALL_LEAVES = -1

# A step that moves no rows. Trees that stop early are padded with it, so all have the same shape.
NOOP_STEP = (0, 0, 255)

SplitStep = tuple[int, int, int]


class Histograms(Protocol):
    """Aggregates histograms over all training rows, given the ``steps`` applied so far."""

    def of_leaves(self, steps: list[SplitStep], leaves: list[int]) -> np.ndarray:
        """Return the gradient histogram stacked on the count histogram for each of ``leaves``."""

    def of_level(self, steps: list[SplitStep], moved: np.ndarray) -> np.ndarray:
        """Return one child histogram per leaf of the last split: right if ``moved``, else left."""


class SplitCandidates:
    """The ``feature`` and ``threshold`` of every candidate split, flattened across features."""

    def __init__(self, n_bins: list[int]) -> None:
        self.starts = np.cumsum([0, *n_bins])
        self.feature = np.repeat(np.arange(len(n_bins)), n_bins)
        self.threshold = np.arange(len(self.feature)) - self.starts[self.feature]

    def step(self, leaf: int, split_idx: int) -> SplitStep:
        return leaf, int(self.feature[split_idx]), int(self.threshold[split_idx])

    def accumulated(self, sums: np.ndarray) -> np.ndarray:
        """Convert bin sums to per-feature cumulative sums in place. Assumes equal feature totals."""
        sums[..., self.starts[1:-1]] -= sums[..., : self.starts[1]].sum(
            axis=-1, keepdims=True
        )
        return sums.cumsum(axis=-1, out=sums)


def apply_split_step(
    leaf_ids: np.ndarray, bins: np.ndarray | BundledBins, step_idx: int, step: SplitStep
) -> None:
    """Apply one split step, updating ``leaf_ids`` in place."""
    parent, feature, threshold = step
    goes_right = bins[feature] > threshold
    if parent != ALL_LEAVES:
        goes_right &= leaf_ids == parent
    leaf_offset = 2**step_idx if parent == ALL_LEAVES else step_idx + 1 - parent
    leaf_ids += goes_right.view(np.uint8) * leaf_ids.dtype.type(leaf_offset)


def assign_leaves(bins: np.ndarray | BundledBins, steps: np.ndarray) -> np.ndarray:
    """Return the leaf index of each row."""
    is_symmetric = len(steps) and steps[0, 0] == ALL_LEAVES
    max_leaf_id = 2 ** len(steps) - 1 if is_symmetric else len(steps)
    leaf_ids = np.zeros(bins.shape[1], np.min_scalar_type(max_leaf_id))
    for step_idx, step in enumerate(steps.tolist()):
        apply_split_step(leaf_ids, bins, step_idx, step)
    return leaf_ids.astype(np.intp)


@dataclass(frozen=True)
class SymmetricTrees:
    """Oblivious trees: all nodes of a level share the same split, which reduces overfitting."""

    depth: int

    counts_rows: ClassVar[bool] = False

    def grow(
        self, histograms: Histograms, splits: SplitCandidates, l2: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow one tree and return its steps and per-leaf gradient and hessian sums."""
        sums = histograms.of_level([], moved=np.zeros(1, bool))
        steps = []
        while True:
            best_split = _compute_split_scores(sums, l2).sum(axis=0).argmax()
            steps.append(splits.step(ALL_LEAVES, best_split))
            left = sums[:, best_split]
            right = sums[:, -1] - sums[:, best_split]
            if len(steps) == self.depth:
                return np.array(steps, np.int32), np.concatenate([left, right])
            # Aggregate only the child with the smaller hessian; derive its sibling by subtraction.
            right_is_smaller = right.imag < left.imag
            smaller_sums = histograms.of_level(steps, right_is_smaller)
            left_sums = np.where(
                right_is_smaller[:, None], sums - smaller_sums, smaller_sums
            )
            sums = np.concatenate([left_sums, sums - left_sums])


@dataclass(frozen=True)
class BestFirstTrees:
    """Leaf-wise trees: always split the leaf with the highest gain.

    A leaf's best split does not depend on the order in which leaves are split. Each pass therefore
    expands all leaves that may still be selected, and the tree is then assembled in gain order.
    """

    max_depth: int
    n_leaves: int = 31
    min_leaf_rows: int = 20

    counts_rows: ClassVar[bool] = True

    def grow(
        self, histograms: Histograms, splits: SplitCandidates, l2: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow one tree and return its steps and per-leaf gradient and hessian sums."""
        root, evaluated_steps = (
            self._node(histograms.of_leaves([], [0])[0], 0, 0, l2),
            [],
        )
        while True:
            steps, leaves, pending = self._take_turns(root, splits)
            if not pending:
                break
            child_ids = [
                (node.number, len(evaluated_steps) + n)
                for n, node in enumerate(pending, 1)
            ]
            evaluated_steps += [splits.step(node.number, node.best) for node in pending]
            # Aggregate only the smaller child; derive its sibling by histogram subtraction.
            smaller_ids = [
                pair[node.smaller_side]
                for node, pair in zip(pending, child_ids, strict=True)
            ]
            smaller_sums = histograms.of_leaves(evaluated_steps, smaller_ids)
            for node, pair, smaller_id, sums in zip(
                pending, child_ids, smaller_ids, smaller_sums, strict=True
            ):
                node.children = [
                    self._node(
                        sums if n == smaller_id else node.sums - sums,
                        n,
                        node.depth + 1,
                        l2,
                    )
                    for n in pair
                ]
        n_unused = self.n_leaves - len(leaves)
        totals = [leaf.sums[0, -1] for leaf in leaves] + [0] * n_unused
        return np.array(steps + [NOOP_STEP] * n_unused, np.int32), np.array(totals)

    def _take_turns(
        self, root: _Node, splits: SplitCandidates
    ) -> tuple[list[SplitStep], list[_Node | None], list[_Node]]:
        """Split in gain order; return the known steps and leaves, and the nodes still to expand."""
        steps, leaves, pending = [], [root], []
        while len(leaves) < self.n_leaves:
            gains = [leaf.gain if leaf else 0 for leaf in leaves]
            best_leaf = gains.index(max(gains))
            if gains[best_leaf] <= 0:
                break
            parent = leaves[best_leaf]
            steps.append(splits.step(best_leaf, parent.best))
            if not parent.children:
                pending.append(parent)
            leaves[best_leaf], right_child = parent.children or (None, None)
            leaves.append(right_child)
        return steps, leaves, pending

    def _node(self, sums: np.ndarray, leaf_id: int, depth: int, l2: float) -> _Node:
        scores = _compute_split_scores(sums[0], l2)
        n_left = sums[1].real
        has_min_rows = np.minimum(n_left, n_left[-1] - n_left) >= self.min_leaf_rows
        gains = np.where(
            has_min_rows & (depth < self.max_depth), scores - scores[-1], 0
        )
        return _Node(sums, leaf_id, depth, gains.argmax(), gains.max())


@dataclass
class _Node:
    """A tree node and its best split. ``number`` is its leaf index under the evaluated steps."""

    sums: np.ndarray
    number: int
    depth: int
    best: int
    gain: float
    children: list[_Node] | None = None

    @property
    def smaller_side(self) -> int:
        n_left, n_rows = self.sums[1, [self.best, -1]].real
        return int(2 * n_left >= n_rows)


def _compute_split_scores(left_sums: np.ndarray, l2: float) -> np.ndarray:
    """Score each split as twice the loss reduction from a Newton step in both children."""
    gradient = left_sums.real.copy()
    hessian = left_sums.imag.copy()
    right_score = (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + l2
    )
    return gradient**2 / (hessian + l2) + right_score

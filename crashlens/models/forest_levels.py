"""Level-wise random forest training, with one aggregation by tree and node per level.

A *tile* pairs a block of rows with a subset of the trees and stays in its cached partition. For
each of its trees, it builds a histogram of the sampled rows by node, candidate feature, bin and
label. Histograms are shuffled by node to select the best split, and each tile receives splits only
for the nodes in which it has rows. No task holds the whole table or forest, and neither is
collected to the driver.

Deep in a tree, histograms barely aggregate, so each level would shuffle more data than the rows
themselves. The rows of a *small* node are therefore shuffled once to a single task, which builds
the subtree locally with the same split rule. Trees are trained in batches (*waves*) to bound how
much data is cached and shuffled at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from crashlens.models.bootstrap import mixed, bootstrap_counts
from crashlens.models.passes import Block, cached, freeze_gc_objects
from crashlens.models.tree_nodes import (
    NO_SPLIT,
    SPLIT_DTYPE,
    build_tree_nodes,
    get_split_feature_bins,
)

MAX_TILES_PER_BLOCK, MAX_TILES_PER_TASK = 4, 8

# Per-task budget of (row, tree) pairs in one wave: about 30 MB during tile traversal and about
# 20 MB while building the subtrees of small nodes.
WALKED_PER_TASK, FINISHED_PER_TASK = 2**23, 2**20

# With at most this many levels below a node, its histograms are cheaper to shuffle than its rows.
LAST_LEVELS = 5

# Above this row count, left and right children are processed separately to keep arrays small.
CACHE_SIZED_ROWS = 65_536

# An active node's ID packs its path in the high bits and, in the low bits, the number of attempts
# in which all of its candidate features were constant.
ATTEMPT_BITS = 16
MAX_DEPTH = 62 - ATTEMPT_BITS
ROOT = 1 << ATTEMPT_BITS

# Histogram key layout, from high to low bits: option (a node and candidate feature pair), bin and
# tag. The tag packs a row's label and bootstrap count.
BIN_BITS, TIMES_BITS, COUNT_BITS = 8, 4, 20
TAG_BITS = TIMES_BITS + 1
OPTION_SHIFT = BIN_BITS + TAG_BITS
MAX_BLOCK_ROWS = 2 ** (COUNT_BITS - 1)

# Per-node routing record sent to tiles: child IDs (0 if inactive), small-node flags and the split.
ROUTING_DTYPE = np.dtype(
    [("below", "<i8", 2), ("small", "?", 2), ("feature", "<u2"), ("threshold", "u1")]
)

# For one tile and tree: indices of rows in active nodes, their tags, their node indices, node IDs.
TraversalState = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class _BestSplits(NamedTuple):
    """Best split of each splittable node, with weighted class counts and row counts per child."""

    option: np.ndarray
    threshold: np.ndarray
    light: np.ndarray
    serious: np.ndarray
    n_rows: np.ndarray


@dataclass(frozen=True)
class LevelwiseTreeBuilder:
    """Build a forest level by level, hash-partitioning each tree's nodes into ``n_shards`` groups.

    A node is small if it has at most ``small_rows`` rows. Neither setting affects the fitted trees.
    """

    class_weights: np.ndarray
    n_features: int
    n_candidates: int
    max_depth: int
    min_leaf_rows: int
    seed: int
    n_shards: int
    small_rows: int

    def grow(self, blocks: RDD, n_blocks: int, n_rows: int) -> RDD:
        """Train on ``(block_no, block)`` pairs and return ``(tree, nodes)`` pairs.

        Each block holds bins, labels and bootstrap hashes (``draws``).
        """
        n_cores = blocks.context.defaultParallelism
        n_trees = len(self.class_weights)
        n_shares = min(MAX_TILES_PER_BLOCK, math.ceil(n_cores / n_blocks))
        n_tiles = n_blocks * n_shares
        n_tasks = min(
            n_tiles, n_cores * math.ceil(n_tiles / MAX_TILES_PER_TASK / n_cores)
        )
        n_waves = min(n_trees, math.ceil(n_trees * n_rows / WALKED_PER_TASK / n_tasks))
        tiles = cached(
            blocks.flatMap(partial(_replicate_block, n_shares)).partitionBy(n_tasks)
        )
        try:
            tree_batches = (range(start, n_trees, n_waves) for start in range(n_waves))
            return blocks.context.union(
                [self._wave(tiles, n_shares, batch, n_rows) for batch in tree_batches]
            )
        finally:
            tiles.unpersist()

    def _wave(self, tiles: RDD, n_shares: int, tree_ids: range, n_rows: int) -> RDD:
        """Train and checkpoint a batch of trees, then release its cached and shuffle data."""
        n_tasks = tiles.getNumPartitions()
        n_cores = tiles.context.defaultParallelism
        state_rdd = cached(tiles.map(partial(self._plant, n_shares, tree_ids), True))
        level_rdds, previous_state_rdd = [], None
        while True:
            level_rdd = cached(
                state_rdd.flatMap(self._count).groupByKey(n_tasks).map(self._decide)
            )
            level_rdd.checkpoint()
            level_rdds.append(level_rdd)
            has_active_nodes = level_rdd.map(itemgetter(3)).fold(False, max)
            for rdd in filter(None, (level_rdd, previous_state_rdd)):
                rdd.unpersist()
            updates_rdd = level_rdd.flatMap(itemgetter(2)).partitionBy(n_tasks)
            previous_state_rdd = state_rdd
            state_rdd = state_rdd.union(updates_rdd).mapPartitions(self._advance, True)
            if not has_active_nodes:
                break
            cached(state_rdd)

        n_subtree_tasks = max(
            n_cores, math.ceil(len(tree_ids) * n_rows / FINISHED_PER_TASK)
        )
        small_nodes_rdd = state_rdd.flatMap(_collect_small_nodes).groupByKey(
            n_subtree_tasks
        )
        splits_rdd = small_nodes_rdd.map(self._finish)
        splits_rdd += (
            tiles.context.union(level_rdds).coalesce(n_tasks).map(itemgetter(0, 1))
        )
        splits_rdd += tiles.context.parallelize(
            [(tree_id, np.empty(0, SPLIT_DTYPE)) for tree_id in tree_ids], 1
        )
        trees_rdd = cached(
            splits_rdd.groupByKey(n_tasks, tree_ids.index).map(self._assemble)
        )
        trees_rdd.checkpoint()
        trees_rdd.count()
        for rdd in (trees_rdd, previous_state_rdd):
            rdd.unpersist()
        small_nodes_rdd.cleanShuffleDependencies()
        return trees_rdd

    def candidates(self, tree_id: int, nodes: np.ndarray) -> np.ndarray:
        """Return each node's next candidate features, in an order seeded by seed, tree and path."""
        node_hashes = mixed(mixed(nodes >> ATTEMPT_BITS, self.seed), tree_id)
        features = np.arange(self.n_features, dtype=np.uint64)
        order = (
            (node_hashes[:, None] * (mixed(features, 0) | 1)) >> 48 << 16 | features
        ).astype(np.uint32)
        order.sort(axis=1)
        positions = (nodes[:, None] % ROOT) * self.n_candidates + np.arange(
            self.n_candidates
        )
        return (
            np.take_along_axis(order, positions % self.n_features, axis=1).astype(
                np.intp
            )
            & 0xFFFF
        )

    def _shard(self, nodes: np.ndarray) -> np.ndarray:
        return (mixed(nodes, 0) >> 32) % self.n_shards

    def _plant(
        self, n_shares: int, tree_ids: range, numbered: tuple[int, Block]
    ) -> tuple[int, Block]:
        tile_id, block = numbered
        states = {}
        index_dtype = np.min_scalar_type(len(block.label))
        for tree_id in tree_ids[tile_id % n_shares :: n_shares]:
            sample_counts = bootstrap_counts(block.draws, tree_id)
            if len(row_idx := np.flatnonzero(sample_counts).astype(index_dtype)):
                tags = block.label[row_idx] << TIMES_BITS | sample_counts[row_idx]
                states[tree_id] = (
                    row_idx,
                    tags,
                    np.zeros(len(row_idx), np.uint8),
                    np.array([ROOT]),
                )
        return tile_id, Block(bins=block.bins, walks=states, waiting=[])

    def _count(self, numbered: tuple[int, Block]) -> Iterator[tuple[int, tuple]]:
        """Yield the tile's nodes and histogram (sorted keys packed with counts) by tree and shard."""
        freeze_gc_objects()
        tile_id, block = numbered
        for tree_id, state in block.walks.items():
            nodes = state[3]
            histogram = self._counted(tree_id, block.bins, state)
            shards, shard_starts = np.unique(self._shard(nodes), return_index=True)
            boundaries = np.searchsorted(histogram, shard_starts[1:] * self._per_node)
            chunks = np.split(nodes, shard_starts[1:]), np.split(histogram, boundaries)
            for shard, start, shard_nodes, shard_hist in zip(
                shards.tolist(), shard_starts, *chunks, strict=True
            ):
                yield tree_id * self.n_shards + shard, (
                    tile_id,
                    shard_nodes,
                    shard_hist - start * self._per_node,
                )

    def _counted(
        self, tree_id: int, bins: np.ndarray, state: TraversalState
    ) -> np.ndarray:
        row_idx, tags, node_idx, nodes = state
        row_offsets = row_idx.astype(np.intp) * self.n_features
        node_idx = node_idx.astype(np.intp)
        n_keys = len(nodes) * self.n_candidates << OPTION_SHIFT
        key_dtype = np.uint32 if n_keys < 2**32 else np.uint64
        keys = np.empty((self.n_candidates, len(row_idx)), key_dtype)
        for candidate_idx, node_features in enumerate(
            self.candidates(tree_id, nodes).T.copy()
        ):
            keys[candidate_idx] = get_split_feature_bins(
                bins, row_offsets, node_features, node_idx
            )
            keys[candidate_idx] += candidate_idx << BIN_BITS
        keys <<= TAG_BITS
        keys += node_idx.astype(key_dtype) * (self.n_candidates << OPTION_SHIFT) + tags
        keys, counts = np.unique(keys, return_counts=True)
        return keys.astype(np.int64) << COUNT_BITS | counts

    @property
    def _per_node(self) -> int:
        return self.n_candidates << OPTION_SHIFT + COUNT_BITS

    def _decide(
        self, group: tuple[int, Iterable[tuple]]
    ) -> tuple[int, np.ndarray, list, bool]:
        """Merge a shard's partial histograms and select its splits.

        Returns the tree ID, the splits, the routing updates for each tile, and whether any node
        needs another distributed level.
        """
        (tree_id, shard), partials = divmod(group[0], self.n_shards), list(group[1])
        nodes = np.sort(np.concatenate([tile_nodes for _, tile_nodes, _ in partials]))
        nodes = nodes[np.diff(nodes, prepend=0) > 0]
        node_idx_by_tile = [
            np.searchsorted(nodes, tile_nodes) for _, tile_nodes, _ in partials
        ]
        reindexed = [
            histogram
            + ((node_idx - np.arange(len(node_idx))) * self._per_node)[
                histogram // self._per_node
            ]
            for node_idx, (_, _, histogram) in zip(
                node_idx_by_tile, partials, strict=True
            )
        ]
        splits, routing = self._choose(
            tree_id, nodes, np.sort(np.concatenate(reindexed))
        )
        updates = [
            (tile_id, (tree_id, shard, routing.take(node_idx).tobytes()))
            for node_idx, (tile_id, _, _) in zip(
                node_idx_by_tile, partials, strict=True
            )
        ]
        return tree_id, splits, updates, bool(routing["below"][~routing["small"]].any())

    def _finish(
        self, group: tuple[tuple[int, int], Iterable[tuple]]
    ) -> tuple[int, np.ndarray]:
        """Build a small node's subtree from its rows' tags and bins; return tree ID and splits."""
        (tree_id, path), chunks = group
        tags, bins = map(np.concatenate, zip(*chunks, strict=True))
        stack = [
            (
                np.arange(len(tags)),
                tags,
                np.zeros(len(tags), np.uint8),
                np.array([path * ROOT]),
            )
        ]
        subtree_splits = []
        while stack:
            state = stack.pop()
            splits, routing = self._choose(
                tree_id, state[3], self._counted(tree_id, bins, state)
            )
            subtree_splits.append(splits)
            child_masks = (
                np.eye(2, dtype=bool) if len(state[0]) > CACHE_SIZED_ROWS else [True]
            )
            stack += [
                child
                for child in self._step(bins, state, routing, child_masks)
                if len(child[0])
            ]
        return tree_id, np.concatenate(subtree_splits)

    def _choose(
        self, tree_id: int, nodes: np.ndarray, counted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the splits found in the histogram ``counted``, and a routing record per node."""
        best, has_varying_feature = self._best_cuts(
            counted, len(nodes), self.class_weights[tree_id]
        )

        parent_idx = best.option // self.n_candidates
        splits = np.empty(len(parent_idx), SPLIT_DTYPE)
        splits["path"], splits["threshold"] = (
            nodes[parent_idx] >> ATTEMPT_BITS,
            best.threshold,
        )
        splits["feature"] = self.candidates(tree_id, nodes).ravel()[best.option]
        splits["values"] = best.serious / (best.light + best.serious)

        # A node whose candidate features are all constant stays active and retries with the next set.
        routing = np.zeros(len(nodes), ROUTING_DTYPE)
        has_untried = (nodes % ROOT + 1) * self.n_candidates < self.n_features
        routing["threshold"], routing["below"][:, 0] = NO_SPLIT, (nodes + 1) * (
            has_untried & ~has_varying_feature
        )
        child_paths = 2 * splits["path"][:, None] + [0, 1]
        can_split = (best.light * best.serious > 0) & (
            best.n_rows >= 2 * self.min_leaf_rows
        )
        routing["below"][parent_idx] = (
            child_paths * ROOT * (can_split & (child_paths < 2**self.max_depth))
        )
        routing["feature"][parent_idx], routing["threshold"][parent_idx] = (
            splits["feature"],
            best.threshold,
        )
        is_above_last_levels = child_paths < 2**self.max_depth >> LAST_LEVELS
        routing["small"][parent_idx] = (
            best.n_rows <= self.small_rows
        ) & is_above_last_levels
        return splits, routing

    def _best_cuts(
        self, counted: np.ndarray, n_nodes: int, weights: np.ndarray
    ) -> tuple[_BestSplits, np.ndarray]:
        """Return the splits with minimum Gini impurity and, per node, whether any candidate varies."""
        n_rows, bin_keys = (
            counted & (2**COUNT_BITS - 1),
            counted >> COUNT_BITS + TAG_BITS,
        )
        n_samples = n_rows * (counted >> COUNT_BITS & (2**TIMES_BITS - 1))
        serious = n_samples * (counted >> COUNT_BITS + TIMES_BITS & 1)
        bin_ends = np.append(
            np.flatnonzero(bin_keys[1:] != bin_keys[:-1]), len(bin_keys) - 1
        )
        bin_keys, prefix_sums = bin_keys[bin_ends], np.zeros(
            (3, len(bin_ends) + 1), np.int64
        )
        for sums, counts in zip(
            prefix_sums, (n_rows, n_samples - serious, serious), strict=True
        ):
            counts.cumsum().take(bin_ends, out=sums[1:], mode="wrap")

        # A candidate split lies between two non-empty bins of the same node and feature.
        is_option_start = np.diff(bin_keys >> BIN_BITS, prepend=-1) > 0
        option_bounds = np.append(np.flatnonzero(is_option_start), len(bin_keys))
        split_idx = np.flatnonzero(~is_option_start)
        option_idx = bin_keys[split_idx] >> BIN_BITS
        split_sums = prefix_sums.take(split_idx, axis=1)
        boundary_sums = prefix_sums.take(option_bounds, axis=1)
        left = split_sums - boundary_sums.take(option_idx, axis=1)
        right = boundary_sums.take(option_idx + 1, axis=1) - split_sums
        impurity = _weighted_gini(left, weights) + _weighted_gini(right, weights)
        impurity[np.minimum(left[0], right[0]) < self.min_leaf_rows] = np.inf

        node_idx = option_idx // self.n_candidates
        min_impurity = np.full(n_nodes, np.finfo(float).max)
        np.minimum.at(min_impurity, node_idx, impurity)
        ties = np.flatnonzero(impurity == min_impurity[node_idx])
        best_idx = ties[np.diff(node_idx[ties], prepend=-1) > 0]
        lower_bin, upper_bin = (
            bin_keys[split_idx[best_idx] + offset] & (2**BIN_BITS - 1)
            for offset in (-1, 0)
        )
        child_sizes, light, serious = np.stack(
            [left[:, best_idx], right[:, best_idx]], axis=-1
        )
        threshold = (lower_bin + upper_bin) // 2
        best = _BestSplits(
            option_idx[best_idx],
            threshold,
            light * weights[0],
            serious * weights[1],
            child_sizes,
        )
        return best, np.bincount(node_idx, minlength=n_nodes) > 0

    def _advance(
        self, items: Iterator[tuple[int, Block | tuple]]
    ) -> Iterator[tuple[int, Block]]:
        """Apply routing updates to a partition's tiles, moving their rows down one level."""
        blocks, updates = {}, defaultdict(list)
        for tile_id, item in items:
            if isinstance(item, Block):
                blocks[tile_id] = item
            else:
                updates[tile_id, item[0]].append(item)
        for tile_id, block in blocks.items():
            states, deferred_states = {}, list(block.waiting)
            for tree_id, state in block.walks.items():
                routing_bytes = b"".join(
                    routing for _, _, routing in sorted(updates[tile_id, tree_id])
                )
                routing = np.frombuffer(routing_bytes, ROUTING_DTYPE)
                child_masks = ~routing["small"], routing["small"]
                large_state, small_state = self._step(
                    block.bins, state, routing, child_masks
                )
                if len(large_state[0]):
                    states[tree_id] = large_state
                if len(small_state[0]):
                    deferred_states.append((tree_id, small_state))
            yield tile_id, Block(bins=block.bins, walks=states, waiting=deferred_states)

    def _step(
        self,
        bins: np.ndarray,
        state: TraversalState,
        routing: np.ndarray,
        child_masks: Iterable,
    ) -> Iterator[TraversalState]:
        """Route rows to child nodes and yield one traversal state per mask in ``child_masks``."""
        row_idx, tags, node_idx, _ = state
        row_offsets = row_idx.astype(np.intp) * self.n_features
        node_idx = node_idx.astype(np.intp)
        split_bins = get_split_feature_bins(
            bins, row_offsets, routing["feature"].astype(np.intp), node_idx
        )
        child_idx = 2 * node_idx + (split_bins > routing["threshold"].take(node_idx))
        children = routing["below"].ravel()
        has_rows = np.bincount(child_idx, minlength=len(children)) > 0
        for mask in child_masks:
            is_active = ((routing["below"] > 0) & mask).ravel()
            active_idx = np.flatnonzero(has_rows & is_active)
            active_idx = active_idx[
                np.argsort(self._shard(children[active_idx]), kind="stable")
            ]
            new_node_idx = np.zeros(len(children), np.min_scalar_type(len(active_idx)))
            new_node_idx[active_idx] = np.arange(len(active_idx))
            active_rows = np.flatnonzero(is_active.take(child_idx))
            yield row_idx[active_rows], tags[active_rows], new_node_idx[
                child_idx[active_rows]
            ], children[active_idx]

    def _assemble(self, group: tuple[int, Iterable[np.ndarray]]) -> tuple[int, bytes]:
        tree_id, splits = group
        has_light, has_serious = self.class_weights[tree_id] > 0
        root_value = 0.5 if has_light == has_serious else float(has_serious)
        return (
            tree_id,
            build_tree_nodes(np.concatenate(list(splits)), root_value).tobytes(),
        )


def _replicate_block(
    n_shares: int, numbered: tuple[int, Block]
) -> list[tuple[int, Block]]:
    block_id, block = numbered
    return [(block_id * n_shares + replica, block) for replica in range(n_shares)]


def _collect_small_nodes(
    numbered: tuple[int, Block],
) -> Iterator[tuple[tuple[int, int], tuple]]:
    """Yield the tags and bins of a tile's rows in each small node, keyed by tree ID and path."""
    _, block = numbered
    for tree_id, (row_idx, tags, node_idx, nodes) in block.waiting:
        for i, path in enumerate((nodes >> ATTEMPT_BITS).tolist()):
            node_rows = np.flatnonzero(node_idx == i)
            yield (tree_id, path), (
                tags[node_rows],
                block.bins.take(row_idx[node_rows], axis=0),
            )


def _weighted_gini(side: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return half the Gini impurity times the total weight, for one side of each split.

    ``side`` stacks the row counts and the bootstrap counts of the light and serious classes.
    """
    light = side[1] * weights[0]
    serious = side[2] * weights[1]
    return light * serious / (light + serious)

"""Decision trees stored as flat node arrays."""

from __future__ import annotations

import numpy as np

# A row is routed to ``left``, or to ``left + 1`` if its bin exceeds the threshold. A leaf points
# to itself. ``value`` is the node's class-balanced fraction of serious rows.
NODE_DTYPE = np.dtype(
    [("left", "<i4"), ("value", "<f4"), ("feature", "<u2"), ("threshold", "u1")]
)
NO_SPLIT = 255

# During training, a node is identified by its path: 1 for the root, 2n and 2n + 1 for n's children.
SPLIT_DTYPE = np.dtype(
    [("path", "<i8"), ("feature", "<u2"), ("threshold", "u1"), ("values", "<f4", 2)]
)


def build_tree_nodes(splits: np.ndarray, root_value: float) -> np.ndarray:
    """Build a tree's node array in level order from its splits, which may be unsorted."""
    splits = splits[np.argsort(splits["path"], kind="stable")]
    paths = np.append(1, 2 * splits["path"][:, None] + [0, 1])
    nodes = np.zeros(len(paths), NODE_DTYPE)
    nodes["left"], nodes["threshold"] = np.arange(len(nodes)), NO_SPLIT
    nodes["value"] = np.append(root_value, splits["values"])
    parent_idx = np.searchsorted(paths, splits["path"])
    nodes["left"][parent_idx] = np.arange(1, len(nodes), 2)
    nodes["feature"][parent_idx] = splits["feature"]
    nodes["threshold"][parent_idx] = splits["threshold"]
    return nodes


def get_split_feature_bins(
    bins: np.ndarray,
    row_offsets: np.ndarray,
    node_features: np.ndarray,
    node_idx: np.ndarray,
) -> np.ndarray:
    """Return each row's bin for the split feature of its current node.

    The indices are always in range; ``wrap`` is used only because it is NumPy's fastest mode.
    """
    flat_idx = node_features.take(node_idx, mode="wrap")
    flat_idx += row_offsets
    return bins.take(flat_idx, mode="wrap")


def predict_leaf_indices(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row of ``bins``, which has shape ``(n_rows, n_features)``."""
    left_children = nodes["left"].astype(np.intp)
    node_features = nodes["feature"].astype(np.intp)
    thresholds = nodes["threshold"].copy()
    node_idx = np.zeros(len(bins), np.intp)
    row_offsets = np.arange(len(bins)) * bins.shape[1]
    while True:
        child_idx = left_children.take(node_idx, mode="wrap")
        child_idx += get_split_feature_bins(
            bins, row_offsets, node_features, node_idx
        ) > thresholds.take(node_idx, mode="wrap")
        if np.array_equal(child_idx, node_idx):
            return node_idx
        node_idx = child_idx

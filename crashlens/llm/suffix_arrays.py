"""Per-shard algorithms: suffix array and LCP array construction, and merging of sorted runs."""

from __future__ import annotations

import numpy as np

from crashlens.llm.arrays import stable_argsort, is_run_start, read_uint64_words

INITIAL_DEPTH = 5
LANE_BYTES = 32


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of the suffixes of ``data`` in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, "Faster Suffix Sorting", 2007). Suffixes that share
    their first ``depth`` bytes form a group, which is sorted by the rank of the suffix ``depth``
    bytes later. Each round doubles the depth, and singleton groups are skipped from then on.
    """
    n = len(data)
    keys = read_uint64_words(data) >> (64 - 8 * INITIAL_DEPTH)
    slots = np.arange(n)
    starts = np.arange(n)
    suffixes = np.empty(n, np.int64)
    # Pad with descending sentinel ranks below all real ranks, so that shorter suffixes sort first.
    ranks = np.concatenate([np.empty(n, np.int64), np.arange(INITIAL_DEPTH)[::-1]])
    depth = INITIAL_DEPTH
    while len(slots):
        order = stable_argsort(keys)
        starts = starts[order]
        is_group_start = is_run_start(keys[order])
        suffixes[slots] = starts
        ranks[starts] = np.maximum.accumulate(slots * is_group_start) + INITIAL_DEPTH
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots, starts = slots[unsorted], starts[unsorted]
        keys = np.cumsum(is_group_start[unsorted]) * len(ranks) + ranks[starts + depth]
        depth *= 2
    return suffixes


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at ``limit``.

    Follows Kasai et al., "Linear-Time Longest-Common-Prefix Computation", 2001: in text order, the
    LCP drops by at most one from one suffix to the next, so comparison resumes at that offset. The
    text is split into lanes that are processed in lockstep, comparing eight bytes at a time.
    """
    n = len(data)
    words = read_uint64_words(data, limit + 1)
    predecessors = np.empty(n, np.int64)
    predecessors[suffixes] = np.concatenate([[n], suffixes])[:-1]
    permuted_lcp = np.empty(n, np.int64)
    lane_lcp = np.zeros(-(-n // LANE_BYTES), np.int64)
    for step in range(min(LANE_BYTES, n)):
        starts = np.arange(step, n, LANE_BYTES)
        prev_starts = predecessors[step::LANE_BYTES].copy()
        max_lcp = np.minimum(n - np.maximum(starts, prev_starts), limit)
        lane_lcp = np.maximum(lane_lcp[: len(starts)] - 1, 0)
        lanes = np.flatnonzero(lane_lcp < max_lcp)
        while len(lanes):
            n_matched = lane_lcp[lanes]
            diff_bits = (
                words[starts[lanes] + n_matched] ^ words[prev_starts[lanes] + n_matched]
            ).byteswap()
            n_matched += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            lane_lcp[lanes] = n_matched
            lanes = lanes[(diff_bits == 0) & (n_matched < limit)]
        permuted_lcp[step::LANE_BYTES] = lane_lcp = np.minimum(lane_lcp, max_lcp)
    return permuted_lcp[suffixes]


def merge_runs(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys``, given sorted runs delimited by ``offsets``.

    Runs are merged pairwise, using binary search to find each key's insertion point.
    """
    if len(offsets) <= 2:
        return np.arange(offsets[0], offsets[-1])
    middle = len(offsets) // 2
    left = merge_runs(keys, offsets[: middle + 1])
    right = merge_runs(keys, offsets[middle:])
    return np.insert(left, np.searchsorted(keys[left], keys[right], "right"), right)

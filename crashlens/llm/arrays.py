"""Array helpers for processing Arrow batches of text inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets at which each starts and ends."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ascending ``offsets`` without copying; the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each item's segment ID, given the ``lengths`` of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def read_uint64_words(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a big-endian uint64 at every byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=1).astype(np.uint64)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of non-negative integers.

    Sorting keys with their index packed into the low bits is several times faster than
    ``np.argsort``. Keys too wide to fit alongside the index require a second pass.
    """
    keys = keys.astype(np.uint64, copy=False)
    index_bits = max(1, len(keys).bit_length())
    order = None
    for shift in range(0, int(keys.max(initial=1)).bit_length(), 64 - index_bits):
        packed = (keys if order is None else keys[order] >> shift) << index_bits
        packed |= np.arange(len(keys), dtype=np.uint64)
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = packed.view(np.int64) if order is None else order[packed.view(np.int64)]
    return order


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    order = stable_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_run_start(keys[order])) - 1
    return ranks


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling about ``target_size`` each. Larger items get their own slice."""
    offsets = lengths_to_offsets(sizes)
    boundaries = np.flatnonzero(
        is_run_start(offsets[:-1] // target_size) | (np.diff(offsets) >= target_size)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(sizes)])
    )


class MemoCache:
    """Memoizes ``compute`` per distinct string within a task. The cache is cleared when full."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 2**24
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: pa.Array | None = None
        self._results: list[pa.Array] = []

    def look_up(self, strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return ``(indices, results)``, where ``indices`` maps each string to its cached result."""
        if self._known is None or self._known.nbytes > self._max_bytes:
            self._known, self._results = strings[:0], []
        n_cached = len(self._known)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._known, strings]))
        self._known = encoded.dictionary
        self._results = [
            pa.concat_arrays([*self._results, self._compute(self._known[n_cached:])])
        ]
        return encoded.indices[n_cached:].to_numpy(), self._results[0]

"""Discretise features into at most 256 ordered bins, so tree models use one byte per value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.operators.blocks import to_matrix

# One additional bin is reserved for missing numeric values.
MAX_BINS = 255

# Per feature, the ascending upper bounds of every bin except the last.
Edges = tuple[np.ndarray, ...]


def to_bins(
    features: pa.Array | pa.ChunkedArray | pa.Table, edges: Edges
) -> np.ndarray:
    """Bin an array column or a table's columns into an ``(n_features, n_rows)`` matrix."""
    if isinstance(features, pa.Table):
        columns = [column.fill_null(-np.inf).to_numpy() for column in features.columns]
    else:
        columns = to_matrix(features, null=-np.inf).T
    bins = np.empty((len(edges), len(features)), np.uint8)
    for i, column in enumerate(columns):
        bins[i] = np.searchsorted(edges[i], column)
    return bins


def bin_features(edges: Edges) -> Column:
    """Encode ``features`` as a binary ``bins`` column, which is an eighth of the shuffle size."""

    @F.arrow_udf("binary")
    def pack_bins(features: pa.Array) -> pa.Array:
        buffer = pa.py_buffer(to_bins(features, edges).T.tobytes())
        fixed_width = pa.Array.from_buffers(
            pa.binary(len(edges)), len(features), [None, buffer]
        )
        return fixed_width.cast(pa.binary())

    return pack_bins("features").alias("bins")


def to_bin_matrix(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a binary ``bins`` column into an ``(n_rows, n_features)`` matrix."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    width = len(packed[0].as_py())
    array = packed.cast(pa.binary(width))
    values = np.frombuffer(
        array.buffers()[1], np.uint8, len(array) * width, array.offset * width
    )
    return values.reshape(len(array), width)

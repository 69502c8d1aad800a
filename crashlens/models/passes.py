"""Training data as cached blocks of NumPy arrays, for iterative models.

Spark encodes, shuffles and packs the rows once. Each pass then maps the blocks to small partial
sums and combines them with a tree reduction. The blocks are kept in an RDD because a pass gains
nothing from the query optimizer, and skipping planning halves its fixed overhead.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from crashlens.operators.partitioning import materialize

PACKED_SCHEMA = "block binary"
REDUCE_FAN_IN = 32

# Well above a task's initial GC object count, and well below what pandas and PyArrow add on import.
MAX_SCANNED_OBJECTS = 10_000

# Named arrays that describe the same rows.
Block = SimpleNamespace

# A boolean mask of populated positions, and the sums at those positions only.
SparseSums = tuple[np.ndarray, np.ndarray]


def serialize_block(block: object) -> pa.Table:
    """Pickle a block into a single-row table with ``PACKED_SCHEMA``."""
    return pa.table({"block": [cloudpickle.dumps(block)]})


def load_cached_blocks(packed_df: DataFrame) -> RDD:
    """Load packed blocks into a cached RDD. After executor loss, they are reread from storage."""
    return cached(materialize(packed_df).rdd.map(lambda row: pickle.loads(row[0])))


def cached(blocks: RDD) -> RDD:
    """Persist the already pickled blocks as is; serializing them again would add a copy per pass."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


class PrepickledFunction:
    """Wrapper that caches a function's pickle, which is slow to create and is sent on every pass."""

    def __init__(self, function: Callable) -> None:
        self._function, self._pickled = function, None

    def __call__(self, *args: object, **kwargs: object) -> object:
        return self._function(*args, **kwargs)

    def __reduce__(self) -> tuple:
        self._pickled = self._pickled or cloudpickle.dumps(self._function)
        return pickle.loads, (self._pickled,)


def total(blocks: RDD, measure: Callable[[Block], tuple]) -> tuple:
    """Sum the results of ``measure`` element-wise over all blocks. Elements may be ``SparseSums``."""
    depth = math.ceil(math.log(blocks.getNumPartitions(), REDUCE_FAN_IN))
    partition_sums = blocks.mapPartitionsWithIndex(
        partial(_aggregate_partition, measure)
    )
    # At depth 1, treeReduce amounts to collecting one sum per task, and collect() starts faster.
    return (
        partition_sums.treeReduce(_add_partial_sums, depth)
        if depth > 1
        else reduce(_add_partial_sums, partition_sums.collect())
    )


@PrepickledFunction
def _aggregate_partition(
    measure: Callable[[Block], tuple], _: int, blocks: Iterator[Block]
) -> list[tuple]:
    freeze_gc_objects()
    block_sums = map(measure, blocks)
    first = next(block_sums, None)
    return [] if first is None else [reduce(_add_partial_sums, block_sums, first)]


def _add_partial_sums(left: tuple, right: tuple) -> tuple:
    pairs = zip(left, right, strict=True)
    return tuple(_merged(a, b) if isinstance(a, tuple) else a + b for a, b in pairs)


def _merged(left: SparseSums, right: SparseSums) -> SparseSums:
    mask = left[0] | right[0]
    sums = padded(left, mask)
    sums[right[0][mask]] += right[1]
    return mask, sums


def padded(sparse_sums: SparseSums, target_mask: np.ndarray) -> np.ndarray:
    """Zero-pad sparse sums to ``target_mask``, which must include every populated position."""
    mask, sums = sparse_sums
    padded_sums = np.zeros((np.count_nonzero(target_mask), *sums.shape[1:]), sums.dtype)
    padded_sums[mask[target_mask]] = sums
    return padded_sums


def freeze_gc_objects() -> None:
    """Exclude the libraries loaded by this worker from garbage collection.

    Workers run the garbage collector between tasks, and scanning library objects takes longer than
    a pass over a block. Objects created by later tasks are collected as usual.
    """
    if len(gc.get_objects()) > MAX_SCANNED_OBJECTS:
        gc.collect()
        gc.freeze()


def to_weight_array(class_weights: Mapping[int, float]) -> np.ndarray:
    """Convert class weights to an array indexed by label."""
    return np.array([class_weights.get(0, 0.0), class_weights.get(1, 0.0)])

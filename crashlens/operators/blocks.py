"""Partition rows into bounded-size blocks for processing with NumPy."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_ROWS = 131_072
BLOCKS_PER_TASK = 32

# Small tables are still split into several blocks, as long as each justifies the task overhead.
MIN_BLOCKS = 2
PREFERRED_BLOCKS = 8
MIN_BLOCK_ROWS = 2_048

# Below this row count, building a histogram takes less time than launching a task.
MIN_PASS_ROWS = 50_000


def get_block_count(n_rows: int, block_rows: int = BLOCK_ROWS) -> int:
    """Return the number of blocks to use, each holding at most about ``block_rows`` rows."""
    preferred = min(PREFERRED_BLOCKS, n_rows // MIN_BLOCK_ROWS)
    return max(MIN_BLOCKS, preferred, math.ceil(n_rows / block_rows))


def get_balanced_block_count(df: DataFrame, n_rows: int, block_rows: int) -> int:
    """Return a block count that avoids straggler tasks in iterative passes.

    Every core gets the same number of blocks, unless there are too few rows for a task per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        MIN_BLOCKS, min(cores, n_rows // MIN_PASS_ROWS), math.ceil(n_rows / block_rows)
    )
    return n_blocks if n_blocks <= cores else cores * math.ceil(n_blocks / cores)


def block_id_sql(hash_expr: str, n_blocks: int) -> str:
    """Return SQL that buckets a uniform bigint into equal ranges, numbered ascending from 0."""
    return f"int(shiftright((shiftright({hash_expr}, 32) + {2**31}) * {n_blocks}, 32))"


def repartition_by_block(df: DataFrame, n_blocks: int) -> DataFrame:
    """Assign blocks to partitions round-robin by ``block_no``; hashing so few keys would skew."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_blocks, cores), math.ceil(n_blocks / BLOCKS_PER_TASK))
    return df.repartitionById(n_tasks, "block_no")


def rebatch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int = BLOCK_ROWS
) -> Iterator[pa.Table]:
    """Combine a task's Arrow batches into tables of about ``block_rows`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= block_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def to_matrix(
    list_column: pa.Array | pa.ChunkedArray, null: float | int = np.nan
) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per table row."""
    values = pc.list_flatten(list_column).fill_null(null)
    return values.to_numpy().reshape(
        len(list_column), len(values) // max(1, len(list_column))
    )

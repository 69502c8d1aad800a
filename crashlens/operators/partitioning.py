"""Helpers for size estimation, repartitioning, caching and checkpointing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from crashlens import storage

# Tables below this size can be processed by a single task. Set it to 0 to force the large-table
# code paths.
SMALL_TABLE_CONF_KEY = "spark.crashlens.smallTableBytes"
SMALL_TABLE_BYTES = 16 * 2**20

MIN_TASK_BYTES = 16 * 2**10
BYTES_PER_VALUE = 32


def get_small_table_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SMALL_TABLE_CONF_KEY, str(SMALL_TABLE_BYTES)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses input file sizes and ignores filters."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) < get_small_table_threshold(rows)


def spread(rows: DataFrame, *keys: str, most_tasks: int | None = None) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    A large input already has enough splits for every core and is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    if size_bytes >= num_cores * SMALL_TABLE_BYTES:
        return rows
    return rows.repartition(
        max(2, min(num_cores, most_tasks or size_bytes // MIN_TASK_BYTES)), *keys
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    storage.get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary of short values that is expected, but not guaranteed, to be small.

    A small result is collected into a local relation that later plans can use without running
    a job. A larger result is checkpointed.
    """
    max_rows = get_small_table_threshold(summary_df) // (
        BYTES_PER_VALUE * len(summary_df.columns)
    )
    arrow_table = summary_df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return materialize(summary_df)
    return summary_df.sparkSession.createDataFrame(arrow_table, summary_df.schema)

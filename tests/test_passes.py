from __future__ import annotations

import gc
import pickle

import numpy as np
import pytest
from pyspark import cloudpickle

from crashlens.models import passes
from crashlens.operators.blocks import get_balanced_block_count


@pytest.mark.parametrize("n_tasks", [1, 7, 40])
def test_total_sums_each_block_once_even_with_empty_partitions(spark, n_tasks):
    blocks = spark.sparkContext.parallelize(range(1, 6), n_tasks)
    n_blocks, sums = passes.total(blocks, lambda n: (1, np.array([n, n * n])))
    assert (n_blocks, sums.tolist()) == (5, [15, 55])


def test_worker_gc_stays_enabled_and_tracks_few_objects(spark):
    blocks = spark.sparkContext.parallelize(range(2), 2)
    (gc_stats,) = passes.total(
        blocks, lambda _: ([(len(gc.get_objects()), gc.isenabled())],)
    )
    assert [
        n_objects < 12_000 and gc_enabled for n_objects, gc_enabled in gc_stats
    ] == [True, True]


def test_prepickled_function_is_serialized_only_once():
    pickle_calls = []

    class PickleSpy:
        def __reduce__(self):
            pickle_calls.append(self)
            return np.poly1d, ([2, 0],)

    function = passes.PrepickledFunction(PickleSpy())
    assert [pickle.loads(cloudpickle.dumps(function))(n) for n in range(3)] == [0, 2, 4]
    assert len(pickle_calls) == 1


def test_blocks_are_bounded_in_size_and_balanced_across_cores(spark):
    df = spark.range(1)
    n_cores = spark.sparkContext.defaultParallelism
    assert get_balanced_block_count(df, 16_000, 100_000) == 2
    assert get_balanced_block_count(df, 100_000 * n_cores + 1, 100_000) == 2 * n_cores

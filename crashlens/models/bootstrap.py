"""Poisson bootstrap that derives a row's count in each bag from its key, without storing samples.

Drawing each row a Poisson(1) number of times approximates sampling with replacement and needs no
coordination between tasks (Oza and Russell, 2001).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.accidents import ROW_KEY
from crashlens.functions.hashing import DEFAULT_SEED, seeded_row_hash
from crashlens.operators.blocks import rebatch_into_blocks
from crashlens.operators.partitioning import spread

N_BAGS = 200
MAX_DRAWS = 12

# The Poisson(1) CDF at 0, 1, 2, ... draws, scaled by 2**32.
_POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**32 / math.e / math.factorial(n) for n in range(MAX_DRAWS)]
).astype(np.uint32)


def bootstrap_hash(key: str, seed: int) -> str:
    """Return the SQL expression for the row hash that seeds all of a row's bootstrap counts."""
    return seeded_row_hash(key, seed, "bootstrap")


def mixed(seeds: np.ndarray, step: int) -> np.ndarray:
    """Return the SplitMix64 pseudorandom number at ``step`` for each 64-bit seed."""
    state = seeds.view(np.uint64) + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    return (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)


def bootstrap_counts(row_hashes: np.ndarray, bag: int) -> np.ndarray:
    """Return each row's Poisson count in ``bag``, by inverse transform sampling from its hash."""
    uniform = (mixed(row_hashes, bag) >> 32).astype(np.uint32)
    return (
        (uniform >= _POISSON_CDF_THRESHOLDS[:, None])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )


def compute_bag_weights(
    df: DataFrame, n_bags: int = N_BAGS, seed: int = DEFAULT_SEED, key: str = ROW_KEY
) -> DataFrame:
    """Return the draw counts and class-balancing ``weight`` for each bag and sampled label."""

    def count_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_bags, 3), np.int64)
        for batch in rebatch_into_blocks(batches):
            for label, label_counts in enumerate(counts):
                row_hashes = batch["draw"].to_numpy()[
                    batch["label"].to_numpy() == label
                ]
                for bag, bag_counts in enumerate(label_counts):
                    draws = bootstrap_counts(row_hashes, bag)
                    bag_counts += len(draws), int(draws.sum()), np.count_nonzero(draws)
        columns = [
            *np.indices((2, n_bags), np.int32).reshape(2, -1),
            *counts.reshape(-1, 3).T,
        ]
        yield pa.record_batch(columns, ["label", "bag", *count_cols])

    count_cols = ("class_rows", "n_draws", "n_distinct")
    return (
        spread(df, key)
        .selectExpr("label", f"{bootstrap_hash(key, seed)} AS draw")
        .mapInArrow(
            count_draws,
            ", ".join(["label int, bag int", *(f"{c} bigint" for c in count_cols)]),
        )
        .groupBy("bag", "label")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in count_cols))
        .where("n_draws > 0")
        .selectExpr("*", "avg(n_draws) OVER (PARTITION BY bag) / n_draws AS weight")
    )

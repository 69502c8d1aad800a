"""Stratified train/test split with exact class quotas, without sorting or shuffling input rows."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.accidents import ROW_KEY
from crashlens.functions.hashing import DEFAULT_SEED, seeded_row_hash
from crashlens.operators.preparation import value_by_label_sql

TEST_FRACTION = Fraction(1, 5)
HOLDOUT = "holdout"
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class ClassQuotas:
    """Total and training row counts for each class."""

    sizes: Mapping[int, int]
    train: Mapping[int, int]

    @classmethod
    def of(
        cls,
        class_counts: Mapping[int, int],
        test_fraction: Fraction | float = TEST_FRACTION,
    ) -> ClassQuotas:
        """Allocate training rows to classes using the largest remainder method.

        The test set size is rounded up, and ties are broken by label.
        """
        total = sum(class_counts.values())
        train_size = total - math.ceil(Fraction(str(test_fraction)) * total)
        allocations = {
            label: divmod(train_size * count, total)
            for label, count in class_counts.items()
        }
        n_unallocated = train_size - sum(
            quotient for quotient, _ in allocations.values()
        )
        rounded_up_labels = sorted(
            allocations, key=lambda label: (-allocations[label][1], label)
        )[:n_unallocated]
        return cls(
            class_counts,
            {
                label: allocations[label][0] + (label in rounded_up_labels)
                for label in class_counts
            },
        )

    @property
    def test(self) -> dict[int, int]:
        return {label: count - self.train[label] for label, count in self.sizes.items()}

    @property
    def n_train(self) -> int:
        return sum(self.train.values())

    @property
    def n_test(self) -> int:
        return sum(self.test.values())

    @property
    def pos_rate(self) -> float | None:
        """The fraction of positive rows across the training and test sets combined."""
        return self.sizes.get(1, 0) / sum(self.sizes.values()) if self.sizes else None


@dataclass(frozen=True)
class HoldoutSplit:
    """A train/test split of ``rows`` defined by a hash cutoff per class.

    A row is in the training set if its seeded hash is at most the cutoff for its class. Both sets
    are plain filters on the input, so neither needs to be materialized.
    """

    rows: DataFrame
    quotas: ClassQuotas
    cutoffs: Mapping[int, int]
    seed: int = DEFAULT_SEED
    key: str = ROW_KEY
    purpose: str = HOLDOUT

    @property
    def in_train(self) -> str:
        hash_expr = seeded_row_hash(self.key, self.seed, self.purpose)
        return f"coalesce({hash_expr} <= {value_by_label_sql(self.cutoffs)}, false)"

    @property
    def train(self) -> DataFrame:
        return self.rows.where(self.in_train)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(f"NOT {self.in_train}")

    def tagged(self) -> DataFrame:
        """Return all rows with a ``split`` column set to ``train`` or ``test``."""
        return self.rows.selectExpr(
            "*", f"if({self.in_train}, 'train', 'test') AS split"
        )


def stratified_holdout(
    df: DataFrame,
    test_fraction: Fraction | float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    key_col: str = ROW_KEY,
    purpose: str = HOLDOUT,
) -> HoldoutSplit:
    """Split labelled rows, assigning the lowest hashes in each class to the training set.

    ``key_col`` must be unique. Each class's cutoff is found by histogram-based radix selection:
    every pass examines the next hash bits within the bucket that contains the quota boundary, so
    a trillion rows take four passes.
    """
    hashes_df = df.selectExpr(
        "label", f"{seeded_row_hash(key_col, seed, purpose)} AS draw"
    )
    shift = 64 - _BITS_PER_PASS
    histograms = _histograms(hashes_df, shift)
    quotas = ClassQuotas.of(
        {label: sum(n for _, n, _ in buckets) for label, buckets in histograms.items()},
        test_fraction,
    )

    cutoffs: dict[int, int] = {}
    remaining_quotas = dict(quotas.train)
    while True:
        boundary_buckets = {}
        for label, buckets in histograms.items():
            for bucket, n_rows, max_hash in buckets:
                if n_rows > remaining_quotas[label]:
                    if remaining_quotas[label]:
                        boundary_buckets[label] = bucket
                    break
                cutoffs[label] = max_hash
                remaining_quotas[label] -= n_rows
        if not boundary_buckets:
            return HoldoutSplit(df, quotas, cutoffs, seed, key_col, purpose)
        if shift == 0:
            raise ValueError(f"Cannot split exactly: {key_col} is not unique")
        boundary_df = hashes_df.where(
            f"shiftright(draw, {shift}) = {value_by_label_sql(boundary_buckets)}"
        )
        shift = max(0, shift - _BITS_PER_PASS)
        histograms = _histograms(boundary_df, shift)


def _histograms(
    hashes_df: DataFrame, shift: int
) -> dict[int, list[tuple[int, int, int]]]:
    """Return ``(bucket, row count, max hash)`` tuples for each label, sorted by bucket."""
    bucket_stats = (
        hashes_df.groupBy("label", F.expr(f"shiftright(draw, {shift}) AS bucket"))
        .agg(F.expr("count(*)"), F.expr("max(draw)"))
        .toArrow()
    )
    histograms: dict[int, list[tuple[int, int, int]]] = {}
    for label, *bucket in sorted(zip(*bucket_stats.to_pydict().values(), strict=True)):
        histograms.setdefault(label, []).append(tuple(bucket))
    return histograms

"""Category vocabulary fitted on training data, with one-hot, ordinal and target encodings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from crashlens.functions.literals import constant, literal, quoted
from crashlens.operators.categories import CategoryLookup, count_categories
from crashlens.operators.partitioning import is_small, materialize_summary
from crashlens.operators.running import with_running_sums

# Categories with fewer training rows than this are considered rare.
MIN_FREQUENT_ROWS = 40

# Prior serious rate used to smooth the target encoding. It has the weight of one row.
PRIOR_RATE = 0.5
SERIOUS_RATE = f"(n_serious + {literal(PRIOR_RATE)}) / (n_rows + 1)"

# Position and slot assigned to categories not seen in training.
UNSEEN_INDEX = -1


@dataclass(frozen=True)
class Vocabulary:
    """Lookup table for all categorical columns, with one row per ``feature`` and ``category``.

    ``position`` is a category's ordinal index within its feature, in lexicographic order. ``slot``
    is its one-hot index: frequent categories are numbered in the same order, and all rare ones
    share the next slot. Rare categories stay in the table because they activate that slot, whereas
    unseen ones do not. ``share_before`` and ``share_through`` are the cumulative fractions of
    training rows, excluding and including the category.
    """

    table: DataFrame
    n_categories: dict[str, int]
    n_slots: dict[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], min_rows: int = MIN_FREQUENT_ROWS
    ) -> Vocabulary:
        return cls.from_counts(cls.counts(df, columns), columns, min_rows)

    @staticmethod
    def counts(
        df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Count ``n_rows`` and ``n_serious`` per category, which is enough to fit a vocabulary."""
        return count_categories(df, columns, "count_if(label = 1) AS n_serious", by=by)

    @classmethod
    def from_counts(
        cls,
        counts_df: DataFrame,
        columns: Sequence[str],
        min_rows: int = MIN_FREQUENT_ROWS,
    ) -> Vocabulary:
        """Build a vocabulary from precomputed :meth:`counts`, which may cover extra columns."""
        counts_df = materialize_summary(counts_df)
        counts_df = counts_df.where(counts_df.feature.isin(*columns))
        if is_small(counts_df):
            # Use a single partition so that ranking the categories needs no shuffle.
            counts_df = counts_df.coalesce(1)
        ranked_df = with_running_sums(
            counts_df.selectExpr("*", f"n_rows < {min_rows} AS is_rare"),
            ["feature"],
            ["category"],
            {"seen": "1", "frequent": "int(NOT is_rare)", "covered": "n_rows"},
        )
        vocab_df = materialize_summary(
            ranked_df.selectExpr(
                *counts_df.columns,
                "is_rare",
                "int(seen - 1) AS position",
                "int(if(is_rare, frequent_total, frequent - 1)) AS slot",
                "(covered - n_rows) / covered_total AS share_before",
                "covered / covered_total AS share_through",
                "seen_total AS n_categories",
                "least(frequent_total + 1, seen_total) AS n_slots",
            )
        )
        feature_rows = vocab_df.where("position = 0").collect()
        zero_counts = dict.fromkeys(columns, 0)
        return cls(
            vocab_df.drop("n_categories", "n_slots"),
            zero_counts | {row.feature: row.n_categories for row in feature_rows},
            zero_counts | {row.feature: row.n_slots for row in feature_rows},
        )

    def restricted_to(self, columns: Sequence[str]) -> Vocabulary:
        """Return the vocabulary as if it had been fitted on only these columns."""
        return Vocabulary(
            self.table.where(
                f"feature IN ({', '.join(map(literal, [None, *columns]))})"
            ),
            {name: self.n_categories[name] for name in columns},
            {name: self.n_slots[name] for name in columns},
        )

    @property
    def columns(self) -> list[str]:
        return list(self.n_slots)

    @property
    def width(self) -> int:
        """The total number of one-hot slots across all columns."""
        return sum(self.n_slots.values())

    @property
    def overall_slot(self) -> str:
        """SQL expression over ``table`` for a category's index in the full one-hot vector."""
        offsets = dict(
            zip(
                self.columns, accumulate(self.n_slots.values(), initial=0), strict=False
            )
        )
        return f"{constant(offsets, 'map<string, int>')}[feature] + slot"

    def position_quantiles(self, n_bins: int) -> dict[str, np.ndarray]:
        """Return the bin edges that split each column's positions into at most ``n_bins`` bins.

        An edge is the last position in a bin; the final bin has none. A column with at most
        ``n_bins`` categories gets one bin per category; otherwise the bins are equal-frequency.
        """
        cardinalities = constant(self.n_categories, "map<string, bigint>")
        is_bin_edge = (
            f"floor(share_before * {n_bins}) < floor(share_through * {n_bins})"
        )
        edges_df = self.table.where(
            f"{cardinalities}[feature] <= {n_bins} OR {is_bin_edge}"
        )
        edges = (
            edges_df.where("share_through < 1")
            .selectExpr("feature", "position")
            .collect()
        )
        return {
            name: np.sort(
                [float(position) for feature, position in edges if feature == name]
            )
            for name in self.columns
        }

    def lookup(self, expr: str) -> CategoryLookup:
        return CategoryLookup(
            self.table.selectExpr("feature", "category", f"{expr} AS value")
        )

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add ``slots``: each column's active index in the full one-hot vector, or -1 if unseen."""
        joined_df, slot_exprs = self.lookup(self.overall_slot).attach(df, self.columns)
        slots_sql = ", ".join(
            f"coalesce({slot}, {UNSEEN_INDEX})" for slot in slot_exprs.values()
        )
        return joined_df.selectExpr(
            *map(quoted, df.columns), f"cast(array({slots_sql}) AS array<int>) AS slots"
        )

    def ordinal(self, df: DataFrame) -> DataFrame:
        """Replace each code with its ordinal position, or -1 if it was not seen in training."""
        return self.lookup("position").replace(df, self.columns, str(UNSEEN_INDEX))

    def target_rates(self, df: DataFrame) -> DataFrame:
        """Replace each code with its smoothed serious rate over the full training set.

        Use this for scoring only. On training data it would leak each row's own label; use
        ``OrderedTargetEncoder`` there instead.
        """
        return self.lookup(SERIOUS_RATE).replace(df, self.columns, literal(PRIOR_RATE))

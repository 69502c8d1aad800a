"""Preprocessing state fitted on a training set, and the design matrices built from it."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from crashlens.accidents import ALL_FEATURES, FeatureSet
from crashlens.features.numeric import NumericStats, fit_numerics
from crashlens.features.vocabulary import (
    MIN_FREQUENT_ROWS,
    PRIOR_RATE,
    SERIOUS_RATE,
    UNSEEN_INDEX,
    Vocabulary,
)
from crashlens.functions.cleaning import finite
from crashlens.functions.literals import constant, literal, quoted
from crashlens.operators.preparation import class_sizes
from crashlens.session import run_concurrently


@dataclass(frozen=True)
class TrainingProfile:
    """Vocabulary, numeric statistics and class sizes of a training set.

    Columns are profiled independently, so all models trained on the same rows can share a profile,
    regardless of their features and encoding. The input may be raw or already prepared.
    """

    vocabulary: Vocabulary
    numerics: dict[str, NumericStats]
    class_sizes: dict[int, int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: FeatureSet = ALL_FEATURES,
        min_rows: int = MIN_FREQUENT_ROWS,
        counts: DataFrame | None = None,
    ) -> TrainingProfile:
        """Fit a profile. Optional ``counts`` saves a scan; it must be ``Vocabulary.counts`` of df."""
        available = features.among(df.columns)
        if counts is None:
            counts = Vocabulary.counts(df, available.categorical)
        fit_tasks = [
            lambda: Vocabulary.from_counts(counts, available.categorical, min_rows),
            lambda: fit_numerics(df, available.numeric),
            lambda: class_sizes(df),
        ]
        return cls(*run_concurrently(df.sparkSession, fit_tasks))

    @property
    def features(self) -> FeatureSet:
        """The features present in the training data, excluding numerics with no finite values."""
        return FeatureSet(tuple(self.vocabulary.columns), tuple(self.numerics))

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes.values())

    def restricted_to(self, features: FeatureSet) -> TrainingProfile:
        """Return the profile as if it had been fitted on only these features, in their order."""
        selected = features.among(self.features.columns)
        return TrainingProfile(
            self.vocabulary.restricted_to(selected.categorical),
            {name: self.numerics[name] for name in selected.numeric},
            self.class_sizes,
        )

    def linear_design(self, df: DataFrame) -> DataFrame:
        """Add ``slots`` (one-hot indices) and ``numbers`` (imputed, standardized numerics)."""
        # Pass the statistics as data instead of inlining them, so every split reuses the same
        # compiled projection.
        stats_sql = constant(
            [asdict(stats) for stats in self.numerics.values()],
            "array<struct<fill: double, center: double, spread: double>>",
        )
        scaled_sql = f"""zip_with(array({", ".join(map(finite, self.numerics))}), {stats_sql},
            (value, stats) -> (coalesce(value, stats.fill) - stats.center) / stats.spread)"""
        return self.vocabulary.one_hot(df).selectExpr("*", f"{scaled_sql} AS numbers")

    def linear_entries(self, df: DataFrame, key: str) -> DataFrame:
        """Return the linear design as sparse ``(key, slot, amount)`` entries, numerics last."""
        n_categorical = len(self.vocabulary.columns)
        width = self.vocabulary.width
        numeric_slots = ", ".join(str(width + i) for i in range(len(self.numerics)))
        return (
            self.linear_design(df)
            .selectExpr(
                key, "numbers", f"concat(slots, array({numeric_slots})) AS slots"
            )
            .selectExpr(key, "numbers", "posexplode_outer(slots) AS (place, slot)")
            .where(f"slot != {UNSEEN_INDEX}")
            .selectExpr(
                key,
                "slot",
                f"coalesce(get(numbers, place - {n_categorical}), 1d) AS amount",
            )
        )

    def tree_design(self, df: DataFrame) -> DataFrame:
        """Add ``features``: ordinal-encoded categories, then imputed but unscaled numerics."""
        numeric_exprs = [stats.imputed(name) for name, stats in self.numerics.items()]
        return self._dense_design(df, "position", UNSEEN_INDEX, numeric_exprs)

    def rate_design(self, df: DataFrame) -> DataFrame:
        """Add ``features``: target-encoded categories, then numerics without imputation."""
        return self._dense_design(
            df, SERIOUS_RATE, PRIOR_RATE, list(map(finite, self.numerics))
        )

    def _dense_design(
        self, df: DataFrame, value_expr: str, default: float, numeric_exprs: list[str]
    ) -> DataFrame:
        joined_df, encoded = self.vocabulary.lookup(value_expr).attach(
            df, self.vocabulary.columns
        )
        exprs = [
            *(f"coalesce({e}, {literal(default)})" for e in encoded.values()),
            *numeric_exprs,
        ]
        return joined_df.selectExpr(
            *map(quoted, df.columns),
            f"array({', '.join(f'double({expr})' for expr in exprs)}) AS features",
        )

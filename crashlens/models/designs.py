"""Design matrices for a training set, each built once and shared by all models fitted on it."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from threading import RLock

import numpy as np
from pyspark.sql import DataFrame

from crashlens.accidents import FeatureSet
from crashlens.features.numeric import fit_quantiles
from crashlens.features.profile import TrainingProfile
from crashlens.models.binning import Edges, bin_features
from crashlens.models.linear_passes import CoefficientLayout
from crashlens.models.passes import PACKED_SCHEMA
from crashlens.operators.partitioning import materialize, spread

# Every task holds one coefficient vector in memory (128 MB at this width).
MAX_LINEAR_WIDTH = 2**24

# Below this many rows, task startup overhead exceeds the cost of the pass itself.
MIN_TASK_ROWS = 20_000


def _memoize[Build: Callable](build: Build) -> Build:
    @wraps(build)
    def wrapper(designs: DesignMatrices, *args):
        with designs.lock:
            if (build, args) not in designs.built:
                designs.built[build, args] = build(designs, *args)
            return designs.built[build, args]

    return wrapper


class DesignMatrices:
    """Memoised encodings of labelled ``rows``, based on a ``profile`` fitted for ``features``."""

    def __init__(
        self, rows: DataFrame, features: FeatureSet, counts: DataFrame | None = None
    ) -> None:
        self.rows = rows
        self.profile = TrainingProfile.fit(rows, features, counts=counts)
        self.built: dict[tuple, object] = {}
        self.lock = RLock()
        if not self.profile.n_rows:
            raise ValueError("There are no labelled rows to train on")

    @_memoize
    def one_hot(self, features: FeatureSet) -> tuple[CoefficientLayout, DataFrame]:
        """Return the coefficient layout and linear design matrix, materialised as packed blocks."""
        profile = self.profile.restricted_to(features)
        layout = CoefficientLayout.of(profile.vocabulary.n_slots, len(profile.numerics))
        if layout.width > MAX_LINEAR_WIDTH:
            raise ValueError(
                f"{layout.width} coefficients are too many; pool more categories"
            )
        encoded_df = profile.linear_design(self._spread(profile)).select(
            "label", "slots", "numbers"
        )
        return layout, materialize(encoded_df.mapInArrow(layout.pack, PACKED_SCHEMA))

    @_memoize
    def ordinal_bins(
        self, features: FeatureSet, n_bins: int, key: str
    ) -> tuple[Edges, DataFrame]:
        """Return bin edges and the tree design matrix, materialised as ``key``, ``label``, ``bins``.

        A categorical column gets one bin per category if its cardinality allows. All other columns
        use equal-frequency bins.
        """
        profile = self.profile.restricted_to(features)
        category_edges = profile.vocabulary.position_quantiles(n_bins)
        edges = (
            *category_edges.values(),
            *self.numeric_edges(profile.features.numeric, n_bins),
        )
        encoded_df = profile.tree_design(self._spread(profile, key))
        return edges, materialize(encoded_df.select(key, "label", bin_features(edges)))

    @_memoize
    def numeric_edges(self, columns: tuple[str, ...], n_bins: int) -> list[np.ndarray]:
        return fit_quantiles(self.rows, columns, n_bins)

    def _spread(self, profile: TrainingProfile, *extra_cols: str) -> DataFrame:
        columns = dict.fromkeys([*extra_cols, "label", *profile.features.columns])
        return spread(
            self.rows.select(*columns), most_tasks=profile.n_rows // MIN_TASK_ROWS + 1
        )

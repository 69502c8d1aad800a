"""Gradient-boosted classifiers: one on ordinal codes with early stopping, one on raw categories."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.features.profile import TrainingProfile
from crashlens.features.target_rates import OrderedTargetEncoder
from crashlens.functions.cleaning import finite
from crashlens.functions.hashing import seeded_row_hash
from crashlens.models.base import TreeClassifier, predict_from_margin
from crashlens.models.binning import MAX_BINS, Edges, to_bin_matrix, to_bins
from crashlens.models.boosting_passes import Booster, Ensemble, pack_block
from crashlens.models.designs import DesignMatrices
from crashlens.models.passes import PACKED_SCHEMA, to_weight_array, serialize_block
from crashlens.models.tree_shapes import BestFirstTrees, SymmetricTrees
from crashlens.operators.blocks import (
    block_id_sql,
    repartition_by_block,
    get_balanced_block_count,
)
from crashlens.operators.partitioning import spread
from crashlens.operators.preparation import balanced_weights, max_scaled_weights
from crashlens.operators.split import stratified_holdout
from crashlens.persistence import PersistableModel
from crashlens.sources.tables import create_local_table

# A block is at most about 10 MB, and one pass over it costs less than the task startup overhead.
BLOCK_ROWS = 262_144

# Target rates for the earliest rows are noisy and span many bins. Packing those rows into a
# separate block makes feature bundling more effective for the rest.
UNSETTLED_ROWS = 8_192


@dataclass(eq=False)
class BoostedTreesClassifier(TreeClassifier):
    """Boosted best-first trees on ordinal-encoded features, with early stopping on validation loss.

    ``block_rows`` caps the rows that a task aggregates at a time. It does not affect the model.
    """

    max_trees: int = 350
    rate: float = 0.06
    max_depth: int = 12
    max_leaves: int = 31
    min_leaf_rows: int = 20
    l2: float = 0.05
    validation_share: float = 0.1
    patience: int = 10
    block_rows: int = BLOCK_ROWS

    def _fit(self, df: DataFrame) -> BoostedModel:
        designs = self.designs_of(df)
        profile, (edges, encoded_df) = designs.profile, self.encode(designs)
        encoded_df, class_counts = self.within_bound(encoded_df, profile.class_sizes)
        fraction = self.validation_share
        split = stratified_holdout(
            encoded_df, fraction, self.seed, self.key, purpose="validation"
        )
        weights = to_weight_array(balanced_weights(split.quotas.train))

        def pack(block: pa.Table) -> pa.Table:
            label, is_validation = (
                block[name].to_numpy() for name in ("label", "validates")
            )
            return pack_block(to_bin_matrix(block["bins"]).T, label, is_validation)

        n_blocks = get_balanced_block_count(
            df, sum(class_counts.values()), self.block_rows
        )
        assigned_df = encoded_df.selectExpr(
            "label",
            "bins",
            f"NOT {split.in_train} AS validates",
            f"{block_id_sql(seeded_row_hash(self.key, self.seed, 'blocks'), n_blocks)} AS block_no",
        )
        blocks = (
            repartition_by_block(assigned_df, n_blocks)
            .groupBy("block_no")
            .applyInArrow(pack, PACKED_SCHEMA)
        )
        grower = BestFirstTrees(self.max_depth, self.max_leaves, self.min_leaf_rows)
        booster = Booster(
            grower, edges, self.max_trees, self.rate, self.l2, self.patience
        )
        fit_result = booster.fit(blocks, weights)
        return BoostedModel(
            profile.restricted_to(self.features), "ordinal", *fit_result
        )


@dataclass(eq=False)
class CategoricalBoostingClassifier(TreeClassifier):
    """Boosted symmetric trees on unordered categoricals and numerics. Missing numerics sort lowest.

    Each category is target-encoded as its serious-outcome rate. Training uses only preceding rows
    to avoid target leakage, while scoring uses all training rows. Rates are discretised into
    ``rate_bins`` equal-width bins. ``block_rows`` caps the rows that a task aggregates at a time
    and does not affect the model.
    """

    n_trees: int = 600
    rate: float = 0.07
    depth: int = 8
    l2: float = 3.0
    rate_bins: int = 32
    block_rows: int = BLOCK_ROWS

    def encode(self, designs: DesignMatrices) -> tuple[Edges, DataFrame]:
        if not 2 <= self.rate_bins <= MAX_BINS:
            raise ValueError(f"rate_bins must be from 2 to {MAX_BINS}")
        features = self.features.among(designs.profile.features.columns)
        rate_edges = [np.arange(1, self.rate_bins) / self.rate_bins] * len(
            features.categorical
        )
        numeric_edges = designs.numeric_edges(features.numeric, self.max_bins)
        numeric_exprs = (f"{finite(name)} AS {name}" for name in features.numeric)
        return (
            (
                *rate_edges,
                *(np.append(-np.inf, upper_bounds) for upper_bounds in numeric_edges),
            ),
            designs.rows.selectExpr(
                self.key, "label", *features.categorical, *numeric_exprs
            ),
        )

    def _fit(self, df: DataFrame) -> BoostedModel:
        designs = self.designs_of(df)
        profile, (edges, df) = designs.profile.restricted_to(
            self.features
        ), self.encode(designs)
        df, class_counts = self.within_bound(df, profile.class_sizes)
        features = profile.features
        weights = to_weight_array(max_scaled_weights(class_counts))

        def pack(block: pa.Table) -> pa.Table:
            bins = to_bins(block.select(features.columns), edges)
            label = block["label"].to_numpy()
            should_split = (
                block["block_no"][0].as_py() == 0 and len(label) > 8 * UNSETTLED_ROWS
            )
            offsets = [UNSETTLED_ROWS] if should_split else []
            chunks = zip(
                np.split(bins, offsets, axis=1), np.split(label, offsets), strict=True
            )
            return pa.concat_tables(
                pack_block(x, y, np.zeros_like(y)) for x, y in chunks
            )

        n_blocks = get_balanced_block_count(
            df, sum(class_counts.values()), self.block_rows
        )
        encoder = OrderedTargetEncoder(features.categorical, self.seed, self.key)
        blocks = encoder.map_stretches(df, n_blocks, pack, PACKED_SCHEMA)
        booster = Booster(
            SymmetricTrees(self.depth), edges, self.n_trees, self.rate, self.l2
        )
        return BoostedModel(profile, "rates", *booster.fit(blocks, weights))


@dataclass(eq=False, repr=False)
class BoostedModel(PersistableModel):
    """A fitted boosting model whose ensemble size is bounded by the hyperparameters.

    ``encoding`` is either ``ordinal`` or ``rates``.
    """

    profile: TrainingProfile
    encoding: str
    ensemble: Ensemble
    losses: np.ndarray

    def _transform(self, df: DataFrame) -> DataFrame:
        ensemble = self.ensemble

        @F.arrow_udf("double")
        def predict_margin(features: pa.Array) -> pa.Array:
            return ensemble.margins(features)

        encode = (
            self.profile.rate_design
            if self.encoding == "rates"
            else self.profile.tree_design
        )
        scored_df = encode(spread(df)).withColumn("margin", predict_margin("features"))
        return predict_from_margin(scored_df.drop("features"))

    def loss_trace(self) -> DataFrame:
        """Return the class-balanced mean log loss before boosting (round 0) and after each tree."""
        last_round = len(self.losses) - 1
        return create_local_table(
            self.profile.vocabulary.table.sparkSession,
            [
                (i, *losses, i == last_round)
                for i, losses in enumerate(self.losses.tolist())
            ],
            "round_no int, fit_loss double, validation_loss double, is_last boolean",
        )

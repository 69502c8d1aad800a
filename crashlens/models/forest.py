"""Random forest of independent deep trees, each trained on a class-balanced bootstrap sample."""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.features.profile import TrainingProfile
from crashlens.models.base import TreeClassifier
from crashlens.models.binning import Edges, to_bin_matrix, to_bins
from crashlens.models.bootstrap import N_BAGS, compute_bag_weights, bootstrap_hash
from crashlens.models.forest_levels import (
    MAX_BLOCK_ROWS,
    MAX_DEPTH,
    LevelwiseTreeBuilder,
)
from crashlens.models.passes import PACKED_SCHEMA, Block, serialize_block
from crashlens.models.tree_nodes import NODE_DTYPE, predict_leaf_indices
from crashlens.operators.blocks import (
    BLOCK_ROWS,
    MIN_BLOCKS,
    block_id_sql,
    repartition_by_block,
)
from crashlens.operators.partitioning import (
    materialize,
    get_small_table_threshold,
    spread,
)
from crashlens.persistence import PersistableModel

BLOCKS_PER_SHARD = 2

# A node's rows are never shuffled to a single task while they exceed this fraction of the table.
SMALL_NODE_SHARE = 1 / 8

# Trees are broadcast in batches of about this multiple of the small-table threshold.
BROADCAST_FACTOR = 8


@dataclass(eq=False)
class ForestClassifier(TreeClassifier):
    """Random forest where each tree has its own bootstrap, class weights and candidate features.

    ``n_candidates`` defaults to the square root of the number of features, rounded down.
    ``block_rows`` limits the rows a task aggregates and does not affect the fitted model.
    """

    n_trees: int = N_BAGS
    max_depth: int = 20
    min_leaf_rows: int = 2
    n_candidates: int | None = None
    block_rows: int = BLOCK_ROWS

    def levels(
        self,
        class_weights: np.ndarray,
        n_features: int,
        n_blocks: int = 1,
        n_rows: int = 0,
    ) -> LevelwiseTreeBuilder:
        if not 1 <= self.max_depth <= MAX_DEPTH or self.block_rows > MAX_BLOCK_ROWS:
            raise ValueError(
                f"Depth is from 1 to {MAX_DEPTH}, and a block {MAX_BLOCK_ROWS} rows"
            )
        return LevelwiseTreeBuilder(
            class_weights=class_weights,
            n_features=n_features,
            n_candidates=min(n_features, self.n_candidates or math.isqrt(n_features)),
            max_depth=self.max_depth,
            min_leaf_rows=self.min_leaf_rows,
            seed=self.seed,
            n_shards=math.ceil(n_blocks / BLOCKS_PER_SHARD),
            small_rows=min(MAX_BLOCK_ROWS, int(n_rows * SMALL_NODE_SHARE)),
        )

    def _fit(self, rows: DataFrame) -> ForestModel:
        designs = self.designs_of(rows)
        profile, (edges, rows) = designs.profile.restricted_to(
            self.features
        ), self.encode(designs)
        rows, class_sizes = self.within_bound(rows, profile.class_sizes)
        class_weights = np.zeros((self.n_trees, 2))
        for weight_row in compute_bag_weights(
            rows, self.n_trees, self.seed, self.key
        ).collect():
            class_weights[weight_row.bag, weight_row.label] = weight_row.weight

        n_rows = sum(class_sizes.values())
        n_blocks = max(MIN_BLOCKS, math.ceil(n_rows / self.block_rows))
        hash_sql = bootstrap_hash(self.key, self.seed)
        keyed_df = rows.selectExpr(
            "*",
            f"{hash_sql} AS draw",
            f"{block_id_sql(hash_sql, n_blocks)} AS block_no",
        )
        blocks_df = (
            repartition_by_block(keyed_df, n_blocks)
            .groupBy("block_no")
            .applyInArrow(_pack_block, PACKED_SCHEMA)
        )
        trees_rdd = self.levels(class_weights, len(edges), n_blocks, n_rows).grow(
            blocks_df.rdd.map(lambda row: pickle.loads(row[0])), n_blocks, n_rows
        )
        trees_df = materialize(
            rows.sparkSession.createDataFrame(trees_rdd, "tree int, nodes binary")
        )
        tree_bytes = [
            size
            for _, size in sorted(trees_df.select("tree", F.length("nodes")).collect())
        ]
        return ForestModel(profile, edges, trees_df, np.array(tree_bytes))


def _pack_block(rows: pa.Table) -> pa.Table:
    labels = rows["label"].to_numpy().astype(np.uint8)
    row_hashes = rows["draw"].to_numpy()
    block = Block(bins=to_bin_matrix(rows["bins"]), label=labels, draws=row_hashes)
    return serialize_block((rows["block_no"][0].as_py(), block))


@dataclass(eq=False, repr=False)
class ForestModel(PersistableModel):
    """Fitted random forest.

    ``trees`` is a DataFrame of ``tree`` and ``nodes`` because its size grows with the data.
    Scoring broadcasts the trees in size-bounded batches. Input rows need no key, and their scores
    do not depend on the number of batches.
    """

    profile: TrainingProfile
    edges: Edges
    trees: DataFrame
    tree_bytes: np.ndarray

    def _transform(self, rows: DataFrame) -> DataFrame:
        n_trees = len(self.tree_bytes)
        batch_bytes = max(1, BROADCAST_FACTOR * get_small_table_threshold(rows))
        _, batch_starts = np.unique(
            self.tree_bytes.cumsum() // batch_bytes, return_index=True
        )
        votes_df = self.profile.tree_design(spread(rows)).withColumn(
            "votes", F.lit(0.0)
        )
        for start, stop in pairwise([*batch_starts.tolist(), n_trees]):
            tree_batch = self.trees.where(
                F.col("tree").between(start, stop - 1)
            ).toArrow()
            broadcast_trees = rows.sparkSession.sparkContext.broadcast(
                tree_batch.sort_by("tree")["nodes"].to_pylist()
            )
            votes_df = votes_df.withColumn(
                "votes", _accumulate_votes(broadcast_trees, self.edges)
            )
            if stop < n_trees:
                votes_df = materialize(votes_df)
                broadcast_trees.unpersist()
        scored_df = votes_df.selectExpr(
            "* EXCEPT (votes, features)", f"votes / {n_trees} AS probability"
        )
        return scored_df.selectExpr("*", "int(probability > 0.5d) AS prediction")


def _accumulate_votes(broadcast_trees: Broadcast, edges: Edges) -> Column:
    @F.arrow_udf("double")
    def add_votes(features: pa.Array, previous_votes: pa.Array) -> pa.Array:
        bins = to_bins(features, edges).T.copy()
        votes = previous_votes.to_numpy().copy()
        for tree in broadcast_trees.value:
            nodes = np.frombuffer(tree, NODE_DTYPE)
            votes += nodes["value"][predict_leaf_indices(nodes, bins)]
        return pa.array(votes)

    return add_votes("features", "votes")

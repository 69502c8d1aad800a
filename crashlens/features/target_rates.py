"""Ordered target encoding: encode training rows by category serious rate without target leakage.

Rows are put in a seeded random order, and each is encoded using only the labels of preceding rows
(Prokhorenkova et al., NeurIPS 2018).

A window per column would shuffle the table once per column, and a binary column would put half of
it in a single task. Instead, the ordering is split into equal-sized chunks (``n_stretches`` of
them), which avoids skew from the category distribution. Spark computes each category's cumulative
counts before each chunk, and one task continues those counts through its chunk for all columns at
once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crashlens.accidents import ROW_KEY
from crashlens.features.vocabulary import PRIOR_RATE
from crashlens.functions.cleaning import category
from crashlens.functions.hashing import DEFAULT_SEED, seeded_row_hash
from crashlens.operators.blocks import (
    get_block_count,
    block_id_sql,
    repartition_by_block,
)
from crashlens.operators.categories import are_integer_columns, count_codes
from crashlens.operators.running import with_running_sums

# Up to this many chunks, any task can partially aggregate its counts for all chunks in memory.
MAX_UNSORTED_CHUNKS = 64


@dataclass(frozen=True)
class OrderedTargetEncoder:
    columns: Sequence[str]
    seed: int = DEFAULT_SEED
    key: str = ROW_KEY

    def transform(self, df: DataFrame, n_stretches: int | None = None) -> DataFrame:
        """Add ``order_key`` and replace each code with its smoothed rate over preceding rows."""
        dtypes = (
            dict(df.dtypes)
            | dict.fromkeys(self.columns, "double")
            | {"order_key": "bigint"}
        )
        return self.map_stretches(
            df,
            n_stretches or get_block_count(df.count()),
            lambda chunk: chunk.drop_columns("block_no"),
            ", ".join(f"{name} {sql_type}" for name, sql_type in dtypes.items()),
        )

    def map_stretches(
        self,
        df: DataFrame,
        n_stretches: int,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each encoded chunk. The ``block_no`` column holds the chunk's index."""
        string_cols = () if are_integer_columns(df, self.columns) else self.columns
        order_key = seeded_row_hash(self.key, self.seed, "target order")
        keyed_df = df.selectExpr(
            *(
                f"{category(name)} AS {name}" if name in string_cols else name
                for name in df.columns
            ),
            f"{order_key} AS order_key",
            f"{block_id_sql(order_key, n_stretches)} AS block_no",
        )
        partitioned_df = repartition_by_block(keyed_df, n_stretches)
        counts_df = count_codes(
            keyed_df if n_stretches <= MAX_UNSORTED_CHUNKS else partitioned_df,
            self.columns,
            "count_if(label = 1) AS n_serious",
            by=["block_no"],
        )
        sums = {"seen": "n_rows", "serious": "n_serious"}
        offsets_df = with_running_sums(
            counts_df, ["feature", "code"], ["block_no"], sums
        ).selectExpr(
            "block_no AS block_no",
            "feature",
            "code",
            "seen - n_rows AS n_rows",
            "serious - n_serious AS n_serious",
        )
        return (
            partitioned_df.groupBy("block_no")
            .cogroup(repartition_by_block(offsets_df, n_stretches).groupBy("block_no"))
            .applyInArrow(
                lambda chunk, offsets: func(self._encode(chunk, offsets)), schema
            )
        )

    def _encode(self, chunk: pa.Table, offsets: pa.Table) -> pa.Table:
        chunk = chunk.sort_by([("order_key", "ascending"), (self.key, "ascending")])
        labels = chunk["label"].to_numpy()
        for name in self.columns:
            col_offsets = offsets.filter(pc.equal(offsets["feature"], name))
            codes = pc.index_in(chunk[name], col_offsets["code"]).to_numpy()
            order = np.argsort(
                codes.astype(np.min_scalar_type(col_offsets.num_rows)), kind="stable"
            )
            n_seen, n_serious = (
                _exclusive_cumsum_by_code(
                    values, codes, order, col_offsets[count_col].to_numpy()
                )
                for values, count_col in (
                    (np.ones_like(labels), "n_rows"),
                    (labels, "n_serious"),
                )
            )
            rates = pa.array((n_serious + PRIOR_RATE) / (n_seen + 1))
            chunk = chunk.set_column(chunk.schema.get_field_index(name), name, rates)
        return chunk


def _exclusive_cumsum_by_code(
    values: np.ndarray, codes: np.ndarray, order: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """For each row, return its code's offset plus the sum of preceding values with that code."""
    running_sum = np.empty(len(values))
    running_sum[order] = values[order].cumsum()
    code_totals = np.bincount(codes, values, len(offsets))
    return running_sum - values + (offsets + code_totals - code_totals.cumsum())[codes]

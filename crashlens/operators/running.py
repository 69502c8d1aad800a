"""Running sums and row numbers that scale to large or skewed groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.literals import quoted
from crashlens.operators.partitioning import is_small, materialize


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Add a running sum ``<name>`` and a group total ``<name>_total`` for each named expression.

    ``order_by`` lists ascending sort expressions that must uniquely order the rows of a group.
    Running sums include the current row. If ``keys`` is empty, all rows form one group.

    A plain window sorts each group in a single task, so it is only used for small, grouped
    inputs. Otherwise the rows are range-partitioned by ``(keys, order_by)``, summed within each
    partition, and offset by the group's sums from the other partitions.
    """
    if keys and is_small(df):
        return df.selectExpr("*", *_window_sums_sql(keys, order_by, sum_exprs))

    # Range boundaries are sampled, so checkpoint to ensure both reads see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*map(F.expr, [*keys, *order_by])).selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            f"struct({', '.join(keys) or 0}) AS range_group",
        )
    )
    partition_keys = ["range_no", "range_group"]
    adjusted_sum_exprs = [
        f"{column} + coalesce({column}_elsewhere, 0) AS {column}"
        for name in sum_exprs
        for column in (name, f"{name}_total")
    ]
    return (
        partitioned_df.repartitionById(
            max(1, partitioned_df.rdd.getNumPartitions()), "range_no"
        )
        .selectExpr("*", *_window_sums_sql(partition_keys, order_by, sum_exprs))
        .join(
            F.broadcast(_compute_partition_offsets(partitioned_df, sum_exprs)),
            partition_keys,
            "left",
        )
        .selectExpr(*map(quoted, df.columns), *adjusted_sum_exprs)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered_df = with_running_sums(df, keys, order_by, {output_col: "1"})
    return numbered_df.selectExpr(
        *map(quoted, df.columns), f"int({output_col}) AS {output_col}"
    )


def _window_sums_sql(
    keys: Sequence[str], order_by: Sequence[str], sum_exprs: Mapping[str, str]
) -> list[str]:
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} ROWS BETWEEN"
    )
    frame_ends = {"": "CURRENT ROW", "_total": "UNBOUNDED FOLLOWING"}
    return [
        f"sum({expr}) OVER ({window_spec} UNBOUNDED PRECEDING AND {frame_end}) AS {name}{suffix}"
        for name, expr in sum_exprs.items()
        for suffix, frame_end in frame_ends.items()
    ]


def _compute_partition_offsets(
    partitioned_df: DataFrame, sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute each group's sums over preceding partitions and over all other partitions.

    Only the first and last group of a range partition can cross a partition boundary, so the
    result has at most two rows per partition.
    """
    subtotal_cols = {name: f"{name}_own" for name in sum_exprs}
    return (
        partitioned_df.groupBy("range_no", "range_group")
        .agg(
            *(
                F.expr(f"coalesce(sum({sum_exprs[name]}), 0) AS {subtotal_cols[name]}")
                for name in sum_exprs
            )
        )
        .selectExpr(
            "*",
            *_window_sums_sql(
                ["range_group"], ["range_no"], {**subtotal_cols, "ranges": "1"}
            ),
        )
        .where("ranges_total > 1")
        .selectExpr(
            "range_no",
            "range_group",
            *(
                f"{column} - {subtotal_cols[name]} AS {column}_elsewhere"
                for name in sum_exprs
                for column in (name, f"{name}_total")
            ),
        )
    )

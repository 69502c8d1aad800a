"""Join a large, possibly skewed fact table to a lookup table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.literals import quoted
from crashlens.operators.partitioning import (
    is_small,
    materialize,
    get_small_table_threshold,
)

ROWS_PER_TASK = 2_000_000
SALT_BUCKETS_PER_TASK = 4
MIN_SALT_BUCKET_ROWS = 100
MAX_HOT_KEYS = 100_000

# Measured sizes are uncompressed, so they get a higher threshold than file sizes.
COMPRESSION_RATIO = 4


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts_df`` to ``lookup_df`` with an inner, left, semi or anti join.

    Broadcasts ``lookup_df`` if it is small enough, which avoids shuffling ``facts_df``. Otherwise
    falls back to :func:`salted_join`.
    """
    lookup_df, can_broadcast = _check_broadcastable(lookup_df)
    if can_broadcast:
        return facts_df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(facts_df, lookup_df, keys, how, salt_by=salt_by)


def prefilter_by_keys(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop unmatched facts with a broadcast semi join; keep all if the keys cannot be broadcast."""
    lookup_df, can_broadcast = _check_broadcastable(lookup_df.select(*keys))
    return (
        facts_df.join(F.broadcast(lookup_df), list(keys), "semi")
        if can_broadcast
        else facts_df
    )


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Shuffle join, salted so no key (even null) sends much over ``rows_per_task`` to one task."""
    facts_df, lookup_df = salt_hot_keys(
        facts_df, lookup_df, keys, rows_per_task, salt_by
    )
    return facts_df.join(lookup_df, [*keys, "salt"], how).drop("salt")


def salt_hot_keys(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int,
    salt_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides that splits each hot key into evenly sized buckets.

    Rows of ``lookup_df`` are replicated for every bucket. The bucket size is a fraction of the
    average partition size, capped at ``rows_per_task``; but it is at least 1/``MAX_HOT_KEYS`` of
    all facts, which bounds the broadcast list of hot keys. A fact's salt is a hash of its
    ``salt_by`` columns (all by default), so it is deterministic across task retries.
    """
    n_facts = facts_df.count()
    n_buckets = SALT_BUCKETS_PER_TASK * int(
        facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_rows = max(
        MIN_SALT_BUCKET_ROWS,
        math.ceil(n_facts / MAX_HOT_KEYS),
        min(rows_per_task, n_facts // n_buckets),
    )
    join_key = f"struct({', '.join(map(quoted, keys))})"
    hot_keys_df = materialize(
        facts_df.groupBy(*map(quoted, keys))
        .agg(F.expr(f"int(ceil(count(*) / {bucket_rows})) AS pieces"))
        .where("pieces > 1")
        .selectExpr(f"{join_key} AS hot_key", "pieces")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys_df), F.expr(f"{join_key} = hot_key"), "left"
        )
        return joined_df.selectExpr(*map(quoted, df.columns), f"{salt_expr} AS salt")

    row_hash = f"hash({', '.join(map(quoted, salt_by or facts_df.columns))})"
    return (
        add_salt(facts_df, f"if(pieces IS NULL, 0, pmod({row_hash}, pieces))"),
        add_salt(lookup_df, "explode(sequence(0, coalesce(pieces, 1) - 1))"),
    )


def _check_broadcastable(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``df`` and whether it can be broadcast.

    Unless its input files are small, ``df`` is materialized to measure its size.
    """
    if is_small(df):
        return df, True
    df = materialize(df)
    row_bytes = f"octet_length(string(struct(*))) + {8 * len(df.columns)}"
    n_bytes = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return df, n_bytes < COMPRESSION_RATIO * get_small_table_threshold(df)

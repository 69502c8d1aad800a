"""Shared helpers for corpus operators: word counting, checkpointing, joins and row filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.literals import quoted
from crashlens.operators.joins import salted_join
from crashlens.operators.partitioning import is_small, get_small_table_threshold
from crashlens.sources.tables import write_table
from crashlens.storage import generate_temp_path

WHITESPACE_CHARS = "\x20\x09\x0a\x0b\x0c\x0d"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Estimated size of a narrow row in the hash table of a broadcast join.
BROADCAST_ROW_BYTES = 160


def string_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def checkpoint_to_storage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and read it back.

    This truncates the lineage, survives executor loss, and gives later joins accurate size
    statistics.
    """
    return write_table(df, generate_temp_path(df.sparkSession, name))


def look_up(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join on possibly skewed keys, broadcasting ``lookup_df`` if small and salting otherwise.

    Parquet compresses ids so well that small files can hold millions of rows, so the row count is
    also checked before broadcasting.
    """
    if is_small(
        lookup_df
    ) and lookup_df.count() * BROADCAST_ROW_BYTES < get_small_table_threshold(
        lookup_df
    ):
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(fact_df, lookup_df, keys, how, salt_by=salt_by)


def carried(columns: Sequence[str]) -> Column:
    """Pack passthrough columns into a struct so their names cannot collide with an operator's."""
    return F.struct(*map(quoted, columns)).alias("carried")


def row_key() -> Column:
    """Build a key that distinguishes texts even when ``doc_id`` is null or not unique."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``decisions``.

    ``decisions`` has one (``row_key``, ``kept``) row per input row. Only the keys of dropped rows
    are joined. If duplicate rows share a key and only some are kept, exactly one is returned.
    """
    dropped_keys = checkpoint_to_storage(
        decisions.groupBy("row_key")
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .where("NOT all_stay"),
        "dropped-rows",
    )
    packed = docs.select(row_key(), carried(docs.columns))
    join_keys = ["row_key"]
    retained = look_up(
        packed, dropped_keys.select("row_key"), join_keys, "anti", salt_by=join_keys
    )
    duplicate_keys = dropped_keys.where("one_stays").select("row_key")
    if not duplicate_keys.isEmpty():
        retained = retained.unionByName(
            look_up(packed, duplicate_keys, join_keys, "semi", salt_by=join_keys)
            .groupBy("row_key")
            .agg(F.min_by("carried", F.col("carried").cast("string")).alias("carried"))
        )
    return retained.select("carried.*")

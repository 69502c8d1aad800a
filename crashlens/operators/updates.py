"""Upsert a change feed of corrected and late-registered accidents. Each update is a full record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.accidents import RECORD_TYPES
from crashlens.functions.cleaning import label
from crashlens.operators.joins import lookup_join

RECORD_COLUMNS = (*RECORD_TYPES, "year_source")
_NON_KEY_COLUMNS = tuple(name for name in RECORD_COLUMNS if name != "accident_id")
_REVISION_COLUMNS = ("revised_at", "update_id", *_NON_KEY_COLUMNS)
_MERGED_COLUMNS = ("row_id", "update_id", *RECORD_COLUMNS, "revised_at")

# Select the latest revision regardless of arrival order. Null timestamps sort first in a struct.
_LATEST_REVISION_EXPR = f"max_by(struct({', '.join(_REVISION_COLUMNS)}), struct(revised_at, update_id)) AS winner"


def upsert_accidents(accidents_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Replace all rows of each updated accident with its latest revision, inserting it if new.

    The result retains ``update_id`` and ``revised_at``, so subsequent merges only overwrite a row
    with a newer revision. This makes the upsert idempotent and independent of feed order.
    """
    if "update_id" not in accidents_df.columns:
        accidents_df = accidents_df.selectExpr(
            "*", "bigint(NULL) AS update_id", "timestamp(NULL) AS revised_at"
        )
    accidents_df, revisions_df = accidents_df.selectExpr(
        *_MERGED_COLUMNS
    ), to_revisions(updates_df)
    updated_ids_df = revisions_df.select("accident_id").distinct()
    matched_df, unmatched_df = (
        lookup_join(
            accidents_df, updated_ids_df, ["accident_id"], join_type, salt_by=["row_id"]
        )
        for join_type in ("semi", "anti")
    )
    latest_df = (
        revisions_df.unionByName(matched_df)
        .groupBy("accident_id")
        .agg(F.expr(_LATEST_REVISION_EXPR), F.expr("min(row_id) AS row_id"))
        .select("accident_id", "row_id", "winner.*")
    )
    return unmatched_df.unionByName(latest_df).selectExpr(*_MERGED_COLUMNS)


def to_revisions(updates_df: DataFrame) -> DataFrame:
    """Drop updates with a null ``accident_id`` and conform the rest to the merged table schema."""
    valid_df = updates_df.where("accident_id IS NOT NULL")
    return valid_df.withColumn("row_id", F.lit(None).cast("long")).selectExpr(
        *_MERGED_COLUMNS
    )


def fold_revisions(rows: DataFrame) -> DataFrame:
    """Compact the union of a merged table and later revisions into a single merged table."""
    return upsert_accidents(rows, rows.where("update_id IS NOT NULL"))


def to_histories(updates_df: DataFrame) -> DataFrame:
    """Convert each update to a single-update history record for :func:`fold_histories`."""
    return updates_df.selectExpr(
        "accident_id",
        *_REVISION_COLUMNS,
        "1L AS n_updates",
        f"{label()} AS lowest_label",
        f"{label()} AS highest_label",
    )


def fold_histories(histories: DataFrame) -> DataFrame:
    """Aggregate histories into each accident's latest revision, update count and min/max label."""
    return (
        histories.groupBy("accident_id")
        .agg(
            F.expr(_LATEST_REVISION_EXPR),
            F.expr("sum(n_updates) AS n_updates"),
            F.expr("min(lowest_label) AS lowest_label"),
            F.expr("max(highest_label) AS highest_label"),
        )
        .select("accident_id", "winner.*", "n_updates", "lowest_label", "highest_label")
    )


def get_current_versions(histories: DataFrame) -> DataFrame:
    """Convert aggregated histories to accident records with a ``label_changed`` flag."""
    return histories.selectExpr(
        *RECORD_COLUMNS,
        "update_id",
        "n_updates",
        "NOT lowest_label <=> highest_label AS label_changed",
    )

"""Streaming upserts that maintain the landed pages and the latest version of each accident.

Each micro-batch writes only its own changes. Merging them into the stored table is
order-independent, so neither late data nor batch boundaries can affect the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crashlens.operators import updates
from crashlens.operators.joins import lookup_join
from crashlens.operators.partitioning import persisted, spread
from crashlens.sources import pages
from crashlens.sources.download import ACCIDENTS
from crashlens.sources.versioned import VersionedTable
from crashlens.streaming.feeds import build_foreach_batch_writer, write_batch


@dataclass(frozen=True)
class PageStore:
    """Stores the records of the latest valid page per listed accident resource and offset.

    The table has one row per page, so a re-ingested page replaces all of its records, even
    if it now has fewer or none.
    """

    spark: SparkSession
    folder: str

    def follow(self, landed: DataFrame, resources_df: DataFrame) -> DataStreamWriter:
        """Upsert valid pages; quarantine invalid or unlisted ones with their payload and a reason."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            repartitioned_df = spread(batch_df, *pages.PAGE_KEY)
            joined_df = lookup_join(
                repartitioned_df,
                resources_df,
                ["resource_id"],
                "left",
                salt_by=["page_id"],
            )
            validated_df = pages.with_page_metadata(joined_df).selectExpr(
                *batch_df.columns,
                "kind",
                "year_source",
                "coalesce(fault, if(kind IS NULL, 'unlisted_resource', NULL)) AS reason",
            )
            with persisted(validated_df):
                latest_df = _get_latest_pages(
                    validated_df.where(f"reason IS NULL AND kind = '{ACCIDENTS}'")
                )
                parsed_df = latest_df.selectExpr(
                    *pages.PAGE_KEY,
                    "page_id",
                    "year_source",
                    f"{pages.record_maps_sql()} AS records",
                )
                self._table.upsert(parsed_df, batch_id)
                invalid_df = validated_df.where("reason IS NOT NULL").dropDuplicates(
                    ["page_id"]
                )
                write_batch(invalid_df, f"{self.folder}/quarantine", batch_id)

        return build_foreach_batch_writer(landed, process_batch, self.folder)

    def read(self) -> DataFrame:
        """Return one row per ``record``, a map from field name to string value."""
        return self._table.read().selectExpr(
            "* EXCEPT (records)", "posexplode(records) AS (record_index, record)"
        )

    @cached_property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/pages", _get_latest_pages)


@dataclass(frozen=True)
class AccidentStore:
    """Maintains the current version of each accident from a stream of revisions."""

    spark: SparkSession
    folder: str

    def follow(self, revisions_df: DataFrame) -> DataStreamWriter:
        """Upsert revisions; write those with a null ``accident_id`` to ``quarantine``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with persisted(batch_df):
                valid_df = batch_df.where("accident_id IS NOT NULL")
                self._table.upsert(updates.to_histories(valid_df), batch_id)
                missing_id_df = batch_df.where("accident_id IS NULL")
                write_batch(missing_id_df, f"{self.folder}/quarantine", batch_id)

        return build_foreach_batch_writer(
            revisions_df.dropDuplicates(["update_id"]), process_batch, self.folder
        )

    def read(self) -> DataFrame:
        return updates.get_current_versions(self._table.read())

    @cached_property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/accidents", updates.fold_histories
        )


def _get_latest_pages(landed: DataFrame) -> DataFrame:
    value_columns_sql = ", ".join(
        name for name in landed.columns if name not in pages.PAGE_KEY
    )
    latest_page = F.expr(f"max_by(struct({value_columns_sql}), page_id) AS page")
    return (
        landed.groupBy(*pages.PAGE_KEY)
        .agg(latest_page)
        .select(*pages.PAGE_KEY, "page.*")
    )

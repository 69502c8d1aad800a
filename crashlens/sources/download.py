"""Read the records of listed resources from downloaded API pages by following their pagination."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crashlens.functions.literals import literal
from crashlens.operators import paging
from crashlens.operators.cells import typed_columns
from crashlens.operators.joins import lookup_join, prefilter_by_keys
from crashlens.operators.partitioning import materialize
from crashlens.sources.pages import (
    get_latest_valid_pages,
    with_page_metadata,
    explode_record_cells,
    record_maps_sql,
    with_payloads,
)
from crashlens.sources.tables import table

ACCIDENTS = "accidents"
CODEBOOK = "codebook"


@dataclass(frozen=True)
class Download:
    """Raw API ``pages`` and the ``resources`` to read: ``(resource_id, kind, year_source)``.

    Payloads make up nearly all of the data, so they are shuffled only once, for parsing. The pages
    to parse, and their year and fields, are resolved beforehand on an index without payloads.
    """

    pages: DataFrame
    resources: DataFrame
    wider_index: DataFrame | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Download:
        return cls(
            table(spark, data_dir, "api_pages"), table(spark, data_dir, "resource_list")
        )

    def of_kind(self, kind: str) -> Download:
        return self.where(f"kind = {literal(kind)}")

    def where(self, condition: str) -> Download:
        """Filter the download to the resources that match ``condition``."""
        return Download(self.pages, self.resources.where(condition), self.wider_index)

    def indexed(self) -> Download:
        """Return a copy whose filtered subsets share one index instead of rescanning payloads."""
        return Download(self.pages, self.resources, self.index)

    @cached_property
    def index(self) -> DataFrame:
        """The latest valid page for each listed resource and offset, without payloads."""
        if self.wider_index is not None:
            return lookup_join(
                self.wider_index, self.resources, ["resource_id"], "semi"
            )
        latest_pages = get_latest_valid_pages(self._candidates)
        return materialize(
            lookup_join(latest_pages, self.resources, ["resource_id"], "semi")
        )

    @cached_property
    def headers(self) -> DataFrame:
        """Each resource's ``fields``, as declared by its first page."""
        return self.index.where("page_offset = 0").select("resource_id", "fields")

    def with_years(self, df: DataFrame) -> DataFrame:
        """Add ``year_source`` from the resource list, regardless of any year in the row itself."""
        resource_years = self.resources.select("resource_id", "year_source")
        return lookup_join(df, resource_years, ["resource_id"])

    def anchor(self) -> list[str] | None:
        return paging.get_reference_fields(self.with_years(self.index))

    def completeness(self) -> DataFrame:
        return paging.completeness(
            paging.resolve_pagination(self.index), self.resources
        )

    def records(self) -> DataFrame:
        """Return each reachable record as a map of all its fields to their raw text."""
        return _explode_records(
            self._landed(self.with_years(self._path)), "year_source"
        )

    def own_cells(self) -> DataFrame:
        """Return each reachable record as ``cells`` aligned to its own resource's ``fields``."""
        pages = self._landed(lookup_join(self._path, self.headers, ["resource_id"]))
        return _explode_records(pages, "fields").selectExpr(
            "* EXCEPT (record)",
            "transform(fields, name -> try_element_at(record, name)) AS cells",
        )

    def conformed_cells(self, fields: Sequence[str]) -> DataFrame:
        """Return all reachable records as ``cells`` aligned to ``fields``, plus ``year_source``."""
        pages = self._landed(self.with_years(self._path))
        return explode_record_cells(pages, fields).select("cells", "year_source")

    def typed_landed_records(self, column_types: Mapping[str, str]) -> DataFrame:
        """Return the records of every valid page, reachable or not, cast to ``column_types``."""
        listed_pages = self.with_years(
            self.pages.select("page_id", "resource_id").distinct()
        )
        valid_pages = with_page_metadata(self._landed(listed_pages)).where(
            "fault IS NULL"
        )
        cells_df = explode_record_cells(
            valid_pages.select("page_id", "year_source", "payload"),
            [name.upper() for name in column_types],
        )
        return typed_columns(cells_df, column_types).selectExpr(
            "page_id", "record_index", *column_types, "year_source"
        )

    def _landed(self, selected_pages: DataFrame) -> DataFrame:
        return with_payloads(selected_pages.drop("resource_id"), self._candidates)

    @cached_property
    def _candidates(self) -> DataFrame:
        pages = self.pages.select("page_id", "resource_id", "page_offset", "payload")
        return prefilter_by_keys(pages, self.resources, ["resource_id"])

    @cached_property
    def _path(self) -> DataFrame:
        """The pages reachable by following each resource's pagination from offset 0."""
        return (
            paging.resolve_pagination(self.index)
            .where("is_read")
            .select("page_id", "resource_id")
        )


def _explode_records(pages: DataFrame, passthrough_column: str) -> DataFrame:
    return pages.selectExpr(
        "* EXCEPT (payload)",
        f"posexplode({record_maps_sql()}) AS (record_index, record)",
    ).selectExpr(
        "resource_id",
        "page_offset + record_index AS record_no",
        "page_id",
        "record",
        passthrough_column,
    )

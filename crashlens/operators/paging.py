"""Resolve a download's pagination and report on its progress, completeness and schema drift.

These functions use only the page metadata returned by ``get_latest_valid_pages``, never the
payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.literals import constant
from crashlens.operators.partitioning import is_small, materialize
from crashlens.operators.running import with_running_sums

SEGMENT_PAGES = 16_384
MAX_OFFSET = 2**63 - 1


def resolve_pagination(
    pages_df: DataFrame, segment_pages: int = SEGMENT_PAGES
) -> DataFrame:
    """Add ``next_offset`` and ``is_read``, which is true if the page is reachable from offset 0.

    The offset advances by each page's record count. Pagination stops at a missing page, or after
    a page that is empty, reaches the declared total or declares no total.
    """
    end_offset = "try_add(page_offset, n_records)"
    linked_df = pages_df.selectExpr(
        "*",
        f"if(n_records > 0 AND {end_offset} < coalesce(declared_total, 0), {end_offset}, NULL) AS next_offset",
    )
    links_df = linked_df.where("page_offset >= 0").select(
        "resource_id", "page_offset", "next_offset"
    )
    reachable_df = _find_reachable_offsets(
        links_df, segment_pages, segment_pages
    ).selectExpr("*", "true AS is_read")
    return linked_df.join(reachable_df, ["resource_id", "page_offset"], "left").fillna(
        {"is_read": False}
    )


def _find_reachable_offsets(
    links_df: DataFrame, span: int, segment_pages: int
) -> DataFrame:
    """Return the offsets reachable from 0 by following ``page_offset -> next_offset``.

    A resource with many pages is split into segments of ``span`` offsets, and each segment is
    traversed from all of its entry points. The resulting paths form a much smaller set of links,
    and a recursive call determines which of them are reachable.
    """
    output_exprs = ("resource_id", "explode(visited) AS page_offset")
    if span > MAX_OFFSET or _resources_within_page_limit(links_df, segment_pages):
        single_segment_df = _group_links_by_segment(links_df, "0").selectExpr(
            "*", "0L AS entry"
        )
        return _traverse_segments(single_segment_df).selectExpr(*output_exprs)

    starts_df = links_df.where("page_offset = 0").selectExpr(
        "resource_id", "page_offset AS entry"
    )
    cross_segment_df = links_df.where(
        f"next_offset div {span} != page_offset div {span}"
    )
    entry_points_df = starts_df.union(
        cross_segment_df.select("resource_id", "next_offset")
    ).distinct()
    segments_df = _group_links_by_segment(links_df, f"page_offset div {span}").join(
        entry_points_df.selectExpr("*", f"entry div {span} AS segment"),
        ["resource_id", "segment"],
    )
    paths_df = materialize(
        _traverse_segments(segments_df).where("array_size(visited) > 0")
    )
    reachable_df = _find_reachable_offsets(
        paths_df.drop("visited"), span * segment_pages, segment_pages
    )
    return paths_df.join(
        reachable_df, ["resource_id", "page_offset"], "semi"
    ).selectExpr(*output_exprs)


def _resources_within_page_limit(links_df: DataFrame, max_pages: int) -> bool:
    return (
        is_small(links_df)
        or links_df.groupBy("resource_id")
        .count()
        .where(f"count > {max_pages}")
        .isEmpty()
    )


def _group_links_by_segment(links_df: DataFrame, segment_expr: str) -> DataFrame:
    return (
        links_df.selectExpr("*", f"{segment_expr} AS segment")
        .groupBy("resource_id", "segment")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(page_offset, next_offset))) AS links"
            )
        )
    )


def _traverse_segments(segments_df: DataFrame) -> DataFrame:
    """Follow each row's sorted ``links`` from ``entry``; return the visited and next offsets."""
    traversal_expr = """aggregate(
        links,
        struct(entry AS wanted, bigint(NULL) AS reached, cast(array() AS array<bigint>) AS skipped),
        (walk, link) -> CASE
            WHEN link.page_offset = walk.wanted THEN struct(
                link.next_offset AS wanted, link.page_offset AS reached, walk.skipped AS skipped)
            WHEN link.page_offset > entry AND link.page_offset < walk.wanted THEN struct(
                walk.wanted AS wanted, walk.reached AS reached,
                concat(walk.skipped, array(link.page_offset)) AS skipped)
            ELSE walk END)"""
    return segments_df.selectExpr("*", f"{traversal_expr} AS walk").selectExpr(
        "resource_id",
        "entry AS page_offset",
        "walk.wanted AS next_offset",
        """array_except(filter(links.page_offset, at -> at >= entry AND at <= walk.reached),
                        walk.skipped) AS visited""",
    )


def build_progress_log(pages_df: DataFrame) -> DataFrame:
    """Add a running record count per resource; ``in_step`` is false after a gap or overlap."""
    cumulative_df = with_running_sums(
        pages_df.drop("fields"),
        ["resource_id"],
        ["page_offset"],
        {"so_far": "n_records"},
    )
    return cumulative_df.selectExpr(
        "resource_id",
        "page_offset",
        "page_id",
        "n_records",
        "so_far",
        "declared_total",
        "so_far >= declared_total AS total_reached",
        "page_offset = so_far - n_records AS in_step",
    )


def completeness(resolved_pages_df: DataFrame, resources_df: DataFrame) -> DataFrame:
    """Report each listed resource's pages and records read, stop reason and unread page count."""
    downloads_df = resolved_pages_df.groupBy("resource_id").agg(
        F.expr("count_if(is_read) AS n_pages"),
        F.expr("sum(if(is_read, n_records, 0)) AS n_records"),
        F.expr("count_if(NOT is_read) AS unread_pages"),
        F.expr("""max_by(struct(n_records, declared_total, next_offset),
                      if(is_read, page_offset, NULL)) AS last_page"""),
    )
    return resources_df.join(downloads_df, "resource_id", "left").selectExpr(
        "resource_id",
        "coalesce(n_pages, 0) AS n_pages",
        "coalesce(n_records, 0) AS n_records",
        "last_page.declared_total",
        """CASE WHEN last_page IS NULL OR last_page.next_offset IS NOT NULL THEN 'missing_page'
                WHEN last_page.n_records = 0 THEN 'empty_page'
                WHEN last_page.declared_total IS NULL THEN 'no_total'
                ELSE 'total_reached' END AS stop_reason""",
        "coalesce(unread_pages, 0) AS unread_pages",
        "coalesce(n_records = last_page.declared_total, false) AS is_complete",
    )


def get_reference_fields(pages_df: DataFrame) -> list[str] | None:
    """Return the reference schema for all years: the fields of the latest resource's first page."""
    first_pages_df = pages_df.where("page_offset = 0").orderBy(
        F.desc("year_source"), "resource_id"
    )
    latest_page = first_pages_df.select("fields").first()
    return latest_page.fields if latest_page else None


def detect_schema_drift(
    pages_df: DataFrame, reference_fields: Sequence[str]
) -> DataFrame:
    """List each resource's ``missing``, ``extra`` or ``moved`` fields against the reference."""
    expected = constant(list(reference_fields), "array<string>")
    return (
        pages_df.where(f"page_offset = 0 AND fields != {expected}")
        .selectExpr("*", f"explode(array_union({expected}, fields)) AS field_name")
        .selectExpr(
            "*",
            f"int(nullif(array_position({expected}, field_name), 0)) AS anchor_place",
            "int(nullif(array_position(fields, field_name), 0)) AS own_place",
        )
        .where("NOT anchor_place <=> own_place")
        .selectExpr(
            "resource_id",
            "field_name",
            "year_source",
            """CASE WHEN own_place IS NULL THEN 'missing' WHEN anchor_place IS NULL THEN 'extra'
                    ELSE 'moved' END AS drift""",
            "anchor_place",
            "own_place",
        )
    )

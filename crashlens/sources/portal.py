"""Download resources in parallel from a JSON API with limit/offset pagination."""

from __future__ import annotations

import http.client
import json
import time
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import storage
from crashlens.operators.paging import MAX_OFFSET, resolve_pagination
from crashlens.operators.partitioning import materialize
from crashlens.sources.download import Download
from crashlens.sources.tables import SCHEMAS, create_local_table

RANGES_PER_RESOURCE = 1024

_PAGE_SCHEMA = SCHEMAS["api_pages"]
_RESPONSE_SCHEMA = (
    "resource_id string, page_offset bigint, fetched_at double, payload string"
)


@dataclass(frozen=True)
class Portal:
    """Settings and request logic for fetching pages from the API.

    ``url_template`` contains ``{resource_id}``, ``{limit}`` and ``{offset}``. ``connections`` and
    ``pause_seconds`` together rate-limit requests, regardless of cluster size.
    """

    url_template: str
    page_size: int = 32_000
    timeout_seconds: float = 180
    pause_seconds: float = 0.15
    attempts: int = 3
    connections: int = 8

    def request(self, resource_id: str, offset: int, limit: int) -> str | None:
        """Return the response body, even for an HTTP error, or None if there was no response."""
        url = self.url_template.format(
            resource_id=quote(resource_id, safe=""), limit=limit, offset=offset
        )
        try:
            http_request = Request(url, headers={"User-Agent": "crashlens"})
            with urlopen(http_request, timeout=self.timeout_seconds) as response:
                return response.read().decode(errors="replace")
        except HTTPError as error:
            return error.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return None

    def responses(
        self, resource_id: str, start: int, stop: int | None
    ) -> Iterator[tuple[int, str | None]]:
        """Yield ``(offset, body)`` for every request in an offset range, including failed attempts.

        The server may return fewer records than requested, so requests continue until the range is
        covered. If ``stop`` is None, the range extends to the end of the resource.
        """
        offset, failures = start, 0
        while failures < self.attempts and (stop is None or offset < stop):
            limit = (
                self.page_size if stop is None else min(self.page_size, stop - offset)
            )
            body = self.request(resource_id, offset, limit)
            yield offset, body
            time.sleep(self.pause_seconds * 2**failures)
            record_count = _count_records(body)
            if record_count is None:
                failures += 1
            elif record_count == 0 or offset == 0:
                # The first page is fetched on its own, as it determines how to split the rest.
                return
            else:
                offset, failures = offset + record_count, 0


def download_resources(
    resources: DataFrame, portal: Portal, landing_path: str
) -> Download:
    """Fetch the listed resources' missing pages and append them to the table at ``landing_path``.

    The first page of each resource is fetched to get its size. The rest is then split into ranges
    that are fetched in parallel, and a final pass fills gaps left by failed requests. Rerunning
    on the same folder fetches only what is still missing.
    """
    spark = resources.sparkSession
    if not storage.exists(spark, landing_path):
        create_local_table(spark, [], _PAGE_SCHEMA).write.parquet(landing_path)
    for plan_ranges in (
        _get_first_page_ranges,
        _split_remaining_ranges,
        _get_remaining_ranges,
    ):
        existing_pages = spark.read.schema(_PAGE_SCHEMA).parquet(landing_path)
        ranges = materialize(plan_ranges(Download(existing_pages, resources)))
        if not ranges.isEmpty():
            next_page_id = existing_pages.selectExpr(
                "coalesce(max(page_id), 0) + 1"
            ).first()[0]
            _fetch_ranges(ranges, portal, next_page_id).write.parquet(
                landing_path, mode="append"
            )
    return Download(spark.read.schema(_PAGE_SCHEMA).parquet(landing_path), resources)


def _get_first_page_ranges(so_far: Download) -> DataFrame:
    unstarted_resources = so_far.resources.join(so_far.headers, "resource_id", "anti")
    return unstarted_resources.selectExpr(
        "resource_id", "0L AS start", "bigint(NULL) AS stop"
    )


def _get_remaining_ranges(so_far: Download) -> DataFrame:
    """Return the range from the first missing offset to the end of each incomplete resource.

    A resource that declares no total has no known end, and is read until a page is empty.
    """
    return (
        resolve_pagination(so_far.index.fillna({"declared_total": MAX_OFFSET}))
        .where("is_read")
        .groupBy("resource_id")
        .agg(
            F.expr("max_by(next_offset, page_offset) AS start"),
            F.expr(
                f"nullif(max_by(declared_total, page_offset), {MAX_OFFSET}) AS stop"
            ),
            F.expr("max(n_records) AS served"),
        )
        .where("start IS NOT NULL")
    )


def _split_remaining_ranges(so_far: Download) -> DataFrame:
    """Split the remaining ranges into chunks that are multiples of the observed page size."""
    step_sql = f"served * ceil(coalesce(stop - start, 1) / served / {RANGES_PER_RESOURCE}) AS step"
    return (
        _get_remaining_ranges(so_far)
        .selectExpr("resource_id", "start AS first", "stop AS last", step_sql)
        .selectExpr(
            "*", "explode(sequence(first, coalesce(last - 1, first), step)) AS start"
        )
        .selectExpr(
            "resource_id",
            "start",
            "if(step < last - start, start + step, last) AS stop",
        )
    )


def _fetch_ranges(ranges: DataFrame, portal: Portal, first_page_id: int) -> DataFrame:
    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset_range in batch.to_pylist():
                for offset, body in portal.responses(**offset_range):
                    yield pa.record_batch(
                        {
                            "resource_id": [offset_range["resource_id"]],
                            "page_offset": [offset],
                            "fetched_at": [time.time()],
                            "payload": pa.array([body], pa.string()),
                        }
                    )

    return (
        ranges.select("resource_id", "start", "stop")
        .repartition(portal.connections, "resource_id", "start")
        .mapInArrow(fetch_partition, _RESPONSE_SCHEMA)
        .selectExpr(
            f"{first_page_id} + monotonically_increasing_id() AS page_id",
            "resource_id",
            "page_offset",
            "timestamp_seconds(fetched_at) AS fetched_at",
            "payload",
        )
    )


def _count_records(body: str | None) -> int | None:
    try:
        records = json.loads(body)["result"]["records"]
    except (TypeError, ValueError, KeyError):
        return None
    return len(records) if isinstance(records, list) else None

"""Test that streaming job output is independent of input order, batching and restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from crashlens.plans import ingest, streams, streams_sql
from crashlens.sources.tables import table
from tests.support import assert_matches_sql, assert_same_rows

JOBS = [
    (streams.stream_page_ingest, "api_pages", streams_sql.LATEST_PAGE_RECORDS),
    (streams.stream_update_merge, "accident_updates", streams_sql.CURRENT_ACCIDENTS),
    (
        streams.stream_severity_counts,
        "accident_updates",
        streams_sql.DAILY_SEVERITY_COUNTS,
    ),
    (streams.stream_scoring, "accident_updates", streams_sql.UPDATE_SCORES),
    (streams.stream_daily_metrics, "holdout_scores", streams_sql.DAILY_METRICS),
]


@pytest.mark.parametrize(
    ("job", "feed", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_handles_out_of_order_input_and_batch_replay(
    spark, awkward_dir, tmp_path, job, feed, sql
):
    input_dir = tmp_path / "inputs"
    output_dir = tmp_path / "output"
    shutil.copytree(
        awkward_dir, input_dir, ignore=shutil.ignore_patterns(f"{feed}.parquet")
    )
    source_dir = input_dir / f"{feed}.parquet"
    source_dir.mkdir()
    rows = pq.read_table(Path(awkward_dir) / f"{feed}.parquet")
    rows = rows.take(np.random.default_rng(7).permutation(rows.num_rows))

    pq.write_table(rows.slice(0, rows.num_rows // 2), source_dir / "first.parquet")
    job(spark, str(input_dir), str(output_dir))
    # Simulate a crash between the sink write and the checkpoint commit, so Spark replays the batch.
    for commit_file in (output_dir / "progress/commits").iterdir():
        commit_file.unlink()
    pq.write_table(
        rows.slice(rows.num_rows // 3), source_dir / "second, overlapping.parquet"
    )
    assert_matches_sql(job(spark, str(input_dir), str(output_dir)), sql, awkward_dir)


def test_invalid_and_unlisted_pages_are_quarantined(spark, awkward_dir, tmp_path):
    streams.stream_page_ingest(spark, awkward_dir, str(tmp_path))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    expected = ingest.page_quarantine(spark, awkward_dir).where(
        "reason != 'superseded'"
    )
    assert_same_rows(
        quarantined.select("page_id", "reason"), expected.select("page_id", "reason")
    )


def test_updates_with_null_accident_id_are_quarantined(spark, awkward_dir, tmp_path):
    streams.stream_update_merge(spark, awkward_dir, str(tmp_path))
    expected = (
        table(spark, awkward_dir, "accident_updates")
        .where("accident_id IS NULL")
        .distinct()
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("batch_no"), expected
    )

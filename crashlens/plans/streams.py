"""Streaming jobs that process all available input and return their output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.accidents import SEVERITY
from crashlens.sources.tables import table
from crashlens.storage import generate_temp_path
from crashlens.streaming.feeds import run_available_now, feed
from crashlens.streaming.monitors import DailyMetrics, ScoreLog, SeverityCounts
from crashlens.streaming.stores import AccidentStore, PageStore


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert API pages into a record store; a refetched page replaces its earlier version."""
    store = PageStore(spark, output_dir or generate_temp_path(spark, "page-store"))
    run_available_now(
        store.follow(
            feed(spark, data_dir, "api_pages"), table(spark, data_dir, "resource_list")
        )
    )
    return store.read().selectExpr(
        "resource_id",
        "page_offset",
        "record_index",
        "page_id",
        "year_source",
        "nullif(record['ACCIDENT_ID'], '') AS accident_id",
        f"nullif(record['{SEVERITY.upper()}'], '') AS severity",
    )


def stream_update_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each accident's latest version, handling late, out-of-order and duplicate updates."""
    store = AccidentStore(
        spark, output_dir or generate_temp_path(spark, "accident-store")
    )
    run_available_now(store.follow(feed(spark, data_dir, "accident_updates")))
    return store.read()


def stream_severity_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming accident records by day, district and severity class."""
    counts = SeverityCounts(
        spark, output_dir or generate_temp_path(spark, "severity-counts")
    )
    run_available_now(counts.follow(feed(spark, data_dir, "accident_updates")))
    return counts.read()


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score accident records with the saved linear models as they arrive."""
    score_log = ScoreLog(spark, output_dir or generate_temp_path(spark, "score-log"))
    weights = table(spark, data_dir, "linear_weights")
    run_available_now(
        score_log.follow(feed(spark, data_dir, "accident_updates"), weights)
    )
    return score_log.read()


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily metrics for each model from a stream of labelled predictions."""
    metrics = DailyMetrics(
        spark, output_dir or generate_temp_path(spark, "daily-metrics")
    )
    run_available_now(metrics.follow(feed(spark, data_dir, "holdout_scores")))
    return metrics.read()

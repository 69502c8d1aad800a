"""Streaming monitors: daily counts, scores for incoming accidents and daily model metrics.

Duplicates must be detected however late they arrive, so these streams use no watermark and keep
every message key in state. The keys are evenly distributed across the state store; on a cluster,
use the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crashlens.accidents import LIGHT_CODE, SEVERITY
from crashlens.functions.cleaning import category, is_serious, utc_date
from crashlens.functions.metrics import CONFUSION_CELLS
from crashlens.models.weight_tables import score_with_weights
from crashlens.operators.confusion import (
    HAS_VALID_PREDICTION,
    PREDICTION_KEY,
    aggregate_counts,
    with_metrics,
)
from crashlens.operators.partitioning import persisted
from crashlens.sources.versioned import VersionedTable
from crashlens.streaming.feeds import build_foreach_batch_writer, write_batch

# Maps each daily count column to the SQL predicate for the updates it counts.
SEVERITY_COUNTS = {
    "n_updates": "true",
    "n_serious": is_serious(),
    "n_light": f"{SEVERITY} = {LIGHT_CODE}",
    "n_unlabelled": f"{SEVERITY} IS NULL",
    "n_late": f"unix_micros(received_at) - unix_micros(revised_at) > {24 * 3600 * 10**6}",
}


@dataclass(frozen=True)
class SeverityCounts:
    """Counts of incoming accident records by revision date, district and severity class."""

    spark: SparkSession
    folder: str

    def follow(self, updates_df: DataFrame) -> DataStreamWriter:
        indicators_df = updates_df.where("revised_at IS NOT NULL").selectExpr(
            "update_id",
            f"{utc_date('revised_at')} AS utc_day",
            f"{category('mahoz')} AS district",
            *_indicator_columns_sql(SEVERITY_COUNTS),
        )
        deduplicated_df = indicators_df.dropDuplicates(["update_id"]).drop("update_id")
        return build_foreach_batch_writer(
            deduplicated_df, self._table.upsert, self.folder
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> VersionedTable:
        def merge_counts(counts_df: DataFrame) -> DataFrame:
            return aggregate_counts(counts_df, ["utc_day", "district"], SEVERITY_COUNTS)

        return VersionedTable(self.spark, f"{self.folder}/counts", merge_counts)


@dataclass(frozen=True)
class DailyMetrics:
    """Confusion counts and metrics per model and scoring date, aggregated across all runs."""

    spark: SparkSession
    folder: str

    def follow(self, predictions_df: DataFrame) -> DataStreamWriter:
        indicators_df = predictions_df.where(HAS_VALID_PREDICTION).selectExpr(
            *PREDICTION_KEY,
            f"{utc_date('scored_at')} AS utc_day",
            *_indicator_columns_sql(CONFUSION_CELLS),
        )
        return build_foreach_batch_writer(
            indicators_df.dropDuplicates(PREDICTION_KEY),
            self._table.upsert,
            self.folder,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> VersionedTable:
        def merge_metrics(counts_df: DataFrame) -> DataFrame:
            daily_counts_df = aggregate_counts(counts_df, ["model", "utc_day"])
            return with_metrics(daily_counts_df, "accuracy", "macro_f1", "f1_serious")

        return VersionedTable(self.spark, f"{self.folder}/metrics", merge_metrics)


@dataclass(frozen=True)
class ScoreLog:
    """Exactly-once log of each saved linear model's score for each incoming accident record."""

    spark: SparkSession
    folder: str

    def follow(self, updates_df: DataFrame, weights_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with persisted(batch_df):
                scored_df = score_with_weights(batch_df, weights_df)
                output_df = scored_df.selectExpr(
                    "update_id", "model", "accident_id", "score", "prediction"
                )
                write_batch(output_df, f"{self.folder}/scores", batch_id)

        return build_foreach_batch_writer(
            updates_df.dropDuplicates(["update_id"]), process_batch, self.folder
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/scores").drop("batch_no")


def _indicator_columns_sql(conditions: Mapping[str, str]) -> list[str]:
    return [
        f"if({condition}, 1L, 0L) AS {name}" for name, condition in conditions.items()
    ]

"""Helpers for reading feeds as streams with explicit schemas and for running streaming jobs.

A job is returned as a ``DataStreamWriter``: start it with any trigger to consume a feed, or pass it
to :func:`run_available_now` to process the backlog and stop. Its checkpoint is stored in its output
folder, so restarting with the same folder resumes without losing or duplicating rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crashlens import storage
from crashlens.sources.tables import SCHEMAS, table_path


def feed(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Read the Parquet files of ``table_name`` as a streaming DataFrame."""
    path = table_path(data_dir, table_name)
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"Input feed {table_name} is missing: {path}")
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        folder, file_name = posixpath.split(path)
        path = f"{folder}/{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def build_foreach_batch_writer(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer. ``process_batch`` must be idempotent to allow replays."""
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_dir}/progress"
    )


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Append a micro-batch to a table idempotently by overwriting the batch's own partition."""
    df.write.parquet(f"{folder}/batch_no={batch_id}", mode="overwrite")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()

"""Small-file utilities built on the Hadoop FileSystem API, so that any Spark path works."""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"
FINISHED_MARKER = "_FINISHED"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it is missing, and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, value: Any, indent: int | None = 2
) -> None:
    """Write or replace a JSON file atomically, so that a restart never reads a partial file."""
    folder, file_name = posixpath.split(path)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}-{file_name}"
    write_bytes(
        spark,
        temp_path,
        json.dumps(value, indent=indent, ensure_ascii=False).encode() + b"\n",
    )

    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    fs, source_path = _resolve_hadoop_path(spark, temp_path)
    _, target_path = _resolve_hadoop_path(spark, path)
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").rename(
        fs, source_path, target_path, options
    )


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write the completion marker to ``folder``. Call this only after all other writes to it."""
    write_bytes(spark, f"{folder}/{FINISHED_MARKER}", b"")


def is_finished(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{FINISHED_MARKER}")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory configured in ``spark.checkpoint.dir``.

    If none is set, a local session falls back to a temporary directory. On a cluster this raises
    an error instead, because one node's local directory is not accessible to the others.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_CONF_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="crashlens-"))
    return configured_dir or sc.getCheckpointDir()


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path on shared storage."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class TempFolderRegistry:
    """Tracks the folders created by this run, so that cleanup never deletes anything else."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def claim(self, folder: str) -> None:
        """Register ``folder`` for cleanup before creating it, unless the path already exists."""
        if not exists(self._spark, folder):
            self._made.add(folder)

    def remove(self, keeping: Collection[str] = ()) -> None:
        for folder in self._made - set(keeping):
            fs, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging path under ``parent``, ignored by its readers and deleted on exit."""
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    registry = TempFolderRegistry(spark)
    registry.claim(folder)
    try:
        yield folder
    finally:
        registry.remove()

"""A versioned Parquet table with atomic commits, so readers never see a partial write."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens import storage

_VERSION_FOLDER_PATTERN = re.compile(r".*/(\d{12})-(full|changes)")


class VersionedTable:
    """A merge-on-read table in which each version is a folder with a full snapshot or a delta.

    A version is committed once it is marked finished. ``fold`` merges rows from several versions
    into one row per key; it must be commutative and associative. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        max_changes: int = 16,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.fold = fold
        self.max_changes = max_changes
        self._written = storage.TempFolderRegistry(spark)

    def read(self) -> DataFrame:
        active_folders = self._current_folders()
        if not active_folders:
            raise FileNotFoundError(f"No finished version in {self.folder}")
        df = self.spark.read.parquet(*active_folders)
        return self.fold(df) if len(active_folders) > 1 else df

    def exists(self) -> bool:
        return bool(self._current_folders())

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the next full snapshot. It may be derived from this table."""
        self._write(df, _get_latest_version(self._current_folders()) + 1, "full")

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Merge ``changes`` as ``version`` (default: the next one). Replaying a version is a no-op.

        Only deltas are written until ``max_changes`` of them accumulate; the table is then
        compacted into a full snapshot to keep reads cheap. The compacted versions are retained
        for in-flight readers, and older ones written by this run are deleted.
        """
        active_folders = self._current_folders()
        if version is None:
            version = _get_latest_version(active_folders) + 1
        if version <= _get_latest_version(active_folders):
            # A replayed micro-batch must still be evaluated so the stream can rebuild its state.
            changes.write.format("noop").mode("append").save()
        elif not active_folders:
            self._write(self.fold(changes), version, "full")
        elif len(active_folders) > self.max_changes:
            self._written.remove(keeping=active_folders)
            combined_df = self.fold(changes).unionByName(
                self.spark.read.parquet(*active_folders)
            )
            self._write(self.fold(combined_df), version, "full")
        else:
            self._write(self.fold(changes), version, "changes")

    def _current_folders(self) -> list[str]:
        """Return the committed version folders, from the newest back to the last full snapshot."""
        active_folders = []
        for name in reversed(storage.children(self.spark, self.folder)):
            match = _VERSION_FOLDER_PATTERN.fullmatch(f"{self.folder}/{name}")
            if match and storage.is_finished(self.spark, match[0]):
                active_folders.append(match[0])
                if match[2] == "full":
                    break
        return active_folders

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        target_path = f"{self.folder}/{version:012d}-{kind}"
        self._written.claim(target_path)
        df.write.parquet(target_path, mode="overwrite")
        storage.mark_finished(self.spark, target_path)


def _get_latest_version(active_folders: list[str]) -> int:
    return (
        int(_VERSION_FOLDER_PATTERN.fullmatch(active_folders[0])[1])
        if active_folders
        else -1
    )

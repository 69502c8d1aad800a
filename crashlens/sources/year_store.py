"""A Parquet table partitioned by ``year_source``, with each year loaded independently."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashlens import storage

_YEAR_PREFIX = "year_source="

# Called just before a year is published, with that year and the number of years still pending.
PublishHook = Callable[[int, int], None]


@dataclass(frozen=True)
class YearPartitionedStore:
    """A year-partitioned table whose schema is set by the first write and enforced afterwards."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._stored_schema()).parquet(self.folder)

    def replace_years(self, df: DataFrame) -> None:
        """Overwrite the year partitions present in ``df``, leaving other partitions untouched."""
        self._check_schema(df.schema)
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite", partitionBy="year_source"
        )

    def add_years(self, df: DataFrame, on_publish: PublishHook | None = None) -> None:
        """Add years that are not in the store yet, publishing each partition atomically.

        All partitions are written to a staging folder in one pass, then marked finished and
        renamed into place one by one.
        """
        self._check_schema(df.schema)
        with storage.staging_folder(self.spark, self.folder) as staging_path:
            df.write.parquet(staging_path, partitionBy="year_source")
            staged_partitions = self._year_folders(staging_path)
            for published_count, (year, name) in enumerate(staged_partitions.items()):
                if on_publish:
                    on_publish(year, len(staged_partitions) - published_count)
                storage.mark_finished(self.spark, f"{staging_path}/{name}")
                storage.move(
                    self.spark, f"{staging_path}/{name}", f"{self.folder}/{name}"
                )

    def finished_years(self) -> list[int]:
        """Return the years that :meth:`add_years` has published."""
        return [
            year
            for year, name in self._year_folders(self.folder).items()
            if storage.is_finished(self.spark, f"{self.folder}/{name}")
        ]

    def _year_folders(self, parent: str) -> dict[int, str]:
        names = [
            n
            for n in storage.children(self.spark, parent)
            if n.startswith(_YEAR_PREFIX)
        ]
        return dict(
            sorted((int(name.removeprefix(_YEAR_PREFIX)), name) for name in names)
        )

    @property
    def _schema_file(self) -> str:
        return f"{self.folder}/_schema.json"

    def _stored_schema(self) -> StructType:
        return StructType.fromJson(storage.read_json(self.spark, self._schema_file))

    def _check_schema(self, schema: StructType) -> None:
        if not storage.exists(self.spark, self._schema_file):
            storage.write_json(self.spark, self._schema_file, schema.jsonValue())
            return
        expected_fields = {field.simpleString() for field in self._stored_schema()}
        actual_fields = {field.simpleString() for field in schema}
        if expected_fields != actual_fields:
            raise ValueError(
                f"The rows do not match the table in {self.folder}: "
                f"missing {sorted(expected_fields - actual_fields)}, unexpected {sorted(actual_fields - expected_fields)}"
            )

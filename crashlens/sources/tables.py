"""Table schemas and I/O. Each input table is a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashlens import storage
from crashlens.accidents import RECORD_TYPES

_RECORD_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in RECORD_TYPES.items()
)

# Tables with a fixed schema. The schemas of ``accidents`` and ``new_accidents`` are inferred from
# their files instead, because an extract may be missing columns.
SCHEMAS = {
    "resource_list": "resource_id string, kind string, year_source int",
    "api_pages": """page_id bigint, resource_id string, page_offset bigint, fetched_at timestamp,
        payload string""",
    "csv_lines": "file_id bigint, line_no bigint, year_source int, line_text string",
    "accident_updates": f"""update_id bigint, revised_at timestamp, received_at timestamp,
        {_RECORD_SCHEMA}, year_source int""",
    "code_labels": "field_name string, code int, label_text string",
    "holdout_scores": """run_id bigint, model string, row_id bigint, label int, prediction int,
        probability double, margin double, scored_at timestamp""",
    "model_comparisons": """run_id bigint, line_no bigint, model string, family string, act string,
        accuracy double, balanced_accuracy double, macro_f1 double, f1_serious double,
        roc_auc double, train_seconds double""",
    "model_specs": """model string, story_position bigint, family string, act string,
        display_name string, colour string""",
    "linear_weights": """model string, link string, feature string, category string, weight double,
        fill double, center double, spread double""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    path = table_path(data_dir, name)
    if not storage.exists(spark, path):
        return None
    return spark.read.load(path, "parquet", SCHEMAS.get(name))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_optional_table(spark, data_dir, name)
    if df is None:
        raise FileNotFoundError(
            f"Input table {name} is missing: {table_path(data_dir, name)}"
        )
    return df


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, without triggering a Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``folder`` with ``df`` as Parquet and return the table read back from it."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder)

"""CSV readers and writers that round-trip text exactly.

The dialect is RFC 4180 in UTF-8: a header in every file, quotes doubled, no backslash escaping and
no trimming. Null, NaN and empty strings are all written as an empty cell and read back as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens import storage
from crashlens.functions.cleaning import nan_to_null
from crashlens.functions.literals import quoted

# Cells may contain line breaks, which makes files unsplittable, so cap their size.
RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``folder`` with ``rows``. Partition columns appear in the paths, not the files."""
    select_exprs = [
        (
            f"{nan_to_null(quoted(name))} AS {quoted(name)}"
            if sql_type in ("float", "double")
            else quoted(name)
        )
        for name, sql_type in rows.dtypes
    ]
    _write(rows.selectExpr(*select_exprs), folder, partition_by)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema, failing on any header or cell that does not match it."""
    return _build_csv_reader(spark, folder).csv(
        folder, schema=schema, enforceSchema=False, mode="FAILFAST"
    )


def write_cells(rows: DataFrame, header: Sequence[str], folder: str) -> None:
    """Overwrite ``folder`` with ``cells`` expanded into ``header`` columns, then other columns."""
    extra_columns = [name for name in rows.columns if name != "cells"]
    _write(
        _flatten_cells(rows, header, extra_columns).toDF(*header, *extra_columns),
        folder,
    )


def write_partitioned_cells(
    rows: DataFrame, header: Sequence[str], folder: str, key: str, values: Sequence[int]
) -> None:
    """Overwrite ``folder`` with a ``key=value`` partition for each of ``values``, even if empty."""
    spark, partition_column = rows.sparkSession, key
    while partition_column.lower() in {name.lower() for name in header}:
        partition_column += "_"
    _write(
        _flatten_cells(rows, header, [key]).toDF(*header, partition_column),
        folder,
        [partition_column],
    )
    for value in values:
        written_path = f"{folder}/{partition_column}={value}"
        target_path = f"{folder}/{key}={value}"
        if not storage.exists(spark, written_path):
            write_cells(rows.select("cells").limit(0), header, target_path)
        elif written_path != target_path:
            storage.move(spark, written_path, target_path)


def write_tables(rows: DataFrame, folder: str, key: str) -> None:
    """Overwrite ``folder`` in one pass with a partition per ``key``, each with its own header.

    Each row has its table's ``fields``, a zero-based ``record_no`` and its ``cells``. An empty
    table is represented by a single row with ``record_no`` 0 and null ``cells``.
    """

    def csv_line_sql(array_column: str) -> str:
        quoted_cell = """concat('"', replace(cell, '"', '""'), '"')"""
        escaped_cell = (
            f"""if(cell RLIKE '[",\\r\\n]', {quoted_cell}, coalesce(cell, ''))"""
        )
        joined_cells = (
            f"array_join(transform({array_column}, cell -> {escaped_cell}), ',')"
        )
        return f"""if({array_column} IS NULL, NULL, coalesce(nullif({joined_cells}, ''), '""'))"""

    header_sql = (
        f"if(record_no % {RECORDS_PER_FILE} = 0, {csv_line_sql('fields')}, NULL)"
    )
    lines_df = (
        rows.repartition(key, F.expr(f"record_no div {RECORDS_PER_FILE}"))
        .sortWithinPartitions(key, "record_no")
        .selectExpr(
            key, f"concat_ws('\\n', {header_sql}, {csv_line_sql('cells')}) AS line"
        )
    )
    options = {
        "maxRecordsPerFile": RECORDS_PER_FILE,
        "partitionOverwriteMode": "static",
    }
    lines_df.write.partitionBy(key).options(**options).mode("overwrite").text(folder)


def read_cells(
    spark: SparkSession,
    folder: str,
    header: Sequence[str],
    *others: str,
    line_end: str = "\n",
) -> DataFrame:
    """Read the ``header`` columns by position into ``cells``; ``others`` is DDL for the rest."""
    # Spark rejects column names that differ only in case, and warns if they differ from the file's.
    distinct_names = {
        name.lower() for name in (*header, *(ddl.split()[0] for ddl in others))
    }
    names_are_unique = len(distinct_names) == len(header) + len(others)
    names = [
        quoted(name) if names_are_unique else f"cell_{i}"
        for i, name in enumerate(header)
    ]
    schema = ", ".join([*(f"{name} string" for name in names), *others])
    df = _build_csv_reader(spark, folder).csv(folder, schema=schema, lineSep=line_end)
    return df.selectExpr(
        f"cast(array({', '.join(names)}) AS array<string>) AS cells",
        *map(quoted, df.columns[len(header) :]),
    )


def read_schemaless_csv(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the verbatim header and each record's ``cells``, accepting LF or CRLF line endings."""
    header = [
        name or ""
        for name in _build_csv_reader(spark, path).csv(path, header=False).first()
    ]
    line_end = "\r\n" if header[-1].endswith("\r") else "\n"
    header[-1] = header[-1].removesuffix("\r")
    return header, read_cells(spark, path, header, line_end=line_end)


def _build_csv_reader(spark: SparkSession, folder: str):
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"CSV input is missing: {folder}")
    return spark.read.options(**_CSV_OPTIONS, multiLine=True)


def _flatten_cells(
    rows: DataFrame, header: Sequence[str], others: Sequence[str]
) -> DataFrame:
    return rows.selectExpr(
        *(f"cells[{i}]" for i in range(len(header))), *map(quoted, others)
    )


def _write(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    # Quote empty cells in single-column files, or they would be blank lines that readers skip.
    empty_value = '""' if len(rows.columns) - len(partition_by) == 1 else ""
    rows.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS,
        nullValue=empty_value,
        emptyValue=empty_value,
        maxRecordsPerFile=RECORDS_PER_FILE,
        partitionOverwriteMode="static",
    ).csv(folder, mode="overwrite")

"""Helpers for comparing results, and NumPy reference implementations of the metrics."""

from __future__ import annotations

import contextlib
import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def to_sorted_pandas(result: DataFrame | pa.Table, *sort_columns: str) -> pd.DataFrame:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pandas().sort_values(list(sort_columns), ignore_index=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``directory``."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def pairwise_auc(label, score) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    label = np.asarray(label)
    score = np.asarray(score)
    positive_scores = score[label == 1, None]
    negative_scores = score[None, label == 0]
    return float(
        np.mean(positive_scores > negative_scores)
        + np.mean(positive_scores == negative_scores) / 2
    )


def macro_f1(label, prediction) -> float:
    label = np.asarray(label)
    prediction = np.asarray(prediction)
    true_positives = np.bincount(label[label == prediction].astype(int), minlength=2)
    denominators = np.bincount(np.append(label, prediction).astype(int), minlength=2)
    return float(
        np.mean(2 * true_positives[denominators > 0] / denominators[denominators > 0])
    )


def _sort_key(value) -> tuple:
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value)
    return (0, 0) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right

"""Exact medians, means and standard deviations of numeric features, computed in bounded memory."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.cleaning import finite
from crashlens.functions.literals import constant, literal, quoted
from crashlens.operators.running import with_running_sums

HISTOGRAM_BUCKETS = 4096


@dataclass(frozen=True)
class NumericStats:
    """Median (``fill``) and post-imputation mean (``center``) and std deviation (``spread``)."""

    fill: float
    center: float
    spread: float

    def imputed(self, column: str) -> str:
        return f"coalesce({finite(column)}, {literal(self.fill)})"

    def standardized(self, column: str) -> str:
        return f"({self.imputed(column)} - {literal(self.center)}) / {literal(self.spread)}"


def fit_numerics(df: DataFrame, columns: Sequence[str]) -> dict[str, NumericStats]:
    """Compute statistics from each column's finite values, omitting columns that have none."""
    if not columns:
        return {}
    finite_df = df.selectExpr(*(f"{finite(name)} AS {name}" for name in columns))
    n_rows, *summaries = finite_df.selectExpr(
        "count(*)",
        *(
            f"""struct(count({name}) AS n, min({name}) AS low, max({name}) AS high,
                       avg({name}) AS mean, var_pop({name}) AS variance)"""
            for name in columns
        ),
    ).first()
    non_empty = {name: s for name, s in zip(columns, summaries, strict=True) if s.n}
    medians = _compute_medians(
        finite_df,
        {
            name: _MedianBracket(s.low, s.high, (s.n - 1) // 2, s.n // 2)
            for name, s in non_empty.items()
        },
    )

    stats = {}
    for name, s in non_empty.items():
        # Imputation only adds copies of the median, so the moments can be updated without a rescan.
        valid_frac = s.n / n_rows
        delta = 0.0 if s.low == s.high else s.mean - medians[name]
        variance = (
            valid_frac * s.variance + valid_frac * (1 - valid_frac) * delta * delta
        )
        stats[name] = NumericStats(
            medians[name],
            medians[name] + valid_frac * delta,
            math.sqrt(variance) or 1.0,
        )
    return stats


def fit_quantiles(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> list[np.ndarray]:
    """Return the bin edges that split each column's finite values into at most ``n_bins`` bins.

    A column with at most ``n_bins`` distinct values gets one bin per value; otherwise the bins are
    equal-frequency. Edges come from exact counts, so they do not depend on partitioning or order.
    """
    if not columns:
        return []
    counts_df = (
        df.selectExpr(
            f"posexplode(array({', '.join(map(finite, columns))})) AS (place, number)"
        )
        .where("number IS NOT NULL")
        .groupBy("place", "number")
        .count()
    )
    to_bin_index = f"* {n_bins} div covered_total"
    is_bin_edge = f"(covered - count) {to_bin_index} < covered {to_bin_index}"
    edges = (
        with_running_sums(
            counts_df, ["place"], ["number"], {"covered": "count", "seen": "1"}
        )
        .where(f"seen < seen_total AND (seen_total <= {n_bins} OR {is_bin_edge})")
        .select("place", "number")
        .collect()
    )
    return [
        np.sort([edge for col_idx, edge in edges if col_idx == i])
        for i in range(len(columns))
    ]


def transform_numerics(
    df: DataFrame,
    columns: Sequence[str],
    stats: Mapping[str, NumericStats],
    scale: bool,
) -> DataFrame:
    """Impute the columns and optionally standardize them. Those without statistics become null."""

    def column_expr(name: str) -> str:
        if name not in columns:
            return quoted(name)
        if name not in stats:
            return "double(NULL)"
        return stats[name].standardized(name) if scale else stats[name].imputed(name)

    return df.selectExpr(
        *(f"{column_expr(name)} AS {quoted(name)}" for name in df.columns)
    )


class _MedianBracket(NamedTuple):
    """A value range containing the two middle values, and their zero-based ranks within it."""

    low: float
    high: float
    lower_rank: int
    upper_rank: int


def _compute_medians(
    df: DataFrame, brackets: dict[str, _MedianBracket]
) -> dict[str, float]:
    """Compute exact medians by repeatedly narrowing each bracket to the median's histogram bucket.

    Spark's built-in exact median collects every distinct value in a single task. Here each pass
    returns a few thousand bucket counts per column and shrinks every bracket by the same factor.
    """
    medians = {}
    while True:
        medians |= {name: b.low for name, b in brackets.items() if b.low == b.high}
        brackets = {name: b for name, b in brackets.items() if name not in medians}
        if not brackets:
            return medians
        for name, (counts, lows, highs) in _histograms(df, brackets).items():
            ranks = np.array(brackets[name][2:])
            cum_counts = np.cumsum(counts)
            lower, upper = np.searchsorted(cum_counts, ranks, side="right")
            if lower == upper:
                new_ranks = ranks - (cum_counts[lower] - counts[lower])
                brackets[name] = _MedianBracket(
                    float(lows[lower]), float(highs[lower]), *new_ranks
                )
            else:
                medians[name] = float(highs[lower] / 2 + lows[upper] / 2)


def _histograms(
    df: DataFrame, brackets: Mapping[str, _MedianBracket]
) -> dict[str, list[np.ndarray]]:
    """Return the count, min and max of each non-empty bucket per column, in ascending order."""
    # Scale by 0.5 when the width of the range would overflow a double.
    ranges = [
        {
            "low": b.low,
            "high": b.high,
            "unit": 1.0 if math.isfinite(b.high - b.low) else 0.5,
        }
        for b in brackets.values()
    ]
    ranges_sql = constant(
        ranges, "array<struct<low: double, high: double, unit: double>>"
    )
    normalized = (
        "(value * r.unit - r.low * r.unit) / (r.high * r.unit - r.low * r.unit)"
    )
    buckets = (
        df.selectExpr(f"posexplode(array({', '.join(brackets)})) AS (column_no, value)")
        .selectExpr("*", f"{ranges_sql}[column_no] AS r")
        .where("value >= r.low AND value <= r.high")
        .groupBy(
            "column_no", F.expr(f"int({normalized} * {HISTOGRAM_BUCKETS}) AS bucket")
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .toArrow()
        .sort_by("bucket")
    )
    column_no = buckets["column_no"].to_numpy()
    return {
        name: [
            buckets[stat].to_numpy()[column_no == i] for stat in ("n", "low", "high")
        ]
        for i, name in enumerate(brackets)
    }

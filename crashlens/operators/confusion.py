"""Confusion matrix counts for logged predictions, and the reports derived from them.

Rows are first aggregated to four counts per group, so every metric needs only one aggregation and
downstream cost does not depend on group size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.cleaning import category
from crashlens.functions.hashing import DEFAULT_SEED
from crashlens.functions.literals import literal
from crashlens.functions.metrics import (
    CONFUSION_CELLS,
    METRIC_FORMULAS,
    N_ROWS,
    metrics,
)
from crashlens.operators.partitioning import spread

# Deduplication key for logged predictions.
PREDICTION_KEY = ["run_id", "model", "row_id"]

COUNT_COLUMNS = tuple(CONFUSION_CELLS)
HAS_VALID_PREDICTION = "label IN (0, 1) AND prediction IN (0, 1)"

# Metric values within this tolerance differ only by floating-point error and count as ties.
TIE_TOLERANCE = 1e-12


def confusion_counts(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, skipping non-binary labels/predictions."""
    count_exprs = (
        F.expr(f"count_if({condition}) AS {cell}")
        for cell, condition in CONFUSION_CELLS.items()
    )
    return predictions_df.where(HAS_VALID_PREDICTION).groupBy(*keys).agg(*count_exprs)


def aggregate_counts(
    counts_df: DataFrame, keys: Sequence[str], columns: Iterable[str] = COUNT_COLUMNS
) -> DataFrame:
    """Roll up the count columns to the coarser grouping given by ``keys``."""
    return counts_df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in columns)
    )


def confusion_counts_by_category(
    predictions_df: DataFrame, accidents_df: DataFrame, code_columns: Mapping[str, str]
) -> DataFrame:
    """Compute confusion counts per model and accident category.

    ``code_columns`` maps output names to accident columns. Predictions are pre-aggregated by model
    and accident, so each join key has at most one row per model, however many runs held it out.
    """
    per_accident_df = confusion_counts(predictions_df, ["model", "row_id"])
    joined_df = per_accident_df.join(
        accidents_df.select("row_id", *code_columns.values()), "row_id", "left"
    )
    categorized_df = joined_df.selectExpr(
        "*", *(f"{category(c)} AS {name}" for name, c in code_columns.items())
    )
    return aggregate_counts(categorized_df, ["model", *code_columns])


def with_metrics(counts_df: DataFrame, *metric_names: str) -> DataFrame:
    return counts_df.selectExpr("*", *metrics(*metric_names))


def class_report(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted means."""
    classes = {"light": ("tn", "fn", "fp"), "serious": ("tp", "fp", "fn")}
    supports = [
        f"({true_pos} + {false_neg})" for true_pos, _, false_neg in classes.values()
    ]
    is_present = [f"({' + '.join(cells)} > 0)" for cells in classes.values()]
    scores = [
        [
            f"coalesce(try_divide({true_pos}, {true_pos} + {false_pos}), 0d)",
            f"coalesce(try_divide({true_pos}, {true_pos} + {false_neg}), 0d)",
            f"coalesce(try_divide(2 * {true_pos}, 2 * {true_pos} + {false_pos} + {false_neg}), 0d)",
        ]
        for true_pos, false_pos, false_neg in classes.values()
    ]

    def average_scores(light_weight: str, serious_weight: str) -> list[str]:
        return [
            f"({light} * {light_weight} + {serious} * {serious_weight})"
            f" / ({light_weight} + {serious_weight})"
            for light, serious in zip(*scores, strict=True)
        ]

    report_rows = [
        *zip(classes, scores, supports, is_present, strict=True),
        ("accuracy", ["NULL", "NULL", METRIC_FORMULAS["accuracy"]], N_ROWS, "true"),
        (
            "macro avg",
            average_scores(*(f"int({flag})" for flag in is_present)),
            N_ROWS,
            "true",
        ),
        ("weighted avg", average_scores(*supports), N_ROWS, "true"),
    ]
    stack_args = ", ".join(
        ", ".join([literal(name), *row_scores, support, is_shown])
        for name, row_scores, support, is_shown in report_rows
    )
    columns = "report_line, precision_score, recall_score, f1_score, support, shown"
    stacked_df = counts_df.selectExpr(
        *keys, f"stack({len(report_rows)}, {stack_args}) AS ({columns})"
    )
    return stacked_df.where("shown").drop("shown")


def accuracy_trap(counts_df: DataFrame, baseline: str) -> DataFrame:
    """Rank each run's models by accuracy and macro-F1; flag those that rank higher on accuracy."""

    def rank_sql(metric: str) -> str:
        n_at_or_below = f"""count(*) OVER (PARTITION BY run_id ORDER BY {metric}
            RANGE BETWEEN UNBOUNDED PRECEDING AND {TIE_TOLERANCE} FOLLOWING)"""
        return f"int(1 + count(*) OVER (PARTITION BY run_id) - {n_at_or_below}) AS {metric}_rank"

    sort_key = f"if(model = {literal(baseline)}, NULL, struct(macro_f1_rank, model))"
    return (
        counts_df.selectExpr(
            "run_id", "model", *metrics("accuracy", "macro_f1", "majority_share")
        )
        .selectExpr("*", rank_sql("accuracy"), rank_sql("macro_f1"))
        .selectExpr(
            "*",
            "accuracy_rank < macro_f1_rank AS is_flattered",
            f"model <=> min_by(model, {sort_key}) OVER (PARTITION BY run_id) AS is_best",
        )
    )


def macro_f1_intervals(
    counts_df: DataFrame,
    keys: Sequence[str],
    level: float = 0.95,
    resamples: int = 2_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute macro-F1 and its percentile bootstrap confidence interval.

    Resampling a group's rows with replacement only changes its four counts, which are multinomial.
    Each resample therefore draws just four numbers, regardless of group size.
    """
    quantiles = [(1 - level) / 2, (1 + level) / 2]

    def bootstrap_interval(cells: list[int]) -> np.ndarray:
        rng = np.random.default_rng([seed, *cells])
        n_rows = sum(cells)
        tp, fp, fn, tn = rng.multinomial(n_rows, np.divide(cells, n_rows), resamples).T
        numerator = 2 * np.stack([tp, tn])
        denominator = numerator + fp + fn
        macro_f1 = (numerator / np.maximum(denominator, 1)).sum(axis=0) / (
            denominator > 0
        ).sum(axis=0)
        return np.quantile(macro_f1, quantiles)

    @F.arrow_udf("array<double>")
    def bounds_udf(group_counts: pa.Array) -> pa.Array:
        return pa.array(
            map(bootstrap_interval, group_counts.to_pylist()), pa.list_(pa.float64())
        )

    return (
        spread(counts_df)
        .withColumn("bounds", bounds_udf(F.array(*COUNT_COLUMNS)))
        .selectExpr(
            *keys,
            f"{N_ROWS} AS n_rows",
            *metrics("macro_f1"),
            "bounds[0] AS lower_bound",
            "bounds[1] AS upper_bound",
        )
    )

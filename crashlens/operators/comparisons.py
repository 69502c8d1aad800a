"""Order, rank and build chart data for model comparisons.

A comparison has one row per model: ``run_id``, ``line_no``, ``model`` and its metrics. ``specs_df``
describes the study's models: ``story_position``, ``display_name`` and ``colour``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.cleaning import nan_to_null
from crashlens.functions.formatting import short_name, format_three_decimals
from crashlens.functions.literals import literal
from crashlens.operators.joins import lookup_join
from crashlens.operators.running import with_row_number

BASELINE = "majority_baseline"
FALLBACK_COLOUR = "#444"

# A model that outputs no scores ranks no better than chance, so it is charted with this AUC.
CHANCE_AUC = 0.5


def with_display_order(comparison_df: DataFrame, specs_df: DataFrame) -> DataFrame:
    """Add ``place``, which orders each run's rows by ``story_position``, unlisted models last."""
    positioned_df = lookup_join(
        comparison_df, specs_df.select("model", "story_position"), ["model"], "left"
    )
    order_by = ["story_position IS NULL", "story_position", "line_no"]
    return with_row_number(positioned_df, ["run_id"], order_by, "place").selectExpr(
        "run_id",
        "line_no",
        "place",
        *(name for name in comparison_df.columns if name not in ("run_id", "line_no")),
    )


def build_leaderboard(comparison_df: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Rank each run's non-baseline models by macro-F1, breaking ties by lowest ``line_no``."""
    candidates_df = comparison_df.where(f"model != {literal(baseline)}").selectExpr(
        "run_id", "line_no", "model", f"{nan_to_null('macro_f1')} AS macro_f1"
    )
    ranked_df = with_row_number(
        candidates_df, ["run_id"], ["macro_f1 IS NULL", "-macro_f1", "line_no"], "place"
    )
    return ranked_df.select("run_id", "place", "line_no", "model", "macro_f1")


def select_best_models(
    comparison_df: DataFrame, *extra_aggs: str, baseline: str = BASELINE
) -> DataFrame:
    """Return each run's best non-baseline model, plus any ``extra_aggs`` over the run's rows."""
    is_candidate = (
        f"model != {literal(baseline)} AND {nan_to_null('macro_f1')} IS NOT NULL"
    )
    best_expr = f"""min_by(struct(model, macro_f1, line_no),
                      if({is_candidate}, struct(-macro_f1, line_no), NULL)) AS best"""
    runs_df = comparison_df.groupBy("run_id").agg(
        *map(
            F.expr,
            (best_expr, f"count_if({is_candidate}) AS n_candidates", *extra_aggs),
        )
    )
    return runs_df.selectExpr(
        "run_id",
        "best.model AS best_model",
        "best.macro_f1 AS best_macro_f1",
        "best.line_no",
        "* EXCEPT (run_id, best)",
    )


def build_metric_bars(
    comparison_df: DataFrame, specs_df: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    """Unpivot to one bar per row and metric, with its label, colour, value and formatted value."""
    metric_exprs = {name: nan_to_null(name) for name in metric_names}
    if "roc_auc" in metric_exprs:
        metric_exprs["roc_auc"] = (
            f"coalesce({metric_exprs['roc_auc']}, {literal(CHANCE_AUC)})"
        )
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in metric_exprs.items())
    return (
        _with_chart_styles(comparison_df, specs_df)
        .selectExpr(
            "*", f"stack({len(metric_exprs)}, {stack_args}) AS (metric, amount)"
        )
        .selectExpr(
            "run_id",
            "line_no",
            "metric",
            "display_name",
            "colour",
            "amount",
            f"{format_three_decimals('amount')} AS amount_text",
        )
    )


def build_accuracy_vs_f1_bars(
    comparison_df: DataFrame, specs_df: DataFrame
) -> DataFrame:
    """Pair accuracy with macro-F1 to show when high accuracy hides missed serious accidents."""
    return _with_chart_styles(comparison_df, specs_df).selectExpr(
        "run_id",
        "line_no",
        f"{short_name('display_name')} AS short_name",
        "colour",
        *(f"{nan_to_null(name)} AS {name}" for name in ("accuracy", "macro_f1")),
    )


def _with_chart_styles(comparison_df: DataFrame, specs_df: DataFrame) -> DataFrame:
    styles_df = specs_df.select("model", "display_name", "colour")
    return lookup_join(comparison_df, styles_df, ["model"], "left").selectExpr(
        *comparison_df.columns,
        "coalesce(display_name, model) AS display_name",
        f"coalesce(colour, '{FALLBACK_COLOUR}') AS colour",
    )

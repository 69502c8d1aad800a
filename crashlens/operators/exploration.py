"""Serious accident rates by year, scene code and expected risk factor."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.accidents import SEVERITY, SEVERITY_NAMES, YEAR
from crashlens.functions.cleaning import is_serious
from crashlens.operators.categories import count_categories
from crashlens.operators.running import with_running_sums

# Factors the study expected to increase severity, chosen before any model was fitted.
EXPECTED_RISKS = {
    "night": "yom_layla = 2",
    "non_urban": "sug_dereh IN (3, 4)",
    "risky_type": "sug_teuna IN (1, 5)",
}


def count_severities_by_year(accidents_df: DataFrame) -> DataFrame:
    """Count accidents by year and severity. Unlabelled rows are excluded only from the rate."""
    severity_counts = (
        f"count_if({SEVERITY} = {code}) AS n_{name}"
        for code, name in SEVERITY_NAMES.items()
    )
    agg_exprs = (
        "count(*) AS n_rows",
        *severity_counts,
        f"count_if({SEVERITY} NOT IN {tuple(SEVERITY_NAMES)}) AS n_other",
        f"count_if({SEVERITY} IS NULL) AS n_unlabelled",
        f"count_if({is_serious()}) AS n_serious",
        f"try_divide(count_if({is_serious()}), count({SEVERITY})) AS serious_rate",
    )
    return (
        accidents_df.where(f"{YEAR} IS NOT NULL")
        .groupBy(YEAR)
        .agg(*map(F.expr, agg_exprs))
    )


def compute_serious_rates(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each category's serious rate and its ``lift`` over the overall rate."""
    counts_df = count_categories(
        labelled_df, columns, "count_if(label = 1) AS n_serious"
    )
    totals_df = with_running_sums(
        counts_df, ["feature"], ["category"], {"seen": "n_rows", "hit": "n_serious"}
    )
    return totals_df.selectExpr(
        *counts_df.columns, *_rate_and_lift_sql("hit_total", "seen_total")
    )


def risk_factor_cube(
    labelled_df: DataFrame, factors: Mapping[str, str] = EXPECTED_RISKS
) -> DataFrame:
    """Compute the serious rate for every factor combination; ``all`` marks a rolled-up factor."""
    factor_exprs = (
        F.expr(
            f"CASE WHEN {condition} THEN 'yes' WHEN NOT {condition} THEN 'no' ELSE 'unknown' END {name}"
        )
        for name, condition in factors.items()
    )
    # Pre-aggregate, because cube replicates each input row once per grouping set.
    combinations_df = labelled_df.groupBy(*factor_exprs).agg(
        F.expr("count(*) AS n_rows"), F.expr("count_if(label = 1) AS n_serious")
    )
    return (
        combinations_df.coalesce(1)
        .cube(*factors)
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(n_serious) AS n_serious"))
        .selectExpr(
            *(f"coalesce({name}, 'all') AS {name}" for name in factors),
            "n_rows",
            "n_serious",
            *_rate_and_lift_sql("max(n_serious) OVER ()", "max(n_rows) OVER ()"),
        )
    )


def _rate_and_lift_sql(total_serious: str, total_rows: str) -> list[str]:
    return [
        "n_serious / n_rows AS serious_rate",
        f"try_divide(n_serious / n_rows, {total_serious} / {total_rows}) AS lift",
    ]

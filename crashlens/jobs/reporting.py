"""Report job that writes the data for the study's five figures, one CSV directory each.

Chart points have the schema ``(series, run_id, item, caption, amount)``. Points that describe the
accident data rather than a training run have ``run_id`` 0.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.accidents import LIGHT_CODE, SEVERITY, YEAR
from crashlens.functions.cleaning import is_serious
from crashlens.operators import comparisons
from crashlens.operators.decoding import decode_severities, unknown_severities
from crashlens.operators.partitioning import materialize_summary
from crashlens.session import run_concurrently
from crashlens.sources.csv_files import write_csv
from crashlens.sources.tables import SCHEMAS, create_local_table

log = logging.getLogger(__name__)

BAR_FIGURES = ("macro_f1", "roc_auc", "f1_serious")
ERRORS_FOLDER = "unknown_severities"


def build_report(
    accidents_df: DataFrame,
    comparison_df: DataFrame | None,
    specs: DataFrame | None,
    output_dir: str,
) -> DataFrame:
    """Overwrite the figure tables in ``output_dir``, and return all chart points.

    Without a comparison, the model figures are written empty so that no stale output remains.
    Unknown severity codes are not charted; they are logged and written as errors.
    """
    spark = accidents_df.sparkSession
    if comparison_df is None:
        comparison_df = create_local_table(spark, [], SCHEMAS["model_comparisons"])
    if specs is None:
        specs = create_local_table(spark, [], SCHEMAS["model_specs"])

    counts = materialize_summary(
        accidents_df.groupBy(SEVERITY, YEAR).agg(F.expr("count(*) AS n_rows"))
    )
    overview_df = materialize_summary(_build_overview(counts))
    figures = {
        "overview": overview_df,
        "accuracy_trap": comparisons.build_accuracy_vs_f1_bars(comparison_df, specs),
        **{
            name: comparisons.build_metric_bars(comparison_df, specs, [name])
            for name in BAR_FIGURES
        },
    }
    write_tasks = [
        partial(write_csv, df, f"{output_dir}/{name}") for name, df in figures.items()
    ]
    write_tasks.append(
        partial(_report_unknown_severities, counts, f"{output_dir}/{ERRORS_FOLDER}")
    )
    run_concurrently(spark, write_tasks)

    bars_df = comparisons.build_metric_bars(
        comparison_df, specs, ["accuracy", *BAR_FIGURES]
    )
    return overview_df.union(
        bars_df.select("metric", "run_id", "line_no", "display_name", "amount")
    )


def _build_overview(counts: DataFrame) -> DataFrame:
    """Count accidents by severity, class and year. Both classes appear even with a zero count."""
    by_severity_df = decode_severities(counts).selectExpr(
        "'severity' AS series",
        f"bigint({SEVERITY}) AS item",
        "severity_name AS caption",
        "n_rows",
    )
    class_counts_expr = f"""stack(2, 0, 'light', if({SEVERITY} = {LIGHT_CODE}, n_rows, 0),
                           1, 'serious', if({is_serious()}, n_rows, 0))"""
    by_class_df = counts.selectExpr("'class'", class_counts_expr)
    known_year_df = counts.where(f"{YEAR} IS NOT NULL")
    by_year_df = known_year_df.selectExpr("'year'", YEAR, f"string({YEAR})", "n_rows")
    zero_counts_df = counts.sparkSession.sql(
        "VALUES ('class', 0, 'light', 0), ('class', 1, 'serious', 0)"
    )
    return (
        by_severity_df.union(by_class_df)
        .union(by_year_df)
        .union(zero_counts_df)
        .groupBy("series", "item", "caption")
        .agg(F.expr("double(sum(n_rows)) AS amount"))
        .selectExpr("series", "0L AS run_id", "item", "caption", "amount")
    )


def _report_unknown_severities(counts: DataFrame, folder: str) -> None:
    unknown_df = materialize_summary(
        unknown_severities(counts).groupBy(SEVERITY).agg(F.expr("sum(n_rows) n_rows"))
    )
    write_csv(unknown_df, folder)
    if not unknown_df.isEmpty():
        log.error("Some accidents have an unknown severity code; see %s", folder)

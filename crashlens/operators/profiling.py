"""Data quality profiling for the accident table, using one scan with map-side aggregation each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.accidents import SEVERITY, YEAR
from crashlens.functions.cleaning import finite, nan_to_null
from crashlens.functions.literals import constant
from crashlens.operators.categories import count_categories, count_codes
from crashlens.operators.confusion import aggregate_counts

# A HyperLogLog sketch with 2**14 registers estimates distinct counts with a 0.8% standard error.
SKETCH_BITS = 14

IS_LATE = f"{YEAR} < year_source"


def count_loaded_rows(accidents_df: DataFrame) -> DataFrame:
    """Count all, unlabelled and late rows and distinct accidents, per source year and ``total``."""
    count_exprs = {
        "n_rows": "count(*)",
        "n_unlabelled": f"count_if({SEVERITY} IS NULL)",
        "n_late": f"count_if({IS_LATE})",
        "n_accidents": "count(DISTINCT accident_id)",
    }
    rollup_df = (
        accidents_df.rollup("year_source")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
        .selectExpr(
            "coalesce(string(year_source), 'total') AS loaded_from", *count_exprs
        )
    )
    # A rollup over empty input produces no total row, so union in a row of zeros.
    zero_total_df = accidents_df.sparkSession.sql("VALUES ('total', 0, 0, 0, 0)")
    return aggregate_counts(
        rollup_df.union(zero_total_df), ["loaded_from"], count_exprs
    )


def profile_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and fraction of null, NaN or infinite values per column and source year."""
    dtypes = dict(df.dtypes)
    value_exprs = (
        finite(name) if dtypes[name] == "double" else name for name in columns
    )
    counts_sql = ", ".join(
        f"'{name}', count({expr})"
        for name, expr in zip(columns, value_exprs, strict=True)
    )
    return (
        df.groupBy("year_source")
        .agg(F.expr("count(*) AS n_rows"), F.expr(f"map({counts_sql}) AS present"))
        .selectExpr(
            "year_source", "n_rows", "explode(present) AS (column_name, n_present)"
        )
        .selectExpr(
            "year_source",
            "column_name",
            "n_rows",
            "n_rows - n_present AS n_missing",
            "(n_rows - n_present) / n_rows AS missing_share",
            "n_present = 0 AS all_missing",
        )
    )


def profile_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's value count and approximate cardinality, per source year and ``total``.

    The total merges the yearly HyperLogLog sketches, so the input is scanned only once.
    """
    dtypes = dict(df.dtypes)

    def build_summary_sql(name: str) -> str:
        value_expr = name
        if dtypes[name] not in ("int", "bigint", "string"):
            value_expr = f"if({nan_to_null(name)} IS NULL, NULL, xxhash64({name}))"
        return f"""struct('{name}' AS column_name, count({value_expr}) AS n_values,
                          hll_sketch_agg({value_expr}, {SKETCH_BITS}) AS sketch)"""

    return (
        df.groupBy("year_source")
        .agg(
            F.expr(f"array({', '.join(map(build_summary_sql, columns))}) AS summaries")
        )
        .selectExpr("year_source", "inline(summaries)")
        .selectExpr("*", "explode(array(string(year_source), 'total')) AS loaded_from")
        .groupBy("loaded_from", "column_name")
        .agg(
            F.expr("sum(n_values) AS n_values"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_distinct"),
        )
    )


def compute_approx_percentiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each column's finite values to within ``rank_error``."""
    quantiles_sql = constant([pct / 100 for pct in range(1, 100)], "array<double>")
    summaries_sql = ", ".join(
        f"""struct('{name}' AS feature, count({finite(name)}) AS n_values,
            approx_percentile({finite(name)}, {quantiles_sql}, {int(2 / rank_error)}) AS estimates)"""
        for name in columns
    )
    return (
        df.selectExpr(f"array({summaries_sql}) AS summaries")
        .selectExpr("inline(summaries)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr("feature", "place + 1 AS pct", "n_values", "estimate")
    )


def find_unknown_codes(
    df: DataFrame, code_labels_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return codes missing from the lookup table, with their row counts and source year ranges."""
    code_counts_df = count_codes(
        df, columns, "min(year_source) AS first_year", "max(year_source) AS last_year"
    )
    # Use a left join and filter: an anti join would be pushed below the aggregation and would
    # probe once per row and column.
    known_codes_df = code_labels_df.selectExpr(
        "field_name", "code", "true AS is_listed"
    )
    return (
        code_counts_df.where("code IS NOT NULL")
        .withColumnRenamed("feature", "field_name")
        .join(known_codes_df, ["field_name", "code"], "left")
        .where("is_listed IS NULL")
        .drop("is_listed")
    )


def compute_category_coverage(
    train_df: DataFrame, new_df: DataFrame, columns: Sequence[str], min_rows: int
) -> DataFrame:
    """Count, per feature, the new rows whose category is frequent, rare or unseen in training."""
    combined_df = train_df.selectExpr(*columns, "false AS is_new").union(
        new_df.selectExpr(*columns, "true")
    )
    counts_df = count_categories(
        combined_df,
        columns,
        "count_if(is_new) AS n_new",
        "count_if(NOT is_new) AS n_train",
    )
    return counts_df.groupBy("feature").agg(
        F.expr(f"sum(if(n_train >= {min_rows}, n_new, 0)) AS frequent_rows"),
        F.expr(f"sum(if(n_train > 0 AND n_train < {min_rows}, n_new, 0)) AS rare_rows"),
        F.expr("sum(if(n_train = 0, n_new, 0)) AS unseen_rows"),
        F.expr("count_if(n_train = 0) AS unseen_categories"),
        F.expr(
            "min_by(category, if(n_train = 0, struct(-n_new, category), NULL)) AS top_unseen"
        ),
    )

"""Measure pairwise feature interactions using mutual information with severity."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.literals import constant, quoted
from crashlens.operators.partitioning import materialize_summary, spread

MIN_GROUP_ROWS = 40


def compute_pairwise_mutual_information(
    df: DataFrame, columns: Sequence[str], min_rows: int = MIN_GROUP_ROWS
) -> DataFrame:
    """Compute the mutual information between each pair of ``columns`` and ``label``, in nats.

    Null is its own category. Groups under ``min_rows`` are pooled, and the estimate is
    bias-corrected for the number of groups. ``synergy`` is the pair's information minus that of
    its two columns. All groupings are counted in one pass, with single columns as self-pairs.
    """
    pairs = [
        {"a": a, "b": b}
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    ]
    groups_df = (
        spread(
            df.selectExpr("label", f"array({', '.join(map(quoted, columns))}) AS codes")
        )
        .selectExpr("*", f"inline({constant(pairs, 'array<struct<a: int, b: int>>')})")
        .groupBy("a", "b", F.expr("codes[a] AS first"), F.expr("codes[b] AS second"))
        .agg(F.expr("count(*) AS n"), F.expr("sum(label) AS serious"))
        .groupBy("a", "b", F.expr(f"if(n >= {min_rows}, array(first, second), NULL)"))
        .agg(F.expr("sum(n) AS n"), F.expr("sum(serious) AS serious"))
    )
    info_gain = f"{_weighted_entropy_sql('sum(n)', 'sum(serious)')} - sum({_weighted_entropy_sql('n', 'serious')})"
    mutual_info_df = materialize_summary(
        groups_df.groupBy("a", "b").agg(
            F.expr("count(*) AS n_groups"),
            F.expr(f"({info_gain} - (count(*) - 1) / 2) / sum(n) AS info_pair"),
        )
    )
    marginal_df = mutual_info_df.where("a = b")
    names = constant(list(columns), "array<string>")
    return (
        mutual_info_df.where("a < b")
        .join(marginal_df.selectExpr("a", "info_pair AS info_a"), "a")
        .join(marginal_df.selectExpr("b", "info_pair AS info_b"), "b")
        .selectExpr(
            f"{names}[a] AS feature_a",
            f"{names}[b] AS feature_b",
            "n_groups",
            "info_a",
            "info_b",
            "info_pair",
            "info_pair - info_a - info_b AS synergy",
        )
    )


def _weighted_entropy_sql(n_rows: str, n_serious: str) -> str:
    """Return SQL for a group's label entropy multiplied by its row count."""
    class_counts = n_serious, f"({n_rows} - {n_serious})"
    return "({} + {})".format(
        *(f"if({n} > 0, {n} * ln({n_rows} / {n}), 0)" for n in class_counts)
    )

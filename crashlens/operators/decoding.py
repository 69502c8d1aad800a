"""Map codes to labels. Severity codes are validated; unknown scene codes pass through as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.accidents import SEVERITY, SEVERITY_NAMES
from crashlens.functions.cleaning import category
from crashlens.operators.categories import CategoryLookup

_IS_KNOWN_SEVERITY = f"{SEVERITY} IN {tuple(SEVERITY_NAMES)}"


def decode_severities(df: DataFrame, stop_on_unknown: bool = False) -> DataFrame:
    """Keep the rows with a known severity and add ``severity_name``.

    Unknown codes never get a default name. Their rows are dropped (see :func:`unknown_severities`)
    or, with ``stop_on_unknown``, fail the job with an error that includes the code.
    """
    when_clauses = " ".join(
        f"WHEN {code} THEN '{name}'" for code, name in SEVERITY_NAMES.items()
    )
    error_expr = f"raise_error(concat('Unknown severity code ', {SEVERITY}))"
    return df.where(
        f"{SEVERITY} IS NOT NULL" if stop_on_unknown else _IS_KNOWN_SEVERITY
    ).selectExpr(
        "*", f"CASE {SEVERITY} {when_clauses} ELSE {error_expr} END AS severity_name"
    )


def unknown_severities(df: DataFrame) -> DataFrame:
    """Return the rows whose severity is non-null but not a known code."""
    return df.where(f"NOT {_IS_KNOWN_SEVERITY}")


def with_code_labels(
    df: DataFrame, code_labels_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace each code with its label (the minimum if several), defaulting to the code as text."""
    labels_df = (
        code_labels_df.where("code IS NOT NULL AND label_text IS NOT NULL")
        .groupBy(F.expr("field_name AS feature"), F.expr("string(code) AS category"))
        .agg(F.expr("min(label_text) AS value"))
    )
    return CategoryLookup(labels_df).replace(df, columns, default=category("{}"))

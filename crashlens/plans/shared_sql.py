"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from crashlens.accidents import CODE_COLUMNS

LABEL = "(humrat_teuna <= 2)::int"
TRAINING = f"(SELECT *, {LABEL} AS label FROM accidents WHERE humrat_teuna IS NOT NULL)"

CONFUSION = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn"""
ACCURACY = "(tp + tn) / (tp + fp + fn + tn)"
F1_SERIOUS = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
MACRO_F1 = "list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)])"


def render_per_column(
    columns: Iterable[str], template: str, separator: str = ", "
) -> str:
    """Render ``template`` per column and join the results; ``{c}`` is the name, ``{C}`` its uppercase form."""
    return separator.join(template.format(c=c, C=c.upper()) for c in columns)


def unpivot_categories_sql(relation: str, *id_columns: str) -> str:
    """Build SQL that unpivots ``relation`` to ``id_columns``, ``feature``, ``feature_no`` and ``category``."""
    return f"""(
        SELECT {"".join(f"{name}, " for name in id_columns)}
            unnest([{render_per_column(CODE_COLUMNS, "'{c}'")}]) AS feature,
            unnest(range({len(CODE_COLUMNS)})) AS feature_no,
            unnest([{render_per_column(CODE_COLUMNS, "coalesce({c}::text, '__MISSING__')")}]) AS category
        FROM {relation})"""

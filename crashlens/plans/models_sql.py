"""DuckDB reference SQL for the majority baseline and the saved linear models."""

from __future__ import annotations

from crashlens.accidents import NUMERIC_COLUMNS
from crashlens.plans.shared_sql import (
    CONFUSION,
    LABEL,
    MACRO_F1,
    TRAINING,
    unpivot_categories_sql,
    render_per_column,
)


def linear_scores_sql(relation: str, key: str) -> str:
    """Build SQL for each saved model's margin, probability, score and prediction per ``key`` in ``relation``."""
    numeric_terms = render_per_column(
        NUMERIC_COLUMNS,
        f"""SELECT model, {key},
            weight * (if(isfinite({{c}}::double), {{c}}, fill) - center) / nullif(spread, 0)
        FROM given JOIN linear_weights ON feature = '{{c}}'""",
        " UNION ALL ",
    )
    return f"""
    WITH given AS (SELECT * FROM {relation}),
    models AS (SELECT model, bool_and(link = 'logit') AS is_logit FROM linear_weights GROUP BY ALL),
    terms AS (
        SELECT unnest((SELECT list(model) FROM models)) AS model, {key}, 0::double AS term
        FROM given
        UNION ALL
        SELECT model, {key}, weight FROM given JOIN linear_weights ON feature = 'intercept'
        UNION ALL
        SELECT model, {key}, weight
        FROM {unpivot_categories_sql("given", key)} JOIN linear_weights USING (feature, category)
        UNION ALL {numeric_terms})
    SELECT model, {key}, sum(if(isnan(term), 0, term)) AS margin,
        CASE WHEN is_logit THEN 1 / (1 + exp(-margin)) END AS probability,
        coalesce(probability, margin) AS score, (margin > 0)::int AS prediction
    FROM terms JOIN models USING (model) GROUP BY model, {key}, is_logit"""


MAJORITY_SCORES = f"""
WITH commonest AS (SELECT coalesce(avg(label) > 0.5, false)::int AS class FROM {TRAINING})
SELECT row_id, {LABEL} AS label, (SELECT class::double FROM commonest) AS score,
    (SELECT class FROM commonest) AS prediction
FROM new_accidents"""

SAVED_MODEL_SCORES = linear_scores_sql("new_accidents", "row_id")

SAVED_MODEL_QUALITY = f"""
SELECT model, year_source, {CONFUSION}, {MACRO_F1} AS macro_f1
FROM ({linear_scores_sql(TRAINING, "row_id")}) JOIN {TRAINING} USING (row_id)
GROUP BY model, year_source"""

"""DuckDB reference SQL for the ranking, manifest and chart queries."""

from __future__ import annotations

from crashlens.accidents import CODE_COLUMNS
from crashlens.plans.features_sql import SPLIT_SIZES
from crashlens.plans.shared_sql import render_per_column

_METRIC_COLUMNS = (
    "accuracy",
    "balanced_accuracy",
    "macro_f1",
    "f1_serious",
    "roc_auc",
    "train_seconds",
)

_STYLED_COMPARISONS = f"""(
    SELECT c.* REPLACE ({render_per_column(_METRIC_COLUMNS, "if(isnan({c}), NULL, {c}) AS {c}")}), story_position,
        coalesce(display_name, c.model) AS display_name, coalesce(colour, '#444') AS colour
    FROM model_comparisons c LEFT JOIN model_specs s ON c.model = s.model)"""

_BARS = f"""(
    SELECT run_id, line_no, unnest(['accuracy', 'macro_f1', 'roc_auc', 'f1_serious']) AS metric,
        display_name, colour,
        unnest([accuracy, macro_f1, coalesce(roc_auc, 0.5), f1_serious]) AS amount
    FROM {_STYLED_COMPARISONS})"""

CHART_POINTS = f"""
SELECT metric AS series, run_id, line_no AS item, display_name AS caption, amount FROM {_BARS}
UNION ALL
SELECT 'severity', 0, humrat_teuna, ['fatal', 'severe', 'light'][humrat_teuna], count(*)
FROM accidents WHERE humrat_teuna IN (1, 2, 3) GROUP BY humrat_teuna
UNION ALL SELECT 'class', 0, 0, 'light', count(*) FROM accidents WHERE humrat_teuna = 3
UNION ALL SELECT 'class', 0, 1, 'serious', count(*) FROM accidents WHERE humrat_teuna <= 2
UNION ALL
SELECT 'year', 0, shnat_teuna, shnat_teuna::text, count(*)
FROM accidents WHERE shnat_teuna IS NOT NULL GROUP BY shnat_teuna"""

ORDERED_COMPARISONS = f"""
SELECT run_id, line_no,
    (row_number() OVER (PARTITION BY run_id ORDER BY story_position NULLS LAST, line_no))::int
        AS place,
    {render_per_column(("model", "family", "act"), "nullif({c}, '') AS {c}")}, {", ".join(_METRIC_COLUMNS)}
FROM {_STYLED_COMPARISONS}"""

LEADERBOARD = f"""
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY macro_f1 DESC NULLS LAST, line_no))::int
        AS place,
    line_no, model, macro_f1
FROM {_STYLED_COMPARISONS} WHERE model <> 'majority_baseline'"""

BEST_MODELS = f"""
WITH candidates AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS n FROM ({LEADERBOARD})
    WHERE macro_f1 IS NOT NULL)
SELECT run_id, model AS best_model, macro_f1 AS best_macro_f1, line_no,
    coalesce(n, 0) AS n_candidates
FROM (SELECT DISTINCT run_id FROM model_comparisons)
    LEFT JOIN (SELECT * FROM candidates WHERE place = 1) USING (run_id)"""

MANIFESTS = f"""
WITH split AS ({SPLIT_SIZES}),
stories AS (
    SELECT run_id, list(model ORDER BY line_no) AS story FROM model_comparisons GROUP BY ALL)
SELECT run_id, 'binary_serious_vs_light' AS task, story,
    {render_per_column(("n_train", "n_test", "pos_rate"), "(SELECT {c} FROM split) AS {c}")},
    best_model, best_macro_f1, {list(CODE_COLUMNS)} AS features_cat,
    ['shnat_teuna', 'x', 'y'] AS features_num,
    ['sug_dereh', 'shaa', 'yom_layla', 'yom_bashavua', 'mahoz', 'shnat_teuna'] AS naive_features
FROM stories JOIN ({BEST_MODELS}) USING (run_id)"""

METRIC_BARS = f"""
SELECT *, CASE WHEN isfinite(amount) THEN printf('%.3f', amount) END AS amount_text
FROM {_BARS} WHERE metric <> 'accuracy'"""

ACCURACY_VS_F1 = f"""
SELECT run_id, line_no, left(regexp_replace(display_name, '^[^ ]* ', ''), 18) AS short_name,
    colour, accuracy, macro_f1
FROM {_STYLED_COMPARISONS}"""

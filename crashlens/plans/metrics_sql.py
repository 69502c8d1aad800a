"""DuckDB reference SQL for the metric queries."""

from __future__ import annotations

from crashlens.plans.shared_sql import ACCURACY, CONFUSION, F1_SERIOUS, MACRO_F1

VALID_PREDICTIONS = "(SELECT DISTINCT * FROM holdout_scores WHERE label IN (0, 1) AND prediction IN (0, 1))"

HEADLINE_METRICS = f"""
SELECT run_id, model, {CONFUSION}, {ACCURACY} AS accuracy,
    list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
    {MACRO_F1} AS macro_f1, {F1_SERIOUS} AS f1_serious
FROM {VALID_PREDICTIONS} GROUP BY run_id, model"""

CLASS_REPORT = f"""
WITH classes AS (
    SELECT run_id, model, ['light', 'serious'][class + 1] AS report_line,
        count(*) FILTER (label = class AND prediction = class) AS hits,
        count(*) FILTER (prediction = class) AS predicted,
        count(*) FILTER (label = class) AS support,
        coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
        2 * hits / (predicted + support) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM {VALID_PREDICTIONS})
    GROUP BY run_id, model, class HAVING predicted + support > 0)
SELECT run_id, model, report_line, p AS precision_score, r AS recall_score, f AS f1_score, support
FROM classes
UNION ALL
SELECT run_id, model, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::bigint
FROM classes GROUP BY run_id, model
UNION ALL
SELECT run_id, model, 'macro avg', avg(p), avg(r), avg(f), sum(support)::bigint
FROM classes GROUP BY run_id, model
UNION ALL
SELECT run_id, model, 'weighted avg', sum(p * support) / sum(support),
    sum(r * support) / sum(support), sum(f * support) / sum(support), sum(support)::bigint
FROM classes GROUP BY run_id, model"""

ACCURACY_PARADOX = f"""
WITH measured AS ({HEADLINE_METRICS}),
ranked AS (
    SELECT run_id, model, accuracy, macro_f1,
        greatest(tp + fn, tn + fp) / (tp + fp + fn + tn) AS majority_share,
        (SELECT 1 + count(*) FROM measured other WHERE other.run_id = measured.run_id
            AND other.accuracy > measured.accuracy + 1e-12)::int AS accuracy_rank,
        (SELECT 1 + count(*) FROM measured other WHERE other.run_id = measured.run_id
            AND other.macro_f1 > measured.macro_f1 + 1e-12)::int AS macro_f1_rank
    FROM measured)
SELECT *, accuracy_rank < macro_f1_rank AS is_flattered,
    model <> 'majority_baseline' AND 1 = row_number() OVER (
        PARTITION BY run_id ORDER BY model = 'majority_baseline', macro_f1_rank, model) AS is_best
FROM ranked"""

DISTRICT_METRICS = f"""
SELECT model, coalesce(mahoz::text, '__MISSING__') AS district,
    coalesce(sug_dereh::text, '__MISSING__') AS road_type, {CONFUSION},
    tp / nullif(tp + fn, 0) AS recall_serious, {MACRO_F1} AS macro_f1
FROM {VALID_PREDICTIONS} LEFT JOIN accidents USING (row_id) GROUP BY model, district, road_type"""

_SCORES_CTES = """
WITH logged AS (
    SELECT DISTINCT run_id, model, row_id, label,
        if(isnan(probability), NULL, probability) AS probability,
        if(isnan(margin), NULL, margin) AS margin
    FROM holdout_scores WHERE label IN (0, 1)),
scored AS (
    SELECT run_id, model, label,
        CASE WHEN count(probability) OVER own > 0 THEN 'probability'
            WHEN count(margin) OVER own > 0 THEN 'margin' ELSE 'none' END AS score_kind,
        if(score_kind = 'probability', probability, margin) AS score
    FROM logged WINDOW own AS (PARTITION BY run_id, model)),
cuts AS (
    SELECT DISTINCT run_id, model, score + 0 AS threshold,
        (sum(label) OVER above)::bigint AS tp, (sum(1 - label) OVER above)::bigint AS fp,
        (sum(label) OVER own - tp)::bigint AS fn, (sum(1 - label) OVER own - fp)::bigint AS tn
    FROM scored WHERE score IS NOT NULL
    WINDOW own AS (PARTITION BY run_id, model),
        above AS (PARTITION BY run_id, model ORDER BY score DESC))
"""

# ROC-AUC via the Mann-Whitney rank-sum formula; tied scores get their average rank.
AREA_UNDER_CURVE = f"""{_SCORES_CTES},
ranked AS (
    SELECT *, (rank() OVER below + count(*) OVER below) / 2 AS mean_rank FROM scored
    WINDOW below AS (PARTITION BY run_id, model ORDER BY score NULLS LAST))
SELECT run_id, model, score_kind, count(score) FILTER (label = 1) AS n_serious,
    count(score) FILTER (label = 0) AS n_light,
    (sum(mean_rank) FILTER (label = 1 AND score IS NOT NULL) - n_serious * (n_serious + 1) / 2)
        / nullif(n_serious * n_light, 0) AS roc_auc
FROM ranked GROUP BY run_id, model, score_kind"""

CURVE_POINTS = f"""{_SCORES_CTES}
SELECT * EXCLUDE (fn, tn), tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr
FROM cuts"""

BEST_THRESHOLDS = f"""{_SCORES_CTES},
near_best AS (
    SELECT *, {MACRO_F1} AS macro_f1 FROM cuts
    QUALIFY macro_f1 >= max(macro_f1) OVER (PARTITION BY run_id, model) - 1e-12)
SELECT * FROM near_best QUALIFY threshold = max(threshold) OVER (PARTITION BY run_id, model)"""

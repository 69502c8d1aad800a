"""DuckDB reference SQL for the profiling, exploration and decoding queries."""

from __future__ import annotations

from crashlens.accidents import ALL_FEATURES, CODE_COLUMNS, SEVERITY
from crashlens.plans.shared_sql import (
    TRAINING,
    unpivot_categories_sql,
    render_per_column,
)

LOAD_COUNTS = """
SELECT coalesce(year_source::text, 'total') AS loaded_from, count(*) AS n_rows,
    count(*) - count(humrat_teuna) AS n_unlabelled,
    count(*) FILTER (shnat_teuna < year_source) AS n_late,
    count(DISTINCT accident_id) AS n_accidents
FROM accidents GROUP BY ROLLUP (year_source)"""

MISSING_VALUES = render_per_column(
    (SEVERITY, *ALL_FEATURES.columns),
    """SELECT year_source, '{c}' AS column_name, count(*) AS n_rows,
        count(*) FILTER ({c} IS NULL OR NOT isfinite({c}::double)) AS n_missing,
        n_missing / n_rows AS missing_share, n_missing = n_rows AS all_missing
    FROM accidents GROUP BY year_source""",
    " UNION ALL ",
)

UNKNOWN_CODES = f"""
SELECT field_name, code, count(*) AS n_rows, min(year_source) AS first_year,
    max(year_source) AS last_year
FROM (UNPIVOT accidents ON {SEVERITY}, {", ".join(CODE_COLUMNS)} INTO NAME field_name VALUE code)
    ANTI JOIN code_labels USING (field_name, code)
GROUP BY ALL"""

CATEGORY_COVERAGE = f"""
WITH seen AS (SELECT feature, category, count(*) AS m FROM {unpivot_categories_sql(TRAINING)} GROUP BY ALL),
new AS (SELECT feature, category, count(*) AS n FROM {unpivot_categories_sql("new_accidents")} GROUP BY ALL)
SELECT feature,
    coalesce(sum(n) FILTER (m >= 40), 0)::bigint AS frequent_rows,
    coalesce(sum(n) FILTER (m < 40), 0)::bigint AS rare_rows,
    coalesce(sum(n) FILTER (m IS NULL), 0)::bigint AS unseen_rows,
    count(*) FILTER (m IS NULL) AS unseen_categories,
    first(category ORDER BY n DESC, category) FILTER (m IS NULL) AS top_unseen
FROM new FULL JOIN seen USING (feature, category) GROUP BY feature"""

SEVERITY_PER_YEAR = """
SELECT shnat_teuna, count(*) AS n_rows,
    count(*) FILTER (humrat_teuna = 1) AS n_fatal,
    count(*) FILTER (humrat_teuna = 2) AS n_severe,
    count(*) FILTER (humrat_teuna = 3) AS n_light,
    count(*) FILTER (humrat_teuna NOT IN (1, 2, 3)) AS n_other,
    count(*) FILTER (humrat_teuna IS NULL) AS n_unlabelled,
    count(*) FILTER (humrat_teuna <= 2) AS n_serious,
    avg((humrat_teuna <= 2)::int) AS serious_rate
FROM accidents WHERE shnat_teuna IS NOT NULL GROUP BY ALL"""

_RATE_AND_LIFT = f"""
    count(*) AS n_rows, sum(label)::bigint AS n_serious, avg(label) AS serious_rate,
    avg(label) / (SELECT nullif(avg(label), 0) FROM {TRAINING}) AS lift"""

SERIOUS_RATES = f"""
SELECT feature, category, {_RATE_AND_LIFT}
FROM {unpivot_categories_sql(TRAINING, "label")} GROUP BY feature, category"""

_FACTORS = ("night", "non_urban", "risky_type")
_FLAG_LABEL_TEMPLATE = (
    "CASE {c} WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END AS {c}"
)

RISK_FACTOR_CUBE = f"""
WITH flags AS (
    SELECT label, yom_layla = 2 AS night, sug_dereh IN (3, 4) AS non_urban,
        sug_teuna IN (1, 5) AS risky_type
    FROM {TRAINING}),
answers AS (SELECT label, {render_per_column(_FACTORS, _FLAG_LABEL_TEMPLATE)} FROM flags)
SELECT {render_per_column(_FACTORS, "coalesce({c}, 'all') AS {c}")}, {_RATE_AND_LIFT}
FROM answers GROUP BY CUBE ({render_per_column(_FACTORS, "answers.{c}")}) HAVING count(*) > 0"""

NAMED_SEVERITIES = """
SELECT row_id, humrat_teuna, ['fatal', 'severe', 'light'][humrat_teuna] AS severity_name
FROM accidents WHERE humrat_teuna IN (1, 2, 3)"""

_DECODE_TEMPLATE = """coalesce(
    (SELECT min(label_text) FROM code_labels WHERE field_name = '{c}' AND code = accidents.{c}),
    {c}::text, '__MISSING__') AS {c}"""

LABELLED_CODES = (
    f"SELECT row_id, {render_per_column(CODE_COLUMNS, _DECODE_TEMPLATE)} FROM accidents"
)

PAIRWISE_MUTUAL_INFORMATION = f"""
WITH cells AS (FROM {unpivot_categories_sql(TRAINING, "row_id", "label")}),
paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.label,
        a.category || ',' || b.category AS codes
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.feature_no <= b.feature_no),
counted AS (
    SELECT feature_a, feature_b, label, codes, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY feature_a, feature_b, codes) AS in_group
    FROM paired GROUP BY feature_a, feature_b, label, codes),
merged AS (
    SELECT feature_a, feature_b, label, if(in_group < 40, 'rest', codes) AS name, sum(n) AS n
    FROM counted GROUP BY ALL),
shares AS (
    SELECT *, sum(n) OVER (PARTITION BY feature_a, feature_b) AS total,
        sum(n) OVER (PARTITION BY feature_a, feature_b, name) AS in_group,
        sum(n) OVER (PARTITION BY feature_a, feature_b, label) AS in_class
    FROM merged),
measured AS (
    SELECT feature_a, feature_b, count(DISTINCT name) AS n_groups,
        sum(n / total * ln(n * total / (in_group * in_class)))
            - (n_groups - 1) / (2 * max(total)) AS info
    FROM shares GROUP BY feature_a, feature_b)
SELECT pair.feature_a, pair.feature_b, pair.n_groups, a.info AS info_a, b.info AS info_b,
    pair.info AS info_pair, pair.info - a.info - b.info AS synergy
FROM measured pair
JOIN measured a ON a.feature_a = pair.feature_a AND a.feature_b = pair.feature_a
JOIN measured b ON b.feature_a = pair.feature_b AND b.feature_b = pair.feature_b
WHERE pair.feature_a <> pair.feature_b"""

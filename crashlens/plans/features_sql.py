"""DuckDB SQL reference implementations of the preprocessing and encoding queries."""

from __future__ import annotations

from crashlens.accidents import CODE_COLUMNS, NUMERIC_COLUMNS
from crashlens.plans.shared_sql import (
    LABEL,
    TRAINING,
    unpivot_categories_sql,
    render_per_column,
)

_FINITE = "CASE WHEN isfinite({c}::double) THEN {c}::double END"

TRAINING_TABLE = f"""
SELECT row_id, label, {render_per_column(CODE_COLUMNS, "coalesce({c}::text, '__MISSING__') AS {c}")},
    {render_per_column(NUMERIC_COLUMNS, _FINITE + " AS {c}")}
FROM {TRAINING}"""

BASELINE_FEATURE_TABLE = f"""
SELECT row_id, label, sug_dereh, shaa, yom_layla, yom_bashavua, mahoz, shnat_teuna
FROM ({TRAINING_TABLE})"""

SPLIT_SIZES = f"""
WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (label = 1) AS serious, (n + 4) // 5 AS n_test,
        n - n_test AS n_train
    FROM {TRAINING})
SELECT n_train, n_test,
    CASE WHEN n = 0 THEN 0
        ELSE n_train * serious // n + (2 * (n_train * serious % n) > n)::int END AS train_serious,
    serious - train_serious AS test_serious, serious / nullif(n, 0) AS pos_rate
FROM sizes"""

CLASS_WEIGHTS = f"""
WITH sizes AS (SELECT label, count(*) AS m FROM {TRAINING} GROUP BY label),
weights AS (
    SELECT label, avg(m) OVER () / m AS weight, max(m) OVER () / m AS max_scaled_weight FROM sizes)
SELECT row_id, label, weight, max_scaled_weight FROM {TRAINING} JOIN weights USING (label)"""

_PREPROCESSING_CTES = f"""
WITH everything AS (
    SELECT 'train' AS origin, * FROM {TRAINING}
    UNION ALL SELECT 'new', *, {LABEL} FROM new_accidents),
codes AS (SELECT * FROM {unpivot_categories_sql("everything", "origin", "row_id", "label")}),
counted AS (
    SELECT feature, feature_no, category, count(*) AS n_rows, sum(label) AS n_serious,
        n_rows < 40 AS is_rare, CASE WHEN NOT is_rare THEN category END AS term
    FROM codes WHERE origin = 'train' GROUP BY feature, feature_no, category),
vocabulary AS (
    SELECT *, (rank() OVER (PARTITION BY feature ORDER BY category) - 1)::int AS ordinal,
        (dense_rank() OVER (PARTITION BY feature ORDER BY term NULLS LAST) - 1)::int AS own_slot,
        (dense_rank() OVER (ORDER BY feature_no, term NULLS LAST) - 1)::int AS slot
    FROM counted),
encoded AS (
    SELECT codes.*, slot, coalesce(ordinal, -1) AS ordinal,
        coalesce((n_serious + 0.5)::double / (n_rows + 1), 0.5) AS rate
    FROM codes LEFT JOIN vocabulary USING (feature, feature_no, category)),
numbers AS (
    SELECT origin, row_id, label, unnest([{render_per_column(NUMERIC_COLUMNS, "'{c}'")}]) AS feature,
        unnest(range({len(NUMERIC_COLUMNS)})) + {len(CODE_COLUMNS)} AS feature_no,
        unnest([{render_per_column(NUMERIC_COLUMNS, _FINITE)}]) AS given
    FROM everything),
imputed AS (
    SELECT *, coalesce(given, median(given) FILTER (origin = 'train') OVER of_feature) AS filled
    FROM numbers WINDOW of_feature AS (PARTITION BY feature)),
moments AS (
    SELECT feature, avg(filled) AS center, coalesce(nullif(stddev_pop(filled), 0), 1) AS spread
    FROM imputed WHERE origin = 'train' GROUP BY feature),
standardized AS (
    SELECT *, (filled - center) / spread AS scaled FROM imputed LEFT JOIN moments USING (feature))
"""


def _pivot_sql(columns: tuple[str, ...], value_col: str) -> str:
    return render_per_column(
        columns, f"max({value_col}) FILTER (feature = '{{c}}') AS {{c}}"
    )


IMPUTED_NUMERICS = f"""{_PREPROCESSING_CTES}
SELECT origin, row_id, {_pivot_sql(NUMERIC_COLUMNS, "filled")} FROM imputed GROUP BY ALL"""

STANDARDIZED_NUMERICS = f"""{_PREPROCESSING_CTES}
SELECT origin, row_id, {_pivot_sql(NUMERIC_COLUMNS, "scaled")} FROM standardized GROUP BY ALL"""

POOLED_VOCABULARY = f"""{_PREPROCESSING_CTES}
SELECT feature, category, n_rows, is_rare, own_slot AS slot FROM vocabulary"""

ONE_HOT_SLOTS = f"""{_PREPROCESSING_CTES}
SELECT origin, row_id, (SELECT count(DISTINCT slot)::int FROM vocabulary) AS width,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots
FROM encoded GROUP BY origin, row_id"""

ORDINAL_CODES = f"""{_PREPROCESSING_CTES}
SELECT origin, row_id, {_pivot_sql(CODE_COLUMNS, "ordinal")} FROM encoded GROUP BY ALL"""

LINEAR_DESIGN = f"""{_PREPROCESSING_CTES}
SELECT row_id, slot, 1::double AS amount FROM encoded WHERE origin = 'new' AND slot IS NOT NULL
UNION ALL
SELECT row_id,
    ((SELECT max(slot) FROM vocabulary) + dense_rank() OVER (ORDER BY feature_no))::int, scaled
FROM standardized WHERE origin = 'new' AND scaled IS NOT NULL"""

TREE_DESIGN = f"""{_PREPROCESSING_CTES}
SELECT origin, row_id, label, list(amount ORDER BY feature_no) AS features
FROM (SELECT origin, row_id, label, feature_no, ordinal::double AS amount FROM encoded
      UNION ALL
      SELECT origin, row_id, label, feature_no, filled FROM imputed WHERE filled IS NOT NULL)
GROUP BY ALL"""

SCORING_RATES = f"""{_PREPROCESSING_CTES}
SELECT row_id, {_pivot_sql(CODE_COLUMNS, "rate")} FROM encoded WHERE origin = 'new' GROUP BY ALL"""

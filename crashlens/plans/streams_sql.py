"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from __future__ import annotations

from crashlens.plans.ingest_sql import LANDED_PAGES
from crashlens.plans.metrics_sql import VALID_PREDICTIONS
from crashlens.plans.models_sql import linear_scores_sql
from crashlens.plans.shared_sql import ACCURACY, CONFUSION, F1_SERIOUS, MACRO_F1

_UPDATES = "(SELECT DISTINCT * FROM accident_updates)"

LATEST_PAGE_RECORDS = f"""{LANDED_PAGES}
SELECT resource_id, page_offset, record_index::int AS record_index, page_id, year_source,
    nullif(json_extract_string(record, '/ACCIDENT_ID'), '') AS accident_id,
    nullif(json_extract_string(record, '/HUMRAT_TEUNA'), '') AS severity
FROM (SELECT resource_id, page_offset, page_id, year_source, unnest(records) AS record,
          unnest(range(n_records)) AS record_index
      FROM counting JOIN resource_list USING (resource_id) WHERE kind = 'accidents')"""

CURRENT_ACCIDENTS = f"""
SELECT * EXCLUDE (update_id, revised_at, received_at), update_id, count(*) OVER own AS n_updates,
    coalesce(min(humrat_teuna) OVER own <= 2 AND max(humrat_teuna) OVER own > 2, false)
        AS label_changed
FROM {_UPDATES} WHERE accident_id IS NOT NULL
WINDOW own AS (PARTITION BY accident_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY accident_id ORDER BY revised_at DESC NULLS LAST, update_id DESC)"""

DAILY_SEVERITY_COUNTS = f"""
SELECT make_timestamp(epoch_us(revised_at))::date AS utc_day,
    coalesce(mahoz::text, '__MISSING__') AS district, count(*) AS n_updates,
    count(*) FILTER (humrat_teuna <= 2) AS n_serious,
    count(*) FILTER (humrat_teuna = 3) AS n_light,
    count(*) FILTER (humrat_teuna IS NULL) AS n_unlabelled,
    count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 86400000000) AS n_late
FROM {_UPDATES} WHERE revised_at IS NOT NULL GROUP BY ALL"""

UPDATE_SCORES = f"""
SELECT update_id, model, accident_id, score, prediction
FROM ({linear_scores_sql(_UPDATES, "update_id")}) JOIN {_UPDATES} USING (update_id)"""

DAILY_METRICS = f"""
SELECT model, make_timestamp(epoch_us(scored_at))::date AS utc_day, {CONFUSION},
    {ACCURACY} AS accuracy, {MACRO_F1} AS macro_f1, {F1_SERIOUS} AS f1_serious
FROM {VALID_PREDICTIONS} GROUP BY model, utc_day"""

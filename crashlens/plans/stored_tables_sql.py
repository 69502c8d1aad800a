"""DuckDB SQL for the expected contents of the stored accident tables."""

YEARLY_RECONCILIATION = """
SELECT year_source, count(*) AS n_rows, count(humrat_teuna) AS n_labelled,
    count(*) FILTER (NOT isnan(x) AND NOT isnan(y)) AS n_located,
    count(nullif(location_note, '')) AS n_notes,
    coalesce(sum(length(location_note)), 0)::bigint AS note_chars
FROM accidents GROUP BY ALL"""

ACCIDENTS_AFTER_CSV = """
SELECT * REPLACE (if(isnan(x), NULL, x) AS x, if(isnan(y), NULL, y) AS y,
                  nullif(location_note, '') AS location_note)
FROM accidents"""

COUNTS_AFTER_NEW_YEAR = """
SELECT year_source, count(*) AS n_rows, count(humrat_teuna) AS n_labelled,
    count(*) FILTER (humrat_teuna <= 2) AS n_serious,
    count(*) FILTER (shnat_teuna < year_source) AS n_late
FROM (SELECT * FROM accidents WHERE year_source NOT IN (SELECT year_source FROM new_accidents)
      UNION ALL SELECT * FROM new_accidents)
GROUP BY ALL"""

MERGED_ACCIDENTS = """
WITH winners AS (
    SELECT * EXCLUDE (revised_at, received_at) FROM accident_updates WHERE accident_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY accident_id ORDER BY revised_at DESC NULLS LAST, update_id DESC))
SELECT (SELECT min(row_id) FROM accidents a WHERE a.accident_id = winners.accident_id) AS row_id, *
FROM winners
UNION ALL BY NAME
SELECT * FROM accidents ANTI JOIN winners USING (accident_id)"""

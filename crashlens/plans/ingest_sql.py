"""DuckDB reference SQL for the API page and CSV ingestion queries."""

from __future__ import annotations

from crashlens.accidents import RECORD_TYPES
from crashlens.plans.shared_sql import render_per_column

_DECIMAL_PATTERN = r"' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *'"
_NULL_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')"


def _cast_sql(expr: str, sql_type: str) -> str:
    if sql_type == "string":
        return f"nullif({expr}, '')"
    numeric_expr = (
        f"CASE WHEN regexp_full_match({expr}, {_DECIMAL_PATTERN}) THEN trim({expr}) END"
    )
    if sql_type == "double":
        return f"try_cast({numeric_expr} AS double)"
    decimal_expr = f"try_cast({numeric_expr} AS decimal(38, 18))"
    return f"CASE WHEN {decimal_expr} = trunc({decimal_expr}) THEN try_cast({decimal_expr} AS {sql_type}) END"


def _cast_record_sql(expr_template: str) -> str:
    return ", ".join(
        f"{_cast_sql(expr_template.format(name.upper()), sql_type)} AS {name}"
        for name, sql_type in RECORD_TYPES.items()
    )


LANDED_PAGES = """
WITH RECURSIVE bodies AS (
    SELECT DISTINCT page_id, resource_id, page_offset, payload,
        CASE WHEN json_valid(payload) THEN payload END AS body
    FROM api_pages),
judged AS (
    SELECT *, CASE
        WHEN coalesce(payload, '') = '' THEN 'no_payload'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN json_type(body, '$.result.fields') IS DISTINCT FROM 'ARRAY'
            OR json_type(body, '$.result.records') IS DISTINCT FROM 'ARRAY' THEN 'bad_envelope'
        END AS fault
    FROM bodies),
usable AS (
    SELECT page_id, resource_id, page_offset,
        [id FOR id IN json_extract_string(body, '$.result.fields[*].id') IF id <> '_id'] AS fields,
        json_extract(body, '$.result.records[*]') AS records,
        len(records) AS n_records,
        json_extract_string(body, '$.result.total') AS total_text,
        CASE WHEN regexp_full_match(total_text, ' *[+-]?[0-9]+ *')
                THEN try_cast(trim(total_text) AS bigint)
            WHEN json_type(body, '$.result.total') = 'DOUBLE'
                THEN try_cast(trunc(try_cast(total_text AS double)) AS bigint)
            END AS declared_total
    FROM judged WHERE fault IS NULL),
counting AS MATERIALIZED (
    SELECT * FROM usable
    QUALIFY page_id = max(page_id) OVER (PARTITION BY resource_id, page_offset)),
wanted AS (
    SELECT resource_id, 0::bigint AS page_offset FROM resource_list
    UNION ALL
    SELECT resource_id, page_offset + n_records
    FROM wanted JOIN counting USING (resource_id, page_offset)
    WHERE n_records > 0 AND page_offset + n_records < coalesce(declared_total, 0)),
path AS (SELECT * FROM wanted JOIN counting USING (resource_id, page_offset)),
records_read AS (
    SELECT resource_id, page_id, kind, year_source, unnest(records) AS record,
        page_offset + unnest(range(n_records)) AS record_no
    FROM path JOIN resource_list USING (resource_id)),
headers AS (
    SELECT resource_id, kind, year_source, fields
    FROM counting JOIN resource_list USING (resource_id) WHERE page_offset = 0),
anchor AS (
    SELECT fields AS expected FROM headers WHERE kind = 'accidents'
    ORDER BY year_source DESC, resource_id LIMIT 1)
"""

COMBINED_CELLS = f"""{LANDED_PAGES}
SELECT [nullif(json_extract_string(record, '/' || f), '') FOR f IN expected] AS cells, year_source
FROM (SELECT *, (SELECT expected FROM anchor) AS expected FROM records_read)
WHERE kind = 'accidents'"""

STORED_RECORD_COUNTS = f"""{LANDED_PAGES}
SELECT resource_id, year_source, count(*) AS n_records,
    count(*) FILTER (json_extract_string(record, '/HUMRAT_TEUNA') IN ('1', '2')) AS n_serious
FROM records_read WHERE kind = 'accidents' GROUP BY ALL"""

RECORDS_READ = f"""{LANDED_PAGES}
SELECT resource_id, record_no, page_id,
    [json_extract_string(record, '/' || f) FOR f IN fields] AS cells
FROM records_read JOIN headers USING (resource_id)"""

FLATTENED_PAGES = f"""{LANDED_PAGES}
SELECT page_id, record_index::int AS record_index,
    {_cast_record_sql("json_extract_string(record, '/{}')")}, year_source
FROM (SELECT page_id, year_source, unnest(records) AS record,
          unnest(range(n_records)) AS record_index
      FROM usable JOIN resource_list USING (resource_id) WHERE kind = 'accidents')"""

TYPED_YEARS = f"""{LANDED_PAGES}
SELECT {_cast_record_sql("json_extract_string(record, '/{}')")}, year_source
FROM records_read WHERE kind = 'accidents'"""

PROGRESS_LOG = f"""{LANDED_PAGES}
SELECT resource_id, page_offset, page_id, n_records,
    (sum(n_records) OVER (PARTITION BY resource_id ORDER BY page_offset))::bigint AS so_far,
    declared_total, so_far >= declared_total AS total_reached,
    page_offset = so_far - n_records AS in_step
FROM counting"""

FAULTY_PAGES = f"""{LANDED_PAGES}
SELECT * FROM (
    SELECT page_id, resource_id, page_offset,
        CASE WHEN fault IS NOT NULL THEN fault
            WHEN resource_id NOT IN (SELECT resource_id FROM resource_list) THEN 'unlisted_resource'
            WHEN page_id NOT IN (SELECT page_id FROM counting) THEN 'superseded' END AS reason,
        EXISTS (SELECT 1 FROM usable WHERE usable.resource_id = judged.resource_id
            AND usable.page_offset = judged.page_offset AND usable.page_id <> judged.page_id)
            AS recovered
    FROM judged)
WHERE reason IS NOT NULL"""

COMPLETENESS = f"""{LANDED_PAGES},
ends AS (
    SELECT resource_id, page_id, n_records AS last_size
    FROM wanted LEFT JOIN counting USING (resource_id, page_offset)
    QUALIFY page_offset = max(page_offset) OVER (PARTITION BY resource_id)),
sizes AS (
    SELECT *,
        (SELECT count(*) FROM path p WHERE p.resource_id = ends.resource_id) AS n_pages,
        (SELECT coalesce(sum(n_records), 0)::bigint FROM path p
         WHERE p.resource_id = ends.resource_id) AS n_records,
        (SELECT last(declared_total ORDER BY page_offset) FROM path p
         WHERE p.resource_id = ends.resource_id) AS declared_total,
        (SELECT count(*) FROM counting c WHERE c.resource_id = ends.resource_id) AS n_landed
    FROM ends)
SELECT resource_id, n_pages, n_records, declared_total,
    CASE WHEN page_id IS NULL THEN 'missing_page' WHEN last_size = 0 THEN 'empty_page'
        WHEN declared_total IS NULL THEN 'no_total' ELSE 'total_reached' END AS stop_reason,
    n_landed - n_pages AS unread_pages, coalesce(n_records = declared_total, false) AS is_complete
FROM sizes"""

SCHEMA_DRIFT = f"""{LANDED_PAGES},
named AS (
    SELECT *, unnest(list_distinct(fields || expected)) AS field_name
    FROM (SELECT *, (SELECT expected FROM anchor) AS expected FROM headers)
    WHERE kind = 'accidents'),
placed AS (
    SELECT *, list_position(expected, field_name) AS anchor_place,
        list_position(fields, field_name) AS own_place
    FROM named)
SELECT resource_id, field_name, year_source,
    CASE WHEN own_place IS NULL THEN 'missing' WHEN anchor_place IS NULL THEN 'extra'
        ELSE 'moved' END AS drift,
    anchor_place, own_place
FROM placed WHERE anchor_place IS DISTINCT FROM own_place"""

CODEBOOK_CELLS = f"""{LANDED_PAGES}
SELECT resource_id, fields AS header,
    [nullif(json_extract_string(record, '/' || f), '') FOR f IN fields] AS cells
FROM records_read JOIN headers USING (resource_id, kind) WHERE kind = 'codebook'"""

_CELL_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_LINES_CTES = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CELL_PATTERN}(,{_CELL_PATTERN})*') THEN
        [CASE WHEN c[1] = '"' THEN replace(c[2:-2], '""', '"') ELSE c END
         FOR c IN regexp_extract_all(',' || line_text, ',{_CELL_PATTERN}', 1)] END AS texts
    FROM csv_lines),
headers AS (SELECT file_id, texts AS header FROM split WHERE line_no = 0 AND texts IS NOT NULL),
records AS (
    SELECT *, [CASE WHEN c NOT IN {_NULL_TOKENS} THEN c END FOR c IN texts] AS cells
    FROM split LEFT JOIN headers USING (file_id) WHERE line_no <> 0),
long AS (
    SELECT file_id, line_no, header, unnest(header) AS name, unnest(cells) AS cell,
        unnest(range(1, len(header) + 1)) AS column_no
    FROM records WHERE len(cells) = len(header)),
unfit AS (
    SELECT file_id, line_no, arg_min(name, column_no) AS bad_field FROM long
    WHERE cell IS NOT NULL AND column_no = list_position(header, name) AND CASE
        WHEN name = 'ACCIDENT_ID' THEN {_cast_sql("cell", "bigint")} IS NULL
        WHEN name IN ('X', 'Y') THEN {_cast_sql("cell", "double")} IS NULL
        WHEN name IN ({render_per_column((n for n, t in RECORD_TYPES.items() if t == "int"), "'{C}'")})
            THEN {_cast_sql("cell", "int")} IS NULL END
    GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN header IS NULL THEN 'no_header' WHEN line_text = '' THEN 'blank'
        WHEN texts IS NULL THEN 'bad_quotes' WHEN len(texts) <> len(header) THEN 'cell_count'
        WHEN bad_field IS NOT NULL THEN 'bad_number' END AS reason
    FROM records LEFT JOIN unfit USING (file_id, line_no))
"""

VALID_CSV_RECORDS = f"""{_CSV_LINES_CTES}
SELECT file_id, line_no, {_cast_record_sql("cells[list_position(header, '{}')]")}, year_source
FROM judged WHERE reason IS NULL"""

INVALID_CSV_RECORDS = f"""{_CSV_LINES_CTES}
SELECT file_id, line_no, reason, bad_field, line_text FROM judged WHERE reason IS NOT NULL"""

INFERRED_CSV_TYPES = rf"""{_CSV_LINES_CTES},
columns AS (
    SELECT file_id, unnest(range(1, len(header) + 1)) AS column_no, unnest(header) AS column_name
    FROM headers)
SELECT file_id, column_no::int AS column_no, column_name,
    CASE WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, ' *[+-]?\d+ *')
            AND try_cast(cell AS bigint) IS NOT NULL) FILTER (cell IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, {_DECIMAL_PATTERN})) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(cell) AS n_values, count(line_no) - count(cell) AS n_nulls
FROM columns LEFT JOIN long USING (file_id, column_no) GROUP BY file_id, column_no, column_name"""

"""Validate and parse raw responses from the paginated API.

A raw page is ``(page_id, resource_id, page_offset, fetched_at, payload)``, and its payload is
``{"result": {"fields": [{"id": ...}], "records": [{...}], "total": n}}``. Rows that share a
``page_id`` are duplicates, and a higher ``page_id`` is a later response.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.literals import literal, quoted
from crashlens.functions.parsing import is_bigint
from crashlens.operators.evaluation import with_pushdown_barrier
from crashlens.operators.joins import lookup_join, prefilter_by_keys
from crashlens.operators.partitioning import materialize, spread

PAGE_KEY = ["resource_id", "page_offset"]

# The API's internal row counter, which is not part of the published data.
ROW_COUNTER_FIELD = "_id"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_PAGE_METADATA_SCHEMA = (
    "page array<struct<result: struct<fields: array<string>, records: array<struct<>>, "
    "total: variant>>>, closed boolean"
)

# Matches any number that Spark would reformat: one with an exponent, negative zero, or a decimal
# that is at least 1e7, is below 1e-3, or has a long fractional part or a trailing zero.
_REFORMATTED_NUMBER_PATTERN = (
    r"[.eE-](?=[-+\d])"
    r"(?:(?<=\d[eE])|(?<=-)0(?!\.)|(?<=\d{8}\.)|(?<=\.)(?:000|\d{7}|\d+0(?!\d)))"
)

# Skips strings, punctuation and plain integers, and captures the next number of any other form.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)


def with_page_metadata(pages: DataFrame) -> DataFrame:
    """Add ``fault``, ``fields``, ``n_records`` and ``declared_total`` without decoding records.

    ``fault`` is null for a valid page, else ``no_payload``, ``not_json`` or ``bad_envelope``.
    """
    # Spark's parser stops after the first JSON value, so wrap the payload to catch trailing text.
    wrapped_payload = """concat('{"page":[', payload, '],"closed":true}')"""
    result_sql = "get(parsed.page, 0).result"
    parsed_df = with_pushdown_barrier(
        pages,
        parsed=f"from_json({wrapped_payload}, '{_PAGE_METADATA_SCHEMA}', {_STRICT_JSON_OPTIONS})",
    )
    counted_df = with_pushdown_barrier(
        parsed_df,
        n_records=f"""bigint(coalesce(
            array_size({result_sql}.records), array_size({_parse_records_sql("payload", "string")})))""",
    )
    return counted_df.selectExpr(
        *pages.columns,
        f"""CASE
            WHEN payload IS NULL OR payload = '' THEN 'no_payload'
            WHEN parsed.closed IS NULL OR get(parsed.page, 0) IS NULL
                OR array_size(parsed.page) > 1 THEN 'not_json'
            WHEN {result_sql}.fields IS NULL OR n_records IS NULL THEN 'bad_envelope'
        END AS fault""",
        f"""filter(transform({result_sql}.fields, field -> get_json_object(field, '$.id')),
                   id -> id != '{ROW_COUNTER_FIELD}') AS fields""",
        "n_records",
        f"{_declared_total_sql(f'{result_sql}.total')} AS declared_total",
    )


def get_latest_valid_pages(pages: DataFrame) -> DataFrame:
    """Return the latest valid page for each resource and offset, without its payload.

    ``fields`` is kept for first pages only, since those define a resource's columns.
    """
    page_struct = "struct(page_id, n_records, declared_total, if(page_offset = 0, fields, NULL) AS fields)"
    return (
        with_page_metadata(spread(pages, "page_id"))
        .where("fault IS NULL")
        .selectExpr(*PAGE_KEY, f"{page_struct} AS page")
        .groupBy(*PAGE_KEY)
        .agg(F.expr("max_by(page, page.page_id) AS page"))
        .select(*PAGE_KEY, "page.*")
    )


def with_payloads(selected_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Deduplicate ``pages`` and join them to ``selected_pages`` on ``page_id``."""
    deduplicated_pages = spread(pages, "page_id").dropDuplicates(["page_id"])
    # Force a sort-merge join: payloads compress so well that the planner might broadcast them.
    return deduplicated_pages.join(selected_pages.hint("merge"), "page_id")


def record_maps_sql(payload: str = "payload") -> str:
    """Build SQL that parses a valid page's records into maps from field name to raw text."""
    return _extract_records_sql(payload, "map<string, string>")


def explode_record_cells(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode ``payload`` into one row per record, with its ``record_index`` and ``cells``.

    Records are conformed to ``fields``: missing fields are null, extra fields are never decoded,
    and field order within a record does not matter. Names are case-sensitive.
    """
    unique_fields = list(dict.fromkeys(fields))
    named_schema = ", ".join(f"{quoted(name)}: string" for name in unique_fields)
    # Spark resolves field names case-insensitively, so access them by position.
    positional_schema = ", ".join(f"f{i}: string" for i in range(len(unique_fields)))
    records_sql = f"cast({_extract_records_sql('payload', f'struct<{named_schema}>')} AS array<struct<{positional_schema}>>)"
    cells_sql = ", ".join(f"record.f{unique_fields.index(name)}" for name in fields)
    passthrough_columns = [name for name in pages.columns if name != "payload"]
    return pages.selectExpr(
        *passthrough_columns, f"posexplode({records_sql}) AS (record_index, record)"
    ).selectExpr(
        *passthrough_columns,
        "record_index",
        f"cast(array({cells_sql}) AS array<string>) AS cells",
    )


def find_invalid_pages(pages: DataFrame, resources: DataFrame) -> DataFrame:
    """Return the pages that ingestion rejects, with their payload and first matching ``reason``.

    ``recovered`` indicates whether another response for the same resource and offset is valid.
    """
    metadata_df = with_page_metadata(spread(pages, "page_id")).select(
        "page_id", *PAGE_KEY, "fault"
    )
    page_faults = materialize(metadata_df.distinct())
    valid_id_bounds = (
        page_faults.where("fault IS NULL")
        .groupBy(*PAGE_KEY)
        .agg(
            F.expr("min(page_id) AS first_usable"),
            F.expr("max(page_id) AS last_usable"),
        )
    )
    listed_resources = resources.selectExpr("resource_id", "true AS listed")
    classified_pages = lookup_join(
        lookup_join(page_faults, listed_resources, ["resource_id"], "left"),
        valid_id_bounds,
        PAGE_KEY,
        "left",
    ).selectExpr(
        "page_id",
        """CASE WHEN fault IS NOT NULL THEN fault
                WHEN listed IS NULL THEN 'unlisted_resource'
                WHEN last_usable > page_id THEN 'superseded' END AS reason""",
        "coalesce(first_usable != page_id OR last_usable != page_id, false) AS recovered",
    )
    rejected_pages = materialize(classified_pages.where("reason IS NOT NULL"))
    return with_payloads(
        rejected_pages, prefilter_by_keys(pages, rejected_pages, ["page_id"])
    )


def _declared_total_sql(value: str) -> str:
    """Build SQL to cast a JSON number (truncated) or digit string to bigint; otherwise null."""
    text_sql = f"try_cast({value} AS string)"
    type_sql = f"schema_of_variant({value})"
    return f"""CASE
        WHEN {type_sql} = 'STRING' THEN if({is_bigint(text_sql)}, try_cast({text_sql} AS bigint), NULL)
        WHEN {type_sql} != 'BOOLEAN' THEN try_cast({value} AS bigint) END"""


def _parse_records_sql(payload: str, record_type: str) -> str:
    schema = literal(f"result struct<records: array<{record_type}>>")
    return f"from_json({payload}, {schema}).result.records"


def _extract_records_sql(payload: str, record_type: str) -> str:
    # Spark would turn 1.50 into 1.5 and 1e3 into 1000.0, but leaves quoted numbers unchanged.
    # Quoting is more expensive than parsing, so apply it only to the pages that need it.
    quoted_payload = (
        f"""regexp_replace({payload}, {literal(_NEXT_FLOAT_PATTERN)}, '$1"$2"')"""
    )
    lossless_payload = f"if({payload} RLIKE {literal(_REFORMATTED_NUMBER_PATTERN)}, {quoted_payload}, {payload})"
    # A single non-object entry makes the typed array null, so fall back to parsing each entry.
    return f"""coalesce(
        {_parse_records_sql(lossless_payload, record_type)},
        transform({_parse_records_sql(lossless_payload, "string")},
                  entry -> from_json(entry, {literal(record_type)})))"""

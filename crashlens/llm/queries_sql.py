"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATE_GROUPS = r"""
    WITH digested AS (
        SELECT doc_id, length(coalesce(text, '')) AS n_chars,
            sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM documents
    )
    SELECT doc_id,
        first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY text_sha256) AS group_size,
        doc_id = keep_id AS kept,
        text_sha256
    FROM digested
"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ), referring AS (
        SELECT *, CASE WHEN payload_bytes >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM referring
"""

# Covers only the quality_verdicts columns that do not require a tokeniser vocabulary.
BASE_QUALITY_COUNTS = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
            list_filter(string_split(whole, chr(10)),
                lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
    ), windows AS (
        SELECT doc_id, place,
            word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    ), repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1),
            range(3) AS steps(step)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)
"""

# Covers only the url_verdicts columns that do not require the link graph.
WINNING_URL_RULES = """
    WITH rules(rule_host, rule_path) AS (
        VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
            ('net', '/es/'), ('net', '/fr/')
    ), parts AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path,
        arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
    FROM parts LEFT JOIN rules
        ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    GROUP BY ALL
"""

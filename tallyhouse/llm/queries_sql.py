"""DuckDB equivalents of the queries in :mod:`tallyhouse.llm.queries` that can be expressed in SQL."""

import string

LINE_DEDUP = rf"""
    WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
    lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                            '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS line_key
        FROM lines),
    judged AS (
        SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY doc_id
"""

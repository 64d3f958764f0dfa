"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

COMMON_LINE_REMOVAL = r"""
    WITH texts AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
    ), lines AS (
        SELECT *, translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS key
        FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM texts)
    ), common AS (
        SELECT key, true AS dropped FROM lines WHERE key != '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
    )
    SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')) AS kept_sha256
    FROM lines LEFT JOIN common USING (key) GROUP BY doc_id"""

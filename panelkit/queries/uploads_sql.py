"""DuckDB reference SQL for the queries on uploaded CSV files."""

from panelkit.domain import INDICATORS
from panelkit.queries.common_sql import DECIMAL_TEXT, format_each, finite_columns

_NUMERIC_COLUMNS = (*INDICATORS, "esg_score")
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_CELL_SQL = "fields[list_position(header, '{0}')]"
_NUMERIC_CELL_SQL = (
    f"CASE WHEN regexp_full_match({_CELL_SQL}, {DECIMAL_TEXT}) AND isfinite(try_cast({_CELL_SQL} AS DOUBLE))"
    f" THEN try_cast({_CELL_SQL} AS DOUBLE) END"
)

_PARSED_LINES_CTE = f"""
    files AS (
        SELECT file_id,
            regexp_split_to_array(regexp_replace(coalesce(content, ''), '^' || chr(65279), ''), '\\r?\\n') AS lines
        FROM panel_files
    ),
    split AS (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '{_FIELD_PATTERN}', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
        FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM files)
    ),
    headers AS (SELECT file_id, CASE WHEN line = '' THEN [] ELSE fields END AS header FROM split WHERE line_no = 1),
    data_lines AS (
        SELECT *, coalesce(
            regexp_full_match(line || ',', '(?:{_FIELD_PATTERN})*') AND len(fields) = len(header)
            AND {_CELL_SQL.format("country")} != '' AND regexp_full_match({_CELL_SQL.format("year")}, '[0-9]{{4}}'),
            false
        ) AS is_good
        FROM split JOIN headers USING (file_id) WHERE line_no > 1 AND line != ''
    )"""

VALID_LINES = f"""
    WITH {_PARSED_LINES_CTE}
    SELECT file_id, line_no, {_CELL_SQL.format("country")} AS country, try_cast({_CELL_SQL.format("year")} AS INT) AS year,
        {format_each(_NUMERIC_CELL_SQL + " AS {0}", _NUMERIC_COLUMNS)}
    FROM data_lines WHERE is_good"""

FILE_AUDIT = f"""
    WITH {_PARSED_LINES_CTE},
    counts AS (
        SELECT file_id, count(*) AS data_lines, count(*) FILTER (is_good) AS good_lines,
            sum({format_each(f"coalesce(trim({_CELL_SQL}, ' ') != '' AND {_NUMERIC_CELL_SQL} IS NULL, false)::INT", _NUMERIC_COLUMNS, " + ")})
                FILTER (is_good) AS bad_cells
        FROM data_lines GROUP BY file_id
    )
    SELECT file_id,
        CASE WHEN header = [] THEN 'empty' WHEN list_has_all(header, ['country', 'year']) THEN 'ok' ELSE 'no_key' END
            AS status,
        coalesce(counts.data_lines, 0) AS data_lines, coalesce(good_lines, 0) AS good_lines,
        coalesce(bad_cells, 0)::BIGINT AS bad_cells,
        (12 - len(list_intersect(header, {list(INDICATORS)})))::INT AS absent_indicators,
        len(list_filter(header, lambda h: h NOT IN {("country", "year", *_NUMERIC_COLUMNS)}))::INT AS unknown_columns
    FROM headers LEFT JOIN counts USING (file_id)"""

MERGED_PANEL = f"""
    WITH uploaded AS (
        SELECT * FROM ({VALID_LINES})
        QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY file_id DESC, line_no DESC) = 1
    ),
    earlier AS (SELECT country, year, {finite_columns(_NUMERIC_COLUMNS)} FROM country_panel)
    SELECT country, year, {format_each("coalesce(u.{0}, e.{0}) AS {0}", _NUMERIC_COLUMNS)},
        CASE WHEN u.year IS NULL THEN 'stored' WHEN e.year IS NULL THEN 'inserted' ELSE 'matched' END AS origin
    FROM uploaded u FULL JOIN earlier e USING (country, year)"""

_QUOTED_FIELD_PATTERN = '"((?:[^"]|"")*)"'
_LENIENT_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN})?(?:[^",\n][^,\n]*)?'
_LENIENT_RECORD_PATTERN = rf"{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*\n"

TYPED_CELLS = rf"""
    WITH files AS (
        SELECT file_id, list_filter(
            regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', '') || e'\r\n', '{_LENIENT_RECORD_PATTERN}|(?s:.+)'),
            lambda record: record NOT IN (e'\n', e'\r\n')
        ) AS records
        FROM panel_files
    ),
    records AS (
        SELECT file_id, record_no, list_transform(
            regexp_extract_all(regexp_replace(record, '\r?\n$', ','), '({_LENIENT_FIELD_PATTERN}),', 1),
            lambda field: replace(regexp_extract(field, '^{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                || regexp_replace(field, '^{_QUOTED_FIELD_PATTERN}', '')
        ) AS fields
        FROM (SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record FROM files)
        WHERE regexp_full_match(record, '{_LENIENT_RECORD_PATTERN}')
    ),
    cells AS (
        SELECT file_id, record_no, column_no::INT AS column_no, column_name,
            CASE WHEN fields[column_no] NOT IN ('', 'NaN', 'nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None')
                THEN fields[column_no] END AS cell,
            lower(trim(cell, ' ')) AS bare
        FROM records JOIN (
            SELECT file_id, len(fields) AS width, generate_subscripts(fields, 1) AS column_no,
                unnest(fields) AS column_name
            FROM records WHERE record_no = 0
        ) USING (file_id)
        WHERE record_no > 0 AND len(fields) <= width
    ),
    types AS (
        SELECT file_id, column_no, CASE
            WHEN bool_and(regexp_full_match(bare, '[+-]?[0-9]+')) AND count(try_cast(bare AS BIGINT)) = count(bare)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(bare, {DECIMAL_TEXT} || '|[+-]?inf')) IS NOT FALSE THEN 'double'
            WHEN bool_and(bare IN ('true', 'false')) THEN 'boolean'
            ELSE 'string'
        END AS column_type
        FROM cells GROUP BY ALL
    )
    SELECT file_id, record_no, column_no, column_name, column_type,
        CASE WHEN column_type = 'bigint' THEN try_cast(bare AS BIGINT) END AS bigint_value,
        CASE WHEN column_type = 'double' AND isfinite(try_cast(bare AS DOUBLE))
            THEN try_cast(bare AS DOUBLE) END AS double_value,
        CASE WHEN column_type = 'boolean' THEN bare = 'true' END AS boolean_value,
        CASE WHEN column_type = 'string' THEN cell END AS string_value
    FROM cells JOIN types USING (file_id, column_no)"""

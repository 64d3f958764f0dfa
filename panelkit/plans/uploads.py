"""Import, audit and merge uploaded CSV files of panel rows."""

from pyspark.sql import DataFrame

from panelkit.domain import INDICATORS
from panelkit.functions.frames import (
    with_columns,
    to_aliased_columns,
    null_unless_finite,
)
from panelkit.functions.numbers import array_of, parse_decimal
from panelkit.sources.schemas import INPUT_SCHEMAS, UPLOADED_ROWS_SCHEMA
from panelkit.sources.uploads import (
    NUMERIC_COLUMNS,
    PANEL_COLUMNS,
    parse_lines,
    split_lines,
    parse_headers,
)
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import materialize
from panelkit.storage.tables import StoredTable

PANEL_KEY = ["country", "year"]


def panel_table(location: Folder) -> StoredTable:
    """Return the country panel table that uploads are merged into."""
    return StoredTable(location, INPUT_SCHEMAS["country_panel"], PANEL_KEY)


def store_panel(panel: DataFrame, table: Folder) -> DataFrame:
    """Overwrite the stored country panel with ``panel``, replacing non-finite values with null."""
    return panel_table(table).replace(null_unless_finite(panel, NUMERIC_COLUMNS))


def import_files(files: DataFrame, output: Folder, quarantine: Folder) -> DataFrame:
    """Write the files' valid lines as typed panel rows and quarantine malformed lines."""
    return StoredTable(output, UPLOADED_ROWS_SCHEMA).replace(
        _quarantine_malformed_lines(files, quarantine)
    )


def merge_files(files: DataFrame, table: Folder, quarantine: Folder) -> DataFrame:
    """Upsert the latest uploaded line per country-year into the panel, keeping existing values for missing cells.

    Only inserted and matched rows are written. Returns the full merged panel with each row's ``origin``.
    """
    panel = panel_table(table)
    existing = panel.read_or_default()
    latest_line_expr = (
        f"max_by(struct({', '.join(NUMERIC_COLUMNS)}), struct(file_id, line_no))"
    )
    uploaded = (
        _quarantine_malformed_lines(files, quarantine)
        .groupBy(*PANEL_KEY)
        .agg(*to_aliased_columns({"upload": latest_line_expr}))
    )
    merge_exprs = {
        **{name: f"coalesce(upload.{name}, {name})" for name in NUMERIC_COLUMNS},
        "origin": "coalesce(origin, 'inserted')",
    }
    joined = uploaded.join(
        with_columns(existing, {"origin": "'matched'"}), PANEL_KEY, "left"
    )
    upserts = materialize(joined.select(*PANEL_KEY, *to_aliased_columns(merge_exprs)))
    panel.upsert(upserts)
    return with_columns(
        existing.join(upserts, PANEL_KEY, "left_anti"), {"origin": "'stored'"}
    ).unionByName(upserts)


def audit_files(files: DataFrame) -> DataFrame:
    """Return one row per file with header mismatches against the panel schema and data quality counts."""
    status = """CASE
        WHEN size(header) = 0 THEN 'empty'
        WHEN array_contains(header, 'country') AND array_contains(header, 'year') THEN 'ok'
        ELSE 'no_key'
    END"""
    header_checks = {
        "status": status,
        "absent_indicators": f"size(array_except({array_of(map(repr, INDICATORS))}, header))",
        "unknown_columns": f"size(filter(header, name -> name NOT IN ({', '.join(map(repr, PANEL_COLUMNS))})))",
    }
    invalid_cell_count = f"size(filter(cells, cell -> trim(cell) != '' AND {parse_decimal('cell')} IS NULL))"
    count_aggs = {
        "data_lines": "count_if(line != '')",
        "good_lines": "count_if(problem IS NULL)",
        "bad_cells": f"sum(if(problem IS NULL, {invalid_cell_count}, 0))",
    }
    audited = (
        split_lines(with_columns(parse_headers(files), header_checks))
        .groupBy("file_id", *header_checks)
        .agg(*to_aliased_columns(count_aggs))
    )
    return audited.select(
        "file_id", "status", *count_aggs, "absent_indicators", "unknown_columns"
    )


def _quarantine_malformed_lines(files: DataFrame, quarantine: Folder) -> DataFrame:
    """Overwrite the quarantine with malformed lines, which needs no numeric parsing, and return the valid lines."""
    lines = parse_lines(files)
    StoredTable(quarantine).replace(
        lines.filter("problem IS NOT NULL").select(
            "file_id", "line_no", "problem", "line"
        )
    )
    return lines.filter("problem IS NULL")

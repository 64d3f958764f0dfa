"""Parse uploaded CSV files that vary in columns, column order and data quality.

Spark's CSV reader requires one schema for all files, silently repairs bad quoting and provides no line numbers.
This module maps each file's header to field positions once, then splits and validates its lines with
built-in string functions, without a shuffle.
"""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelkit.domain import INDICATORS
from panelkit.errors import UnusableDataError
from panelkit.functions.frames import (
    with_columns,
    create_local_dataframe,
    to_aliased_columns,
)
from panelkit.functions.numbers import array_of, parse_decimal
from panelkit.operators.ordering import with_row_index
from panelkit.sources.csv_records import BYTE_ORDER_MARK
from panelkit.storage.csv_files import CSV_GLOB
from panelkit.storage.folders import Folder, list_input_files
from panelkit.storage.scratch import create_scratch_folder

NUMERIC_COLUMNS = (*INDICATORS, "esg_score")
PANEL_COLUMNS = ("country", "year", *NUMERIC_COLUMNS)

MAX_UPLOAD_BYTES = 64 << 20
EMPTY_FILES_PER_BATCH = 10_000

# A valid field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA_PATTERN = rf"({_QUOTED_FIELD_PATTERN}(?=,)|[^,]*+),"
_VALID_QUOTING_PATTERN = rf'\A(?:{_QUOTED_FIELD_PATTERN}|[^"]*+)\z'


def read_upload_folder(
    folder: Folder, max_file_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Read a folder's CSV files, including empty ones, as ``file_id``, ``file_name`` and ``content``, oldest first.

    Each upload is parsed by a single task, so a file larger than ``max_file_bytes`` raises an error. Bulk CSV with
    a known schema can be passed to a job as its panel input instead, which is read in splits.
    """
    files = folder.spark.read.load(
        folder.path, "binaryFile", pathGlobFilter=CSV_GLOB, recursiveFileLookup=True
    )
    if oversized := files.filter(col("length") > max_file_bytes).select("path").first():
        raise UnusableDataError(
            f"The upload {oversized.path} has more than {max_file_bytes} bytes."
        )
    all_files = files.union(_list_empty_files(files))
    return with_row_index(
        all_files, ["modificationTime", "path"], "file_id", start=1
    ).selectExpr(
        "file_id",
        "substring_index(path, '/', -1) AS file_name",
        "make_valid_utf8(string(content)) AS content",
    )


def parse_headers(files: DataFrame) -> DataFrame:
    """Return one row per file: ``file_id``, its ``header`` fields and the ``lines`` after the header."""
    text = f"coalesce(if(startswith(content, '{BYTE_ORDER_MARK}'), substr(content, 2), content), '')"
    return files.selectExpr("file_id", rf"split({text}, r'\r?\n') AS lines").selectExpr(
        "file_id",
        f"if(lines[0] = '', array(), {_unquote_fields_sql(_split_fields_sql('lines[0]'))}) AS header",
        "slice(lines, 2, size(lines)) AS lines",
    )


def split_lines(files_with_headers: DataFrame) -> DataFrame:
    """Explode ``parse_headers`` output to one row per ``line``, with ``line_no`` and ``problem`` (null if valid).

    ``country``, ``year`` and the ``cells`` of ``NUMERIC_COLUMNS`` are strings, or null if the header lacks the column.
    Empty lines are preserved, and a file without data lines yields one row with a null ``line``.
    """
    positions = array_of(
        f"int(array_position(header, '{name}')) - 1" for name in PANEL_COLUMNS
    )
    lines = with_columns(
        files_with_headers, {"positions": positions, "width": "size(header)"}
    ).selectExpr(
        "* EXCEPT (header, lines)", "posexplode_outer(lines) AS (line_index, line)"
    )
    raw_fields = _split_fields_sql("line")
    fields = (
        "CASE WHEN NOT contains(line, '\"') THEN split(line, ',')"
        f" WHEN forall({raw_fields}, field -> field RLIKE r'{_VALID_QUOTING_PATTERN}') THEN {_unquote_fields_sql(raw_fields)} END"
    )
    # Use a generator so the line is split only once; with a plain column, every downstream filter would split it again.
    lines = lines.withColumn("fields", expr(f"explode(array({fields}))"))
    country, year, *cells = [
        f"get(fields, positions[{index}])" for index in range(len(PANEL_COLUMNS))
    ]
    problem = rf"""CASE
        WHEN coalesce(line, '') = '' THEN 'empty_line'
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN size(fields) != width THEN 'bad_field_count'
        WHEN coalesce({country}, '') = '' THEN 'bad_country'
        WHEN NOT coalesce({year}, '') RLIKE r'\A[0-9]{{4}}\z' THEN 'bad_year'
    END"""
    columns = {
        "line_no": "line_index + 2",
        "country": country,
        "year": year,
        "cells": array_of(cells),
    }
    return with_columns(lines, {**columns, "problem": problem}).drop(
        "positions", "width", "line_index", "fields"
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty line: typed panel columns if valid, otherwise its ``problem`` and raw ``line``."""
    lines = split_lines(parse_headers(files)).filter("line != ''")
    parsed = with_columns(
        lines,
        {
            "numbers": f"if(problem IS NULL, transform(cells, cell -> {parse_decimal('cell')}), NULL)"
        },
    )
    columns = {
        "line": "if(problem IS NULL, NULL, line)",
        "country": "country",
        "year": "try_cast(year AS INT)",
        **{name: f"numbers[{index}]" for index, name in enumerate(NUMERIC_COLUMNS)},
    }
    return parsed.select("file_id", "line_no", "problem", *to_aliased_columns(columns))


def _list_empty_files(files: DataFrame) -> DataFrame:
    """Build rows for zero-byte files, which Spark lists but skips. Only their paths reach the driver, in batches."""
    spark = files.sparkSession
    normalized_path = "replace(path, ':///', ':/')"
    empty_paths = (
        list_input_files(files)
        .selectExpr(normalized_path)
        .subtract(files.selectExpr(normalized_path))
    )
    scratch = create_scratch_folder(spark)
    for batch in batched(empty_paths.toLocalIterator(), EMPTY_FILES_PER_BATCH):
        rows = [(path, Folder(spark, path).modified_at(), 0, b"") for (path,) in batch]
        create_local_dataframe(spark, rows, files.schema).write.parquet(
            scratch.path, mode="append"
        )
    return spark.read.schema(files.schema).parquet(scratch.path)


def _split_fields_sql(line: str) -> str:
    return f"regexp_extract_all(concat({line}, ','), r'{_FIELD_AND_COMMA_PATTERN}', 1)"


def _unquote_fields_sql(fields: str) -> str:
    unquoted = "replace(substr(field, 2, length(field) - 2), '\"\"', '\"')"
    return rf"transform({fields}, field -> if(field RLIKE r'\A{_QUOTED_FIELD_PATTERN}\z', {unquoted}, field))"

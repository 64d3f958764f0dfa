"""Split CSV files of any size into numbered records, with support for multiline quoted fields.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell whether it is inside
quotes. Counting quotes is not enough, since a quote only opens at the start of a field. Instead, files are split into
chunks of whole lines, and each chunk is first parsed from both start states: inside and outside quotes. A window over
the summaries (four numbers per chunk) resolves the actual state and the number of preceding records. Only records
that span chunks are reassembled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelkit.errors import NotStoredError
from panelkit.functions.frames import with_columns, to_aliased_columns
from panelkit.storage.csv_files import CSV_GLOB
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import materialize

BYTE_ORDER_MARK = "\ufeff"
LINES_PER_CHUNK = 10_000
FILE_ID_SQL = "shiftrightunsigned(xxhash64(_metadata.file_path), 1)"

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
# Text may follow the closing quote. Quotes in that text or in an unquoted field are literal characters.
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,\n]*+'
_RECORD_OR_UNCLOSED_PATTERN = (
    rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?=\n)|(?s:.+))\n?"
)


def split_content_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into one row per chunk: ``file_id``, ``file_name``, ``piece`` and ``text``."""
    without_bom = f"substr(content, 1 + int(startswith(content, '{BYTE_ORDER_MARK}')))"
    # Append CRLF rather than LF so that a trailing carriage return stays part of its field.
    chunks_sql = rf"regexp_extract_all({without_bom} || '\r\n', r'(?:[^\n]*+\n){{1,{LINES_PER_CHUNK}}}+', 0)"
    return files.selectExpr(
        "file_id", "file_name", f"posexplode({chunks_sql}) AS (piece, text)"
    )


def read_folder_chunks(folder: Folder) -> DataFrame:
    """Recursively read a folder's CSV files into chunks using input splits. ``file_id`` is a hash of the path.

    Invalid UTF-8 bytes become U+FFFD. A carriage return as a file's final byte terminates its last record.
    """
    if not folder.exists():
        raise NotStoredError(f"There is no folder {folder.path}.")
    reader = folder.spark.read.options(
        pathGlobFilter=CSV_GLOB, recursiveFileLookup=True
    )
    return group_lines_into_chunks(reader.text(folder.path, lineSep="\n"))


def group_lines_into_chunks(text_df: DataFrame) -> DataFrame:
    """Group the lines of a text source into chunks. The source must use LF as its only line separator."""

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            is_boundary = np.diff(
                [batch["file_id"].to_numpy(), batch["split"].to_numpy()]
            ).any(axis=0)
            offsets = np.flatnonzero(np.append(True, is_boundary))
            lines = pa.ListArray.from_arrays(
                np.append(offsets, len(batch)).astype(np.int32), batch["text"]
            )
            chunks = (
                batch.drop_columns("text")
                .take(offsets)
                .append_column("text", pc.binary_join(lines, "\n"))
            )
            yield chunks.append_column("part", pa.repeat(batch_index, len(offsets)))

    lines = text_df.selectExpr(
        f"{FILE_ID_SQL} AS file_id",
        "_metadata.file_name",
        "_metadata.file_block_start AS split",
        "make_valid_utf8(value) AS text",
    )
    joined = lines.mapInArrow(
        join_lines,
        "file_id BIGINT, file_name STRING, split BIGINT, text STRING, part BIGINT",
    )
    file_name = "url_decode(replace(file_name, '+', '%2B')) AS file_name"
    return materialize(
        joined.selectExpr(
            "file_id", file_name, "(split, part) AS piece", r"text || '\n' AS text"
        )
    )


def fields_of(record: str) -> str:
    """Return SQL that splits a record into an array of unquoted fields."""
    pattern = rf"""r'\A"({_QUOTED_TEXT_PATTERN})"'"""
    unquoted = f"""replace(regexp_extract(field, {pattern}), '""', '"') || regexp_replace(field, {pattern}, '')"""
    raw_fields = f"regexp_extract_all({record} || ',', r'({_FIELD_PATTERN}),', 1)"
    parsed_fields = f"""transform({raw_fields}, field -> if(startswith(field, '"'), {unquoted}, field))"""
    return f"""if(contains({record}, '"'), {parsed_fields}, split({record}, ','))"""


def quote_record_sql(record: str) -> str:
    """Return SQL that wraps the raw record in a single-element array for a downstream parser."""
    return f"array({record})"


def split_records(
    chunks: DataFrame, parse_fields: Callable[[str], str] = fields_of
) -> DataFrame:
    """Return one row per record: ``file_id``, ``record_no``, a ``closed`` flag and ``fields`` from ``parse_fields``.

    Records end at LF or CRLF and are numbered from 0, skipping empty lines. An unterminated quote turns the rest of
    the file into one record with ``closed`` false, whose only field is the record's text from its first chunk.
    """
    indexed = chunks.join(_build_chunk_index(chunks), ["file_id", "piece"])
    requoted = with_columns(
        indexed, {"text": """if(starts_inside, '"' || text, text)"""}
    )
    parts = requoted.selectExpr(
        "* EXCEPT (text)", f"posexplode({_split_text_sql('text')}) AS (place, part)"
    )
    numbered = with_columns(
        parts,
        {
            "record_no": "first_record_no + place",
            "continues": "starts_inside AND place = 0",
        },
    )
    fields = parse_fields(
        r"if(endswith(part, '\r'), left(part, length(part) - 1), part)"
    )
    is_fragment = r"(continues OR endswith(part, '\n'))"
    columns = {
        "closed": "record_no IS DISTINCT FROM unclosed_no",
        "fields": f"if({is_fragment}, NULL, {fields})",
        "fragment": f"if({is_fragment}, (piece, substr(part, 1 + int(continues)) AS text), NULL)",
    }
    materialized = materialize(
        numbered.select(
            "file_id", "record_no", "continues", *to_aliased_columns(columns)
        )
    )

    key = ["file_id", "record_no", "closed"]
    complete = materialized.filter("fields IS NOT NULL").select(*key, "fields")
    unclosed = materialized.filter("NOT closed AND NOT continues").selectExpr(
        *key, "array(fragment.text)"
    )
    agg_exprs = {"part": "array_join(sort_array(collect_list(fragment)).text, '')"}
    merged = (
        materialized.filter("closed AND fragment IS NOT NULL")
        .groupBy(*key)
        .agg(*to_aliased_columns(agg_exprs))
    )
    return complete.union(
        materialize(merged.selectExpr(*key, f"{fields} AS fields").union(unclosed))
    )


def _split_text_sql(text: str) -> str:
    """Return SQL that splits text into records. Only a final record ending inside quotes keeps its trailing LF."""
    matches = f"regexp_extract_all({text}, r'{_RECORD_OR_UNCLOSED_PATTERN}', 1)"
    return rf"""array_remove(array_remove(if(contains({text}, '"'), {matches}, split({text}, '\n')), ''), '\r')"""


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's quote state ``starts_inside``, ``first_record_no`` and its file's ``unclosed_no``, if any.

    A chunk either resets the quote state to a fixed value, preserves it or flips it. The state after a chunk is
    therefore the state at the last reset, combined with the parity of the flips since then.
    """
    parsed = with_columns(
        chunks,
        {
            "outside": _split_text_sql("text"),
            "inside": _split_text_sql("""'"' || text"""),
        },
    )
    summary_sql = r"(int(endswith(try_element_at({0}, -1), '\n') IS TRUE) AS open, size({0}) AS parts) AS {0}"
    summaries = parsed.selectExpr(
        "file_id", "piece", summary_sql.format("outside"), summary_sql.format("inside")
    )

    window_spec = "PARTITION BY file_id ORDER BY piece"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    file_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    last_reset = f"last(if(outside.open = inside.open, inside.open + flips, NULL), true) {running_window}"
    steps = [
        {"flips": f"count_if(outside.open > inside.open) {running_window}"},
        {"ends_inside": f"(coalesce({last_reset}, 0) + flips) % 2 = 1"},
        {"starts_inside": f"lag(ends_inside, 1, false) OVER ({window_spec})"},
        {"begun": "if(starts_inside, inside.parts - 1, outside.parts)"},
    ]
    for step in steps:
        summaries = with_columns(summaries, step)
    return materialize(
        summaries.selectExpr(
            "file_id",
            "piece",
            "starts_inside",
            f"sum(begun) {running_window} - begun - int(starts_inside) AS first_record_no",
            f"if(last(ends_inside) {file_window}, sum(begun) {file_window} - 1, NULL) AS unclosed_no",
        )
    )

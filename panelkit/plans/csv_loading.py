"""Load CSV files with arbitrary columns, inferring each file's schema from its values."""

import logging
from functools import partial
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from panelkit.errors import NotStoredError
from panelkit.functions.cells import CELL_TYPES, FITS_ANY, fit_of, type_of, value_of
from panelkit.functions.frames import to_aliased_columns
from panelkit.operators.joins import look_up
from panelkit.session import run_concurrently
from panelkit.sources.csv_records import (
    split_content_into_chunks,
    read_folder_chunks,
    split_records,
)
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import materialize, passing_scratch
from panelkit.storage.tables import StoredTable
from panelkit.storage.versions import get_current_folder, publish

log = logging.getLogger(__name__)

VALUE_COLUMNS = {cell_type: f"{cell_type}_value" for cell_type in CELL_TYPES}


@passing_scratch()
def load_csv_folder(folder: Folder, output: Folder, quarantine: Folder) -> DataFrame:
    """Load a folder's CSV files of any size or schema as typed cells, and store them with each file's schema."""
    return _load(read_folder_chunks(folder), output, quarantine)


@passing_scratch()
def load_csv_contents(
    files: DataFrame, output: Folder, quarantine: Folder
) -> DataFrame:
    """Load a DataFrame of whole CSV files of any schema as typed cells, and store them with each file's schema."""
    return _load(split_content_into_chunks(files), output, quarantine)


def loaded_schemas(output: Folder) -> DataFrame:
    """Return each loaded file's id and name with the position, name and type of each of its columns."""
    return output.spark.read.parquet(
        (get_current_folder(output, "loaded files") / "schemas").path
    )


def loaded_file(output: Folder, file_id: int) -> DataFrame:
    """Return one loaded file as a DataFrame with its inferred schema, in the original record order.

    An unnamed column is called ``column``. Duplicate names get the suffixes ``_2``, ``_3`` and so on.
    """
    folder = get_current_folder(output, "loaded files")
    schema, cells = (
        output.spark.read.parquet((folder / name).path).filter(
            col("file_id") == file_id
        )
        for name in ("schemas", "cells")
    )
    fields = {}
    for column in schema.orderBy("column_no").collect():
        base_name = column.column_name or "column"
        suffixed_names = (f"{base_name}_{suffix}" for suffix in count(2))
        name = next(
            name
            for name in chain([base_name], suffixed_names)
            if name.lower() not in fields
        )
        fields[name.lower()] = col("cells")[column.column_no - 1][
            VALUE_COLUMNS[column.column_type]
        ].alias(name)
    if not fields:
        raise NotStoredError(
            f"No file {file_id} with a header was loaded into {output.path}."
        )
    sorted_cells = sort_array(
        collect_list(struct("column_no", *VALUE_COLUMNS.values()))
    )
    return (
        cells.groupBy("record_no")
        .agg(sorted_cells.alias("cells"))
        .orderBy("record_no")
        .select(*fields.values())
    )


def _load(chunks: DataFrame, output: Folder, quarantine: Folder) -> DataFrame:
    """Publish ``cells`` and ``schemas`` together, overwrite the quarantine table, and return the stored cells.

    A file's first record is its header. Records with fewer fields are padded with nulls. Records with extra fields or
    an unclosed quote are excluded from the cells and type inference, and quarantined with ``problem`` and ``fields``.
    """
    spark = chunks.sparkSession
    records = split_records(chunks)
    with publish(output) as folder:
        file_names = chunks.select("file_id", "file_name").distinct()
        _infer_schemas(records).join(file_names, "file_id").write.parquet(
            (folder / "schemas").path
        )
        header_agg = {
            "columns": "sort_array(collect_list((column_no, column_name, column_type)))"
        }
        headers = materialize(
            spark.read.parquet((folder / "schemas").path)
            .groupBy("file_id")
            .agg(*to_aliased_columns(header_agg))
        )
        records_with_headers = look_up(
            records.filter("record_no > 0 OR NOT closed"),
            headers,
            ["file_id"],
            ["record_no"],
        )
        is_valid = "closed AND size(fields) <= size(columns)"
        problem_expr = "if(closed, 'surplus_fields', 'unclosed_quote') AS problem"
        malformed = records_with_headers.filter(f"NOT ({is_valid})").selectExpr(
            "file_id", "record_no", problem_expr, "fields"
        )
        write_cells = partial(
            _explode_cells(records_with_headers.filter(is_valid)).write.parquet,
            (folder / "cells").path,
        )
        quarantined, _ = run_concurrently(
            spark, [partial(StoredTable(quarantine).replace, malformed), write_cells]
        )
    log.info(
        "Loaded %d files and quarantined %d records",
        headers.count(),
        quarantined.count(),
    )
    return spark.read.parquet((folder / "cells").path)


def _infer_schemas(records: DataFrame) -> DataFrame:
    """Infer each file's schema. Type bitmasks are pre-aggregated by field count to keep the header join small."""
    cells = records.filter("closed").selectExpr(
        "file_id",
        "record_no",
        "size(fields) AS width",
        "posexplode(fields) AS (slot, cell)",
    )
    headers = cells.filter("record_no = 0").selectExpr(
        "file_id", "slot", "cell AS column_name", "width AS header_width"
    )
    type_mask_agg = {"fit": f"bit_and({fit_of('cell')})"}
    type_masks = (
        cells.filter("record_no > 0")
        .groupBy("file_id", "slot", "width")
        .agg(*to_aliased_columns(type_mask_agg))
    )
    column_type_agg = {
        "column_type": type_of(f"bit_and(if(width <= header_width, fit, {FITS_ANY}))")
    }
    columns = headers.join(type_masks, ["file_id", "slot"], "left").groupBy(
        "file_id", "slot", "column_name"
    )
    return columns.agg(*to_aliased_columns(column_type_agg)).selectExpr(
        "file_id", "slot + 1 AS column_no", "column_name", "column_type"
    )


def _explode_cells(records_with_headers: DataFrame) -> DataFrame:
    cells = records_with_headers.selectExpr(
        "file_id", "record_no", "inline(arrays_zip(columns, fields)) AS (header, cell)"
    )
    value_exprs = {
        name: f"if(header.column_type = '{cell_type}', {value_of('cell', cell_type)}, NULL)"
        for cell_type, name in VALUE_COLUMNS.items()
    }
    return cells.select(
        "file_id", "record_no", "header.*", *to_aliased_columns(value_exprs)
    )

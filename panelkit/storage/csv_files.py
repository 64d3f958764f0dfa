"""Lossless CSV reads and writes, preserving quotes, line breaks, surrounding whitespace, and empty strings vs. null."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from panelkit.functions.frames import with_columns, quoted
from panelkit.storage.folders import Folder

CSV_GLOB = "*.[cC][sS][vV]"
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to the NUL character, which the reader then drops from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers to a new folder. Nulls become empty fields and empty strings become ``""``."""
    df.write.options(**CSV_OPTIONS, lineSep="\n").partitionBy(*partition_by).csv(
        folder.path
    )


def read_csv(
    folder: Folder, schema: StructType, multi_line: bool | None = None
) -> DataFrame:
    """Read CSV files, failing on a malformed record or a header that does not match the schema.

    Files with multiline fields are read by one task each, which is fine for files written by Spark tasks. Pass
    ``multi_line`` to skip the scan that detects such fields.
    """
    is_multiline = has_multiline_fields(folder) if multi_line is None else multi_line
    reader = folder.spark.read.schema(schema).options(
        multiLine=is_multiline, enforceSchema=False
    )
    return parse_csv(lambda options: reader.options(**options).csv(folder.path), schema)


def parse_csv(
    parser: Callable[[dict[str, str]], DataFrame], schema: StructType
) -> DataFrame:
    """Call a Spark CSV parser with this dialect's options and return the columns in the schema."""
    # Spark reads "" as null, so map it to a unique sentinel and restore the empty string afterwards.
    sentinel = uuid.uuid4().hex
    parsed_df = parser(
        {
            **{name: str(value) for name, value in CSV_OPTIONS.items()},
            "mode": "FAILFAST",
            "emptyValue": sentinel,
        }
    )
    string_cols = {
        field.name: quoted(field.name)
        for field in schema
        if isinstance(field.dataType, StringType)
    }
    restored_df = with_columns(
        parsed_df,
        {
            name: f"if({col} = '{sentinel}', '', {col})"
            for name, col in string_cols.items()
        },
    )
    return restored_df.selectExpr(*map(quoted, schema.names))


def read_csv_header(folder: Folder) -> list[str]:
    """Return the column names from the header of a folder's CSV files, with an empty string for unnamed columns."""
    names = folder.spark.read.options(**CSV_OPTIONS).csv(folder.path).columns
    return ["" if name == f"_c{index}" else name for index, name in enumerate(names)]


def has_multiline_fields(folder: Folder) -> bool:
    """Return whether any quoted field spans multiple lines, which prevents Spark from splitting the files."""
    lines_df = folder.spark.read.text(folder.path)
    return not lines_df.filter(
        """(length(value) - length(replace(value, '"'))) % 2 = 1"""
    ).isEmpty()

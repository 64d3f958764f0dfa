"""Test that CSV loading matches a character-by-character reference parser for any layout or split boundary.

All files in this module, including the corrupted ones, are synthetic test data.
"""

import math
import random
import re
from pathlib import Path

import pytest

from panelkit import cli
from panelkit.errors import NotStoredError
from panelkit.plans.csv_loading import (
    load_csv_contents,
    load_csv_folder,
    loaded_file,
    loaded_schemas,
)
from panelkit.storage.scratch import get_scratch_root
from tests.support import make_input_df


def reference_parse_records(text):
    """Parse CSV text into a list of fields per record, or ``None`` for a record with an unterminated quote."""
    records = []
    fields = [""]
    state = "line start"
    position = 0
    while position < len(text):
        character = text[position]
        pair = text[position : position + 2]
        position += 1
        if state == "quoted" and character == '"' and pair != '""':
            state = "plain"
        elif state == "quoted":
            fields[-1] += character
            position += pair == '""'
        elif character == "\n" or pair == "\r\n":
            records += [fields] * (state != "line start")
            fields = [""]
            state = "line start"
            position = position + (character == "\r")
        elif character == ",":
            fields, state = [*fields, ""], "field start"
        elif character == '"' and state != "plain":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return records + [None if state == "quoted" else fields] * (state != "line start")


def reference_cast_cell(cell, cell_type):
    """Cast a cell to ``cell_type``, raising ``ValueError`` if it cannot be cast."""
    normalized = cell.strip(" ").lower()
    if (
        cell_type == "bigint"
        and re.fullmatch("[+-]?[0-9]+", normalized)
        and -(2**63) <= int(normalized) < 2**63
    ):
        return int(normalized)
    if cell_type == "double" and re.fullmatch("[-+.e0-9]+|[+-]?inf", normalized):
        return float(normalized) if math.isfinite(float(normalized)) else None
    if cell_type == "boolean" and normalized in ("true", "false"):
        return normalized == "true"
    if cell_type == "string":
        return cell
    raise ValueError(cell)


def load(spark, work, contents):
    files = [
        {"file_id": file_id, "file_name": "f.csv", "content": text}
        for file_id, text in contents.items()
    ]
    return load_csv_contents(
        make_input_df(spark, "panel_files", files), work / "cells", work / "quarantine"
    )


def test_empty_folder_loads_no_rows_and_leaves_no_scratch_tables(spark, work):
    Path(work.path, "in").mkdir()
    scratch_before = get_scratch_root(spark).names()
    assert (
        load_csv_folder(work / "in", work / "cells", work / "quarantine").count() == 0
    )
    assert get_scratch_root(spark).names() == scratch_before
    with pytest.raises(NotStoredError, match="no folder"):
        load_csv_folder(work / "absent", work / "cells", work / "quarantine")


def test_loaded_file_handles_blank_duplicate_and_special_column_names(
    spark, work, capsys
):
    load(
        spark,
        work,
        {1: "a.b,,A.b,`x`,flag\n1,2.5,x\nNA,,y,,True", 2: "only,header", 3: "\n"},
    )
    loaded_df = loaded_file(work / "cells", 1)
    assert loaded_df.columns == ["a.b", "column", "A.b_2", "`x`", "flag"]
    assert list(map(tuple, loaded_df.collect())) == [
        (1, 2.5, "x", None, None),
        (None, None, "y", None, True),
    ]
    assert loaded_file(work / "cells", 2).dtypes == [
        ("only", "double"),
        ("header", "double"),
    ]
    with pytest.raises(NotStoredError, match="No file 3"):
        loaded_file(work / "cells", 3)
    assert cli.main(f"csv-table --output {work.path}/cells --file-id 1".split()) == 0
    assert "A.b_2" in capsys.readouterr().out

"""Test that multiline CSV read in splits matches the output of a reference parser.

All files in this module are synthetic test data, and some are intentionally malformed.
"""

import csv
import random

import pandas as pd
import pytest

from panelkit.errors import UnusableDataError
from panelkit.functions.frames import create_local_dataframe
from panelkit.sources.inputs import read_all_columns, read_location
from panelkit.sources.schemas import DOUBLE, INT, STRING, build_schema
from panelkit.storage.csv_files import write_csv
from tests.support import assert_same_rows

SCHEMA = build_schema(id=INT, note=STRING, score=DOUBLE)


def test_partitioned_export_round_trips_nulls_and_empty_strings(spark, work):
    notes = [
        None,
        "",
        " padded ",
        "two\nlines",
        "\n",
        '"',
        "#1",
        "back\\slash",
        "nul\0",
        "ends\r",
    ]
    schema = build_schema(id=INT, code=STRING, note=STRING)
    df = create_local_dataframe(
        spark,
        [(n, [None, "007", "08"][n % 3], note) for n, note in enumerate(notes)],
        schema,
    )
    write_csv(df, work / "export", partition_by=["code"])
    assert_same_rows(read_location(work / "export", schema).toArrow(), df.toArrow())


@pytest.mark.parametrize("name", ["Alba", "Upper\nAlba"])
def test_read_all_columns_infers_schema_and_drops_row_index(work, tmp_path, name):
    expected_pdf = pd.DataFrame(
        {
            "country": [name, "Brea"],
            "Gini (WB)": [0.5, 2],
            "pm2.5": [3, 4],
            "coast": [True, False],
        }
    )
    expected_pdf.to_csv(tmp_path / "panel.csv")
    pd.testing.assert_frame_equal(
        read_all_columns(work).orderBy("`pm2.5`").toPandas(), expected_pdf
    )


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        ('id,score,note\n1,2,"a\nb"\n', UnusableDataError, "header of bad file.csv"),
        (
            'id,note,score\n1,a,2\n2,"open,3\n4,b,5\n',
            UnusableDataError,
            "record 2 of bad file.csv",
        ),
        ('id,note,score\n1,"a\nb",many\n', Exception, "MALFORMED_RECORD"),
        ('id,note,score\n1,"a\nb",2,3\n', Exception, "MALFORMED_RECORD"),
    ],
)
def test_malformed_file_raises_instead_of_dropping_rows(
    work, tmp_path, content, error, message
):
    (tmp_path / "good.csv").write_text("id,note,score\n0,fine,1\n")
    (tmp_path / "bad file.csv").write_text(content)
    with pytest.raises(error, match=message):
        read_location(work, SCHEMA)

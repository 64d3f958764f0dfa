"""Tests for CSV uploads: quarantining invalid lines, reading from a folder, and repeated merges.

The input files are synthetic and intentionally malformed.
"""

import os

import pytest

from panelkit.errors import UnusableDataError
from panelkit.plans import uploads
from panelkit.sources.inputs import read_table
from panelkit.sources.uploads import read_upload_folder
from panelkit.storage.tables import StoredTable
from tests.support import assert_same_rows


def test_import_numbers_files_by_mtime_and_quarantines_malformed_lines(work, tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    contents = {
        "z_old.csv": '\ufeffcountry,year,esg_score\r\nÎle,2001,0.25\r\n\r\n"Open,2002,1\r\nShort,2003\r\n',
        "a_new.csv": "year,country\n2004,\n04,Alba\n2005,Alba",
    }
    for mtime_offset, (name, content) in enumerate(contents.items()):
        (landing_dir / name).write_bytes(content.encode())
        os.utime(landing_dir / name, (1000 + mtime_offset, 1000 + mtime_offset))
    imported_df = uploads.import_files(
        read_upload_folder(work / "landed"), work / "rows", work / "quarantine"
    )
    valid_rows = imported_df.select(
        "file_id", "line_no", "country", "year", "esg_score"
    ).collect()
    assert sorted(map(tuple, valid_rows)) == [
        (1, 2, "Île", 2001, 0.25),
        (2, 4, "Alba", 2005, None),
    ]
    assert sorted(map(tuple, StoredTable(work / "quarantine").read().collect())) == [
        (1, 4, "bad_quoting", '"Open,2002,1'),
        (1, 5, "bad_field_count", "Short,2003"),
        (2, 2, "bad_country", "2004,"),
        (2, 3, "bad_year", "04,Alba"),
    ]


def test_audit_includes_empty_files_and_uppercase_extensions(work, tmp_path):
    contents = {
        "loud.CSV": "country,year\nAlba,2001\n",
        "no bytes 100%.csv": "",
        "two words.csv": "country\n",
    }
    for mtime_offset, (name, content) in enumerate(contents.items()):
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (1000 + mtime_offset, 1000 + mtime_offset))
    audit_df = uploads.audit_files(read_upload_folder(work)).select(
        "file_id", "status", "good_lines"
    )
    assert sorted(map(tuple, audit_df.collect())) == [
        (1, "ok", 1),
        (2, "empty", 0),
        (3, "no_key", 0),
    ]
    with pytest.raises(UnusableDataError, match="loud.CSV"):
        read_upload_folder(work, max_file_bytes=10)


def test_empty_file_order_is_preserved_across_batches(work, tmp_path, monkeypatch):
    monkeypatch.setattr("panelkit.sources.uploads.EMPTY_FILES_PER_BATCH", 2)
    contents = {
        "z+1.csv": "",
        "y+2.csv": "year\n",
        "x%41.csv": "",
        "w%42.csv": "year\n",
        "v.csv": "",
    }
    for mtime_offset, (name, content) in enumerate(contents.items()):
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (1000 + mtime_offset, 1000 + mtime_offset))
    files_df = (
        read_upload_folder(work).orderBy("file_id").select("file_name", "content")
    )
    assert list(map(tuple, files_df.collect())) == list(contents.items())


def test_merge_into_panel_is_atomic_and_idempotent(
    spark, work, awkward_dir, stop_while_publishing
):
    files_df = read_table(spark, awkward_dir, "panel_files")
    panel_location = work / "panel"
    original_df = uploads.store_panel(
        read_table(spark, awkward_dir, "country_panel"), panel_location
    )
    stop_while_publishing(panel_location)
    with pytest.raises(OSError, match="stopped"):
        uploads.merge_files(files_df, panel_location, work / "quarantine")
    assert_same_rows(
        uploads.panel_table(panel_location).read().toArrow(), original_df.toArrow()
    )
    merged = (
        uploads.merge_files(files_df, panel_location, work / "quarantine")
        .drop("origin")
        .toArrow()
    )
    assert_same_rows(uploads.panel_table(panel_location).read().toArrow(), merged)
    uploads.merge_files(files_df, panel_location, work / "quarantine")
    assert_same_rows(uploads.panel_table(panel_location).read().toArrow(), merged)

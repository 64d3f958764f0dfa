"""Tests for atomic writes, immutable table versions and lossless CSV round trips."""

import random
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from panelkit.errors import ConflictError, NotStoredError, PanelError
from panelkit.functions.frames import create_local_dataframe
from panelkit.session import run_concurrently
from panelkit.sources.inputs import read_all_columns, read_location, read_table
from panelkit.sources.schemas import DOUBLE, INT, STRING, build_schema
from panelkit.storage import tables
from panelkit.storage.csv_files import read_csv
from panelkit.storage.scratch import materialize, materialize_steps, get_scratch_root
from panelkit.storage.tables import StoredTable, replace_csv
from panelkit.storage.versions import list_active_versions, publish
from tests.support import session_settings

SCHEMA = build_schema(id=INT, text=STRING)


@pytest.fixture
def table(work):
    return StoredTable(work / "table", SCHEMA, key=["id"])


def rows(spark, text_by_id):
    return create_local_dataframe(spark, text_by_id.items(), SCHEMA)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_writes_apply_in_order_and_compaction_preserves_rows(spark, table):
    table.append(rows(spark, {9: "replaced"}))
    table.replace(rows(spark, {1: "a", 2: "b"}))
    snapshot_df = table.read()
    table.upsert(rows(spark, {2: "c", 3: "d"}))
    table.append(rows(spark, {4: "e"}))
    table.upsert(rows(spark, {3: None}))
    expected = [(1, "a"), (2, "c"), (3, None), (4, "e")]
    assert collect_sorted_rows(read_location(table.location, SCHEMA)) == expected
    table.compact()
    assert len(list_active_versions(table.location)) == 1
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]


def test_merge_changes_limits_version_count_and_preserves_rows_and_base(
    spark, work, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGES_PER_MERGE", 2)
    table = StoredTable(work, SCHEMA, key=["id"], counter="id")
    expected = {0: "base", 1: "base"}
    table.replace(rows(spark, expected))
    for row_id in range(2, 7):
        for write, change in (
            (table.append, {row_id: "new"}),
            (table.upsert, {row_id // 2: f"from {row_id}"}),
        ):
            write(rows(spark, change))
            table.merge_changes()
            expected |= change
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    active_versions = list_active_versions(work)
    assert active_versions[0].number == 1 and sorted(
        version.level for version in active_versions[1:]
    ) == [0, 0, 2, 2]
    monkeypatch.delattr(StoredTable, "read")
    assert table.highest() == 6


def test_interrupted_write_is_not_visible_and_can_be_retried(
    spark, table, stop_while_publishing
):
    table.replace(rows(spark, {1: "a"}))
    stop_while_publishing(table.location)
    with pytest.raises(OSError, match="stopped"):
        table.append(rows(spark, {2: "b"}))
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.append(rows(spark, {2: "b"}))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_table_with_only_uncommitted_write_is_treated_as_missing(
    spark, table, stop_while_publishing
):
    stop_while_publishing(table.location)
    with pytest.raises(OSError, match="stopped"):
        table.replace(rows(spark, {1: "a"}))
    with pytest.raises(NotStoredError):
        read_location(table.location, SCHEMA)
    assert collect_sorted_rows(table.read_or_default([(0, "default")])) == [
        (0, "default")
    ]


def test_concurrent_writers_all_commit_to_separate_folders(spark, work):
    def write(writer_id):
        with publish(work, "append") as folder:
            folder.write_json("own.json", writer_id)

    run_concurrently(spark, [partial(write, writer_id) for writer_id in range(24)])
    assert sorted(
        version.folder.read_json("own.json") for version in list_active_versions(work)
    ) == list(range(24))
    assert not work.names("*draft*")


@pytest.mark.parametrize("own", ["append", "upsert"])
@pytest.mark.parametrize("rival", ["append", "upsert", "replace"])
def test_write_conflicts_with_concurrent_replace_or_same_write_mode(
    spark, table, own, rival
):
    table.replace(rows(spark, {1: "base"}))
    pending_write = partial(
        getattr(table, own),
        rows(spark, {2: "own"}),
        list_active_versions(table.location),
    )
    getattr(table, rival)(rows(spark, {3: "rival"}))
    expected = collect_sorted_rows(table.read())
    if rival in (own, "replace"):
        with pytest.raises(ConflictError):
            pending_write()
    else:
        expected = sorted(expected + collect_sorted_rows(pending_write()))
    assert collect_sorted_rows(table.read()) == expected


def test_compaction_does_not_drop_concurrently_appended_rows(spark, table, monkeypatch):
    table.replace(rows(spark, {1: "a"}))
    table.append(rows(spark, {2: "b"}))
    snapshot_df = table.read()
    with monkeypatch.context() as patch, pytest.raises(ConflictError):
        patch.setattr(
            StoredTable,
            "read",
            lambda _: (table.append(rows(spark, {3: "c"})), snapshot_df)[1],
        )
        table.compact()
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, "c")]


def test_csv_round_trip_preserves_special_characters(spark, work):
    rng = random.Random(4)
    # Generate random strings from every character that has special meaning to a CSV parser.
    alphabet = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "'",
        "a",
        "é",
        "\\N",
        "null",
    ]
    text_by_id = {
        row_id: "".join(rng.choices(alphabet, k=rng.randrange(5)))
        for row_id in range(1500)
    } | {-1: None}
    for columns in (["id", "text"], ["text", "id"]):
        actual_df = replace_csv(rows(spark, text_by_id).select(*columns), work)
        assert collect_sorted_rows(actual_df.select("id", "text")) == sorted(
            text_by_id.items()
        )


def test_csv_without_multiline_fields_is_splittable(spark, work):
    Path(work.path, "rows.CSV").write_text(
        "id,text\n" + "".join(f'{row_id},"a ""b"", c"\n' for row_id in range(5000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        actual_df = read_location(work, SCHEMA)
        assert actual_df.selectExpr("spark_partition_id()").distinct().count() > 5
        assert collect_sorted_rows(actual_df) == [
            (row_id, 'a "b", c') for row_id in range(5000)
        ]


@pytest.mark.parametrize(
    "content", ["id,text\nx,a\n", "id,text\n1,a,b\n", "text,id\n1,2\n"]
)
def test_malformed_csv_fails(work, content):
    Path(work.path, "rows.csv").write_text(content)
    with pytest.raises(Py4JJavaError):
        read_csv(work, SCHEMA).collect()


def test_read_all_columns_uses_declared_types_and_infers_the_rest(work):
    Path(work.path, "rows.csv").write_text("un.known,text,id,size\nx,1,1,NA\n2,2,2,3\n")
    actual_df = read_all_columns(work, build_schema(id=INT, absent=DOUBLE, text=STRING))
    assert actual_df.dtypes == [
        ("un.known", "string"),
        ("text", "string"),
        ("id", "int"),
        ("size", "bigint"),
    ]
    assert collect_sorted_rows(actual_df) == [("2", "2", 2, 3), ("x", "1", 1, None)]


def test_materialize_writes_to_scratch_root(spark):
    root = get_scratch_root(spark).path.removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_materialize_steps_cleans_up_only_its_own_intermediate_results(spark):
    def increment_ids(df):
        return materialize_steps(materialize(df), [materialize]).selectExpr(
            "id + 1 AS id"
        )

    input_df = materialize(spark.range(2))
    entries_before = set(get_scratch_root(spark).names())
    result_df = materialize_steps(input_df, [increment_ids, increment_ids])
    assert (collect_sorted_rows(input_df), collect_sorted_rows(result_df)) == (
        [(0,), (1,)],
        [(2,), (3,)],
    )
    assert len(set(get_scratch_root(spark).names()) ^ entries_before) == 1


def test_scratch_root_defaults_to_warehouse_dir_in_local_mode(spark, work):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    settings = {"spark.sql.warehouse.dir": f"file:{work.path}"}
    root = get_scratch_root(
        SimpleNamespace(
            sparkContext=context, conf=settings, _jvm=spark._jvm, _jsc=spark._jsc
        )
    )
    assert work.names() == ["panelkit-scratch"] and checkpoint_dirs[0].startswith(
        root.path
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PanelError, match="spark.checkpoint.dir"):
        get_scratch_root(
            SimpleNamespace(
                sparkContext=context,
                conf={"spark.sql.warehouse.dir": "file:/warehouse"},
            )
        )

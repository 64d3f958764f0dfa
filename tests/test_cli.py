"""Test that the CLI passes locations to jobs and that commands can be chained."""

import inspect

import pytest
from pyspark.sql import DataFrame

from panelkit import cli
from panelkit.sources.inputs import read_table
from panelkit.storage.tables import StoredTable
from panelkit.storage.versions import list_active_versions


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_help_lists_required_parameters(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    usage = capsys.readouterr().out
    for name, parameter in inspect.signature(cli.COMMANDS[command]).parameters.items():
        if parameter.default is parameter.empty:
            assert (
                "--checkpoint" if name == "run" else f"--{name.replace('_', '-')}"
            ) in usage
        if parameter.annotation is DataFrame:
            assert name in (*cli.PARAMETER_TABLES, "features")


def test_page_returns_records_appended_by_earlier_commands(spark, work, tiny_dir):
    table_path = (work / "records").path
    record_count = read_table(spark, tiny_dir, "esg_records").count()
    commands = [
        f"import-records --records {tiny_dir}/esg_records.parquet --table {table_path}",
        f"append-submissions --submissions {tiny_dir}/record_submissions.parquet --table {table_path}"
        f" --quarantine {work.path}/quarantine",
        f"backfill-scores --table {table_path}",
        f"compact --table {table_path}",
        f"page --records {table_path} --skip {record_count} --limit 7 --save {work.path}/page",
    ]
    assert [cli.main(command.split()) for command in commands] == [0] * len(commands)
    assert len(list_active_versions(work / "records")) == 1
    page_pdf = StoredTable(work / "page").read().toPandas()
    assert (
        len(page_pdf) == 7
        and page_pdf.esg_score.notna().all()
        and not page_pdf.is_anomaly.any()
    )


def test_stream_command_processes_landing_folder(spark, work, tiny_dir):
    records_df = read_table(spark, tiny_dir, "esg_records")
    records_df.write.parquet(f"{work.path}/landing")
    options = f"--records {work.path}/landing --output {work.path}/totals --checkpoint {work.path}/checkpoint"
    assert cli.main(["stream-country-totals", *options.split()]) == 0
    assert (
        StoredTable(work / "totals").read().toPandas().records.sum()
        == records_df.count()
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("overview --records {}/absent", "No finished table at"),
        (
            "overview --records {}/economies.parquet",
            "lacks the columns id, country, year, is_anomaly.",
        ),
        ("page --records {}/esg_records.parquet --skip -1", "must not be negative"),
    ],
)
def test_user_error_is_reported_without_stack_trace(
    spark, tiny_dir, capsys, command, message
):
    assert cli.main(command.format(tiny_dir).split()) == 1
    assert message in capsys.readouterr().err

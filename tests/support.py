"""Test helpers for building input tables from Python rows and comparing results."""

import math
import subprocess
import sys
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from panelkit.sources.schemas import INPUT_SCHEMAS


def make_arrow_table(table_name, rows):
    """Build an Arrow input table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write every input table as Parquet and return the folder path. Tables not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and within float tolerance."""
    assert [(field.name, _normalize_type_name(field)) for field in actual.schema] == [
        (field.name, _normalize_type_name(field)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_scan_metrics(df):
    """Execute a DataFrame and sum its scan metrics. The plan must not use adaptive query execution."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    totals = Counter()
    for scan in map(scans.apply, range(scans.size())):
        totals.update(
            {
                name: scan.metrics().apply(name).value()
                for name in ("numOutputRows", "numPartitions")
            }
        )
    return totals


def transform_in_new_process(pipeline, source, output):
    """Apply a saved pipeline to a Parquet folder in a new process, using only Spark's built-in loader."""
    script = f"""
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
settings = {{"spark.ui.enabled": "false", "spark.sql.warehouse.dir": {output.path + "-warehouse"!r}}}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
scored = PipelineModel.load({pipeline.path!r}).transform(spark.read.parquet({source.path!r}))
scored.drop("features").write.parquet({output.path!r})
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    return output.spark.read.parquet(output.path)


def r_squared(pdf, prediction_col):
    """Return the R-squared of ``prediction_col`` against the ``actual`` column of a pandas DataFrame."""
    return 1 - ((pdf[prediction_col] - pdf.actual) ** 2).mean() / pdf.actual.var(ddof=0)


def _normalize_type_name(field):
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected

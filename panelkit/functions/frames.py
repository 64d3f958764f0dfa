"""Helpers for applying named SQL expressions to DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelkit.functions.numbers import (
    array_of,
    finite_or_null,
    finite_or_zero,
    struct_of,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a name-to-SQL mapping into aliased columns for ``select`` or ``agg``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Build a column that explodes each input row into the given rows, which must have the same column names."""
    return expr(f"inline({array_of(map(struct_of, rows))})")


def null_unless_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values with null in the given columns."""
    return with_columns(df, {name: finite_or_null(name) for name in columns})


def zero_unless_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null, NaN and infinite values with 0 in the given columns."""
    return with_columns(df, {name: finite_or_zero(name) for name in columns})


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS {field.name}"
            for field in schema
        )
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid running a job on Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)

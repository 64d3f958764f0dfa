"""Schema-based column selection, validation and normalization."""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from panelkit.errors import UnusableDataError
from panelkit.functions.frames import quoted

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Candidates:
    """A table's non-excluded columns in schema order, split into ``numeric`` and ``others``."""

    numeric: Sequence[str]
    others: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, excluded: Iterable[str]) -> "Candidates":
        """Classify a DataFrame's columns by type. Excluded names are matched case-insensitively, as in Spark."""
        excluded_lower = {name.lower() for name in excluded}
        fields = [
            field for field in df.schema if field.name.lower() not in excluded_lower
        ]
        numeric = [
            field.name for field in fields if isinstance(field.dataType, NumericType)
        ]
        return cls(
            numeric, [field.name for field in fields if field.name not in numeric]
        )


def has_columns(df: DataFrame, names: Iterable[str]) -> bool:
    """Return whether the DataFrame has all the given columns, ignoring case."""
    return {name.lower() for name in names} <= {name.lower() for name in df.columns}


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``UnusableDataError`` if any of the given columns is missing."""
    if missing := [name for name in names if not has_columns(df, [name])]:
        raise UnusableDataError(f"The table lacks the columns {', '.join(missing)}.")


def conform_columns(
    df: DataFrame, schema: StructType, is_reserved: Callable[[str], bool]
) -> DataFrame:
    """Select and cast the schema columns present in ``df``, then extra numeric columns as doubles. Drop the rest.

    Extra column names are normalized to plain identifiers, so ``Gini (WB)`` becomes ``gini_wb``. A name that is
    reserved, already in use or a SQL keyword gets the suffix ``_own``.
    """
    candidates = Candidates.of(df, schema.names)
    present = {name.lower() for name in df.columns}
    casts = {
        field.name: (field.name, field.dataType.simpleString())
        for field in schema
        if field.name in present
    }
    keywords = (
        df.sparkSession.sql("SELECT lower(keyword) FROM sql_keywords()").collect()
        if candidates.numeric
        else []
    )
    reserved_names = {*schema.names, *(keyword for (keyword,) in keywords)}
    for name in candidates.numeric:
        alias = re.sub(
            r"\A(?![a-z])", "x", re.sub("[^a-z0-9]+", "_", name.lower()).strip("_")
        )
        while alias in reserved_names or alias in casts or is_reserved(alias):
            alias += "_own"
        casts[alias] = (quoted(name), "double")
        log.info("The column %r is taken along as %s", name, alias)
    if candidates.others:
        log.warning("Left out as not numeric: %s", ", ".join(candidates.others))
    return df.selectExpr(
        *(
            f"CAST({source} AS {data_type}) AS {name}"
            for name, (source, data_type) in casts.items()
        )
    )

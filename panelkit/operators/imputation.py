"""Drop sparse rows and impute the remaining missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelkit.functions.frames import with_columns
from panelkit.functions.numbers import array_of, is_finite, literal, null_count
from panelkit.operators.quantiles import ColumnStats, exact_quantiles


def columns_with_missing_values(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns that contain a null or non-finite value."""
    unpivoted_df = df.selectExpr(f"posexplode({array_of(columns)}) AS (slot, value)")
    missing_df = (
        unpivoted_df.filter(f"{is_finite('value')} IS NOT TRUE")
        .select("slot")
        .distinct()
    )
    return [columns[col_idx] for (col_idx,) in sorted(missing_df.collect())]


def drop_sparse_rows(
    df: DataFrame, columns: Sequence[str], max_missing_pct: int
) -> DataFrame:
    """Drop rows in which more than ``max_missing_pct`` percent of ``columns`` are null."""
    # explode() blocks predicate pushdown, keeping the filter on one column. Given a filter on n derived columns,
    # Spark would compute each of them twice, and infer 2^n equivalent constraints while planning.
    counted_df = with_columns(
        df, {"_missing": f"explode(array({null_count(columns)}))"}
    )
    return counted_df.filter(
        f"_missing <= {len(columns) * max_missing_pct // 100}"
    ).drop("_missing")


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace each column's nulls with its fill value. A fill value of ``None`` leaves the column unchanged."""
    return with_columns(
        df,
        {
            name: f"coalesce({name}, {literal(value)})"
            for name, value in fill_values.items()
        },
    )


def fill_with_medians(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, ColumnStats]]:
    """Impute nulls with each column's exact median, and return the result with the column statistics."""
    column_stats = exact_quantiles(df, columns)
    return (
        fill_nulls(df, {name: stats.quantile for name, stats in column_stats.items()}),
        column_stats,
    )

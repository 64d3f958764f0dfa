"""SQL fragments shared by the DuckDB queries. Input tables must be registered as views with the same names."""

from collections.abc import Iterable

DECIMAL_TEXT = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def format_each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def finite_columns(columns: Iterable[str], default: str = "NULL") -> str:
    """Build a select list that replaces null and non-finite values with ``default``, preserving column names."""
    return format_each(
        f"CASE WHEN isfinite({{0}}) THEN {{0}} ELSE {default} END AS {{0}}", columns
    )


def category_of(score: str) -> str:
    """Build a CASE expression that maps a finite or null score to its performance category."""
    return f"CASE WHEN {score} >= 75 THEN 'Good' WHEN {score} >= 50 THEN 'Moderate' WHEN {score} < 50 THEN 'Poor' END"


def unpivot_sql(source: str, keys: str, columns: Iterable[str]) -> str:
    """Build a query that unpivots columns into ``name`` and ``value`` rows, replacing non-finite values with null."""
    select_template = f"SELECT {keys}, '{{0}}' AS name, CASE WHEN isfinite({{0}}) THEN {{0}} END AS value FROM {source}"
    return format_each(select_template, columns, " UNION ALL ")


def pivot_sql(columns: Iterable[str], value: str = "value") -> str:
    """Build aggregate expressions that pivot ``name`` and value rows back into columns."""
    return format_each(f"max({value}) FILTER (name = '{{0}}') AS {{0}}", columns)


def interpolate_sql(source: str, partition_key: str, position: str) -> str:
    """Build a query that adds ``filled``: ``value`` with nulls linearly interpolated along ``position``."""
    return f"""
        SELECT * EXCLUDE (a, b, p, q),
            coalesce(value, a + (b - a) * ({position} - p) / nullif(q - p, 0), a, b) AS filled
        FROM (
            SELECT *,
                arg_max(value, {position}) OVER earlier AS a,
                arg_min(value, {position}) OVER later AS b,
                max(CASE WHEN value IS NOT NULL THEN {position} END) OVER earlier AS p,
                min(CASE WHEN value IS NOT NULL THEN {position} END) OVER later AS q
            FROM {source}
            WINDOW earlier AS (PARTITION BY {partition_key}, name ORDER BY year),
                later AS (PARTITION BY {partition_key}, name ORDER BY year DESC)
        )"""

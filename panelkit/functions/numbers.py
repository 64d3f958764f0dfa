"""SQL expressions for numeric values that may be null, non-finite or stored as strings."""

from collections.abc import Iterable, Mapping

# A decimal number with optional sign, exponent and surrounding spaces.
DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"


def literal(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"


def is_finite(expr: str) -> str:
    """Build a predicate that is true for finite values, false for NaN and infinity, and null for null."""
    return f"(abs({expr}) < double('inf'))"


def finite_or_null(expr: str) -> str:
    """Replace non-finite values with null. Spark sorts NaN highest and propagates it through averages."""
    return f"if({is_finite(expr)}, {expr}, NULL)"


def finite_or_zero(expr: str) -> str:
    """Replace null and non-finite values with 0."""
    return f"if({is_finite(expr)}, {expr}, 0D)"


def clip(expr: str, low: float, high: float) -> str:
    """Clip a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return f"CASE WHEN {expr} <= {low} THEN {low}D WHEN {expr} >= {high} THEN {high}D ELSE {expr} END"


def ratio_or_zero(dividend: str, divisor: str) -> str:
    """Divide two values, returning 0 if the divisor is 0 or either value is null."""
    return f"coalesce(try_divide({dividend}, {divisor}), 0D)"


def rounded_ratio(dividend: str, divisor: str) -> str:
    """Divide an integer by a count, rounding half away from zero without floating-point error."""
    magnitude = f"(2 * abs({dividend}) + {divisor}) DIV (2 * {divisor})"
    return f"if({divisor} = 0, 0, if({dividend} < 0, -1, 1) * ({magnitude}))"


def null_count(columns: Iterable[str]) -> str:
    """Count nulls across the given columns in each row."""
    return f"({' + '.join(f'int({name} IS NULL)' for name in columns) or 0})"


def parse_decimal(expr: str) -> str:
    """Parse a decimal string as a double, returning null if it is invalid or non-finite.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal floats.
    """
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"if({expr} RLIKE r'{DECIMAL_PATTERN}', {finite_or_null(cast_expr)}, NULL)"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"

"""Feature scaling with statistics that are fitted once and applied as literals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelkit.functions.frames import to_aliased_columns
from panelkit.functions.numbers import array_of, finite_or_zero, literal
from panelkit.operators.quantiles import ColumnStats, unpivot_finite_values

# A column whose range (max - min) is below this is treated as constant.
MIN_RANGE = 1e-9


def min_max_scale(column: str, stats: ColumnStats, invert: bool) -> str:
    """Return SQL that scales the column from 0 at its minimum to 1 at its maximum, or the reverse if ``invert``.

    A constant column becomes 0.5, and nulls stay null.
    """
    if not stats.count or stats.maximum - stats.minimum < MIN_RANGE:
        return f"if({column} IS NULL, NULL, 0.5D)"
    scaled = f"(({column} - {literal(stats.minimum)}) / {literal(stats.maximum - stats.minimum)})"
    return f"(1 - {scaled})" if invert else scaled


def column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnStats]:
    """Compute the count, minimum and maximum of each column's non-null values in one pass."""
    stats_row = df.agg(
        *to_aliased_columns(
            {
                name: f"struct(count({name}), min({name}), max({name}))"
                for name in columns
            }
        )
    ).first()
    return {
        name: ColumnStats(count, minimum=low, maximum=high)
        for name, (count, low, high) in zip(columns, stats_row)
    }


@dataclass(frozen=True)
class Standardization:
    """Each input's mean and population standard deviation; both are ``None`` for an input that had no values."""

    names: Sequence[str]
    means: Sequence[float | None]
    deviations: Sequence[float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], steady: bool = False
    ) -> "Standardization":
        """Compute the statistics in one pass. A constant column gets a standard deviation of 1.

        The low bits of a floating-point sum depend on row order, which is enough to shift a tree's split thresholds.
        ``steady`` rounds the statistics to single precision to make them reproducible.
        """
        mean, stddev = (
            f"float({sql})" if steady else sql
            for sql in ("avg(value)", "stddev_pop(value)")
        )
        agg_exprs = {
            "mean": f"if(min(value) = max(value), min(value), {mean})",
            "deviation": f"if(min(value) = max(value) OR {stddev} = 0, 1D, {stddev})",
        }
        rows = (
            unpivot_finite_values(df, columns)
            .groupBy("slot")
            .agg(*to_aliased_columns(agg_exprs))
            .collect()
        )
        means = [None] * len(columns)
        stddevs = [None] * len(columns)
        for row in rows:
            means[row.slot], stddevs[row.slot] = row.mean, row.deviation
        return cls(list(columns), means, stddevs)

    def expressions(self) -> dict[str, str]:
        """Return SQL for each standardised input, keyed by name."""
        return {
            name: f"({name} - {literal(mean)}) / {literal(stddev)}"
            for name, mean, stddev in zip(self.names, self.means, self.deviations)
        }

    def as_array(self) -> str:
        """Return SQL for an array of all standardised inputs. Missing or overflowing values become 0 (the mean).

        ``transform`` keeps the generated code short; unrolled over 70 inputs, it is too long for the JVM to compile.
        """
        means, stddevs = (
            array_of(map(literal, values)) for values in (self.means, self.deviations)
        )
        scaled = finite_or_zero(f"(value - {means}[slot]) / {stddevs}[slot]")
        return f"transform({array_of(self.names)}, (value, slot) -> {scaled})"

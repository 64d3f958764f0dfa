"""The indicator registry, which maps source indicator codes to panel columns and their scoring rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, try_element_at

from panelkit.domain import INDICATORS
from panelkit.errors import UnusableDataError
from panelkit.sources.inputs import read_table


@dataclass(frozen=True)
class Indicator:
    """A registry entry. ``invert`` is true when a lower value is better."""

    code: str
    name: str
    pillar: str
    invert: bool


Registry = Sequence[Indicator]


def load_registry(registry_df: DataFrame) -> Registry:
    """Collect and validate the registry. Each panel column may appear at most once, so it fits on the driver."""
    rows = registry_df.select("code", "name", "pillar", "invert").take(
        len(INDICATORS) + 1
    )
    names = [row.name for row in rows]
    if len(set(names)) < len(names) or not set(names) <= set(INDICATORS):
        raise UnusableDataError(
            f"The registry must name distinct panel indicators, but names {names}."
        )
    return sorted(
        (Indicator(*row) for row in rows),
        key=lambda entry: INDICATORS.index(entry.name),
    )


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the indicator registry from ``data_dir``."""
    return load_registry(read_table(spark, data_dir, "indicator_registry"))


def is_registered(registry: Registry) -> Column:
    """Return a filter for registered ``indicator_code`` values that supports predicate pushdown."""
    return col("indicator_code").isin([entry.code for entry in registry])


def lookup_indicator_name(registry: Registry) -> Column:
    """Map ``indicator_code`` to its panel column name, or null for an unregistered code."""
    code_to_name = create_map(
        *(lit(value) for entry in registry for value in (entry.code, entry.name))
    )
    return try_element_at(code_to_name, col("indicator_code"))

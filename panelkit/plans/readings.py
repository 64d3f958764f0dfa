"""Process the feed of published and revised indicator values, including late, duplicate and out-of-order records."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from panelkit.domain import FIRST_YEAR, INDICATORS, LAST_YEAR
from panelkit.functions.frames import to_aliased_columns
from panelkit.functions.numbers import is_finite
from panelkit.operators.quantiles import SKETCH_ACCURACY
from panelkit.plans.extracts import extract_cells
from panelkit.sources.registry import Registry, lookup_indicator_name, is_registered
from panelkit.sources.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from panelkit.storage.folders import Folder
from panelkit.storage.tables import StoredTable

CELL_KEY = ("economy", "indicator_code", "year")
CELL_CHANGES = build_schema(
    economy=STRING,
    indicator_code=STRING,
    year=INT,
    extract_id=LONG,
    extract_value=DOUBLE,
    published_at=TIMESTAMP,
    reading_id=LONG,
    value=DOUBLE,
)

# HyperLogLog sketches use 2^14 registers, for a standard error below 1%.
HLL_PRECISION = 14

_LATEST_READING = "max(struct(published_at, reading_id, value))"


def latest_readings(readings: DataFrame, registry: Registry) -> DataFrame:
    """Return the latest published valid reading per cell, breaking ties by highest id. Supports streaming input."""
    valid_readings = readings.filter(is_registered(registry)).filter(
        f"economy IS NOT NULL AND year BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND {is_finite('value')}"
    )
    return (
        valid_readings.groupBy(*CELL_KEY)
        .agg(*to_aliased_columns({"latest": _LATEST_READING}))
        .select(*CELL_KEY, "latest.*")
    )


def readings_panel(readings: DataFrame, registry: Registry) -> DataFrame:
    """Pivot the latest valid readings to one row per ``economy`` and ``year``, with a column per indicator."""
    cells = latest_readings(readings, registry).withColumn(
        "name", lookup_indicator_name(registry)
    )
    pivot_exprs = {
        name: f"max(value) FILTER (WHERE name = '{name}')" for name in INDICATORS
    }
    # Deduplication leaves one row per cell, so high-volume economies cause no skew. Partitioning by economy also
    # avoids another shuffle when joining economy names.
    return (
        cells.repartition("economy")
        .groupBy("economy", "year")
        .agg(*to_aliased_columns(pivot_exprs))
    )


@dataclass(frozen=True)
class CellTable:
    """Merge-on-read table of current indicator values, where readings override bulk extracts.

    Increments are appended without reading the table, and reads select each cell's latest extract and latest
    reading. The max aggregation is commutative and idempotent, so increments can arrive out of order or be replayed.
    """

    location: Folder

    def add_extracts(self, extracts: DataFrame, registry: Registry) -> None:
        """Append the cells of bulk extracts as initial values."""
        self._changes.append(
            extract_cells(extracts, registry).withColumnRenamed(
                "value", "extract_value"
            )
        )

    def add_readings(self, readings: DataFrame, registry: Registry) -> None:
        """Append an incremental batch of readings."""
        self._changes.append(latest_readings(readings, registry))

    def read(self) -> DataFrame:
        """Return one row per cell with its current ``value`` and the ``outcome`` of merging the readings."""
        outcome = """CASE
            WHEN reading_id IS NULL THEN 'kept'
            WHEN extract_value IS NULL THEN 'inserted'
            WHEN value = extract_value THEN 'confirmed'
            ELSE 'revised'
        END"""
        return self._folded().selectExpr(
            *CELL_KEY,
            "coalesce(value, extract_value) AS value",
            "extract_value",
            "reading_id",
            f"{outcome} AS outcome",
        )

    def compact(self) -> None:
        """Rewrite the table with one row per cell to speed up reads after many increments."""
        self._changes.replace(self._folded())

    @property
    def _changes(self) -> StoredTable:
        return StoredTable(self.location, CELL_CHANGES)

    def _folded(self) -> DataFrame:
        latest_aggs = {
            "extract_id": "max(extract_id)",
            "extract_value": "max_by(extract_value, extract_id)",
            "latest": _LATEST_READING,
        }
        return (
            self._changes.read()
            .groupBy(*CELL_KEY)
            .agg(*to_aliased_columns(latest_aggs))
            .select("*", "latest.*")
        )


def update_cells(
    extracts: DataFrame,
    readings: DataFrame,
    registry: Registry,
    output: Folder,
    increments: int = 2,
) -> DataFrame:
    """Load the extracts, then apply the readings incrementally in equal intervals of publication time."""
    table = CellTable(output)
    table.add_extracts(extracts, registry)
    min_micros, max_micros = readings.selectExpr(
        "unix_micros(min(published_at))", "unix_micros(max(published_at))"
    ).first()
    if min_micros is not None:
        bounds = [
            min_micros + (max_micros + 1 - min_micros) * step // increments
            for step in range(increments + 1)
        ]
        for start, end in pairwise(bounds):
            interval_filter = f"published_at >= timestamp_micros({start}) AND published_at < timestamp_micros({end})"
            table.add_readings(readings.filter(interval_filter), registry)
    return table.read()


def reading_medians(readings: DataFrame) -> DataFrame:
    """Return the count, min, max and approximate median of distinct finite readings per indicator code and year."""
    valid_readings = readings.filter(f"year IS NOT NULL AND {is_finite('value')}")
    deduplicated = valid_readings.select(
        "reading_id", "indicator_code", "year", "value"
    ).distinct()
    summary_aggs = {
        "readings": "count(*)",
        "min_value": "min(value)",
        "approx_median": f"approx_percentile(value, 0.5, {SKETCH_ACCURACY})",
        "max_value": "max(value)",
    }
    return deduplicated.groupBy("indicator_code", "year").agg(
        *to_aliased_columns(summary_aggs)
    )


def feed_profile(readings: DataFrame) -> DataFrame:
    """Return the delivery count, year range and approximate distinct counts per indicator code.

    Only fixed-size sketches are shuffled.
    """

    def approx_distinct_sql(*columns: str) -> str:
        all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
        hash_expr = f"if({all_not_null}, xxhash64({', '.join(columns)}), NULL)"
        return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {HLL_PRECISION}))"

    profile_aggs = {
        "deliveries": "count(*)",
        "first_year": "min(year)",
        "last_year": "max(year)",
        "approx_readings": approx_distinct_sql("reading_id"),
        "approx_economies": approx_distinct_sql("economy"),
        "approx_cells": approx_distinct_sql("economy", "year"),
    }
    return readings.groupBy("indicator_code").agg(*to_aliased_columns(profile_aggs))

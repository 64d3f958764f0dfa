"""Queries on timestamped events."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.functions.frames import with_columns
from panelkit.functions.numbers import utc_date
from panelkit.plans.timelines import store_series_features
from panelkit.sources.inputs import read_table
from panelkit.storage.scratch import create_scratch_folder


def long_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interpolated values, lags, rolling statistics and differences per event type and timestamp."""
    events = read_table(spark, data_dir, "events")
    return store_series_features(
        events, create_scratch_folder(spark), ["event_type"], "ts", "value"
    )


def daily_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time series features by UTC day for the many short series keyed by user and event type."""
    events = with_columns(
        read_table(spark, data_dir, "events"), {"day": utc_date("ts")}
    )
    return store_series_features(
        events, create_scratch_folder(spark), ["user_id", "event_type"], "day", "value"
    )


def calendar_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily features over each series' full date range, so days without events do not shift the lags."""
    events = with_columns(
        read_table(spark, data_dir, "events"), {"day": utc_date("ts")}
    )
    return store_series_features(
        events,
        create_scratch_folder(spark),
        ["user_id", "event_type"],
        "day",
        "value",
        every=1,
    )

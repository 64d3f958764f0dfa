"""Queries on the raw indicator sources: bulk extracts and the readings feed."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.domain import INDICATORS
from panelkit.plans import composite, extracts, readings
from panelkit.sources.inputs import read_table, get_table_location
from panelkit.sources.registry import read_registry
from panelkit.storage.scratch import create_scratch_folder


def build_country_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the imputed country panel from the extracts, with pillar and composite scores."""
    return composite.build_country_panel(
        extracts=get_table_location(spark, data_dir, "indicator_extracts"),
        registry=get_table_location(spark, data_dir, "indicator_registry"),
        economies=get_table_location(spark, data_dir, "economies"),
        output=create_scratch_folder(spark),
    )


def unpivot_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the extracts, keeping the latest value per economy, indicator and year."""
    wide_df = read_table(spark, data_dir, "indicator_extracts")
    return extracts.store_long_extracts(
        wide_df, read_registry(spark, data_dir), create_scratch_folder(spark)
    )


def indicator_source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator code's ingestion status: loaded, skipped or unregistered."""
    return extracts.source_status(
        read_table(spark, data_dir, "indicator_extracts"),
        read_registry(spark, data_dir),
    )


def extract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of economies that reported each indicator in each year."""
    return extracts.coverage(
        read_table(spark, data_dir, "indicator_extracts"),
        read_registry(spark, data_dir),
    )


def merge_indicator_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest readings into a wide panel with country names, without imputation."""
    panel_df = readings.readings_panel(
        read_table(spark, data_dir, "indicator_readings"),
        read_registry(spark, data_dir),
    )
    enriched_df = composite.with_country_names(
        panel_df, read_table(spark, data_dir, "economies")
    )
    return enriched_df.select("economy", "country", "year", *INDICATORS)


def upsert_indicator_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the readings into the extracted values and return the resulting table."""
    return readings.update_cells(
        read_table(spark, data_dir, "indicator_extracts"),
        read_table(spark, data_dir, "indicator_readings"),
        read_registry(spark, data_dir),
        create_scratch_folder(spark),
    )


def revision_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each economy-year's composite score and category before and after the feed's revisions."""
    return composite.revision_impact(
        read_table(spark, data_dir, "indicator_extracts"),
        read_table(spark, data_dir, "indicator_readings"),
        read_registry(spark, data_dir),
    )


def approx_reading_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median reading per indicator code and year."""
    return readings.reading_medians(read_table(spark, data_dir, "indicator_readings"))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of readings, economies and cells per indicator code."""
    return readings.feed_profile(read_table(spark, data_dir, "indicator_readings"))

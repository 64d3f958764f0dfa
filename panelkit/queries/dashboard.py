"""Queries for the dashboard's pages and reports."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import dashboard
from panelkit.sources.inputs import read_table
from panelkit.storage.scratch import create_scratch_folder


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the entire serving table."""
    return dashboard.overview(read_table(spark, data_dir, "esg_records"))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of records in each performance category."""
    return dashboard.category_distribution(read_table(spark, data_dir, "esg_records"))


def record_score_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's pillar scores and display fields."""
    return dashboard.score_series(read_table(spark, data_dir, "esg_records"))


def radar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-axis radar profile of each country's first record."""
    return dashboard.radar_profiles(read_table(spark, data_dir, "esg_records"))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring countries per year."""
    return dashboard.top_countries(read_table(spark, data_dir, "esg_records"))


def paginate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's page number and position within the page, for the full list and the anomaly list."""
    return dashboard.paginate(read_table(spark, data_dir, "esg_records"))


def records_page(
    spark: SparkSession, data_dir: str, skip: int = 0, limit: int = dashboard.PAGE_SIZE
) -> DataFrame:
    """Return one page of records."""
    return dashboard.page(read_table(spark, data_dir, "esg_records"), skip, limit)


def anomalies_page(
    spark: SparkSession, data_dir: str, skip: int = 0, limit: int = dashboard.PAGE_SIZE
) -> DataFrame:
    """Return one page of records flagged as anomalies."""
    return dashboard.page(
        read_table(spark, data_dir, "esg_records"), skip, limit, only_anomalies=True
    )


def search_records(spark: SparkSession, data_dir: str, text: str = "ÎLE") -> DataFrame:
    """Return records whose country contains ``text`` (case-insensitive)."""
    return dashboard.search(read_table(spark, data_dir, "esg_records"), text)


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the annual summary and trend report."""
    return dashboard.annual_summary(
        read_table(spark, data_dir, "esg_records"), create_scratch_folder(spark)
    )


def country_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each country's profile."""
    return dashboard.country_profiles(
        read_table(spark, data_dir, "esg_records"), create_scratch_folder(spark)
    )


def performance_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trends in each country's overall and pillar scores."""
    return dashboard.performance_trends(
        read_table(spark, data_dir, "esg_records"), create_scratch_folder(spark)
    )

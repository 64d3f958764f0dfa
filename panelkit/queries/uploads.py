"""Queries on uploaded CSV files of panel rows."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import csv_loading, uploads
from panelkit.sources.inputs import read_table
from panelkit.storage.scratch import create_scratch_folder


def read_panel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the uploaded files as typed panel rows."""
    scratch = create_scratch_folder(spark)
    return uploads.import_files(
        read_table(spark, data_dir, "panel_files"),
        scratch / "rows",
        scratch / "quarantine",
    )


def audit_panel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's differences from the panel schema and its invalid lines and cells."""
    return uploads.audit_files(read_table(spark, data_dir, "panel_files"))


def merge_panel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded rows into a stored copy of the country panel and return the result."""
    scratch = create_scratch_folder(spark)
    uploads.store_panel(read_table(spark, data_dir, "country_panel"), scratch / "panel")
    return uploads.merge_files(
        read_table(spark, data_dir, "panel_files"),
        scratch / "panel",
        scratch / "quarantine",
    )


def load_csv_inferring_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files of any schema and return one row per cell, with its column's inferred type."""
    files = read_table(spark, data_dir, "panel_files")
    scratch = create_scratch_folder(spark)
    return csv_loading.load_csv_contents(
        files, scratch / "cells", scratch / "quarantine"
    )

"""Queries for the risk page, based on the serving table's scores and anomaly flags."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import assessment, risk
from panelkit.sources.inputs import read_table
from panelkit.storage.scratch import create_scratch_folder


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and percentages for the high, medium and low risk tiers."""
    return risk.tiers(read_table(spark, data_dir, "esg_records"))


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anomalous record with its key measures and severity."""
    return risk.severity_list(read_table(spark, data_dir, "esg_records"))


def compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's score and key measures between 2018 and 2020."""
    return risk.compare_years(read_table(spark, data_dir, "esg_records"))


def worst_flagged_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case report for the flagged country with the largest score drop from 2018 to 2020."""
    return risk.worst_flagged_drop(
        read_table(spark, data_dir, "esg_records"), create_scratch_folder(spark)
    )


def stored_flag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift of the 2020 anomaly count over the yearly average before 2020."""
    return risk.flag_lift(read_table(spark, data_dir, "esg_records"))


def check_study_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each study case as absent from the serving table, or as caught or missed by its anomaly flags."""
    return risk.check_cases(
        read_table(spark, data_dir, "study_cases"),
        read_table(spark, data_dir, "esg_records"),
    )


def risk_assessment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flagged record's measures with that year's unflagged records and the country's prior values."""
    return assessment.assess_risks(
        read_table(spark, data_dir, "esg_records"), create_scratch_folder(spark)
    )

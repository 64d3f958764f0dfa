"""Queries that update, search or export a persisted copy of the serving table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import lookups, risk, screening, serving, submissions
from panelkit.session import run_concurrently
from panelkit.sources.inputs import read_table, get_table_location
from panelkit.sources.schemas import RECORD_COLUMNS
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import create_scratch_folder


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submission against the required account role and the record schema."""
    return submissions.validate_submissions(
        read_table(spark, data_dir, "record_submissions"), create_scratch_folder(spark)
    )


def append_submitted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted submissions to the serving table and return the new records."""
    appended_df = submissions.append_submitted_records(
        submissions=get_table_location(spark, data_dir, "record_submissions"),
        table=create_serving_table(spark, data_dir),
        quarantine=create_scratch_folder(spark),
    )
    return appended_df.select("submission_id", *RECORD_COLUMNS)


def serve_country_records(
    spark: SparkSession, data_dir: str, num_writers: int = 2
) -> DataFrame:
    """Append submissions sharded across concurrent writers, then return the records for the study case countries."""
    table_dir = create_serving_table(spark, data_dir)
    quarantine_dir = create_scratch_folder(spark)
    submissions_df = read_table(spark, data_dir, "record_submissions")
    shards = [
        submissions_df.filter(f"pmod(hash(submission_id), {num_writers}) = {i}")
        for i in range(num_writers)
    ]
    run_concurrently(
        spark,
        [
            partial(submissions.append_submissions, shard, table_dir, quarantine_dir)
            for shard in shards
        ],
    )
    return lookups.look_up_cases(
        table_dir, read_table(spark, data_dir, "study_cases")
    ).selectExpr(
        "if(submission_id IS NULL, 'loaded', 'submitted') AS origin",
        "coalesce(submission_id, id) AS origin_id",
        *RECORD_COLUMNS,
    )


def compare_stored_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's 2018 and 2020 records, reading only those two partitions of the serving table."""
    return risk.compare_years(
        serving.serving_table(create_serving_table(spark, data_dir)).read()
    )


def rescreen_serving_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun anomaly detection and return each record's previous flag with its new anomaly score and flag."""
    return screening.rescreen_records(
        create_serving_table(spark, data_dir), create_scratch_folder(spark)
    )


def screen_appended_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted submission's anomaly score and stored flag, using a model fitted before the append."""
    table_dir = create_serving_table(spark, data_dir)
    model_dir = create_scratch_folder(spark)
    screening.rescreen_records(table_dir, model_dir)
    submissions.append_submissions(
        read_table(spark, data_dir, "record_submissions"),
        table_dir,
        create_scratch_folder(spark),
    )
    return screening.screen_new_records(table_dir, model_dir)


def backfill_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing scores with predictions and return each record's observed, predicted and stored score."""
    return serving.backfill_scores(create_serving_table(spark, data_dir))


def export_records_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records to CSV and read them back."""
    return serving.export_csv(
        read_table(spark, data_dir, "esg_records"), create_scratch_folder(spark)
    )


def create_serving_table(spark: SparkSession, data_dir: str) -> Folder:
    """Copy the records in ``data_dir`` into a writable serving table and return its folder."""
    table_dir = create_scratch_folder(spark)
    serving.import_records(read_table(spark, data_dir, "esg_records"), table_dir)
    return table_dir

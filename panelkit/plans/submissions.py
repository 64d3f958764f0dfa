"""Validate manually submitted records and append the accepted ones to the serving table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelkit.functions.frames import with_columns, to_aliased_columns
from panelkit.operators.ordering import with_row_index
from panelkit.plans.serving import serving_table
from panelkit.session import run_concurrently
from panelkit.sources.inputs import read_location
from panelkit.sources.schemas import INPUT_SCHEMAS, LONG, STRING, build_schema
from panelkit.sources.submissions import with_verdicts
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import checkpoint_dataframe, materialize
from panelkit.storage.tables import StoredTable
from panelkit.storage.versions import Version, until_published

REJECTED = build_schema(
    submission_id=LONG, verdict=STRING, bad_field=STRING, body=STRING
)


def validate_submissions(submissions: DataFrame, quarantine: Folder) -> DataFrame:
    """Return each submission's ``verdict`` and delivery count, and overwrite the quarantine with rejected rows."""
    validation_results = materialize(_deduplicate_verdicts(submissions))
    StoredTable(quarantine, REJECTED).replace(
        validation_results.filter("verdict != 'accepted'")
    )
    return validation_results.select(
        "submission_id", "deliveries", "verdict", "bad_field"
    )


def append_submitted_records(
    submissions: Folder, table: Folder, quarantine: Folder
) -> DataFrame:
    """Read submissions from a folder, append the accepted ones to the serving table and return the new records."""
    return append_submissions(
        read_location(submissions, INPUT_SCHEMAS["record_submissions"]),
        table,
        quarantine,
    )


def append_submissions(
    submissions: DataFrame, table: Folder, quarantine: Folder
) -> DataFrame:
    """Append accepted submissions with new ids and no score, quarantine the rest, and return the new records.

    Writes to both tables are deduplicated on ``submission_id``, so it is safe to rerun this on the same or overlapping
    submissions, even after a failure between the two writes. Concurrent writers are supported: on a commit conflict,
    a writer recomputes its rows and ids and retries. Submission bodies are parsed only once.
    """
    serving = serving_table(table)
    quarantine_table = StoredTable(quarantine, REJECTED)
    validation_results = checkpoint_dataframe(_deduplicate_verdicts(submissions))
    # Ids increase over time, so a range filter lets the scan skip nearly all historical data.
    in_id_range = col("submission_id").between(
        *validation_results.selectExpr(
            "min(submission_id)", "max(submission_id)"
        ).first()
    )

    def get_new_submissions(condition: str) -> DataFrame:
        accepted_ids, rejected_ids = (
            stored_table.read_or_default().select("submission_id")
            for stored_table in (serving, quarantine_table)
        )
        return validation_results.filter(condition).join(
            accepted_ids.union(rejected_ids).filter(in_id_range),
            "submission_id",
            "left_anti",
        )

    def append_accepted(base_versions: Sequence[Version]) -> DataFrame:
        accepted = checkpoint_dataframe(get_new_submissions("verdict = 'accepted'"))
        next_id = (serving.highest() or 0) + 1
        indexed = with_row_index(accepted, ["submission_id"], "id", start=next_id)
        return serving.append(
            with_columns(indexed, {"is_anomaly": "false"}), base_versions
        )

    def append_rejected(base_versions: Sequence[Version]) -> DataFrame:
        return quarantine_table.append(
            get_new_submissions("verdict != 'accepted'"), base_versions
        )

    writes = [
        partial(until_published, table, append_accepted),
        partial(until_published, quarantine, append_rejected),
    ]
    appended, _ = run_concurrently(table.spark, writes)
    return appended


def _deduplicate_verdicts(submissions: DataFrame) -> DataFrame:
    """Deduplicate and count deliveries after parsing, so the bodies of accepted submissions are never shuffled."""
    validation_results = with_verdicts(submissions)
    return validation_results.groupBy(*validation_results.columns).agg(
        *to_aliased_columns({"deliveries": "count(*)"})
    )

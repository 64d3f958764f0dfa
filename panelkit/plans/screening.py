"""Refresh the serving table's anomaly flags so that records appended after the initial load are also screened."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelkit.errors import InvalidArgumentError
from panelkit.functions.frames import to_aliased_columns, null_unless_finite
from panelkit.models.isolation import IsolationForest, fit_isolation_forest
from panelkit.operators.imputation import fill_nulls
from panelkit.operators.quantiles import exact_quantiles
from panelkit.plans.anomalies import FLAGGED_PCT
from panelkit.plans.serving import LOADED_MEASURES, serving_table
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import materialize
from panelkit.storage.versions import (
    Version,
    get_current_folder,
    publish,
    until_published,
)

log = logging.getLogger(__name__)

REPORT_FILE = "screening.json"
FITTED_ON_FILE = "fitted_on.json"
FLAG_CHANGES = {
    "raised": "count_if(is_anomaly AND NOT was_anomaly)",
    "cleared": "count_if(was_anomaly AND NOT is_anomaly)",
    "kept": "count_if(was_anomaly AND is_anomaly)",
}


def rescreen_records(
    table: Folder, model: Folder, flagged_pct: float = FLAGGED_PCT
) -> DataFrame:
    """Fit an isolation forest on all records and flag the most anomalous ``flagged_pct`` percent.

    Missing values are imputed with the column median, and the previous flag ``was_anomaly`` is not a model input.
    The model is published with the medians and the counts of flags raised, cleared and kept. Only records whose flag
    changed are then upserted, in a single commit. Concurrently appended records keep their flag until they are
    screened. Returns the previous and new flag of each record.
    """
    if not 0 <= flagged_pct <= 100:
        raise InvalidArgumentError("The share to flag must be from 0 to 100 percent.")
    serving = serving_table(table)

    def fit_and_upsert(base_versions: Sequence[Version]) -> DataFrame:
        records = serving.read()
        inputs = _prepare_inputs(records)
        medians = {
            name: stats.quantile or 0
            for name, stats in exact_quantiles(inputs, LOADED_MEASURES).items()
        }
        imputed = fill_nulls(inputs, medians)
        forest, flags = fit_isolation_forest(
            imputed, ["id"], LOADED_MEASURES, flagged_pct, carry=["was_anomaly"]
        )
        last_id, *change_counts = flags.agg(
            *to_aliased_columns({"last_id": "max(id)", **FLAG_CHANGES})
        ).first()
        with publish(model) as folder:
            forest.save(folder)
            folder.write_json(FITTED_ON_FILE, {"medians": medians, "last_id": last_id})
            folder.write_json(REPORT_FILE, dict(zip(FLAG_CHANGES, change_counts)))
        serving.upsert(_get_changed_flags(records, flags), base_versions)
        log.info("Risk flags: %d raised, %d cleared and %d kept", *change_counts)
        return flags

    return until_published(table, fit_and_upsert)


def screen_new_records(table: Folder, model: Folder) -> DataFrame:
    """Flag records appended since the last full screening, using the isolation forest saved by that run.

    The model is not refitted and only files containing new records are read, so this can run after every append.
    Records get the same score and flag as identical records in the full screening. Only changed flags are upserted,
    in a single commit, so interrupted or repeated runs are safe. New records are detected by an id high-water mark,
    so run ``rescreen_records`` first if the table has been overwritten.
    """
    model_folder = get_current_folder(model, "screening")
    serving = serving_table(table)
    forest = IsolationForest.load(model_folder)
    fit_metadata = model_folder.read_json(FITTED_ON_FILE)
    is_new = (
        "true" if fit_metadata["last_id"] is None else f"id > {fit_metadata['last_id']}"
    )

    def score_and_upsert(base_versions: Sequence[Version]) -> DataFrame:
        records = serving.read().filter(is_new)
        scored = forest.flag(
            forest.score(fill_nulls(_prepare_inputs(records), fit_metadata["medians"]))
        )
        flags = materialize(
            scored.select(
                "id", "was_anomaly", "anomaly_score", "threshold", "is_anomaly"
            )
        )
        change_counts = flags.agg(*to_aliased_columns(FLAG_CHANGES)).first()
        if change_counts.raised or change_counts.cleared:
            serving.upsert(_get_changed_flags(records, flags), base_versions)
        log.info(
            "Risk flags of new records: %d raised, %d cleared and %d kept",
            *change_counts,
        )
        return flags

    return until_published(table, score_and_upsert)


def _prepare_inputs(records: DataFrame) -> DataFrame:
    return null_unless_finite(
        records.withColumnRenamed("is_anomaly", "was_anomaly"), LOADED_MEASURES
    )


def _get_changed_flags(records: DataFrame, flags: DataFrame) -> DataFrame:
    """Return the records whose flag changed, with the updated ``is_anomaly`` value."""
    changed = flags.filter("is_anomaly IS DISTINCT FROM was_anomaly").select(
        "id", "is_anomaly"
    )
    return records.drop("is_anomaly").join(changed, "id")

"""Run a panel job. Each command is a library function, and its options are that function's parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelkit.errors import PanelError
from panelkit.plans import (
    anomalies,
    assessment,
    cleaning,
    composite,
    csv_loading,
    dashboard,
    evaluation,
    extracts,
    features,
    forecasts,
    insights,
    lookups,
    outlook,
    own_predictors,
    pipelines,
    policy,
    readings,
    refresh,
    requests,
    risk,
    screening,
    serving,
    shocks,
    splits,
    submissions,
    timelines,
    training,
    uploads,
)
from panelkit.session import build_session
from panelkit.sources.inputs import read_location
from panelkit.sources.registry import Registry, load_registry
from panelkit.sources.schemas import INPUT_SCHEMAS
from panelkit.sources.uploads import read_upload_folder
from panelkit.storage.csv_files import CSV_GLOB
from panelkit.storage.folders import Folder
from panelkit.storage.tables import StoredTable, compact_table
from panelkit.streaming import jobs as streams
from panelkit.streaming.feeds import read_feed
from panelkit.streaming.runs import StreamRun

COMMANDS: dict[str, Callable[..., DataFrame | StreamingQuery]] = {
    "refresh": refresh.refresh_from_extracts,
    "build-panel": composite.build_country_panel,
    "build-features": features.build_feature_panel,
    "train": training.train_score_models,
    "load-records": serving.load_scored_table,
    "source-status": extracts.source_status,
    "coverage": extracts.coverage,
    "unpivot-extracts": extracts.store_long_extracts,
    "update-cells": readings.update_cells,
    "profile-feed": readings.feed_profile,
    "reading-medians": readings.reading_medians,
    "revision-impact": composite.revision_impact,
    "store-panel": uploads.store_panel,
    "audit-files": uploads.audit_files,
    "import-files": uploads.import_files,
    "merge-files": uploads.merge_files,
    "load-csv": csv_loading.load_csv_folder,
    "csv-schemas": csv_loading.loaded_schemas,
    "csv-table": csv_loading.loaded_file,
    "profile-panel": cleaning.profile,
    "indicator-statistics": cleaning.indicator_statistics,
    "interpolate-rows": cleaning.interpolate_by_row,
    "interpolate-years": cleaning.interpolate_by_year,
    "impute": cleaning.drop_sparse_and_impute,
    "impute-approximately": cleaning.impute_approximately,
    "scale-indicators": cleaning.scale_indicators,
    "composite-scores": composite.composite_scores,
    "feature-census": features.census,
    "calendar-features": features.calendar_features,
    "series-features": timelines.build_series_features,
    "assign-splits": splits.assign_splits,
    "standardize": splits.standardize,
    "sample-rows": splits.sample_fitting_rows,
    "train-own": own_predictors.train_on_own_predictors,
    "export-pipeline": pipelines.export_pipeline,
    "apply-pipeline": pipelines.apply_pipeline,
    "model-report": training.read_report,
    "model-insights": insights.model_insights,
    "outlook": outlook.publish_outlook,
    "boosted-forecast": forecasts.boosted_forecast,
    "blended-forecast": forecasts.blended_forecast,
    "neural-forecasts": forecasts.neural_forecasts,
    "apply-networks": forecasts.apply_networks,
    "compare-forecasters": forecasts.compare_forecasters,
    "stop-curve": forecasts.stop_curve,
    "backtest": forecasts.backtest,
    "rank-predictors": forecasts.forecast_importances,
    "explain": forecasts.explain_forecast,
    "score-anomalies": anomalies.score_panel,
    "case-study": anomalies.risk_case_study,
    "compare-runs": evaluation.compare_runs,
    "blend-runs": evaluation.blend_runs,
    "ablate-runs": evaluation.ablate_runs,
    "blend-all-learners": evaluation.blend_all_learners,
    "import-records": serving.import_records,
    "validate-submissions": submissions.validate_submissions,
    "append-submissions": submissions.append_submitted_records,
    "backfill-scores": serving.backfill_scores,
    "rescreen": screening.rescreen_records,
    "screen-new": screening.screen_new_records,
    "look-up": lookups.look_up_records,
    "look-up-cases": lookups.look_up_cases,
    "export-records": serving.export_csv,
    "compact": compact_table,
    "validate-requests": requests.validate_ranges,
    "request-insights": requests.tiles_and_insights,
    "score-requests": requests.score_request_batch,
    "overview": dashboard.overview,
    "categories": dashboard.category_distribution,
    "score-series": dashboard.score_series,
    "radar-profiles": dashboard.radar_profiles,
    "top-countries": dashboard.top_countries,
    "page": dashboard.page,
    "paginate": dashboard.paginate,
    "search": dashboard.search,
    "annual-summary": dashboard.annual_summary,
    "country-profiles": dashboard.country_profiles,
    "performance-trends": dashboard.performance_trends,
    "risk-assessment": assessment.assess_risks,
    "risk-tiers": risk.tiers,
    "severity-list": risk.severity_list,
    "compare-years": risk.compare_years,
    "worst-drop": risk.worst_flagged_drop,
    "flag-lift": risk.flag_lift,
    "check-cases": risk.check_cases,
    "lag-shock-panel": shocks.build_lagged_shock_panel,
    "shock-study": shocks.shock_study,
    "counterfactuals": policy.counterfactual_cases,
    "sweep": policy.sweep,
    "momentum-paths": policy.momentum_paths,
    "policy-weights": policy.fit_policy_weights,
    "learned-what-if": policy.learned_what_if,
    "stream-requests": streams.score_requests,
    "stream-submissions": streams.take_submissions,
    "stream-readings": streams.track_readings,
    "stream-violations": streams.track_violations,
    "stream-country-totals": streams.track_country_totals,
    "stream-shock-changes": streams.track_shock_changes,
}

# Maps each DataFrame parameter name to the input table whose schema is used to read it.
PARAMETER_TABLES = {
    "cases": "study_cases",
    "extracts": "indicator_extracts",
    "files": "panel_files",
    "panel": "country_panel",
    "predictions": "holdout_predictions",
    "readings": "indicator_readings",
    "records": "esg_records",
    "registry": "indicator_registry",
    "requests": "score_requests",
    "shock_panel": "shock_panel",
    "submissions": "record_submissions",
}

# Parameter types whose CLI options accept multiple values.
LIST_TYPES = (Sequence[str], Sequence[int])


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelkit").setLevel(logging.INFO)
    try:
        _run_command(build_session(f"panelkit {args.command}"), args)
    except PanelError as error:
        print(f"panelkit {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="panelkit", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        parameters = inspect.signature(job).parameters
        for parameter in parameters.values():
            _add_option(subparser, parameter)
        if "run" not in parameters:
            subparser.add_argument(
                "--show",
                type=int,
                default=20,
                metavar="ROWS",
                help="rows to print (default: 20)",
            )
            subparser.add_argument(
                "--save",
                metavar="LOCATION",
                help="also store the whole result as Parquet",
            )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    required = parameter.default is parameter.empty
    if param_type is StreamRun:
        parser.add_argument("--checkpoint", required=True, metavar="LOCATION")
        parser.add_argument(
            "--interval",
            help="keep running and look for input this often, as in '1 minute'",
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=1000, help="default: 1000"
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in (int, float, str):
        help_text = None if required else f"default: {parameter.default!r}"
        parser.add_argument(flag, type=param_type, required=required, help=help_text)
    elif param_type == int | None:
        parser.add_argument(flag, type=int)
    elif param_type in LIST_TYPES:
        parser.add_argument(
            flag, type=get_args(param_type)[0], nargs="+", required=required
        )
    elif param_type in (DataFrame, Registry, Folder, Folder | None):
        parser.add_argument(flag, required=required, metavar="LOCATION")


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    job = COMMANDS[args.command]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: _resolve_argument(spark, args, parameter)
        for name, parameter in parameters.items()
    }
    result = job(
        **{name: value for name, value in job_kwargs.items() if value is not None}
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    if args.save:
        result = StoredTable(Folder(spark, args.save)).replace(result)
    if args.show:
        result.show(args.show, truncate=40)


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, parameter: inspect.Parameter
) -> Any:
    """Resolve a job parameter from the CLI arguments, or return ``None`` to use its default."""
    name = parameter.name
    param_type = parameter.annotation
    if param_type is StreamRun:
        return StreamRun(Folder(spark, args.checkpoint), args.interval)
    value = getattr(args, name, None)
    if value is None or param_type in (bool, int, int | None, float, str, *LIST_TYPES):
        return value
    location = Folder(spark, value)
    if param_type == Registry:
        return load_registry(_read_input(name, location))
    if param_type is not DataFrame:
        return location
    if "checkpoint" in args:
        return read_feed(
            location, INPUT_SCHEMAS[PARAMETER_TABLES[name]], args.files_per_batch
        )
    return _read_input(name, location)


def _read_input(param_name: str, location: Folder) -> DataFrame:
    if param_name == "features":
        features_df = features.read_feature_panel(location)
        return features.impute_predictors(
            features_df, features.predictor_names(features_df)
        )
    if param_name == "files" and location.first_name(CSV_GLOB):
        return read_upload_folder(location)
    return read_location(location, INPUT_SCHEMAS[PARAMETER_TABLES[param_name]])

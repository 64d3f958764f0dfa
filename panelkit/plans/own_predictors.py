"""Train on a user-supplied panel, treating every numeric column that is not excluded as a predictor."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from panelkit.domain import IS_TEST_YEAR, PILLAR_SCORES
from panelkit.errors import UnusableDataError
from panelkit.functions.frames import (
    with_columns,
    create_local_dataframe,
    to_aliased_columns,
    quoted,
)
from panelkit.functions.numbers import finite_or_null
from panelkit.functions.regression import error_metrics
from panelkit.models.regressors import Regressors, boosted_trees, fit_regressors
from panelkit.models.stages import (
    PIPELINE_FOLDER,
    BoostedTreesModel,
    DerivedColumns,
    InputScaler,
)
from panelkit.operators.imputation import drop_sparse_rows, fill_nulls
from panelkit.operators.quantiles import exact_quantiles
from panelkit.plans.explanations import BOOSTED, rank_predictors
from panelkit.plans.features import (
    MAX_MISSING_PREDICTORS_PCT,
    derived_predictors,
    row_key,
)
from panelkit.plans.splits import with_split
from panelkit.session import run_concurrently
from panelkit.sources.columns import Candidates, has_columns, require_columns
from panelkit.sources.inputs import read_all_columns
from panelkit.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    double_fields,
    build_schema,
)
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import materialize, passing_scratch
from panelkit.storage.versions import publish

log = logging.getLogger(__name__)

KEYS = build_schema(country=STRING, economy=STRING, year=INT)
COLUMNS_FILE = "columns.json"
IMPORTANCE_FOLDER = "predictors"

PREDICTOR_REPORT = build_schema(
    feature=STRING,
    missing=LONG,
    **double_fields(["fill_value", "mean_abs_contribution", "gain_share"]),
    place=INT,
    fit_rows=LONG,
    test_rows=LONG,
    r2=DOUBLE,
)


@passing_scratch()
def train_on_own_predictors(
    panel: Folder, model: Folder, label: str = "esg_score", excluded: Sequence[str] = ()
) -> DataFrame:
    """Train boosted trees on a panel's numeric columns and return a feature importance report.

    Keys, the label, pillar scores and ``excluded`` columns are not used as predictors, and no lags are added. The
    target is the label times 100. Rows need a year, a label and 70% of their predictors; remaining missing values
    are imputed with the median. The report is published together with the lists of predictor and non-numeric columns
    and a ``PipelineModel`` that adds ``predicted`` to a panel with the same schema. Training is skipped if there are
    no training rows, and ranking is skipped if there are no test rows.
    """
    raw_panel = read_all_columns(panel, KEYS)
    derived_exprs = derived_predictors(Candidates.of(raw_panel, [label]).numeric)
    derived_exprs.pop(label.lower(), None)
    enriched_panel = with_columns(raw_panel, derived_exprs)
    require_columns(enriched_panel, ["country", "year", label, *excluded])
    columns = Candidates.of(
        enriched_panel, [*KEYS.names, label, *PILLAR_SCORES.values(), *excluded]
    )
    if columns.others:
        log.warning("Left out as not numeric: %s", ", ".join(columns.others))
    if not columns.numeric:
        raise UnusableDataError(
            f"The panel at {panel.path} has no numeric column to predict {label} from."
        )

    # Alias the predictors so that they need no quoting and cannot collide with internal columns.
    names_by_alias = {f"x{index}": name for index, name in enumerate(columns.numeric)}
    usable_rows = materialize(
        _filter_usable_rows(enriched_panel, label, names_by_alias)
    )
    column_stats = exact_quantiles(usable_rows, list(names_by_alias))
    fill_values = {
        alias: stats.quantile or 0.0 for alias, stats in column_stats.items()
    }
    rows = with_split(fill_nulls(usable_rows, fill_values))
    split_counts = rows.selectExpr(
        "count(*)", "count_if(split = 'fit')", "count_if(split = 'test')"
    )
    total_count, fit_count, test_count = split_counts.first()

    with publish(model) as folder:
        folder.write_json(
            COLUMNS_FILE,
            {
                "label": label,
                "predictors": columns.numeric,
                "not_numeric": columns.others,
            },
        )
        ranking, r2 = dict.fromkeys(columns.numeric, (None, None, None)), None
        if fit_count:
            regressors = fit_regressors(
                rows, row_key(rows), list(names_by_alias), {BOOSTED: boosted_trees}
            )
            _build_pipeline(
                regressors, derived_exprs, names_by_alias, fill_values
            ).save((folder / PIPELINE_FOLDER).path)
            if test_count:
                ranking, r2 = _evaluate(
                    rows.filter(IS_TEST_YEAR), regressors, columns.numeric
                )
        imputation_stats = {
            name: (total_count - column_stats[alias].count, fill_values[alias])
            for alias, name in names_by_alias.items()
        }
        report = [
            (name, *imputation_stats[name], *importance, fit_count, test_count, r2)
            for name, importance in ranking.items()
        ]
        create_local_dataframe(model.spark, report, PREDICTOR_REPORT).coalesce(
            1
        ).write.parquet((folder / IMPORTANCE_FOLDER).path)
    return model.spark.read.schema(PREDICTOR_REPORT).parquet(
        (folder / IMPORTANCE_FOLDER).path
    )


def _filter_usable_rows(
    panel: DataFrame, label: str, names_by_alias: Mapping[str, str]
) -> DataFrame:
    def cast_to_double(column: str) -> str:
        return f"try_cast({quoted(column)} AS DOUBLE)"

    key_fields = [key for key in KEYS if has_columns(panel, [key.name])]
    columns = {
        **{
            key.name: f"try_cast({key.name} AS {key.dataType.simpleString()})"
            for key in key_fields
        },
        **{
            alias: finite_or_null(cast_to_double(name))
            for alias, name in names_by_alias.items()
        },
        "actual": finite_or_null(f"100 * {cast_to_double(label)}"),
    }
    labelled = panel.select(*to_aliased_columns(columns)).dropna(
        subset=["year", "actual"]
    )
    return drop_sparse_rows(labelled, list(names_by_alias), MAX_MISSING_PREDICTORS_PCT)


def _evaluate(
    test_rows: DataFrame, regressors: Regressors, predictors: Sequence[str]
) -> tuple[dict[str, tuple], float | None]:
    """Return each predictor's contribution, gain share and rank, most important first, and the model's r2."""
    r2_df = regressors.predict(test_rows).selectExpr(error_metrics(BOOSTED)["r2"])
    compute_ranking = partial(rank_predictors, test_rows, regressors, predictors)
    ranked, (r2,) = run_concurrently(
        test_rows.sparkSession, [compute_ranking, r2_df.first]
    )
    return {
        row.feature: (row.mean_abs_contribution, row.gain_share, row.place)
        for row in ranked.collect()
    }, r2


def _build_pipeline(
    regressors: Regressors,
    derived_exprs: Mapping[str, str],
    names_by_alias: Mapping[str, str],
    fill_values: Mapping[str, float],
) -> PipelineModel:
    scaler = InputScaler(
        inputCols=list(names_by_alias.values()),
        outputCol="features",
        means=regressors.scaling.means,
        deviations=regressors.scaling.deviations,
        fills={name: fill_values[alias] for alias, name in names_by_alias.items()},
    )
    trees = BoostedTreesModel(
        trees=regressors.models[BOOSTED].to_document(), predictionCol="predicted"
    )
    return PipelineModel([DerivedColumns(expressions=derived_exprs), scaler, trees])

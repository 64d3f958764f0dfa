"""What-if analysis: estimate how a policy that changes one feature would affect a country's score.

An intervention specifies a lagged ``feature``, a ``delta`` to add to it, and a ``weight``, the score gained per
unit of that change. Features and scores range from 0 to 1 and are reported on a 0 to 100 scale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, struct

from panelkit.domain import IS_TEST_YEAR, IS_TRAINING_YEAR, SHOCK_FEATURES
from panelkit.errors import InvalidArgumentError
from panelkit.functions.frames import (
    with_columns,
    create_local_dataframe,
    to_aliased_columns,
)
from panelkit.functions.numbers import array_of, clip, is_finite, literal
from panelkit.models.regressors import fit_regressors, least_squares, ridge
from panelkit.operators.joins import fan_out, look_up
from panelkit.plans.shocks import observations
from panelkit.sources.inputs import read_location
from panelkit.sources.schemas import DOUBLE, INPUT_SCHEMAS, LONG, STRING, build_schema
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import materialize

LEVERS = tuple(f"{name}_lag1" for name in SHOCK_FEATURES)
POLICY_WEIGHTS = build_schema(
    term=STRING, coefficient=DOUBLE, observations=LONG, rmse=DOUBLE
)

_KEY = ("country", "year")

# ``lift`` is the nominal effect, even when the feature or score is clipped.
_EFFECTS = {
    "feature_before": "100 * levers[lever]",
    "feature_after": f"100 * {clip('levers[lever] + delta', 0, 1)}",
    "score_before": "100 * score",
    "score_after": f"100 * {clip('score + delta * weight', 0, 1)}",
    "lift": "100 * delta * weight",
}


def counterfactual_cases(shock_panel: Folder, cases: Folder) -> DataFrame:
    """Apply each study case's intervention to its country-year, falling back to the last observation if unmatched."""
    baselines = materialize(
        _baselines(read_location(shock_panel, INPUT_SCHEMAS["shock_panel"]))
    )
    interventions = _interventions(read_location(cases, INPUT_SCHEMAS["study_cases"]))
    baseline_lookup = baselines.select(
        "country", "year", struct(*baselines.columns).alias("own")
    )
    fallback = (
        baseline_lookup.orderBy(desc("country"), desc("year"))
        .limit(1)
        .select("own")
        .scalar()
    )
    joined = look_up(interventions, baseline_lookup, on=_KEY, spread_by=["case_id"])
    cases_with_baseline = joined.withColumn(
        "baseline", coalesce("own", fallback)
    ).filter("baseline IS NOT NULL")
    flattened = cases_with_baseline.selectExpr(
        "case_id",
        "lever",
        "delta",
        "weight",
        "own IS NULL AS used_fallback",
        "baseline.*",
    )
    baseline_aliases = {"baseline_country": "country", "baseline_year": "year"}
    return flattened.select(
        "case_id",
        *to_aliased_columns(baseline_aliases),
        "used_fallback",
        *to_aliased_columns(_EFFECTS),
    )


def sweep(shock_panel: DataFrame, cases: DataFrame) -> DataFrame:
    """Apply every distinct intervention in the study cases to every observation."""
    scenario_rows = fan_out(_baselines(shock_panel), _scenarios(cases), spread_by=_KEY)
    return scenario_rows.select(
        "scenario_id", "country", "year", *to_aliased_columns(_EFFECTS)
    )


def momentum_paths(
    shock_panel: DataFrame, cases: DataFrame, carry_over: float = 0.4
) -> DataFrame:
    """Simulate every distinct intervention over each country's time series, carrying part of each gain forward.

    Clipping the score makes each step depend on the previous one, so a country's short series is folded as an array.
    """
    scored = shock_panel.filter(is_finite("esg_score_proxy"))
    history_expr = "sort_array(collect_list(struct(year, esg_score_proxy AS score)))"
    series = (
        scored.repartition("country")
        .groupBy("country")
        .agg(*to_aliased_columns({"history": history_expr}))
    )
    previous_gain = (
        "coalesce(try_element_at(path, -1) - get(history, size(path) - 1).score, 0)"
    )
    new_score = f"greatest(0, least(step.score + delta * weight + {literal(carry_over)} * {previous_gain}, 1))"
    path_expr = f"aggregate(history, CAST(array() AS ARRAY<DOUBLE>), (path, step) -> array_append(path, {new_score}))"
    steps = fan_out(series, _scenarios(cases), spread_by=["country"]).selectExpr(
        "scenario_id",
        "country",
        f"inline(arrays_zip(history, {path_expr})) AS (step, new_score)",
    )
    score_exprs = {"score_before": "100 * step.score", "score_after": "100 * new_score"}
    return steps.select(
        "scenario_id", "country", "step.year", *to_aliased_columns(score_exprs)
    )


def fit_policy_weights(shock_panel: DataFrame) -> DataFrame:
    """Estimate intervention weights by regressing the score on same-year features and the previous score."""
    spark = shock_panel.sparkSession
    terms = [*SHOCK_FEATURES, "esg_lag1"]
    rows = materialize(
        observations(shock_panel).selectExpr(*_KEY, *terms, "esg_score_proxy AS actual")
    )
    if rows.isEmpty():
        return create_local_dataframe(spark, [], POLICY_WEIGHTS)
    regressors = fit_regressors(
        with_columns(rows, {"split": "'fit'"}), _KEY, terms, {"fitted": least_squares}
    )
    model = regressors.models["fitted"]
    scaling = regressors.scaling
    slopes = model.coefficients.toArray() / scaling.deviations
    coefficients = {
        "intercept": model.intercept - slopes @ scaling.means,
        **dict(zip(terms, slopes)),
    }
    fit_stats = model.summary.numInstances, model.summary.rootMeanSquaredError
    return create_local_dataframe(
        spark,
        [(term, value, *fit_stats) for term, value in coefficients.items()],
        POLICY_WEIGHTS,
    )


def learned_what_if(
    shock_panel: DataFrame,
    feature: str = "renewable_energy_share_lag1",
    delta: float = 0.15,
) -> DataFrame:
    """Predict each test-year score from the previous year, before and after adding ``delta`` to one feature."""
    if feature not in LEVERS:
        raise InvalidArgumentError(
            f"There is no feature {feature!r}; choose from {', '.join(LEVERS)}."
        )
    predictors = [*LEVERS, "esg_lag1"]
    rows = materialize(
        observations(shock_panel).selectExpr(
            *_KEY, *predictors, "100 * esg_score_proxy AS actual"
        )
    )
    regressors = fit_regressors(
        with_columns(rows.filter(IS_TRAINING_YEAR), {"split": "'fit'"}),
        _KEY,
        predictors,
        {"raw": ridge},
    )
    shifted_expr = clip(f"{feature} + {literal(delta)}", 0, 1)
    scenario_rows = with_columns(
        rows.filter(IS_TEST_YEAR),
        {"feature_before": feature, "feature_after": shifted_expr},
    )
    for suffix in ("before", "after"):
        predictions = regressors.predict(
            with_columns(scenario_rows, {feature: f"feature_{suffix}"})
        )
        scenario_rows = with_columns(
            predictions, {f"score_{suffix}": clip("raw", 0, 100)}
        ).drop("raw")
    comparison_columns = [
        "feature_before",
        "feature_after",
        "score_before",
        "score_after",
    ]
    return scenario_rows.selectExpr(
        "country",
        "year",
        "actual",
        *comparison_columns,
        "score_after - score_before AS lift",
    )


def _baselines(shock_panel: DataFrame) -> DataFrame:
    return observations(shock_panel).selectExpr(
        "country", "year", f"{array_of(LEVERS)} AS levers", "esg_score_proxy AS score"
    )


def _interventions(cases: DataFrame) -> DataFrame:
    """Return the cases with a valid intervention; ``lever`` is the feature's zero-based index in ``LEVERS``."""
    valid_cases = cases.filter(col("feature").isin(*LEVERS)).filter(
        f"{is_finite('delta')} AND {is_finite('weight')}"
    )
    lever_index_expr = (
        f"int(array_position({array_of(map(repr, LEVERS))}, feature)) - 1 AS lever"
    )
    return valid_cases.selectExpr(
        "case_id", "country", "year", lever_index_expr, "delta", "weight"
    )


def _scenarios(cases: DataFrame) -> DataFrame:
    return (
        _interventions(cases)
        .groupBy("lever", "delta", "weight")
        .agg(F.min("case_id").alias("scenario_id"))
    )

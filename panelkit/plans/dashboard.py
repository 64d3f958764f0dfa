"""Dashboard metrics, listings and reports, each computed over the full serving table.

Country and year are not unique in that table. Queries grouped by them use partial aggregation before the
shuffle, so a skewed key, such as a country with a third of the records, costs no more than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collate, count, lit, lower

from panelkit.domain import MEASURES
from panelkit.functions.frames import (
    explode_rows,
    with_columns,
    to_aliased_columns,
    null_unless_finite,
    zero_unless_finite,
)
from panelkit.functions.numbers import (
    finite_or_zero,
    is_finite,
    ratio_or_zero,
    rounded_ratio,
)
from panelkit.functions.scores import (
    CATEGORIES,
    RECORD_PILLARS,
    categorize_score,
    category_counts,
)
from panelkit.operators.ordering import slice_rows, with_running_totals
from panelkit.sources.schemas import INPUT_SCHEMAS
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import materialize
from panelkit.storage.tables import StoredTable, replace_csv

PAGE_SIZE = 100
SEARCH_RESULTS_SHOWN = 20
# Successive ids are this many degrees apart on the colour wheel.
HUE_STEP = 47

RECORD_NUMERIC_COLUMNS = (*MEASURES, "esg_score")
RECORD_COUNTS = {"records": "count(*)", "anomalies": "count_if(is_anomaly)"}
RADAR_AXES = {
    **{name.capitalize(): sql for name, sql in RECORD_PILLARS.items()},
    "Health": "100 * health_expenditure",
    "Air": "100 * (1 - aqi_value)",
}


def overview(records: DataFrame) -> DataFrame:
    """Return one row of record and anomaly counts and mean overall and pillar scores, treating missing values as 0."""
    score_exprs = {"esg": "esg_score", **RECORD_PILLARS}
    agg_exprs = {
        **RECORD_COUNTS,
        "anomaly_pct": ratio_or_zero("100 * count_if(is_anomaly)", "count(*)"),
        **{
            f"avg_{name}": f"coalesce(avg({sql}), 0D)"
            for name, sql in score_exprs.items()
        },
    }
    return zero_unless_finite(records, RECORD_NUMERIC_COLUMNS).agg(
        *to_aliased_columns(agg_exprs)
    )


def category_distribution(records: DataFrame) -> DataFrame:
    """Return each performance category's count and rounded percentage of all records, including unscored ones."""
    scores = null_unless_finite(records, ["esg_score"])
    counts = scores.agg(
        *to_aliased_columns({"total": "count(*)", **category_counts("esg_score")})
    )
    rows = counts.select(
        "total",
        explode_rows(
            {"name": f"'{name}'", "records": name.lower()} for name in CATEGORIES
        ),
    )
    pct_expr = rounded_ratio("100 * records", "total")
    return rows.selectExpr(
        "name AS performance_category", "records", f"int({pct_expr}) AS pct"
    )


def score_series(records: DataFrame) -> DataFrame:
    """Return non-null pillar scores and display fields for every record."""
    fields = {
        "label": "concat(coalesce(country, 'null'), ' ', coalesce(string(year), 'null'))",
        "initial": "if(country != '', substr(country, 1, 1), '?')",
        "hue": f"int(pmod({HUE_STEP} * pmod(id, 360), 360))",
        "esg_score": "esg_score",
        **RECORD_PILLARS,
        "badge": categorize_score("esg_score", [name.lower() for name in CATEGORIES]),
    }
    return zero_unless_finite(records, RECORD_NUMERIC_COLUMNS).select(
        "id", *to_aliased_columns(fields)
    )


def radar_profiles(records: DataFrame) -> DataFrame:
    """Return one row per country and radar axis, using the country's record with the lowest id."""
    records_with_country = zero_unless_finite(
        records.filter("country IS NOT NULL"), MEASURES
    )
    first_record_exprs = {
        "id": "min(id)",
        **{axis: f"min_by({sql}, id)" for axis, sql in RADAR_AXES.items()},
    }
    axes = explode_rows(
        {"axis": f"'{axis}'", "id": "id", "value": axis} for axis in RADAR_AXES
    )
    return (
        records_with_country.groupBy("country")
        .agg(*to_aliased_columns(first_record_exprs))
        .select("country", axes)
    )


def top_countries(records: DataFrame, places: int = 5) -> DataFrame:
    """Return each year's top-scoring countries, using the scored record with the lowest id per country and year."""
    scored = records.filter(
        f"country IS NOT NULL AND year IS NOT NULL AND {is_finite('esg_score')}"
    )
    deduplicated = scored.groupBy("country", "year").agg(
        *to_aliased_columns({"id": "min(id)", "esg_score": "min_by(esg_score, id)"})
    )
    # Spark pushes the rank limit down to each task, so a year's window receives only each partition's top rows.
    ranked = with_columns(
        deduplicated,
        {"place": "row_number() OVER (PARTITION BY year ORDER BY esg_score DESC, id)"},
    )
    return ranked.filter(f"place <= {places}").selectExpr(
        "year",
        "place",
        "id",
        "country",
        "esg_score",
        f"{categorize_score('esg_score')} AS performance_category",
    )


def page(
    records: DataFrame,
    skip: int = 0,
    limit: int = PAGE_SIZE,
    only_anomalies: bool = False,
) -> DataFrame:
    """Return one page of records in id order, with all their fields.

    The page bounds are computed from the id column alone, so the scan of the wide rows can skip most data by id range.
    """
    filtered = records.filter("is_anomaly") if only_anomalies else records
    min_id, max_id = (
        slice_rows(filtered.select("id"), ["id"], skip, limit)
        .selectExpr("min(id)", "max(id)")
        .first()
    )
    page_records = filtered.filter(col("id").between(min_id, max_id)).selectExpr(
        *INPUT_SCHEMAS["esg_records"].names
    )
    rows = with_columns(
        null_unless_finite(page_records, RECORD_NUMERIC_COLUMNS),
        {"performance_category": categorize_score("esg_score")},
    )
    return rows.orderBy("id").limit(limit)


def paginate(records: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each record's page number and in-page offset in the full list and, if flagged, in the anomaly list."""
    running_total_exprs = {"ahead": "1", "flagged_ahead": "int(is_anomaly)"}
    position_exprs = {
        "page": f"ahead DIV {page_size}",
        "slot": f"int(ahead % {page_size})",
        "anomaly_page": f"if(is_anomaly, flagged_ahead DIV {page_size}, NULL)",
        "anomaly_slot": f"if(is_anomaly, int(flagged_ahead % {page_size}), NULL)",
    }
    return with_running_totals(
        records.select("id", "is_anomaly"), ["id"], running_total_exprs
    ).select("id", *to_aliased_columns(position_exprs))


def search(records: DataFrame, text: str) -> DataFrame:
    """Return all case-insensitive substring matches on country, with the match count and a first-page flag."""
    filtered = records.filter(
        _lower_case(coalesce("country", lit(""))).contains(_lower_case(lit(text)))
    )
    matches = materialize(
        filtered.selectExpr(
            "id", "country", "year", f"{finite_or_zero('esg_score')} AS esg_score"
        )
    )
    match_count = matches.agg(count("*")).scalar()
    last_shown_id = (
        matches.orderBy("id").limit(SEARCH_RESULTS_SHOWN).agg(F.max("id")).scalar()
    )
    return matches.withColumns(
        {"matches": match_count, "shown": col("id") <= last_shown_id}
    )


def annual_summary(records: DataFrame, output: Folder) -> DataFrame:
    """Write the annual report: coverage, anomaly and category counts, mean score and its year-over-year change."""
    agg_exprs = {
        "records": RECORD_COUNTS["records"],
        "countries": "count(DISTINCT country)",
        "anomalies": RECORD_COUNTS["anomalies"],
        **category_counts("esg_score"),
        "avg_score": "avg(esg_score)",
    }
    records_with_year = null_unless_finite(
        records.filter("year IS NOT NULL"), ["esg_score"]
    )
    yearly_stats = materialize(
        records_with_year.groupBy("year").agg(*to_aliased_columns(agg_exprs))
    )
    prior_year_scores = yearly_stats.selectExpr(
        "try_add(year, 1) AS year", "avg_score AS score_before"
    )
    joined = yearly_stats.join(prior_year_scores, "year", "left")
    report = joined.selectExpr(
        "year", *agg_exprs, "avg_score - score_before AS score_change"
    )
    return StoredTable(output).replace(report)


def country_profiles(records: DataFrame, output: Folder) -> DataFrame:
    """Publish a CSV profile of each country: coverage, anomaly count, mean score, and latest score and category."""
    agg_exprs = {
        **RECORD_COUNTS,
        "first_year": "min(year)",
        "last_year": "max(year)",
        "avg_score": "avg(esg_score)",
    }
    # The minimum struct has the latest year, with ties broken by the lowest id.
    latest_record_expr = (
        "min(struct(-bigint(year) AS recency, id, year, esg_score))"
        " FILTER (WHERE year IS NOT NULL AND esg_score IS NOT NULL)"
    )
    latest_fields = {
        "latest_scored_year": "latest.year",
        "latest_score": "latest.esg_score",
        "performance_category": categorize_score("latest.esg_score"),
    }
    records_with_country = null_unless_finite(
        records.filter("country IS NOT NULL"), ["esg_score"]
    )
    country_stats = records_with_country.groupBy("country").agg(
        *to_aliased_columns({**agg_exprs, "latest": latest_record_expr})
    )
    return replace_csv(
        country_stats.select("country", *agg_exprs, *to_aliased_columns(latest_fields)),
        output,
    )


def performance_trends(records: DataFrame, output: Folder) -> DataFrame:
    """Write each country's overall and pillar score trends as least-squares slopes in points per year.

    Scored records are deduplicated by country and year, keeping the lowest id. The slope is null for a single year.
    """
    score_exprs = {"esg_score": "esg_score", **RECORD_PILLARS}
    scored = records.filter(
        f"country IS NOT NULL AND year IS NOT NULL AND {is_finite('esg_score')}"
    )
    first_record_exprs = {
        name: f"min_by({sql}, id)" for name, sql in score_exprs.items()
    }
    yearly_scores = (
        zero_unless_finite(scored, RECORD_NUMERIC_COLUMNS)
        .groupBy("country", "year")
        .agg(*to_aliased_columns(first_record_exprs))
    )
    points = yearly_scores.select(
        "country",
        "year",
        explode_rows({"series": f"'{name}'", "value": name} for name in score_exprs),
    )
    agg_exprs = {
        "years": "count(*)",
        "first_year": "min(year)",
        "last_year": "max(year)",
        "first_value": "min_by(value, year)",
        "last_value": "max_by(value, year)",
        "mean_value": "avg(value)",
        "slope": "if(count(*) > 1 AND min(value) = max(value), 0D, regr_slope(value, year))",
    }
    return StoredTable(output).replace(
        points.groupBy("country", "series").agg(*to_aliased_columns(agg_exprs))
    )


def _lower_case(text: Column) -> Column:
    """Lowercase text using the Unicode collation. Plain ``lower`` would depend on each executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")

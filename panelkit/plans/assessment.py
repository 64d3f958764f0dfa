"""Risk assessment: compare each flagged record's measures with its year's unflagged records and its country's history.

A (year, measure) group holds a large share of the table, so it is never windowed or aggregated in a single task.
Instead, the distinct values of all groups are sorted globally, and running counts give exact percentiles and medians.
"""

from pyspark.sql import DataFrame

from panelkit.domain import MEASURES
from panelkit.functions.frames import with_columns, to_aliased_columns
from panelkit.functions.numbers import array_of, is_finite
from panelkit.operators.joins import look_up
from panelkit.operators.ordering import with_running_totals
from panelkit.storage.folders import Folder
from panelkit.storage.scratch import materialize
from panelkit.storage.tables import StoredTable

# ``slot`` is a measure's index in this list, so ordering by slot is the same as ordering by name.
_SORTED_MEASURES = sorted(MEASURES)
_PEER_GROUP = ["year", "slot"]


def assess_risks(records: DataFrame, output: Folder) -> DataFrame:
    """Write one row per flagged record and finite measure, with peer statistics, previous value and ``most_unusual``.

    Peers are the unflagged records of the same year. ``peer_share`` is the fraction of peers with a lower value, with
    ties counted as half, and a record's most unusual measure is the one whose ``peer_share`` is furthest from 0.5. The
    previous value comes from the country's most recent earlier year that has the measure. Null years and countries
    never match.
    """
    unpivot_expr = f"posexplode({array_of(_SORTED_MEASURES)}) AS (slot, value)"
    measures_df = records.selectExpr(
        "id", "country", "year", "is_anomaly", unpivot_expr
    ).filter(is_finite("value"))
    dated_df = measures_df.filter("year IS NOT NULL")
    ranked_df = _ranked_values(dated_df)

    anomalies_df = measures_df.filter("is_anomaly")
    for lookup_df, join_keys in (
        (
            ranked_df.filter("is_flagged").select(
                *_PEER_GROUP, "value", "equal", "earlier"
            ),
            [*_PEER_GROUP, "value"],
        ),
        (_peer_groups(ranked_df), _PEER_GROUP),
        (_previous_values(dated_df), ["country", *_PEER_GROUP]),
    ):
        anomalies_df = materialize(
            look_up(anomalies_df, lookup_df, join_keys, spread_by=["id"])
        )

    # 24 decimal places are enough to distinguish any two different fractions for up to a trillion peers.
    doubled_rank = "2 * (earlier - start) + equal"
    distance = f"CAST(abs({doubled_rank} - peers) AS DECIMAL(24, 12)) / CAST(peers AS DECIMAL(12, 0))"
    report_exprs = {
        "measure": f"{array_of(map(repr, _SORTED_MEASURES))}[slot]",
        "country": "country",
        "year": "year",
        "value": "value",
        "peers": "coalesce(peers, 0)",
        "peer_median": "peer_median",
        "peer_share": f"try_divide({doubled_rank}, 2 * peers)",
        "most_unusual": "distance IS NOT NULL AND row_number() OVER (PARTITION BY id ORDER BY distance DESC, slot) = 1",
    }
    report_df = with_columns(anomalies_df, {"distance": distance}).select(
        "id", *to_aliased_columns(report_exprs), "previous_year", "previous_value"
    )
    return StoredTable(output).replace(report_df)


def _ranked_values(measures_df: DataFrame) -> DataFrame:
    """Return each group's distinct values, with counts of ``equal`` peers and peers ``earlier`` in the global order."""
    agg_exprs = {
        "equal": "count_if(NOT is_anomaly)",
        "is_flagged": "bool_or(is_anomaly)",
    }
    value_counts_df = materialize(
        measures_df.groupBy(*_PEER_GROUP, "value").agg(*to_aliased_columns(agg_exprs))
    )
    return materialize(
        with_running_totals(
            value_counts_df, [*_PEER_GROUP, "value"], {"earlier": "equal"}
        )
    )


def _peer_groups(ranked_df: DataFrame) -> DataFrame:
    """Return the global ``start`` offset, peer count and median of each non-empty peer group."""
    groups_df = ranked_df.groupBy(*_PEER_GROUP).agg(
        *to_aliased_columns({"start": "min(earlier)", "peers": "sum(equal)"})
    )
    joined_df = look_up(
        ranked_df.filter("equal > 0"), groups_df, _PEER_GROUP, spread_by=["value"]
    )
    middle_values_df = joined_df.filter(
        "earlier - start <= peers DIV 2 AND earlier - start + equal > (peers - 1) DIV 2"
    )
    agg_exprs = {"peer_median": "min(value) / 2 + max(value) / 2"}
    return middle_values_df.groupBy(*_PEER_GROUP, "start", "peers").agg(
        *to_aliased_columns(agg_exprs)
    )


def _previous_values(measures_df: DataFrame) -> DataFrame:
    """For each country, year and measure, the first record's value in the latest earlier year."""
    known_country_df = measures_df.filter("country IS NOT NULL")
    yearly_df = known_country_df.groupBy("country", *_PEER_GROUP).agg(
        *to_aliased_columns({"first": "min_by(value, id)"})
    )
    window = "OVER (PARTITION BY country, slot ORDER BY year)"
    lag_exprs = {
        "previous_year": f"lag(year) {window}",
        "previous_value": f"lag(first) {window}",
    }
    return yearly_df.select("country", *_PEER_GROUP, *to_aliased_columns(lag_exprs))

"""Tests that features of long time series match pandas regardless of chunk boundaries."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from panelkit import cli
from panelkit.errors import PanelError
from panelkit.operators import calendars, long_series
from panelkit.plans.timelines import store_series_features
from panelkit.queries import timelines
from panelkit.storage.scratch import materialize
from panelkit.storage.tables import StoredTable
from tests.support import get_physical_plan, session_settings


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(long_series, "MIN_ROWS_PER_CHUNK", 1)


def pandas_features(pdf, series_cols, time_col, steps=3):
    pdf = pdf.assign(value=pdf.value.replace([np.inf, -np.inf], np.nan))
    points = (
        pdf.groupby([*series_cols, time_col])
        .value.mean()
        .rename("observed")
        .reset_index()
    )
    points.insert(
        len(series_cols) + 1, "row_index", points.groupby(series_cols).cumcount()
    )
    points["value"] = points.groupby(series_cols)["observed"].transform(
        lambda x: x.interpolate(limit_direction="both")
    )
    lags = pd.DataFrame(
        {
            f"lag{step}": points.groupby(series_cols).value.shift(step)
            for step in range(1, steps + 1)
        }
    )
    stddev = lags.std(axis=1)
    rolling_stats = {
        f"roll{steps}_mean": lags.mean(axis=1).where(stddev.notna()),
        f"roll{steps}_std": stddev,
    }
    return points.assign(**lags, **rolling_stats, value_change=points.value - lags.lag1)


def assert_equal_features(actual_df, expected, key):
    pd.testing.assert_frame_equal(
        actual_df.toPandas().sort_values(key, ignore_index=True),
        expected,
        check_dtype=False,
    )


def test_event_features_match_pandas(spark, sample_dir, small_chunks):
    expected = pandas_features(
        pd.read_parquet(f"{sample_dir}/events.parquet"), ["event_type"], "ts"
    )
    assert_equal_features(
        timelines.long_series_features(spark, sample_dir),
        expected,
        ["event_type", "ts"],
    )


@pytest.mark.parametrize(("chunks", "steps"), [(8, 3), (61, 1), (61, 7), (200, 3)])
def test_interpolation_and_lags_cross_chunk_boundaries(
    spark, work, small_chunks, chunks, steps
):
    rng = np.random.default_rng(chunks + steps)
    series_specs = [
        (1, 0),
        (150, 0.98),
        (2, 0),
        (40, 1),
        (1, 1),
        (3, 0.5),
        (120, 0.6),
        (60, 0.9),
        (4, 0),
        (1, 0),
    ]
    lengths, nan_rates = zip(*series_specs)
    pdf = pd.DataFrame(
        {
            "name": np.repeat(range(len(lengths)), lengths),
            "tick": 3 * rng.permutation(sum(lengths)),
        }
    )
    pdf["value"] = np.where(
        rng.random(len(pdf)) < np.repeat(nan_rates, lengths),
        np.nan,
        rng.normal(size=len(pdf)),
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(chunks)}):
        actual_df = store_series_features(
            spark.createDataFrame(pdf), work, ["name"], "tick", "value", steps
        )
    assert_equal_features(
        actual_df, pandas_features(pdf, ["name"], "tick", steps), ["name", "tick"]
    )


def test_large_series_is_evenly_partitioned_and_windows_share_one_shuffle(spark):
    df = spark.range(80_000).selectExpr(
        "'all' series", "id time", "if(id % 79999 = 0, double(id), NULL) observed"
    )
    history_df = long_series.with_history(materialize(df), steps=3)
    window_plan, _ = get_physical_plan(history_df).split("BroadcastExchange")
    assert window_plan.count("Exchange") == 1
    pdf = history_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    partition_sizes = pdf.task.value_counts()
    assert (
        len(partition_sizes) >= 8
        and partition_sizes.max() < 1.01 * partition_sizes.min()
    )
    assert pdf.row_index.equals(pdf.time) and np.allclose(pdf.value, pdf.time)


@pytest.mark.parametrize(
    ("time_type", "every", "frequency"),
    [("timestamp", 3600, "1h"), ("timestamp_ntz", 5400, "90min"), ("date", 2, "2D")],
)
def test_resampling_matches_pandas_in_non_utc_session(
    spark, work, monkeypatch, time_type, every, frequency
):
    monkeypatch.setattr(calendars, "STEPS_PER_BLOCK", 3)
    rng = np.random.default_rng(every)
    # One series spans the Unix epoch, and another spans a DST transition in the session time zone.
    starts = pd.to_datetime(
        np.repeat(["1969-12-24", "2024-03-03", "2024-01-01"], [12, 12, 1])
    )
    timestamps = (
        starts + pd.to_timedelta(rng.integers(16 * 86400 * 10**6, size=25), "us")
    ).as_unit("us")
    pdf = pd.DataFrame(
        {"name": starts.dayofyear, "at": timestamps, "value": rng.normal(size=25)}
    )
    tz_suffix = "Z" if time_type == "timestamp" else ""
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        raw_df = spark.createDataFrame(pdf.assign(at=pdf["at"].astype(str) + tz_suffix))
        input_df = raw_df.withColumn("at", raw_df["at"].cast(time_type))
        actual_df = store_series_features(
            input_df, work, ["name"], "at", "value", every=every
        )

    pdf["at"] = pdf["at"].dt.floor(frequency)
    spans = pdf.groupby("name")["at"].agg(["min", "max"]).itertuples()
    time_grids = [
        pd.DataFrame({"name": name, "at": pd.date_range(*span, freq=frequency)})
        for name, *span in spans
    ]
    expected = pandas_features(pd.concat([pdf, *time_grids]), ["name"], "at")
    assert_equal_features(
        actual_df.withColumn("at", actual_df["at"].cast("timestamp_ntz")),
        expected,
        ["name", "at"],
    )


def test_lags_and_interpolation_account_for_missing_time_steps(spark, work):
    df = spark.createDataFrame(
        [("a", -1, 0.0), ("a", 5, None), ("a", 16, 8.0)],
        "name STRING, n INT, value DOUBLE",
    )
    result = (
        store_series_features(df, work, ["name"], "n", "value", every=5)
        .orderBy("n")
        .select("n", "value", "lag1")
    )
    assert list(map(tuple, result.collect())) == [
        (-5, 0, None),
        (0, 2, 0),
        (5, 4, 2),
        (10, 6, 4),
        (15, 8, 6),
    ]
    with pytest.raises(PanelError, match="length of at least 1"):
        store_series_features(df, work, ["name"], "n", "value", every=0)


def test_missing_steps_in_long_gap_are_generated_across_partitions(spark):
    endpoints_df = materialize(
        spark.range(2).selectExpr("'all' series", "id * 4000000 time", "1D observed")
    )
    steps_df = calendars.with_missing_steps(endpoints_df).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [size for _, size in steps_df.groupBy("task").count().collect()]
    assert (
        sum(partition_sizes) == 4_000_001
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_cli_accepts_csv_with_dates_and_arbitrary_column_names(spark, work):
    Path(work.path, "in").mkdir()
    lines = [
        "site id,Day,pm2.5,value",
        "a,2024-02-28,1,x",
        "a,2024-03-05,,x",
        "a,2024-03-06,5,x",
        "a,never,9,x",
    ]
    Path(work.path, "in", "air.csv").write_text("\n".join(lines))
    options = [
        "--source",
        f"{work.path}/in",
        "--output",
        f"{work.path}/out",
        "--time",
        "Day",
        "--value",
        "pm2.5",
    ]
    assert cli.main(["series-features", *options, "--series", "site id"]) == 0
    stored = StoredTable(work / "out").read().orderBy("Day").collect()
    assert [(row["site id"], row.value, row.lag1) for row in stored] == [
        ("a", 1, None),
        ("a", 3, 1),
        ("a", 5, 3),
    ]


@pytest.mark.parametrize(
    ("series", "time", "message"),
    [
        (["absent"], "id", "lacks the columns absent"),
        (["id"], "value", "a time column of"),
        (["value"], "id", "twice"),
    ],
)
def test_invalid_columns_raise_descriptive_errors(spark, work, series, time, message):
    with pytest.raises(PanelError, match=message):
        store_series_features(
            spark.range(3).selectExpr("id", "1D AS value"), work, series, time, "value"
        )

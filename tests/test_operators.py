"""Tests for generic operators against brute-force results, including code paths used only for very large tables."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from panelkit.functions.frames import with_columns, create_local_dataframe
from panelkit.functions.numbers import clip, rounded_ratio
from panelkit.operators import joins, ordering, quantiles
from panelkit.operators.imputation import drop_sparse_rows
from panelkit.operators.sampling import sample_rows
from panelkit.operators.scaling import Standardization
from panelkit.operators.series import (
    earlier_value,
    interpolate,
    trailing_deviation,
    trailing_mean,
)
from tests.awkward_tables import COUNTRIES, NULL_AND_NON_FINITE_VALUES
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def distributions():
    rng = np.random.default_rng(1)
    size = 20_001
    columns = {
        "smooth": rng.normal(size=size),
        "one_value_holds_half": np.where(
            rng.random(size) < 0.5, 3.0, rng.normal(size=size)
        ),
        "two_values": np.arange(size) % 2 * 1e9,
        "all_magnitudes": rng.choice([-1, 1], size)
        * 10.0 ** rng.uniform(-300, 300, size),
        "far_from_zero": 1e9 + rng.random(size),
        "last_bits": 1 + rng.integers(0, 5, size) * 2.0**-52,
        "smallest_doubles": rng.integers(-200, 900, size) * 5e-324,
        "constant": np.full(size, 0.1),
        "signed_zeros": rng.choice([0.0, -0.0, 1.0], size),
        "not_finite": rng.choice([math.nan, math.inf, -math.inf], size),
    }
    for n_valid in (1, 2, 3, 10, 249, 250, 500, 1000, 1002):
        columns[f"only_{n_valid}"] = rng.permutation(
            np.where(np.arange(size) < n_valid, rng.random(size), math.nan)
        )
    return pd.DataFrame(columns)


@pytest.mark.parametrize("probability", [0, 0.5, 0.95, 1])
@pytest.mark.parametrize("bucket_limit", [100_000, 20])
def test_exact_quantiles_match_numpy(
    spark, monkeypatch, distributions, probability, bucket_limit
):
    monkeypatch.setattr(quantiles, "MAX_VALUES_RANKED", bucket_limit)
    monkeypatch.setattr(quantiles, "PARTS_PER_BUCKET", bucket_limit)
    df = spark.createDataFrame(distributions).repartition(7)
    for name, stats in quantiles.exact_quantiles(
        df, list(distributions), probability
    ).items():
        values = distributions[name][np.isfinite(distributions[name])]
        if values.empty:
            assert stats == quantiles.ColumnStats()
        else:
            assert (stats.count, stats.minimum, stats.maximum) == (
                len(values),
                values.min(),
                values.max(),
            )
            assert stats.quantile == pytest.approx(
                np.quantile(values, probability), rel=1e-12, abs=0
            )


@pytest.fixture(scope="module")
def keys():
    """Return (country, year) pairs in random order, skewed so that one country has a third of them."""
    pairs = [
        (name, year)
        for name in COUNTRIES
        for year in range(700 if name == "Alba" else 100)
    ]
    return random.Random(2).sample(pairs, len(pairs))


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_index_follows_code_point_order_with_balanced_partitions(
    spark, monkeypatch, keys, partitions
):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 100)
    df = create_local_dataframe(spark, keys, "country STRING, year INT").repartition(
        partitions
    )
    indexed_df = ordering.with_row_index(df, ["country", "year"], "place", start=-3)
    assert sorted(map(tuple, indexed_df.collect())) == [
        (*key, i) for i, key in enumerate(sorted(keys), start=-3)
    ]
    row_counts = Counter(
        row.task
        for row in indexed_df.selectExpr(
            "place", "spark_partition_id() AS task"
        ).collect()
    )
    assert len(row_counts) >= 8 and max(row_counts.values()) < len(keys) / 5


@pytest.mark.parametrize("shallow_rows", [10_000, 0])
def test_consecutive_slices_return_each_row_exactly_once(
    spark, monkeypatch, keys, shallow_rows
):
    monkeypatch.setattr(ordering, "MIN_ROWS_PER_RANGE", 100)
    monkeypatch.setattr(ordering, "SHALLOW_SLICE_ROWS", shallow_rows)
    df = create_local_dataframe(spark, keys, "country STRING, year INT")
    pages = [
        ordering.slice_rows(df, ["country", "year"], offset, 800).collect()
        for offset in range(0, 3200, 800)
    ]
    assert [len(page) for page in pages] == [800, 800, 500, 0]
    assert [tuple(row) for page in pages for row in sorted(page)] == sorted(keys)


def test_sample_depends_on_the_seed_but_not_on_partitioning(spark, keys):
    df = create_local_dataframe(spark, keys, "country STRING, year INT")

    def collect_sample(input_df, size, seed):
        return set(
            map(tuple, sample_rows(input_df, ["country", "year"], size, seed).collect())
        )

    sample = collect_sample(df, 300, 1)
    assert len(sample) == 300
    assert (
        sample
        == collect_sample(df.repartition(5), 300, 1)
        != collect_sample(df, 300, 2)
    )
    assert 70 < sum(country == "Alba" for country, _ in sample) < 130
    assert collect_sample(df, 10**6, 1) == set(keys)


def test_look_up_salts_skewed_keys_and_preserves_all_rows(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    rows = [(row_id, [7, None, row_id % 50][row_id % 3]) for row_id in range(6000)]
    lookup_df = create_local_dataframe(
        spark, [(key, key * 10) for key in range(40)], "key INT, found INT"
    )
    joined_df = joins.look_up(
        create_local_dataframe(spark, rows, "id INT, key BIGINT"),
        lookup_df,
        on=["key"],
        spread_by=["id"],
    )
    result = joined_df.selectExpr(
        "id", "key", "found", "spark_partition_id() AS task"
    ).collect()
    expected = [
        (row_id, key, key * 10 if key is not None and key < 40 else None)
        for row_id, key in rows
    ]
    assert sorted(row[:3] for row in result) == expected
    assert max(Counter(row.task for row in result).values()) < len(rows) / 4


@pytest.mark.parametrize("variants_per_block", [1000, 4])
def test_fan_out_pairs_each_row_with_each_variant_once(
    spark, monkeypatch, variants_per_block
):
    monkeypatch.setattr(joins, "VARIANTS_PER_BLOCK", variants_per_block)
    variants = [(2**62 + i, 1 / (i + 3)) for i in range(11)]
    joined_df = joins.fan_out(
        spark.range(30),
        create_local_dataframe(spark, variants, "variant BIGINT, delta DOUBLE"),
        ["id"],
    )
    assert sorted(map(tuple, joined_df.collect())) == [
        (row, *variant) for row in range(30) for variant in variants
    ]
    assert "Cartesian" not in get_physical_plan(
        joined_df
    ) and "NestedLoop" not in get_physical_plan(joined_df)


@pytest.fixture(scope="module")
def gappy_series():
    rng = random.Random(3)
    rows = [
        (name, year, rng.random() if rng.random() < i / len(COUNTRIES) else None)
        for i, name in enumerate(COUNTRIES)
        for year in sorted(rng.sample(range(2000, 2024), 15))
    ]
    return sorted(rows)


def test_interpolation_and_rolling_statistics_match_pandas(spark, gappy_series):
    df = create_local_dataframe(
        spark, gappy_series, "country STRING, year INT, x DOUBLE"
    )
    rolling_stats = {
        "mean": trailing_mean("x", "country", 3),
        "deviation": trailing_deviation("x", "country", 3),
    }
    history_df = with_columns(
        df, {**rolling_stats, "earlier": earlier_value("x", "country", 2)}
    )
    result = (
        interpolate(history_df, "country", ["x"])
        .orderBy("country", "year")
        .drop("country", "year")
        .toPandas()
    )
    series = (
        pd.DataFrame(gappy_series, columns=["country", "year", "x"])
        .groupby("country")
        .x
    )
    expected = [
        series.transform(lambda x: x.interpolate(limit_direction="both")),
        series.transform(lambda x: x.rolling(3, 2, closed="left").mean()),
        series.transform(lambda x: x.rolling(3, 2, closed="left").std()),
        series.shift(2),
    ]
    np.testing.assert_allclose(result.to_numpy(), np.column_stack(expected), rtol=1e-9)


def test_sparse_row_threshold_is_inclusive(spark):
    rows = [
        (null_count, *[None] * null_count, *[1.0] * (5 - null_count))
        for null_count in range(6)
    ]
    df = create_local_dataframe(
        spark, rows, "gaps INT, a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE, e DOUBLE"
    )
    assert sorted(row.gaps for row in drop_sparse_rows(df, "abcde", 40).collect()) == [
        0,
        1,
        2,
    ]


def test_standardization_uses_population_stddev(spark):
    rows = [
        (x, 0.1, missing)
        for x, missing in zip([2.0, 4.0, 4.0, 10.0], NULL_AND_NON_FINITE_VALUES)
    ]
    scaler = Standardization.fit(
        create_local_dataframe(spark, rows, "x DOUBLE, flat DOUBLE, none DOUBLE"),
        ["x", "flat", "none"],
    )
    assert (scaler.means, scaler.deviations) == (
        [5, 0.1, None],
        [pytest.approx(3), 1, None],
    )


def test_rounded_ratio_and_clip_handle_edge_cases(spark):
    ratios = [
        rounded_ratio(*map(str, pair)) for pair in [(5, 2), (-5, 2), (4, 3), (1, 0)]
    ]
    clipped = [clip(expr, 0, 1) for expr in ("double(NULL)", "-2D", "2D")]
    assert tuple(spark.range(1).selectExpr(*ratios, *clipped).first()) == (
        3,
        -3,
        1,
        0,
        None,
        0,
        1,
    )

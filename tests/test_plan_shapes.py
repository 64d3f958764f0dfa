"""Tests that physical plans retain the optimizations needed for large tables."""

import re

import pytest

from panelkit.queries import dashboard, features, panel, risk, shocks
from tests.support import get_physical_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(risk.compare_periods(spark, tiny_dir))
    assert "In(year, [2018,2020])" in plan and "life_expectancy" not in plan
    assert "ReadSchema: struct<esg_score:double>" in get_physical_plan(
        dashboard.category_distribution(spark, tiny_dir)
    )


def test_records_page_pushes_down_id_range_filter(spark, tiny_dir):
    assert "GreaterThanOrEqual(id," in get_physical_plan(
        dashboard.records_page(spark, tiny_dir, skip=100)
    )


def test_top_countries_applies_window_group_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_physical_plan(dashboard.top_countries(spark, tiny_dir)),
    )

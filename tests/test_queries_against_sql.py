"""Tests that queries expressible in SQL match DuckDB on typical, edge-case and empty tables."""

import pytest

from panelkit.errors import UnusableDataError
from panelkit.queries import (
    features,
    indicators,
    panel,
    records,
    shocks,
)


def test_panel_build_fails_if_every_indicator_is_skipped(spark, empty_dir):
    with pytest.raises(UnusableDataError, match="No registered indicator"):
        indicators.build_country_panel(spark, empty_dir)

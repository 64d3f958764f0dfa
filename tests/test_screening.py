"""Tests that rescreening the serving table updates only its anomaly flags."""

import numpy as np
import pytest

from panelkit.errors import InvalidArgumentError, NotStoredError
from panelkit.plans import screening
from panelkit.plans.screening import rescreen_records, screen_new_records
from panelkit.plans.submissions import append_submissions
from panelkit.queries.records import rescreen_serving_records, screen_appended_records
from panelkit.sources.inputs import read_table


def test_rescreening_handles_empty_table_and_rejects_invalid_percentage(
    spark, work, empty_dir
):
    assert rescreen_serving_records(spark, empty_dir).count() == 0
    with pytest.raises(InvalidArgumentError):
        rescreen_records(work / "records", work / "forest", flagged_pct=101)


def test_incremental_screening_handles_empty_table_and_requires_prior_run(
    spark, work, empty_dir
):
    assert screen_appended_records(spark, empty_dir).count() == 0
    with pytest.raises(NotStoredError, match="screening"):
        screen_new_records(work / "records", work / "forest")

"""Align irregular time series to a regular calendar, so that row offsets correspond to time offsets."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from panelkit.errors import InvalidArgumentError
from panelkit.functions.frames import to_aliased_columns
from panelkit.session import get_shuffle_partitions

# Each series' time steps are generated in blocks of this size, which are distributed across tasks.
STEPS_PER_BLOCK = 50_000


class _TickConverter(NamedTuple):
    """SQL templates that convert a time to and from integer ticks, plus the number of ticks per unit."""

    to_ticks: str
    from_ticks: str
    ticks_per_unit: int = 1


_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_TICK_CONVERTERS = {
    "date": _TickConverter("bigint(unix_date({}))", "date_from_unix_date(int({}))"),
    "timestamp": _TickConverter("unix_micros({})", "timestamp_micros({})", 1_000_000),
    "timestamp_ntz": _TickConverter(
        f"bigint(1000000 * CAST(CAST({{}} - {_EPOCH} AS INTERVAL SECOND) AS DECIMAL(20, 6)))",
        f"{_EPOCH} + INTERVAL '0.000001' SECOND * ({{}})",
        1_000_000,
    ),
    "int": _TickConverter("bigint({})", "int({})"),
    "bigint": _TickConverter("{}", "{}"),
}
TIME_TYPES = tuple(_TICK_CONVERTERS)


@dataclass(frozen=True)
class Calendar:
    """Time steps of a fixed ``length``: in seconds for timestamps, in days for dates, and in units for integers.

    Step 0 starts at the Unix epoch (UTC), or at 0 for integers, regardless of the session time zone.
    """

    time_type: str
    length: int

    def __post_init__(self) -> None:
        if self.length < 1:
            raise InvalidArgumentError(
                "A calendar's steps must have a length of at least 1."
            )

    def step_of(self, time: str) -> str:
        """Return SQL for the index of the step that contains ``time``."""
        converter = _TICK_CONVERTERS[self.time_type]
        ticks = converter.to_ticks.format(time)
        ticks_per_step = self.length * converter.ticks_per_unit
        return f"(({ticks} - pmod({ticks}, {ticks_per_step}L)) DIV {ticks_per_step}L)"

    def start_of(self, step: str) -> str:
        """Return SQL for the start time of ``step``."""
        converter = _TICK_CONVERTERS[self.time_type]
        return converter.from_ticks.format(
            f"{step} * {self.length * converter.ticks_per_unit}L"
        )


def with_missing_steps(df: DataFrame) -> DataFrame:
    """Add a row for each integer ``time`` missing between a ``series``' first and last, with the other columns null.

    ``df`` should be materialized and have one row per series and time. Long series and long gaps are both split across
    tasks. The output grows with each series' time span, so a single outlier time can generate many rows.
    """
    spans_df = df.groupBy("series").agg(
        *to_aliased_columns({"first": "min(time)", "last": "max(time)"})
    )
    blocks_df = spans_df.selectExpr(
        "series", "last", f"explode(sequence(first, last, {STEPS_PER_BLOCK})) AS start"
    )
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partitions(df.sparkSession), "series", "start"
    )
    steps_expr = f"explode(sequence(start, start + least(last - start, {STEPS_PER_BLOCK - 1}))) AS time"
    return repartitioned_df.selectExpr("series", steps_expr).join(
        df, ["series", "time"], "left"
    )

"""Declared schemas of the tables that jobs read and write."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from panelkit.domain import (
    INDICATORS,
    MEASURES,
    PILLAR_SCORES,
    REQUEST_FIELDS,
    SHOCK_FEATURES,
    STUDY_YEARS,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def double_fields(names: Iterable[str]) -> dict[str, DataType]:
    """Return keyword arguments for ``build_schema`` that declare each column as a double."""
    return dict.fromkeys(names, DOUBLE)


YEAR_COLUMNS = tuple(f"yr{year}" for year in STUDY_YEARS)
LEARNERS = ("p1", "p2", "p3", "p4", "p5")
SHOCK_HISTORY_COLUMNS = (
    *(
        f"{name}_{suffix}"
        for name in SHOCK_FEATURES
        for suffix in ("lag1", "yoy_shock")
    ),
    "esg_lag1",
)

INPUT_SCHEMAS = {
    "indicator_registry": build_schema(
        code=STRING, name=STRING, pillar=STRING, invert=BOOLEAN
    ),
    "economies": build_schema(code=STRING, name=STRING),
    "indicator_extracts": build_schema(
        extract_id=LONG,
        indicator_code=STRING,
        economy=STRING,
        **double_fields(YEAR_COLUMNS),
    ),
    "indicator_readings": build_schema(
        reading_id=LONG,
        economy=STRING,
        indicator_code=STRING,
        year=INT,
        value=DOUBLE,
        published_at=TIMESTAMP,
    ),
    "country_panel": build_schema(
        country=STRING, year=INT, **double_fields(INDICATORS), esg_score=DOUBLE
    ),
    "panel_files": build_schema(file_id=LONG, file_name=STRING, content=STRING),
    "shock_panel": build_schema(
        country=STRING,
        year=INT,
        **double_fields(SHOCK_FEATURES),
        esg_score_proxy=DOUBLE,
    ),
    "study_cases": build_schema(
        case_id=LONG,
        country=STRING,
        year=INT,
        feature=STRING,
        delta=DOUBLE,
        weight=DOUBLE,
        note=STRING,
    ),
    "esg_records": build_schema(
        id=LONG,
        country=STRING,
        year=INT,
        **double_fields(MEASURES),
        esg_score=DOUBLE,
        is_anomaly=BOOLEAN,
    ),
    "record_submissions": build_schema(
        submission_id=LONG, received_at=TIMESTAMP, account_role=STRING, body=STRING
    ),
    "score_requests": build_schema(
        request_id=LONG, received_at=TIMESTAMP, **double_fields(REQUEST_FIELDS)
    ),
    "holdout_predictions": build_schema(
        run_id=LONG, country=STRING, year=INT, actual=DOUBLE, **double_fields(LEARNERS)
    ),
    "events": build_schema(
        event_id=LONG, ts=TIMESTAMP, user_id=LONG, event_type=STRING, value=DOUBLE
    ),
}

BUILT_PANEL_SCHEMA = build_schema(
    economy=STRING,
    country=STRING,
    year=INT,
    **double_fields([*INDICATORS, *PILLAR_SCORES.values(), "esg_score"]),
)

UPLOADED_ROWS_SCHEMA = build_schema(
    file_id=LONG,
    line_no=INT,
    country=STRING,
    year=INT,
    **double_fields(INDICATORS),
    esg_score=DOUBLE,
)

LAGGED_SHOCK_PANEL_SCHEMA = build_schema(
    country=STRING,
    year=INT,
    **double_fields([*SHOCK_FEATURES, "esg_score_proxy", *SHOCK_HISTORY_COLUMNS]),
)

RECORD_COLUMNS = (*INPUT_SCHEMAS["esg_records"].names, "performance_category")

# The last three columns track the lineage of a record and its score; they are null when it is unknown.
SERVING_TABLE_SCHEMA = build_schema(
    id=LONG,
    country=STRING,
    year=INT,
    **double_fields(MEASURES),
    esg_score=DOUBLE,
    is_anomaly=BOOLEAN,
    performance_category=STRING,
    economy=STRING,
    submission_id=LONG,
    score_source=STRING,
)

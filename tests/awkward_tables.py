"""Small input tables that satisfy their key constraints but otherwise cover every edge case their schemas allow.

All names, files and payloads here, including the malformed ones, are synthetic test data.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from itertools import count

from panelkit.domain import (
    INDICATORS,
    MEASURES,
    REQUEST_FIELDS,
    REQUEST_RANGES,
    SHOCK_FEATURES,
    STUDY_YEARS,
)
from panelkit.sources.schemas import LEARNERS

LOWER_IS_BETTER = ("co2_per_capita", "pm25_exposure", "unemployment_rate")
REGISTRY = [
    {
        "code": f"IND.{index}'X",
        "name": name,
        "pillar": "ESG"[index // 4],
        "invert": name in LOWER_IS_BETTER,
    }
    for index, name in enumerate(INDICATORS)
]
CODES = [entry["code"] for entry in REGISTRY]

COUNTRIES = [
    "Alba",
    "alba",
    " Alba ",
    "",
    "Île d'Or",
    "PRESQU'ÎLE",
    "ile",
    'Bel, "Upper"',
    "Two\nLines",
    "Two\r\nLines",
    "back\\slash",
    "Рота",
    "～ wave",
    "\U0001f30d globe",
    "null",
]
EDGE_CASE_YEARS = [-(2**31), 1999, 2024, 2**31 - 1]
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def make_edge_case_tables():
    """Generate deterministic rows for every input table."""
    rng = random.Random(7)
    return {
        "indicator_registry": REGISTRY,
        "economies": [
            {"code": f"E{index}", "name": name}
            for index, name in enumerate([*COUNTRIES[:9], "Alba", None])
        ],
        "indicator_extracts": _make_extracts(rng),
        "indicator_readings": _make_readings(rng),
        "country_panel": _make_country_panel(rng),
        "panel_files": _make_panel_files(),
        "shock_panel": _make_shock_panel(rng),
        "study_cases": _make_study_cases(rng),
        "esg_records": _make_records(rng),
        "record_submissions": _make_submissions(rng),
        "score_requests": _make_requests(rng),
        "holdout_predictions": _make_predictions(rng),
        "events": _make_events(rng),
    }


def _random_number(rng, low, high, missing_rate):
    return (
        rng.choice(NULL_AND_NON_FINITE_VALUES)
        if rng.random() < missing_rate
        else rng.uniform(low, high)
    )


def _random_timestamp(rng):
    return START_TIME + timedelta(
        days=rng.randrange(4), microseconds=rng.choice([-1, 0, 1])
    )


def _duplicate_and_shuffle(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _make_country_years(rng):
    year_counts = [1, 2, 3, *[22] * len(COUNTRIES)]
    years = [*STUDY_YEARS, *EDGE_CASE_YEARS]
    return [
        (name, year)
        for name, size in zip(COUNTRIES[::-1], year_counts)
        for year in rng.sample(years, size)
    ]


def _make_extracts(rng):
    """Generate extracts: the first two indicators have no values, the third is constant, the last economies sparse."""
    rows = []
    for index, economy in enumerate([None, *(f"E{number}" for number in range(14))]):
        for code in [*CODES, CODES[3].lower(), "UNKNOWN"]:
            for _ in range(rng.choice([0, 0, 1] if index > 11 else [0, 1, 2, 2, 3, 3])):
                missing_rate = 1 if code in CODES[:2] else rng.choice([0.6, 0.9, 0.97])
                bounds = (5, 5) if code == CODES[2] else (-50, 50)
                values = {
                    f"yr{year}": _random_number(rng, *bounds, missing_rate)
                    for year in STUDY_YEARS
                    if year != 2010
                }
                rows.append({"indicator_code": code, "economy": economy, **values})
    return [
        {"extract_id": extract_id, **row}
        for extract_id, row in zip(rng.sample(range(-500, 500), len(rows)), rows)
    ]


def _make_readings(rng):
    rows = [
        {
            "reading_id": reading_id,
            "economy": rng.choice(["E1", "E1", "E2", "E13", "NEW", "", None]),
            "indicator_code": rng.choice([*CODES[1:], "UNKNOWN"]),
            "year": rng.choice([2000, 2010, 2011, 2023, None, *EDGE_CASE_YEARS[1:3]]),
            "value": rng.choice([5.0, _random_number(rng, -80, 80, 0.3)]),
            "published_at": _random_timestamp(rng),
        }
        for reading_id in range(-300, 600)
    ]
    return _duplicate_and_shuffle(
        rng,
        [
            *rows,
            {
                "reading_id": 2**63 - 1,
                "indicator_code": "BLANK",
                "published_at": START_TIME,
            },
        ],
    )


def _make_country_panel(rng):
    rows = []
    for country, year in _make_country_years(rng):
        missing_rate = rng.choice([0, 0.1, 0.1, 0.3, 0.8])
        row = {name: _random_number(rng, -50, 50, missing_rate) for name in INDICATORS}
        row |= {
            "renewable_energy_pct": math.nan,
            "forest_area_pct": _random_number(rng, 0.1, 0.1, missing_rate),
        }
        rows.append(
            {
                "country": country,
                "year": year,
                **row,
                "esg_score": _random_number(rng, 0, 1, 0.08),
            }
        )
    return rows


def _make_panel_files():
    cells = ["1.5", " 2 ", "+.5", "5.", "1E+2", '" 7"', " "]
    cells += ["1e999", "NaN", "inf", "..", '"12,5"', "1d", "0x1", "\t3", "٣"]
    contents = [
        None,
        "",
        "\ufeff",
        "\ncountry,year\nAlba,2001\n",
        "country,year",
        "country,esg_score\nAlba,0.5\n",
        "Country,year, esg_score,\nAlba,2001,0.5,\n",
        '\ufeff"year",note,country,esg_score,esg_score\r\n2001,"a, ""b""",Alba,0.1,0.2\r\n'
        '\r\n"2002",,"Bel, ""Upper""",,0.3\r\n',
        "country,year,rule_of_law\n"
        + "\n".join(f"Рота,{2000 + index},{cell}" for index, cell in enumerate(cells)),
        'country,year\n"open,2001\nin"side,2001\n"shut"x,2001\n,2001\n"",2001\n ,2001\n'
        "A,201\nA,20011\nA, 2001\nA,0999\n"
        "A,2001,\nA\n \nA\r,2003\nA,2004\r",
        "country,year,esg_score,pm25_exposure\nAlba,2001,0.9,1\nAlba,2001,0.8,\n Alba ,2005,n/a,2\nNew,2030,,\n",
    ]
    return [
        {"file_id": file_id, "file_name": "upload.csv", "content": text}
        for file_id, text in enumerate(contents)
    ]


def _make_shock_panel(rng):
    columns = [*SHOCK_FEATURES, "esg_score_proxy"]
    return [
        {
            "country": country,
            "year": year,
            **{name: _random_number(rng, 0, 1, 0.01) for name in columns},
        }
        for country, year in sorted(
            _make_country_years(rng), key=lambda _: rng.random()
        )
    ]


def _make_study_cases(rng):
    return [
        {
            "case_id": case_id,
            "country": rng.choice([*COUNTRIES, *["Alba"] * 8, None, "Nowhere"]),
            "year": rng.choice([2018, 2020, 2020, 1990, None]),
            "feature": rng.choice(
                ["rule_of_law_lag1", "poverty_ratio_lag1"] * 3
                + ["rule_of_law", "esg_lag1", None]
            ),
            "delta": rng.choice([0.15, -0.6, 0.0, 0.15, -0.6, math.nan, None]),
            "weight": rng.choice([0.9, -1 / 3, 0.9, -1 / 3, math.inf]),
        }
        for case_id in rng.sample(range(-50, 500), 120)
    ]


def _make_records(rng):
    return [
        {
            "id": record_id,
            "country": rng.choice([*COUNTRIES, *["Alba"] * 8, None]),
            "year": rng.choice(
                [2015, 2017, 2018, 2018, 2020, 2020, 2021, None, *EDGE_CASE_YEARS]
            ),
            **{name: _random_number(rng, -20, 130, 0.3) for name in MEASURES},
            "esg_score": rng.choice(
                [
                    50.0,
                    75.0,
                    _random_number(rng, -5, 105, 0.4),
                    _random_number(rng, -5, 105, 0.4),
                ]
            ),
            "is_anomaly": rng.random() < 0.4,
        }
        for record_id in [2**62, -(2**63), *rng.sample(range(-100, 2000), 400)]
    ]


def _make_submissions(rng):
    measure_values = [1.5, -3, " 2.5 ", "1e3", None] * 8 + [
        "",
        "n/a",
        "NaN",
        "1e999",
        True,
        [1],
        {"a": 1},
    ]
    bodies = [
        json.dumps(
            {
                "country": rng.choice([*COUNTRIES, None, 5]),
                "year": rng.choice(
                    [2019, 2019.0, " 2019 ", "2.019e3", -(2**31)] * 3
                    + [2019.5, 2**31, None, True]
                ),
                **{
                    name: rng.choice(measure_values) for name in rng.sample(MEASURES, 3)
                },
                "Year": "ignored",
                "esg_score": 99,
            },
            indent=rng.choice([None, 2]),
            ensure_ascii=rng.random() < 0.5,
        )
        for _ in range(80)
    ]
    bodies += [
        None,
        "",
        "null",
        "{}",
        f"[{bodies[0]}]",
        bodies[0][:-1],
        bodies[0] + "x",
        bodies[0] * 2,
    ]
    bodies += [
        '{"country": 1, "country": "Last", "year": 2000, "so2": "x", "so2": null}'
    ]
    roles = ["Admin"] * 12 + ["admin", "Analyst", None]
    rows = [
        {
            "submission_id": submission_id,
            "received_at": _random_timestamp(rng),
            "account_role": rng.choice(roles),
            "body": body,
        }
        for submission_id, body in zip(count(-20, 3), bodies)
    ]
    return _duplicate_and_shuffle(rng, rows)


def _make_requests(rng):
    def sample_value(name):
        low, high = REQUEST_RANGES.get(name, (0, 1))
        return rng.choice(
            [
                low,
                high,
                low - 0.5,
                high + 0.5,
                0.0,
                *[_random_number(rng, low, high, 0.1)] * 25,
            ]
        )

    rows = [
        {
            "request_id": request_id,
            "received_at": _random_timestamp(rng),
            **{name: sample_value(name) for name in REQUEST_FIELDS},
        }
        for request_id in range(-5, 60)
    ]
    return _duplicate_and_shuffle(
        rng, [*rows, {"request_id": 100, "received_at": START_TIME}]
    )


def _make_predictions(rng):
    """Generate normal runs and runs with one row, a constant or null target, or equal, perfect or missing learners."""
    overrides = [
        lambda row: {},
        lambda row: {"p3": math.nan},
        lambda row: {"actual": 50.0},
        lambda row: {"actual": 50.0, "p1": 50.0},
        lambda row: {"p2": row["p1"]},
        lambda row: {"actual": 90.0 + row["year"] / 2000, "p1": 60.0, "p2": 30.0},
        lambda row: {"p2": None},
        lambda row: {"actual": None},
        lambda row: dict.fromkeys(LEARNERS),
    ]
    rows = [
        {
            "run_id": -1,
            "country": "Alba",
            "year": 2020,
            "actual": 10.0,
            "p1": 12.0,
            "p2": 7.0,
        }
    ]
    for run_id, override in enumerate(overrides):
        for country in COUNTRIES:
            for year in (2019, 2020):
                baseline = rng.uniform(20, 80)
                scores = {
                    name: _random_number(rng, baseline - 5, baseline + 5, 0.08)
                    for name in ("actual", *LEARNERS)
                }
                row = {"run_id": run_id, "country": country, "year": year, **scores}
                rows.append(row | override(row))
    return rows


def _make_events(rng):
    """Generate series with names differing only in case or whitespace, tied timestamps and 0-100% missing values."""
    missing_rates = {"view": 0, "View": 0.5, " view": 0.95, "": 1, None: 0}
    timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        *(START_TIME + timedelta(hours=7 * n) for n in range(60)),
    ]
    rows = [
        {
            "event_id": rng.randrange(100),
            "ts": rng.choice([_random_timestamp(rng), *rng.sample(timestamps, 3)]),
            "user_id": rng.choice([1, 2, None]),
            "event_type": event_type,
            "value": _random_number(rng, -5, 5, missing_rates[event_type]),
        }
        for event_type in rng.choices(list(missing_rates), k=500)
    ]
    return _duplicate_and_shuffle(
        rng,
        [
            *rows,
            {
                "event_id": 0,
                "ts": START_TIME,
                "user_id": 1,
                "event_type": "lone",
                "value": 1.0,
            },
        ],
    )

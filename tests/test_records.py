"""Tests for submission validation against a strict JSON parser and for repeated serving table updates.

The submission bodies are synthetic, and most are intentionally malformed.
"""

import json
import math
import random
import re

import pytest

from panelkit.domain import MEASURES
from panelkit.plans.submissions import append_submissions
from panelkit.sources.inputs import read_table
from panelkit.sources.submissions import with_verdicts
from tests.support import make_input_df


def refuse(constant):
    raise ValueError(constant)


def as_number(value):
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
    ):
        value = float(value)
    return value if type(value) in (int, float) and math.isfinite(value) else None


def expected_verdict(body):
    try:
        payload = json.loads(body, parse_constant=refuse)
    except ValueError:
        return "bad_json"
    if not isinstance(payload, dict):
        return "bad_json"
    if not isinstance(payload.get("country"), str):
        return "bad_country"
    year = as_number(payload.get("year"))
    if year is None or year % 1 or not -(2**31) <= year < 2**31:
        return "bad_year"
    has_invalid_measure = any(
        payload.get(name) is not None and as_number(payload[name]) is None
        for name in MEASURES
    )
    return "bad_measure" if has_invalid_measure else "accepted"


EDGE_CASE_BODIES = {
    '],"items":[{"country":"X","year":2019}': "bad_json",
    '{"country":"X","year":2019},{"last":true}]}': "bad_json",
    '{"country":"X","year":2019,7:1}': "bad_json",
    '{"country":"X","year":02019}': "bad_json",
    '{"country":{"a":1,"a":2},"year":2019}': "bad_country",
    '{"country":"X","country":5,"year":2019}': "bad_country",
    '{"~country":"X","year":2019}': "bad_country",
    '{"country":{"a":1,"a":2},"country":"X","year":2019}': "accepted",
    '{"country":"X","year":2019.00000000000000001}': "bad_year",
    '{"country":"X","year":"2018.99999999999999999"}': "bad_year",
    '{"country":"X","year":1e-400}': "bad_year",
    '{"country":"X","year":"~2019"}': "bad_year",
    '{"\\u0063ountry":"~","year":20.190e2}': "accepted",
    '{"country":"","year":" -0.0 "}': "accepted",
}


def test_validation_of_fuzzed_bodies_matches_strict_parser(spark):
    rng = random.Random(5)
    valid = json.dumps(
        {
            "country": "Aé",
            "year": 2019,
            "note": {"a": [1, "}"]},
            "so2": "1.5",
            "no2": -2.5e21,
            "aqi_value": None,
        }
    )
    fuzz_tokens = [
        *"{}[]\",:\\ \n\t'0.e-+",
        "",
        "",
        "NaN",
        "null",
        "true",
        "1e999",
        "//",
        ',"year":"x"',
        ',"country":7',
    ]
    bodies = [
        "1",
        '"text"',
        "[]",
        "[{}]",
        " {} ",
        f"{valid},{valid}",
        f"{valid}]}}",
        valid.replace('"', "'"),
    ]
    for _ in range(4000):
        start = rng.randrange(len(valid) + 1)
        bodies.append(
            valid[:start]
            + rng.choice(fuzz_tokens)
            + valid[start + rng.choice([0, 0, 1, 4, 500]) :]
        )
    rows = [
        {"submission_id": i, "account_role": "Admin", "body": body}
        for i, body in enumerate(bodies)
    ]
    verdicts_df = with_verdicts(
        make_input_df(spark, "record_submissions", rows).repartition(4)
    )
    actual = {bodies[row.submission_id]: row.verdict for row in verdicts_df.collect()}
    assert actual == {body: expected_verdict(body) for body in bodies}
    assert len(set(actual.values())) == 5

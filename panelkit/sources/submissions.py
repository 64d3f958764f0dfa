"""Validate JSON submissions against the allowed role and the record schema using Spark's JSON parser."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, from_json, lit, regexp_replace

from panelkit.domain import MEASURES
from panelkit.functions.frames import with_columns, to_aliased_columns
from panelkit.functions.numbers import parse_decimal

ALLOWED_ROLE = "Admin"

# Spark's parser coerces every value to the requested type and rounds numbers. To preserve types and precision, each
# string gets this marker after its opening quote before parsing, and each number is quoted without it.
_STRING_MARKER = "~"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_JSON_STRING_PATTERN}|[^"0-9-]++)*+)({_JSON_NUMBER_PATTERN})(?!\s*+:)'
)

_FIELDS = ("country", "year", *MEASURES)
_FIELDS_DDL = ", ".join(f"`{_STRING_MARKER}{name}` STRING" for name in _FIELDS)
_ENVELOPE_SCHEMA = f"items ARRAY<STRUCT<{_FIELDS_DDL}, last BOOLEAN>>, malformed STRING"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def with_verdicts(submissions: DataFrame) -> DataFrame:
    """Validate each row, returning ``submission_id``, ``verdict``, ``bad_field``, ``body`` and the typed record.

    The verdict is the first of ``forbidden``, ``bad_json``, ``bad_country``, ``bad_year`` and ``bad_measure``
    that applies, otherwise ``accepted``. Only rejected submissions keep their body.
    """
    raw_fields = {name: f"sent.`{_STRING_MARKER}{name}`" for name in _FIELDS}
    values = {
        name: f"substr({field}, 1 + int(startswith({field}, '{_STRING_MARKER}')))"
        for name, field in raw_fields.items()
    }
    typed = with_columns(
        _parse_json_body(submissions),
        {
            "country": f"if(startswith({raw_fields['country']}, '{_STRING_MARKER}'), {values['country']}, NULL)",
            **{name: parse_decimal(values[name]) for name in ("year", *MEASURES)},
        },
    )
    bad_measure_cases = " ".join(
        f"WHEN {raw_fields[name]} IS NOT NULL AND {name} IS NULL THEN '{name}'"
        for name in sorted(MEASURES)
    )
    # Compare significant digits, because a double cannot distinguish 2019 from 2019.00000000000000001.
    digits_match = f"{_significant_digits_sql(values['year'])} = {_significant_digits_sql('string(try_cast(year AS INT))')}"
    year = f"if(year = rint(year) AND {digits_match}, try_cast(year AS INT), NULL)"
    validated = with_columns(
        typed, {"year": year, "offender": f"CASE {bad_measure_cases} END"}
    )
    verdict = f"""CASE
        WHEN account_role IS DISTINCT FROM '{ALLOWED_ROLE}' THEN 'forbidden'
        WHEN sent IS NULL THEN 'bad_json'
        WHEN country IS NULL THEN 'bad_country'
        WHEN year IS NULL THEN 'bad_year'
        WHEN offender IS NOT NULL THEN 'bad_measure'
        ELSE 'accepted'
    END"""
    error_details = {
        "bad_field": "if(verdict = 'bad_measure', offender, NULL)",
        "body": "if(verdict = 'accepted', NULL, body)",
    }
    return with_columns(validated, {"verdict": verdict}).select(
        "submission_id",
        "verdict",
        *to_aliased_columns(error_details),
        "country",
        "year",
        *MEASURES,
    )


def _parse_json_body(submissions: DataFrame) -> DataFrame:
    """Add ``sent``, a struct of the body's known fields, or null unless the body is exactly one JSON object.

    Spark's parser ignores trailing content after the first value, so the body is wrapped in an array that must end
    with a sentinel as its second element. A body cannot spoof the sentinel or the envelope, because their keys lack
    the string marker.
    """
    marked_body = regexp_replace(
        regexp_replace("body", f"(?s){_JSON_STRING_PATTERN}", f'"{_STRING_MARKER}$1'),
        _NEXT_NUMBER_PATTERN,
        '$1"$3"',
    )
    envelope = concat(lit('{"items":['), marked_body, lit(',{"last":true}]}'))
    parsed = submissions.withColumn(
        "parsed", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    is_single_value = "parsed.malformed IS NULL AND size(parsed.items) = 2 AND get(parsed.items, 1).last"
    return with_columns(
        parsed, {"sent": f"if({is_single_value}, get(parsed.items, 0), NULL)"}
    )


def _significant_digits_sql(number: str) -> str:
    return f"trim(BOTH '0' FROM regexp_replace({number}, '[eE].*|[^0-9]', ''))"

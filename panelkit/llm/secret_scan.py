"""Detect credentials in documents without a shuffle.

Regex rules match well-known formats. In addition, a lexer parses assignments and propagates constants to catch
literals that only reach a name like ``password`` through other variables, concatenation or interpolation.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from panelkit.llm.assignments import (
    MIN_SECRET_LENGTH,
    SENSITIVE_WORDS,
    find_secret_literals,
)
from panelkit.llm.frames import require, temp_column_name
from panelkit.llm.spans import (
    Rule,
    concat_and_sort_spans,
    quoted,
    rule_spans,
    span,
    flag_covered_records,
)
from panelkit.llm.text import apply_text_udf, sanitize_text

# Match values assigned to sensitive names, AWS access key IDs, and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule(
        "assign",
        ASSIGNMENT_PATTERN,
        valid=f"length(regexp_extract(hit.value, {quoted(ASSIGNMENT_PATTERN)}, 2)) >= 6",
        hint="(contains(text, '=') OR contains(text, ':'))",
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", hint="contains(text, 'AKIA')"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
KINDS = (*(rule.kind for rule in RULES), "literal")
LITERALS_SCHEMA = (
    "array<struct<start: int, end: int, name: string, target: string, score: double>>"
)


def find_secrets(
    docs: DataFrame, min_score: float = 0.5, min_length: int = MIN_SECRET_LENGTH
) -> DataFrame:
    """Add three array columns of detected secrets, all empty when ``text`` is null or empty.

    ``base_spans`` holds the regex rule matches. ``literals`` holds lexer findings that score at least ``min_score``,
    each with the name it is assigned to and the sensitive target it flows into. A target's full value must have at
    least ``min_length`` characters, which defaults to the minimum used by the rules. ``spans`` holds the base spans
    plus, with kind ``literal``, the findings not contained in any of them, sorted by start and kind. Duplicate rows
    each get a result, existing columns with these names are overwritten, and empty input produces empty output.
    """
    require(0 < min_score <= 1, "min_score must be above 0 and at most 1.")
    result_type = to_arrow_type(DataType.fromDDL(LITERALS_SCHEMA))

    def extract_literals(texts: pa.Array) -> pa.Array:
        # Skip texts with no sensitive keyword, since none of their literals can score.
        keyword_mask = pc.match_substring_regex(
            texts, "|".join(SENSITIVE_WORDS), ignore_case=True
        ).to_pylist()
        candidates = (
            texts[i].as_py() if has_keyword else ""
            for i, has_keyword in enumerate(keyword_mask)
        )
        return pa.array(
            [
                list(find_secret_literals(text, min_score, min_length))
                for text in candidates
            ],
            result_type,
        )

    raw_col = temp_column_name()
    uncovered = f"filter({flag_covered_records('literals', 'base_spans')}, find -> NOT find.covered)"
    new_spans = (
        f"transform({uncovered}, find -> {span(quoted('literal'), 'find.record')})"
    )
    return (
        docs.withColumn("literals", apply_text_udf(extract_literals, LITERALS_SCHEMA))
        .withColumns({raw_col: col("text"), "text": sanitize_text()})
        .withColumn("base_spans", expr(rule_spans(RULES)))
        .withColumns(
            {
                "spans": expr(concat_and_sort_spans(["base_spans", new_spans], KINDS)),
                "text": col(raw_col),
            }
        )
        .drop(raw_col)
    )

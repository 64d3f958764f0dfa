"""Locate regex matches using only Spark SQL expressions.

A span is a struct of ``kind``, ``start`` and ``end``, with offsets in code points and an exclusive end. The functions
take and return SQL expression strings, and read the ``text`` column, which must not be null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from panelkit.llm.frames import let


@dataclass(frozen=True)
class Rule:
    """Detection rule for one span kind: the leftmost, non-overlapping matches of a Java regex that satisfy ``valid``.

    ``valid`` is a SQL predicate on ``hit.value``. ``hint`` is a cheap SQL prefilter that every matching text must pass.
    """

    kind: str
    pattern: str
    valid: str = "true"
    hint: str = "true"

    def spans(self) -> str:
        """Build an expression for this rule's spans, ordered by position."""
        valid_matches = (
            f"filter({regex_matches(self.pattern, self.hint)}, hit -> {self.valid})"
        )
        return f"transform({valid_matches}, hit -> {span(quoted(self.kind), 'hit')})"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def span(kind: str, record: str) -> str:
    """Build a span struct from a record with ``start`` and ``end`` fields."""
    return f"named_struct('kind', {kind}, 'start', {record}.start, 'end', {record}.end)"


def regex_matches(pattern: str, prefilter: str = "true") -> str:
    """Extract each match's ``value``, ``start`` and ``end``, and the unmatched text ``before`` and ``after`` it.

    Spark has no built-in that returns all match offsets, so they are derived from cumulative match and gap lengths.
    The pattern must not match the empty string.
    """
    pattern = quoted(pattern)
    parts = f"named_struct('hits', regexp_extract_all(text, {pattern}, 0), 'gaps', split(text, {pattern}, -1))"
    end_offsets = prefix_sums(
        "transform(parts.hits, (value, n) -> length(parts.gaps[n]) + length(value))"
    )
    match_struct = (
        "named_struct('value', parts.hits[n], 'start', stop - length(parts.hits[n]), 'end', stop,"
        " 'before', parts.gaps[n], 'after', parts.gaps[n + 1])"
    )
    matches = let(
        "parts", parts, f"transform({end_offsets}, (stop, n) -> {match_struct})"
    )
    return f"IF({prefilter} AND text RLIKE {pattern}, {matches}, array())"


def prefix_sums(array_expr: str) -> str:
    """Compute an array's prefix sums in O(log n) passes. Appending one element at a time would be quadratic."""
    strides = "transform(sequence(0, INT(log2(size(numbers) + 1))), power -> shiftleft(1, power))"
    scan_step = "transform(sums, (total, k) -> IF(k >= stride, total + sums[k - stride], total))"
    return let(
        "numbers",
        array_expr,
        f"aggregate({strides}, numbers, (sums, stride) -> {scan_step})",
    )


def concat_and_sort_spans(span_arrays: Sequence[str], kinds: Sequence[str]) -> str:
    """Concatenate span arrays and sort by start offset, then by the order of ``kinds``."""
    rank = f"array_position(array({', '.join(map(quoted, kinds))}), one.kind)"
    keyed = f"transform(concat({', '.join(span_arrays)}), one -> struct(one.start, {rank} AS rank, one AS span))"
    return f"transform(sort_array({keyed}), keyed -> keyed.span)"


def rule_spans(rules: Sequence[Rule]) -> str:
    """Combine the spans of all rules, sorted by start offset and then rule order. Different kinds may overlap."""
    return concat_and_sort_spans(
        [rule.spans() for rule in rules], [rule.kind for rule in rules]
    )


def flag_covered_records(records: str, sorted_spans: str) -> str:
    """Pair each ``record`` with a ``covered`` flag that is true if one of ``sorted_spans`` contains it.

    Uses binary search to find the last span starting at or before each record, which keeps long arrays cheap.
    """
    strides = "transform(sequence(0, INT(log2(size(known) + 1))), power -> shiftleft(1, power))"
    scan_step = "transform(most, (stop, k) -> IF(k >= stride, greatest(stop, most[k - stride]), stop))"
    running_max_end = f"aggregate(strides, known.end, (most, stride) -> {scan_step})"
    search_step = (
        "IF(get(known, last + stride).start <= record.start, last + stride, last)"
    )
    covered = f"get(reach, aggregate(reverse(strides), -1, (last, stride) -> {search_step})) >= record.end"
    flagged = f"transform({records}, record -> named_struct('record', record, 'covered', coalesce({covered}, false)))"
    return let(
        "known",
        sorted_spans,
        let("strides", strides, let("reach", running_max_end, flagged)),
    )

"""Detect personal data (PII) by bootstrapping from rule-based matches. Runs entirely in the JVM.

Emails, IP addresses, card numbers and phone numbers are matched by regex rules and used as seeds. The one or two
words before or after any identifier-like string are its context patterns. Patterns and identifiers form a bipartite
graph that is scored iteratively: a pattern is trusted if it mostly occurs next to known identifiers, and any other
mention next to it is flagged as personal data. Distinctive identifiers found this way join the known set and are
flagged in any context. This lets the job learn formats from the corpus that no rule covers.
"""

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    col,
    explode,
    expr,
    format_string,
    inline,
    inline_outer,
    lit,
    lower,
    monotonically_increasing_id,
    product,
    struct,
    when,
    xxhash64,
)

from panelkit.llm.frames import let, bloom_semi_join, require
from panelkit.llm.spans import (
    Rule,
    concat_and_sort_spans,
    regex_matches,
    quoted,
    rule_spans,
    flag_covered_records,
)
from panelkit.llm.text import sanitize_text
from panelkit.operators.joins import look_up
from panelkit.storage.scratch import materialize

log = logging.getLogger(__name__)

DIGITS_EXPR = "regexp_replace(hit.value, '[^0-9]', '')"
# Luhn checksum: from the right, double every second digit and sum the digits of the results.
LUHN_SUM_EXPR = (
    "aggregate(transform(split(reverse(digits), ''), (digit, place) -> INT(digit) * (1 + place % 2)),"
    " 0, (total, term) -> total + IF(term > 9, term - 9, term))"
)
# Lookbehinds and possessive quantifiers do not affect the matches. They keep time and stack use linear on long runs.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(text, '@')",
    ),
    Rule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        valid="forall(split(hit.value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    ),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        valid=let(
            "digits", DIGITS_EXPR, f"length(digits) <= 19 AND {LUHN_SUM_EXPR} % 10 = 0"
        ),
    ),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({DIGITS_EXPR}) BETWEEN 9 AND 15",
        hint="contains(text, '+')",
    ),
)
KINDS = (*(rule.kind for rule in RULES), "contextual")

# Alphanumeric groups joined by punctuation, or digit groups joined by spaces. Must contain a digit, "@" or "_".
IDENTIFIER_PATTERN = (
    r"(?=[A-Za-z0-9+@])(?<![\p{L}0-9@_./+%-])(?=[A-Za-z./+%-]*+[0-9@_])[+@]?[A-Za-z0-9]++"
    r"(?:(?:[@_./+%-]++|(?<=[0-9])[\x20()]{1,2}+(?=[0-9]))[A-Za-z0-9]++)*+"
)
TWO_WORDS_PATTERN = r"\A(?:\P{L}*+\p{L}*+){2}"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern and promoting its identifiers to the known set.

    A pattern must occur next to at least ``min_support`` distinct known identifiers, and the mean confidence of all
    its identifiers must reach ``min_confidence``. In addition, the fraction of its corpus occurrences that are next
    to any identifier must reach ``min_specificity``, which excludes stop words such as "the".

    An identifier of any length is flagged next to a trusted pattern. It is promoted, and so flagged elsewhere too,
    only if that pattern accounts for at least ``min_specificity`` of its mentions and it is unlikely to recur by
    chance: it needs ``telling_length`` characters or, if it has no letters, ``telling_digits`` digits.

    Confidence is multiplied by ``decay`` for each hop from the seeds and rounded to two decimals. Scoring iterates
    until convergence, or for at most ``rounds`` iterations if set.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.2
    telling_length: int = 6
    telling_digits: int = 9
    decay: float = 0.95
    rounds: int | None = None


@dataclass(frozen=True)
class PersonalDataResult:
    """Per-document results (``doc_id``, ``base_spans``, ``spans``) and the learned patterns and identifiers."""

    documents: DataFrame
    patterns: DataFrame
    identifiers: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> PersonalDataResult:
    """Detect personal data in each row. ``seeds`` can supply extra known values in an ``identifier`` column.

    ``base_spans`` holds the rule matches. ``spans`` also includes, with kind ``contextual``, every other mention that
    is a known identifier or is next to a trusted pattern. Both are sorted by start and kind, and are empty for null
    or empty text. Rows with a null or duplicate ``doc_id`` each get their own result, and duplicate mentions do not
    increase support. Other columns are ignored, and empty input produces empty output.
    """
    require(
        settings.rounds is None or settings.rounds >= 1, "rounds must be at least 1."
    )
    require(
        settings.min_support >= 1 and 0 < settings.decay <= 1,
        "min_support must be positive and decay a share.",
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    scanned = materialize(_scan(texts))
    mentions = scanned.select("row", inline("mentions"))
    known_ids = mentions.filter("covered").select("identifier")
    if seeds is not None:
        known_ids = known_ids.union(seeds.select(lower("identifier")).dropna())
    seed_ids = materialize(known_ids.distinct().withColumn("confidence", lit(1.0)))
    patterns, identifiers = _score_graph(
        materialize(_build_pattern_graph(mentions, texts, settings)), seed_ids, settings
    )

    contextual = _contextual_spans(
        mentions.filter("NOT covered"), patterns, identifiers
    )
    spans = expr(
        concat_and_sort_spans(["base_spans", "coalesce(added, array())"], KINDS)
    )
    documents = scanned.join(contextual, "row", "left").select(
        "doc_id", "base_spans", spans.alias("spans")
    )
    return PersonalDataResult(documents, patterns, identifiers)


def _extract_words(text_expr: str) -> str:
    return f"regexp_extract_all(lower({text_expr}), {quoted(r'\p{L}+')}, 0)"


def _scan(texts: DataFrame) -> DataFrame:
    """Extract each row's rule-based spans and its identifier mentions with their context words."""
    matches = regex_matches(IDENTIFIER_PATTERN, "text RLIKE '[0-9@_]'")
    before = _extract_words(
        f"reverse(regexp_extract(reverse(hit.record.before), {quoted(TWO_WORDS_PATTERN)}, 0))"
    )
    after = _extract_words(
        f"regexp_extract(hit.record.after, {quoted(TWO_WORDS_PATTERN)}, 0)"
    )
    mention = (
        "struct(lower(hit.record.value) AS identifier, hit.record.start, hit.record.end, hit.covered,"
        f" reverse(slice(reverse({before}), 1, 2)) AS before, slice({after}, 1, 2) AS after)"
    )
    return texts.withColumn("base_spans", expr(rule_spans(RULES))).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "base_spans",
        expr(
            f"transform({flag_covered_records(matches, 'base_spans')}, hit -> {mention}) AS mentions"
        ),
    )


def _context_patterns() -> Column:
    """Build an array of a mention's context patterns, each paired with its ``phrase``."""
    contexts = [
        when(
            F.size(side) >= size,
            struct(phrase.alias("phrase"), format_string(fmt, phrase).alias("pattern")),
        )
        for size in (1, 2)
        for side, start, fmt in (("before", -size, "%s _"), ("after", 1, "_ %s"))
        for phrase in [array_join(F.slice(side, start, size), " ")]
    ]
    return array_compact(array(*contexts))


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the distinct (``pattern``, ``identifier``) edges for patterns that are eligible to be trusted.

    The ``telling`` column is true if trusting the pattern promotes the identifier to the known set.
    """
    edges = materialize(
        mentions.select("identifier", inline(_context_patterns()))
        .groupBy("pattern", xxhash64("phrase").alias("phrase"), "identifier")
        .agg(F.count("*").alias("mentions"))
    )
    supported = (
        edges.groupBy("pattern", "phrase")
        .agg(F.count("*").alias("identifiers"), F.sum("mentions").alias("mentions"))
        .filter(col("identifiers") >= settings.min_support)
    )
    phrase_counts = (
        bloom_semi_join(_hash_phrases(texts), supported, "phrase")
        .groupBy("phrase")
        .count()
    )
    eligible = supported.join(phrase_counts, "phrase").filter(
        f"mentions >= {settings.min_specificity} * count"
    )
    pairs = look_up(
        edges,
        materialize(eligible.select("pattern", "identifiers")),
        ["pattern"],
        ["identifier"],
    ).dropna()

    mention_counts = mentions.groupBy("identifier").agg(F.count("*").alias("total"))
    is_distinctive = (
        f"IF(identifier RLIKE '[a-z]', length(identifier) >= {settings.telling_length},"
        f" regexp_count(identifier, '[0-9]') >= {settings.telling_digits})"
    )
    can_promote = f"{is_distinctive} AND mentions >= {settings.min_specificity} * total AS telling"
    return look_up(pairs, mention_counts, ["identifier"], ["pattern"]).selectExpr(
        "pattern", "identifier", can_promote
    )


def _hash_phrases(texts: DataFrame) -> DataFrame:
    """Hash every word unigram and bigram in the corpus."""
    pairs = let(
        "words",
        _extract_words("text"),
        "arrays_zip(array_prepend(words, ''), array_append(words, ''))",
    )
    bigrams = texts.select(inline_outer(expr(pairs)).alias("previous", "word"))
    return bigrams.select(
        expr(
            "explode(array(xxhash64(word), xxhash64(previous || ' ' || word))) AS phrase"
        )
    )


def _score_graph(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Propagate confidence from the seeds and return the trusted patterns and known identifiers.

    Confidences never decrease, so an unchanged sum indicates convergence.
    """
    known_ids, total = seeds, None
    for iteration in count(1):
        # Smooth with one extra unknown identifier to penalise patterns that have few identifiers.
        confidence = F.round(F.round(F.sum("confidence") / (F.count("*") + 1), 9), 2)
        patterns = materialize(
            look_up(edges, known_ids, ["identifier"], ["pattern"])
            .groupBy("pattern")
            .agg(F.count("confidence").alias("support"), confidence.alias("confidence"))
            .filter(
                f"support >= {settings.min_support} AND confidence >= {settings.min_confidence}"
            )
        )
        prev_total, (total,) = (
            total,
            patterns.selectExpr("sum(round(100 * confidence))").first(),
        )
        if total == prev_total:
            break
        trusted_edges = look_up(
            edges.filter("telling"), patterns, ["pattern"], ["identifier"]
        ).dropna()
        promoted = trusted_edges.groupBy("identifier").agg(
            settings.decay * (1 - product(1 - col("confidence")))
        )
        known_ids = materialize(
            seeds.union(promoted)
            .groupBy("identifier")
            .agg(F.max("confidence").alias("confidence"))
        )
        if iteration == settings.rounds:
            log.warning(
                "Discovery was ended after %d rounds, while confidences were still rising",
                iteration,
            )
            break
    return patterns, known_ids


def _contextual_spans(
    mentions: DataFrame, patterns: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Collect the spans that match a known identifier or trusted pattern into ``added``, grouped by ``row``.

    A pattern string never equals an identifier string, so both can share one join key.
    """
    terms = patterns.select("pattern").union(identifiers.select("identifier"))
    trusted_keys = terms.select(
        xxhash64("pattern").alias("clue"), lit("contextual").alias("kind")
    )
    exploded = mentions.select(
        "row",
        "start",
        "end",
        explode(array_append(_context_patterns().pattern, col("identifier"))),
    )
    candidates = bloom_semi_join(
        exploded.withColumn("clue", xxhash64("col")).drop("col"), trusted_keys, "clue"
    )
    matched = look_up(candidates, trusted_keys, ["clue"], ["row", "start"]).dropna()
    return matched.groupBy("row").agg(expr("collect_set((kind, start, end)) AS added"))

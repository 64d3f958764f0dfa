"""Detect hardcoded secrets in source code and configuration by scoring literals and the names they are assigned to."""

import math
import re
from collections import Counter
from collections.abc import Iterator

from panelkit.llm.bindings import parse_assignments

# Sensitivity weights for words, or concatenated word pairs, that suggest a variable holds a secret.
SENSITIVE_WORDS = {
    **dict.fromkeys(("password", "passwd", "passphrase", "pwd", "secret"), 1.0),
    **dict.fromkeys(
        (
            "apikey",
            "accesskey",
            "privatekey",
            "signingkey",
            "encryptionkey",
            "masterkey",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("token", "credential", "credentials", "authorization", "bearer"), 0.9
    ),
    **dict.fromkeys(("pass", "auth"), 0.7),
    "key": 0.5,
}
# Sensitive words of at least this length also match as suffixes, as in PGPASSWORD.
MIN_SUFFIX_LENGTH = 5
# Names that end in one of these words describe a secret rather than hold it.
METADATA_WORDS = frozenset(
    "count dir enabled endpoint env expiry field file header hint label length method name path policy prompt"
    " size timeout type uri url user".split()
)
PLACEHOLDER = re.compile(
    r"(?i)(.)\1*+|<.*>|\{\{.*|changeme|example|undefined|redacted|your[_ -].*"
)
MIN_SECRET_LENGTH = 6


def find_secret_literals(
    text: str, min_score: float, min_length: int = MIN_SECRET_LENGTH
) -> Iterator[dict]:
    """Yield each literal that scores at least ``min_score``.

    ``name`` is the variable it is directly assigned to, and ``target`` is the most sensitive variable it flows into.
    """
    assignments = parse_assignments(text)
    best_targets = [
        (score_name_sensitivity(a.name) * (a.length >= min_length), a.name)
        for a in assignments
    ]
    for index in reversed(range(len(assignments))):
        for source in assignments[index].sources:
            best_targets[source] = max(best_targets[source], best_targets[index])
    for assignment, (weight, target) in zip(assignments, best_targets):
        for start, end, is_quoted in assignment.literals if weight else ():
            if (
                score := weight * score_literal_plausibility(text[start:end], is_quoted)
            ) >= min_score:
                yield {
                    "start": start,
                    "end": end,
                    "name": assignment.name,
                    "target": target,
                    "score": score,
                }


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly a name, in any casing style, suggests a secret value."""
    words = [word.lower() for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    max_length = max(map(len, SENSITIVE_WORDS))
    suffixes = (
        word[-size:]
        for word in words
        for size in range(MIN_SUFFIX_LENGTH, min(len(word), max_length + 1))
    )
    return max(
        SENSITIVE_WORDS.get(word, 0.0)
        for word in [*words, *map("".join, zip(words, words[1:])), *suffixes]
    )


def score_literal_plausibility(literal: str, is_quoted: bool) -> float:
    """Score from 0 to 1 how much a literal resembles a real secret. Unquoted plain words are usually prose or code."""
    if PLACEHOLDER.fullmatch(literal) or not any(map(str.isalnum, literal)):
        return 0.0
    if not is_quoted and not re.search(r"[\d!@#$%^&*+=~]", literal.rstrip("!")):
        return 0.3
    char_probabilities = [count / len(literal) for count in Counter(literal).values()]
    entropy = -sum(p * math.log2(p) for p in char_probabilities)
    return 0.6 + 0.1 * min(entropy, 4)

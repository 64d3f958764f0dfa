"""Rule-based scoring expressions: categories, pillar scores and insights."""

from collections.abc import Sequence

from panelkit.functions.numbers import clip

GOOD_THRESHOLD = 75
MODERATE_THRESHOLD = 50
CATEGORIES = ("Good", "Moderate", "Poor")

# The panels lack this governance measure, so it is estimated from two related ones.
REGULATORY_QUALITY = "(double(rule_of_law) + control_of_corruption) / 2"

_SOCIAL_SCORE = (
    "50 * (least(life_expectancy / 90, 1) + least(health_expenditure / 20, 1))"
)

# Pillar scores for a stored record. Missing measures must already be filled with 0.
RECORD_PILLARS = {
    "environmental": "(100 - least(pm25_level, 100) + least(renewable_energy_pct, 100)) / 2",
    "social": _SOCIAL_SCORE,
    "governance": clip(
        "50 + 5 * (government_effectiveness + rule_of_law + political_stability + control_of_corruption)",
        0,
        100,
    ),
}

# Pillar tiles for a scoring request. These scores are not capped and exclude government effectiveness.
REQUEST_TILES = {
    "governance_score": "50 + 5 * (rule_of_law + control_of_corruption + political_stability)",
    "environmental_score": "(100 - least(pm25_level, 100) + renewable_energy_pct) / 2",
    "social_score": _SOCIAL_SCORE,
}

# Labels comparing a request with the global average and the healthy air quality threshold.
REQUEST_INSIGHTS = {
    "life_insight": "if(life_expectancy >= 72, 'above', 'below')",
    "air_insight": "if(pm25_level < 25, 'healthy', 'concerning')",
    "governance_insight": "if(government_effectiveness >= 0, 'above', 'below')",
}


def categorize_score(score: str, labels: Sequence[str] = CATEGORIES) -> str:
    """Map a finite score from 0 to 100 to its performance category. A null score maps to null."""
    good, moderate, poor = labels
    return (
        f"CASE WHEN {score} >= {GOOD_THRESHOLD} THEN '{good}' WHEN {score} >= {MODERATE_THRESHOLD} THEN '{moderate}'"
        f" WHEN {score} < {MODERATE_THRESHOLD} THEN '{poor}' END"
    )


def category_counts(score: str) -> dict[str, str]:
    """Build ``good``, ``moderate`` and ``poor`` aggregates that count the scores in each category."""
    return {
        category.lower(): f"count_if({categorize_score(score)} = '{category}')"
        for category in CATEGORIES
    }

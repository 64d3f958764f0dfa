"""Constants shared by all jobs: study years, column names and entry-form limits."""

FIRST_YEAR = 2000
LAST_YEAR = 2023
STUDY_YEARS = range(FIRST_YEAR, LAST_YEAR + 1)
LAST_TRAINING_YEAR = 2018
EVENT_YEAR = 2020
SEED = 42

IS_TRAINING_YEAR = f"year <= {LAST_TRAINING_YEAR}"
IS_TEST_YEAR = f"year > {LAST_TRAINING_YEAR}"

# Panel columns, ordered by pillar: four environmental, four social, four governance.
INDICATORS = (
    "co2_per_capita",
    "renewable_energy_pct",
    "forest_area_pct",
    "pm25_exposure",
    "life_expectancy",
    "health_exp_gdp_pct",
    "unemployment_rate",
    "gdp_per_capita",
    "political_stability",
    "rule_of_law",
    "control_of_corruption",
    "govt_effectiveness",
)

# CO2 data is too sparse to use as a predictor.
BASE_INDICATORS = tuple(name for name in INDICATORS if name != "co2_per_capita")

# Maps each pillar code in the indicator registry to its score column.
PILLAR_SCORES = {"E": "e_score", "S": "s_score", "G": "g_score"}

# Measure columns in the serving table.
MEASURES = (
    "life_expectancy",
    "health_expenditure",
    "unemployment_rate",
    "pm25_level",
    "renewable_energy_pct",
    "forest_area_pct",
    "co2_emissions",
    "aqi_value",
    "so2",
    "no2",
    "gdp_per_capita",
    "government_effectiveness",
    "regulatory_quality",
    "rule_of_law",
    "political_stability",
    "control_of_corruption",
)

REQUEST_FIELDS = tuple(name for name in MEASURES if name != "co2_emissions")

# Panel indicators that have a different column name in records and requests.
MEASURE_ALIASES = {
    "pm25_exposure": "pm25_level",
    "health_exp_gdp_pct": "health_expenditure",
    "govt_effectiveness": "government_effectiveness",
}

# Columns added during training, scoring and loading. Predictors cannot use these names.
RESERVED_COLUMNS = (
    *(
        "actual",
        "previous",
        "split",
        "inputs",
        "features",
        "base_value",
        "contributions",
        "version",
    ),
    *(
        "p1",
        "p2",
        "p3",
        "p4",
        "p5",
        "raw",
        "predicted",
        "predicted_esg_score",
        "performance_category",
    ),
    *(
        "fractional_logit",
        "factorization_machine",
        "stepwise_attention",
        "ensemble",
        "sparse_attention",
    ),
    *(
        "anomaly_score",
        "threshold",
        "is_anomaly",
        "governance_score",
        "environmental_score",
        "social_score",
    ),
    *("id", "request_id", "submission_id", "score_source", *MEASURE_ALIASES.values()),
)

# The (min, max) range that the entry form allows for a request field.
REQUEST_RANGES = {
    "life_expectancy": (40, 90),
    "health_expenditure": (0, 20),
    "unemployment_rate": (0, 30),
    "pm25_level": (0, 150),
    "renewable_energy_pct": (0, 100),
    "forest_area_pct": (0, 100),
    "gdp_per_capita": (0, 80000),
    "government_effectiveness": (-2.5, 2.5),
    "regulatory_quality": (-2.5, 2.5),
    "rule_of_law": (-2.5, 2.5),
    "political_stability": (-2.5, 2.5),
    "control_of_corruption": (-2.5, 2.5),
}

# Feature columns of the shock panel, all on a scale of 0 to 1.
SHOCK_FEATURES = (
    "renewable_energy_share",
    "forest_area_loss",
    "climate_risk_index",
    "carbon_intensity",
    "education_index",
    "gender_equality_index",
    "unemployment_rate",
    "poverty_ratio",
    "corruption_perception_index",
    "political_stability",
    "regulatory_quality",
    "rule_of_law",
)

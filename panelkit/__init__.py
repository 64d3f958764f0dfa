"""Spark jobs that build, score, forecast and report on country-by-year indicator panels."""

__version__ = "0.1.0"

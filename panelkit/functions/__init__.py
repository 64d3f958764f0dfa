"""Helpers for building Spark SQL expressions.

They take and return SQL strings. A 70-column projection built from ``Column`` objects costs thousands of
JVM calls before any row is read; with strings it costs one call per column. Column names must be
plain identifiers. Strings that come from data are passed through ``lit``, never interpolated into SQL.
"""

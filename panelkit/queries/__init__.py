"""Expose each job as a function of ``(spark, data_dir)`` that runs against a folder of input tables.

Each query runs the job and its upstream dependencies, writes any output to a scratch folder and returns the result.
Each module has a ``*_sql`` counterpart with DuckDB reference queries for the results that can be expressed in SQL;
the tests compare the two.
"""

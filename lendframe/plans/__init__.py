"""Batch jobs.

Each module contains transformations, which take and return DataFrames, and ``run_<job>`` entry
points, which take a session and a table directory, publish the job's changes and return its result.
If the result can be expressed in SQL, ``<job>.sql`` next to the module is the DuckDB equivalent.
"""

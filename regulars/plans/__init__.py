"""Batch jobs, one package per topic.

Every job is a function that takes a session and a data directory and returns a DataFrame. Jobs that
write take an `output_dir`; without one they write to scratch space that lasts until the process
exits. If a job's result can be expressed in SQL, a file of the same name next to the job holds a
DuckDB query that the tests use as an independent reference implementation.
"""

"""Predefined plans for every job and report. Each takes a SparkSession and a raw data directory.

Plans use the parameters in ``standard``. A plan that needs persisted tables builds them in a new
datamart in the shared scratch directory, so it never modifies a production datamart. Each module
has a matching ``_sql`` module with equivalent DuckDB queries, used as an independent check.
"""

"""Spark credit-risk data jobs for an instalment lender.

``functions`` contains column expressions, ``operators`` and ``ml`` contain DataFrame
transformations, ``sources`` reads and writes tables, ``jobs`` and ``streaming`` maintain the
datamart, and ``plans`` provides every job and report preconfigured with default parameters.
"""

"""Helpers for building inputs and comparing results."""

import importlib
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditmart.plans.catalog import PLANS
from creditmart.session import create_small_df
from creditmart.sources.raw import SCHEMAS

# Reference SQL from each plan's companion `_sql` module, keyed by plan name.
SQL_BY_PLAN = {
    name: sql
    for name, plan in PLANS.items()
    if (
        sql := getattr(
            importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame from dicts keyed by column name."""
    return create_small_df(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def list_parquet_files(directory: str) -> set[Path]:
    """List Parquet files recursively. A rewrite always produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw input in `input_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count occurrences of each row, treating NaN values as equal."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value + 0.0 for value in row if isinstance(value, float)]
    return (
        non_floats,
        [f"{value:.6e}" for value in floats],
        [f"{value:.16e}" for value in floats],
    )


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order and allowing a small floating-point tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_close, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that a DataFrame's columns, types and rows match DuckDB's on the same inputs."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.execute(sql).fetchall()
        columns = [
            (name, str(data_type)) for name, data_type, *_ in connection.description
        ]
    assert df.dtypes == [(name, _SPARK_TYPES.get(t, t.lower())) for name, t in columns]
    assert_same_rows(df, expected)


def compute_pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return float((signs.mean() + 1) / 2)

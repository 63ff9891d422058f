"""Statistical expressions shared by the profiling, modelling and monitoring code."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmart.functions.sql_text import quoted

# Lower bound on bin proportions, so the population stability index stays finite for empty bins.
PSI_FLOOR = 0.0001


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute numerically stable binary log loss from log-odds."""
    signed_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(signed_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def psi_term(actual: Column, expected: Column) -> Column:
    """Compute one bin's population stability index (PSI) term; null if either input is null."""
    actual, expected = (
        F.when(share < PSI_FLOOR, PSI_FLOOR).otherwise(share)
        for share in (actual, expected)
    )
    return (actual - expected) * F.log(actual / expected)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit row hash, including null indicators because ``xxhash64`` skips nulls."""
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quoted, columns))
    return F.expr(f"xxhash64({hash_args})")

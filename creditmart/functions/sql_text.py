"""Helpers for building SQL fragments safely.

An expression with hundreds of terms, such as a tree ensemble, takes a single JVM call as a SQL
string, whereas the Column API makes several calls per term.
"""

import math


def quoted(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def number(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"

"""Generic filters, casts and projections used to build the table-specific cleaning steps."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from creditmart.dates import DateLike, as_date, as_dates
from creditmart.functions import text
from creditmart.functions.sql_text import number, quoted
from creditmart.schemas import DOUBLE, FEATURE_PREFIX, FLOAT, TEXT


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` if a required column is missing. Case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise ValueError(f"{table_name} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Match column name casing and types to ``schema``. Extra columns are unchanged."""
    require_columns(df, schema.names, table_name)
    canonical_names = {name.lower(): name for name in schema.names}
    names = [canonical_names.get(name.lower(), name) for name in df.columns]
    if names != df.columns:
        df = df.toDF(*names)
    return enforce_schema(df, {field.name: field.dataType for field in schema})


def try_cast_column(df: DataFrame, name: str, data_type: DataType) -> Column:
    """Cast a column to ``data_type``, returning null for values that cannot be cast."""
    column = F.col(quoted(name))
    if df.schema[name].dataType == TEXT:
        return text.parse(column, data_type)
    return column.try_cast(data_type)


def enforce_schema(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the columns listed in ``types``. Other columns are unchanged."""
    casts = {
        name: try_cast_column(df, name, data_type)
        for name, data_type in types.items()
        if df.schema[name].dataType != data_type
    }
    return df.withColumns(casts) if casts else df


def cast_remaining(
    df: DataFrame, data_type: DataType, keep: Sequence[str]
) -> DataFrame:
    """Cast every column not listed in ``keep`` to ``data_type``."""
    return enforce_schema(
        df, {name: data_type for name in df.columns if name not in keep}
    )


def filter_snapshot_dates(df: DataFrame, dates: Iterable[DateLike]) -> DataFrame:
    """Keep rows with one of the given snapshot dates."""
    return df.filter(F.col("snapshot_date").isin(as_dates(dates)))


def filter_month_starts(df: DataFrame) -> DataFrame:
    """Keep the rows that are dated on a first of month, of any year."""
    return df.filter(F.dayofmonth("snapshot_date") == 1)


def collect_snapshot_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct snapshot dates. Collects at most one row per calendar day."""
    return sorted(
        day for (day,) in df.select("snapshot_date").dropna().distinct().collect()
    )


def is_in_date_range(start: DateLike, end: DateLike) -> Column:
    """Check whether the snapshot date is between ``start`` and ``end``, inclusive."""
    return F.col("snapshot_date").between(as_date(start), as_date(end))


def filter_date_range(df: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Keep rows whose snapshot date is between ``start`` and ``end``, inclusive."""
    return df.filter(is_in_date_range(start, end))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null in a column so missing values have a single representation."""
    data_type = df.schema[name].dataType
    column = F.col(quoted(name))
    return (
        F.nanvl(column, F.lit(None).cast(data_type))
        if data_type in (FLOAT, DOUBLE)
        else column
    )


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Check that a row has no null or NaN in ``columns`` (default: all columns)."""
    names = df.columns if columns is None else columns
    values = [
        number(c) if df.schema[c].dataType in (FLOAT, DOUBLE) else quoted(c)
        for c in names
    ]
    return F.expr(" AND ".join(["true", *[f"{value} IS NOT NULL" for value in values]]))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all columns)."""
    return df.filter(is_complete(df, columns))


def has_no_placeholder(placeholders: Mapping[str, Sequence[str]]) -> Column:
    """Check that no column equals one of its placeholder values. Null if unknown."""
    return _all(~F.col(name).isin(*values) for name, values in placeholders.items())


def drop_sentinels(
    df: DataFrame, placeholders: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Drop rows where a listed column is null or equals one of its placeholder values."""
    return df.filter(has_no_placeholder(placeholders))


def are_non_negative(values: Iterable[Column]) -> Column:
    """Check that all values are non-negative and not NaN. Null if unknown."""
    return _all(F.nanvl(value, F.lit(-1.0)) >= 0 for value in values)


def drop_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all of ``columns`` cast to non-negative numbers."""
    return df.filter(
        are_non_negative(try_cast_column(df, name, DOUBLE) for name in columns)
    )


def filter_in_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows where ``column`` casts to a number between ``low`` and ``high``, inclusive."""
    return df.filter(try_cast_column(df, column, DOUBLE).between(low, high))


def strip_suffix(df: DataFrame, suffix: str = "_") -> DataFrame:
    """Remove one trailing ``suffix`` from the values of every string column."""
    names = [field.name for field in df.schema if field.dataType == TEXT]
    return df.withColumns(
        {c: text.without_suffix(F.col(quoted(c)), suffix) for c in names}
    )


def parse_history_age_years(
    df: DataFrame, column: str = "credit_history_age"
) -> DataFrame:
    """Parse values like '13 Years and 5 Months' into years and move the column to the end."""
    other_columns = [quoted(name) for name in df.columns if name != column]
    return df.select(*other_columns, text.history_years(F.col(column)).alias(column))


def fill_numeric(df: DataFrame, value: float = 0) -> DataFrame:
    """Fill null and NaN in every numeric column. String and date columns keep their nulls."""
    return df.fillna(value)


def feature_columns(df: DataFrame, prefix: str = FEATURE_PREFIX) -> list[str]:
    """Return the column names that start with ``prefix``, in schema order."""
    return [name for name in df.columns if name.startswith(prefix)]


def select_features(
    df: DataFrame, keys: Sequence[str] = (), prefix: str = FEATURE_PREFIX
) -> DataFrame:
    """Select the key columns and the feature columns."""
    return df.select(*keys, *feature_columns(df, prefix))


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns, in that order."""
    selected_df = df if keep is None else df.select(*keep)
    return selected_df.drop(*drop).withColumnsRenamed(dict(rename or {}))


def add_constant_columns(df: DataFrame, **constants: str | None) -> DataFrame:
    """Add constant string columns, such as the name of a label definition or a model."""
    return df.withColumns(
        {name: F.lit(value).cast(TEXT) for name, value in constants.items()}
    )

"""Parse typed values from raw strings. Unparseable values become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, NumericType

# Accepted formats. Spark's casts also accept 'NaN', '1d' or '2024-1', which are invalid here.
NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
DATE_PATTERN = r"\A *(?!0000)\d{4}-\d{2}-\d{2} *\z"

# The year and month components of a credit history age such as '13 Years and 5 Months'.
HISTORY_YEARS_PATTERN = r"(\d+)\s+Years"
HISTORY_MONTHS_PATTERN = r"(\d+)\s+Months"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    """Null out non-matching values before a cast to avoid the cost of an exception for each."""
    return F.when(text.rlike(pattern), text)


def to_number(text: Column) -> Column:
    """Parse a number with optional sign, fraction, exponent and surrounding spaces as a double."""
    # Modulo infinity preserves finite values and turns overflow into NaN without parsing twice.
    return F.nanvl(
        _null_unless_matches(text, NUMBER_PATTERN).try_cast("double") % math.inf,
        F.lit(None),
    )


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return _null_unless_matches(text, INTEGER_PATTERN).try_cast("bigint")


def to_day(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _null_unless_matches(text, DATE_PATTERN).try_cast("date")


def parse(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``. Integer types truncate the fraction, so '10.0' becomes 10."""
    if isinstance(data_type, DateType):
        return to_day(text)
    if isinstance(data_type, DecimalType):
        return _null_unless_matches(text, NUMBER_PATTERN).try_cast(data_type)
    if isinstance(data_type, LongType):
        return F.coalesce(parse_integer(text), to_number(text).try_cast(data_type))
    if isinstance(data_type, NumericType):
        return to_number(text).try_cast(data_type)
    return text.try_cast(data_type)


def without_suffix(text: Column, suffix: str = "_") -> Column:
    """Remove one trailing occurrence of ``suffix``, if present."""
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)


def history_years(text: Column) -> Column:
    """Parse an age such as '13 Years and 6 Months' as 13.5; null if either part is missing."""
    years, months = (
        F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast("double")
        for pattern in (HISTORY_YEARS_PATTERN, HISTORY_MONTHS_PATTERN)
    )
    return years + months / 12

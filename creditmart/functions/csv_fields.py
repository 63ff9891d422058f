"""Strict parsing of a single CSV line.

Spark's CSV reader silently repairs stray quotes and pads short lines. Malformed lines must be
rejected individually instead, so this module validates each line's quoting with a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers keep matching linear and non-recursive regardless of field length.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is invalid."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"),
        F.transform(raw_fields, _unquote),
    )

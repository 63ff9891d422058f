"""Parse CSV exports of loan statements. Input is one row per line: ``file_name``, ``line_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditmart.functions import text
from creditmart.functions.csv_fields import split_fields
from creditmart.functions.wide import exclude_from_whole_stage_codegen
from creditmart.schemas import LOANS

SKIPPED = "skipped"
REJECTED = "rejected"
ACCEPTED = "accepted"

# Bit flags for the types a string can be parsed as, from narrowest to widest.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def split_lines(lines: DataFrame, schema: StructType = LOANS) -> DataFrame:
    """Split each line into string columns and add a ``status``. Empty fields become null.

    Empty lines and headers are skipped anywhere in the file. Lines with malformed quoting or the
    wrong field count are rejected. Parsing costs far more than shuffling, so lines are rebalanced
    across partitions first, which also parallelises parsing of a single large compressed file.
    """
    line = F.col("line_text")
    status = (
        F.when(line.isin("", ",".join(schema.names)), SKIPPED)
        .when(F.size("_fields") == len(schema), ACCEPTED)
        .otherwise(REJECTED)
    )
    values = {
        name: F.expr(f"nullif(get(_fields, {i}), '')")
        for i, name in enumerate(schema.names)
    }
    split_df = lines.hint("rebalance").withColumn("_fields", split_fields(line))
    return split_df.withColumns({"status": status, **values}).drop("_fields")


def parse_lines(lines: DataFrame, schema: StructType = LOANS) -> DataFrame:
    """Split the lines and cast their fields to ``schema``. Unparseable values become null."""
    casts = {
        field.name: text.parse(F.col(field.name), field.dataType) for field in schema
    }
    status = exclude_from_whole_stage_codegen(F.col("status"))
    return split_lines(lines, schema).withColumns(casts | {"status": status})


def select_accepted_rows(parsed: DataFrame, schema: StructType = LOANS) -> DataFrame:
    """Return the accepted lines as typed rows."""
    return parsed.filter(F.col("status") == ACCEPTED).select(*schema.names)


def rejected_lines(parsed: DataFrame, schema: StructType = LOANS) -> DataFrame:
    """Return the malformed lines in their raw form."""
    return parsed.filter(F.col("status") == REJECTED).drop("status", *schema.names)


def count_lines_by_status(parsed: DataFrame) -> DataFrame:
    """Count skipped, rejected and accepted lines per file, plus accepted lines with a null date."""
    status = F.col("status")
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(status == SKIPPED).alias("n_skipped"),
        F.count_if(status == REJECTED).alias("n_rejected"),
        F.count_if(status == ACCEPTED).alias("n_landed"),
        F.count_if((status == ACCEPTED) & F.col("snapshot_date").isNull()).alias(
            "n_undated"
        ),
    )


def _compatible_type_mask(value: Column) -> Column:
    def get_type_bit(type_name: str, parsed: Column) -> Column:
        return F.when(parsed.isNotNull(), _TYPE_BITS[type_name]).otherwise(0)

    integer_value = text.parse_integer(value)
    # Fast path: most values are short integers, which fit every numeric type and need no cast.
    numeric_mask = _TYPE_BITS["int"] + _TYPE_BITS["bigint"] + _TYPE_BITS["double"]
    return (
        F.when(value.isNull(), None)
        .when(
            (F.octet_length(value) < 10) & value.rlike(text.INTEGER_PATTERN),
            numeric_mask,
        )
        .when(
            ~value.rlike(text.NUMBER_PATTERN), get_type_bit("date", text.to_day(value))
        )
        .otherwise(
            get_type_bit("int", integer_value.try_cast("int"))
            + get_type_bit("bigint", integer_value)
            + get_type_bit("double", text.to_number(value))
        )
    )


def infer_column_types(lines: DataFrame, schema: StructType = LOANS) -> DataFrame:
    """Infer the narrowest type per file and column, and check it against the declared type."""
    is_accepted = F.col("status") == ACCEPTED
    # Filtering on status would split every line twice, so null out non-accepted lines instead.
    type_masks = split_lines(lines, schema).select(
        "file_name",
        exclude_from_whole_stage_codegen(is_accepted).alias("accepted"),
        *[
            F.when(is_accepted, _compatible_type_mask(F.col(name))).alias(name)
            for name in schema.names
        ],
    )
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(field.name).alias("n_values"),
            F.bit_and(field.name).alias("types"),
            F.lit(field.dataType.simpleString()).alias("declared_type"),
        )
        for field in schema
    ]
    narrowest = F.coalesce(
        *[
            F.when(F.col("types").bitwiseAND(bit) > 0, name)
            for name, bit in _TYPE_BITS.items()
        ],
        F.lit("string"),
    )
    inferred = F.col("inferred_type")
    declared = F.col("declared_type")
    is_compatible = (
        (F.col("n_values") == 0)
        | (inferred == declared)
        | (declared == "string")
        | ((declared == "double") & inferred.isin("int", "bigint"))
    )
    return (
        type_masks.groupBy("file_name")
        .agg(
            F.bool_or("accepted").alias("has_rows"),
            F.array(*column_stats).alias("columns"),
        )
        .filter("has_rows")
        .select("file_name", F.inline("columns"))
        .select(
            "file_name",
            "column_name",
            "n_values",
            narrowest.alias("inferred_type"),
            declared,
        )
        .withColumn("fits", is_compatible)
    )

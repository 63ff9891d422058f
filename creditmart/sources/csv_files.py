"""Read and write CSV files with headers for exchange with external systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditmart.operators.cleaning import conform_to_schema
from creditmart.schemas import DOUBLE, INT, TEXT, build_schema

# Quotes inside quoted fields are escaped by doubling, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark truncates timestamps to milliseconds by default, which could reorder corrections.
WRITE_OPTIONS = CSV_OPTIONS | {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with headers.

    Empty fields, quoted or not, and values that cannot be parsed become null. Columns in ``schema``
    are matched by name, ignoring order and case; extra columns are kept as strings. Without a
    schema, types are inferred, which scans the data twice. ``multiline`` allows line breaks in
    quoted fields but makes the files non-splittable.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    # Exports often format integers as '10.0', so read them as doubles and cast afterwards.
    read_types = {
        f.name.lower(): DOUBLE if f.dataType == INT else f.dataType for f in schema
    }
    file_column_types = {
        name: read_types.get(name.lower(), TEXT) for name in reader.csv(path).columns
    }
    df = reader.csv(path, schema=build_schema(**file_column_types), enforceSchema=False)
    return conform_to_schema(df, schema, path)


def write_csv(df: DataFrame, output_dir: str, name: str) -> str:
    """Overwrite ``<output_dir>/<name>.csv`` with part files that have headers; return its path."""
    path = f"{output_dir}/{name}.csv"
    df.write.options(**WRITE_OPTIONS).csv(path, mode="overwrite")
    return path


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read unparsed lines as ``file_name`` and ``line_text``, in batch or streaming mode."""
    lines = (spark.readStream if stream else spark.read).text(path)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
    )

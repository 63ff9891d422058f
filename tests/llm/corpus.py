"""Small test corpora. All texts, IDs and addresses here are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.session import create_small_df
from tests.support import assert_same_rows

TABLES = ("documents", "benchmark", "labels", "pages")

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row size score shard slot count copies version _route _bits odd.name".split()
)

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def generate_text(seed: int, n_words: int, vocabulary: int = 50_000) -> str:
    """Generate random text that is unlikely to share word sequences with that of other seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def words_of(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


VERY_LONG_TEXT = generate_text(0, 60_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " one ",
    "Étage étage\u00a0deux\u2003trois 東京 🙂 e\u0301",
    "12 + 34 = 46",
    "again " * 300,
    "x" * 20_000,
    "a\x00b <|endoftext|> it's",
    VERY_LONG_TEXT,
]

# The edge-case texts, a duplicate row, an ID with two texts, and null and negative IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, generate_text(20, 30))] * 2,
    (21, generate_text(21, 30)),
    (21, generate_text(22, 40)),
    (None, generate_text(23, 30)),
    (None, None),
    (-(2**63), generate_text(24, 30)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition documents DataFrame that includes the conflicting columns."""
    schema = ", ".join(["doc_id bigint", "text string", *extra_columns])
    return with_conflicting_columns(create_small_df(spark, rows, schema).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that test how operators handle name collisions and quoting."""
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that ``result`` has the same column names and rows as the DuckDB query."""
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())

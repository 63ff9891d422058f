"""DataFrame helpers shared by the corpus operators.

Operators work on narrow rows and join the text back afterwards, on a key made of the id and a
content hash. This key distinguishes rows even when ids are null or duplicated.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.functions.sql_text import quoted
from creditmart.operators.joins import split_by_bloom_filter, skew_join
from creditmart.scratch import checkpoint, new_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` with nulls replaced by empty strings."""
    return documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def document_key(*extra_cols: Column) -> Column:
    """Build a document's join ``key``: a struct of ``doc_id`` and a content hash, ``version``."""
    version = F.xxhash64(text_or_empty(), *extra_cols).alias("version")
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), version).alias(
        "key"
    )


def row_key(documents: DataFrame) -> Column:
    """Build a join ``key`` shared only by rows that are equal in every column."""
    other_cols = map(quoted, documents.drop("text").columns)
    return document_key(F.isnull("text"), F.to_json(F.struct(*other_cols)))


def task_count(spark: SparkSession, total_size: int | None, max_per_task: int) -> int:
    """Return the shuffle partition count, raised if a task would exceed ``max_per_task``."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil((total_size or 0) / max_per_task))


def write_large_rows(df: DataFrame, path: str) -> None:
    """Write a new Parquet directory, keeping row groups small even for multi-megabyte rows."""
    options = {
        "parquet.block.size": str(16 * 2**20),
        "parquet.page.size.row.check.min": "1",
    }
    df.write.options(**options).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise large rows as shared scratch Parquet, for lineage truncation and column pruning."""
    path = new_scratch_path(df.sparkSession, label)
    write_large_rows(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bottom_k_sample(df: DataFrame, row_hash: Column, k: int) -> DataFrame:
    """Sample up to ``k`` rows with the lowest ``row_hash``, a 64-bit hash unique to each row.

    Rows are first filtered with a cutoff well above the expected k-th hash. A plain top-k would
    collect ``k`` rows from every partition into one task.
    """
    df = checkpoint(df)
    fraction = min((2 * k + 100) / max(df.count(), 1), 1)
    return (
        df.filter(row_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(row_hash)
        .limit(k)
    )


def filter_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the documents whose ``document_key`` is in the materialised ``keys``."""
    candidates, _ = split_by_bloom_filter(_keyed(documents), keys, ["key"])
    return skew_join(candidates, keys.select("key"), ["key"], "left_semi").select(
        "row.*"
    )


def exclude_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose ``document_key`` is in the materialised ``keys``."""
    candidates, unmatched = split_by_bloom_filter(_keyed(documents), keys, ["key"])
    false_positives = skew_join(candidates, keys.select("key"), ["key"], "left_anti")
    return unmatched.unionByName(false_positives).select("row.*")


def deduplicate_by_group(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one row per group, plus all ungrouped rows.

    The materialised ``members`` has a ``document_key``, its ``group`` and a ``stays`` flag marking
    the keys to keep. Ties between eligible rows are broken by a hash of their content.
    """
    keep_keys = members.filter("stays").select("key", "group").distinct()
    candidates = skew_join(
        split_by_bloom_filter(_keyed(documents), keep_keys, ["key"])[0],
        keep_keys,
        ["key"],
    )
    deduped = candidates.groupBy("group").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return exclude_by_keys(documents, members).union(deduped.select("row.*"))


def attach_rows(decisions: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each decision to its document on ``row_key``, adding it as the struct ``row``."""
    keyed_docs = documents.select(row_key(documents), F.struct("*").alias("row"))
    return decisions.join(keyed_docs.dropDuplicates(["key"]), "key")


def _keyed(documents: DataFrame) -> DataFrame:
    """Wrap each row in a struct alongside its key to avoid column name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))

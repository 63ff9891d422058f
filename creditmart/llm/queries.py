"""Queries that run each corpus operator on a full input table with standard parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    language_model,
    main_text,
    mixing,
    quality,
    sharding,
)
from creditmart.llm.token_store import TokenStore
from creditmart.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_REPEATS = 2


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def token_ids(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store and return each document's offset, length and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_table(spark, sf_dir, "documents"),
        tokenizer_path,
        END_ID,
        word_by_word=True,
    )
    return store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents that contain at least 80% of a benchmark item's five-word shingles."""
    documents, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, items)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_join.cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's primary language using profiles fitted on an 80% training split."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(0, 5)
    profiles = language_id.fit_language_profiles(documents.filter(~held_out))
    return language_id.detect_languages(documents, profiles).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a bigram model and a unigram baseline trained on a 90% split."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(0, 10)
    model = language_model.train_language_model(documents.filter(~held_out))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.words.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts."""
    return sharding.assign_shards(
        read_table(spark, sf_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    extracted = main_text.extract_main_text(
        pages, main_text.fit_block_classifier(pages)
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(1, 3)
    model = quality.fit_quality_model(documents, labels.filter(~held_out))
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's word allocation for a data mix with a budget of 150% of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    weights = mixing.round_robin_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weights, MIX_BUDGET_SHARE, MIX_MAX_REPEATS)

"""Build a sharded training mix from a raw corpus: filter, deduplicate, decontaminate, mix, shard.

Each stage consumes the full output of the previous one. Stages accept nulls in any column,
duplicate rows and empty input, and pass extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession

from creditmart.llm import decontamination, jaccard_join, mixing, quality, sharding
from creditmart.llm.frames import stored
from creditmart.llm.queries import (
    MIX_BUDGET_SHARE,
    MIX_MAX_REPEATS,
    SHARDS,
    SOURCE_WEIGHTS,
    read_table,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels in ``sf_dir``, if there are any."""
    train_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.drop_low_quality(docs, quality.fit_quality_model(train_docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all rows with no words or id."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item from ``sf_dir``. Rows with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Rows with no words are dropped."""
    weights = mixing.round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, MIX_BUDGET_SHARE, MIX_MAX_REPEATS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` to every row, including upsampled duplicates."""
    return sharding.with_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

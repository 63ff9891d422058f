"""Document quality classifier: gradient-boosted trees trained on document statistics.

Spark extracts features from a bounded sample of labelled documents, and the trees are fitted on
that sample. The model is a few small arrays serialized in the task closure, so scoring a corpus
takes a single scan with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.llm.batches import SMALL_CHUNK_BYTES, Batches, chunks
from creditmart.llm.document_stats import STATISTICS, document_statistics
from creditmart.llm.flat_trees import FlatTrees, TreeSettings, fit_trees
from creditmart.llm.frames import select_id_and_text, bottom_k_sample
from creditmart.operators.joins import skew_join

QUALITY_THRESHOLD = 0.5


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    settings: TreeSettings = TreeSettings(),
    seed: int = 0,
) -> FlatTrees:
    """Train a classifier that predicts the binary ``quality`` label from text features only.

    ``labels`` is joined on ``doc_id``. At most ``max_rows`` labelled documents are sampled, using
    a seeded hash of the id.

    Null, unmatched and conflicting labels are ignored. Duplicate ids in either table count once.
    If there are no labels, the model scores every text 0.5.
    """
    texts = select_id_and_text(documents)
    consistent_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = skew_join(
        consistent_labels, texts.select("doc_id").distinct(), ["doc_id"]
    )
    sample = bottom_k_sample(
        matched_labels, F.xxhash64(F.lit(seed), "doc_id"), max_rows
    )

    def extract_features(batches: Batches) -> Batches:
        for chunk in chunks(batches, SMALL_CHUNK_BYTES):
            statistics = pa.array(list(document_statistics(chunk["text"])))
            yield chunk.select(["doc_id", "label"]).append_column(
                "statistics", statistics
            )

    examples = (
        texts.join(F.broadcast(sample), "doc_id")
        .mapInArrow(
            extract_features, "doc_id bigint, label double, statistics array<float>"
        )
        .groupBy("doc_id", "label")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return fit_trees(
        features.reshape(-1, len(STATISTICS)), examples["label"].to_numpy(), settings
    )


def quality_score(model: FlatTrees, text: Column) -> Column:
    """Return the probability that the full text is high quality. Null text is treated as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})], SMALL_CHUNK_BYTES)
        scores = [
            model.probabilities(document_statistics(chunk["text"]))
            for chunk in text_chunks
        ]
        return pa.array(np.concatenate([[], *scores]))

    return score(text)


def score_quality(documents: DataFrame, model: FlatTrees) -> DataFrame:
    """Return ``doc_id``, ``score`` and the ``predicted`` label for every row, including null ids."""
    scored = documents.select(
        "doc_id", quality_score(model, F.col("text")).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(documents: DataFrame, model: FlatTrees) -> DataFrame:
    """Filter to the rows for which ``score_quality`` predicts 1, preserving all columns."""
    return documents.filter(quality_score(model, F.col("text")) >= QUALITY_THRESHOLD)

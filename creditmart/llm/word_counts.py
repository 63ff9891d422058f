"""Exact corpus token counts and unigram scoring of documents.

A text is tokenized into its words, with ASCII letters lowercased, plus one end-of-text token.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.batches import (
    Batches,
    Words,
    lengths_to_offsets,
    chunks,
    segment_sums,
)
from creditmart.llm.frames import document_key, stored
from creditmart.operators.joins import skew_join

# Additive smoothing constant, applied to both known and unknown tokens.
PSEUDO_COUNT = 0.1

# Words are never empty, so the empty string can safely represent the end-of-text token.
_END_TOKEN = pa.array([b""], pa.large_binary())
_MAX_BUFFERED_COUNTS = 500_000
_BROADCAST_WORD_BYTES = 64


def tokenize(texts: pa.Array) -> Words:
    """Split texts into tokens, appending an end-of-text token at each text's end offset."""
    words = Words.split(texts, lower=True)
    return replace(
        words,
        starts=np.insert(words.starts, words.bounds[1:], words.byte_bounds[1:]),
        bounds=lengths_to_offsets(words.counts + 1),
        codes=np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
        vocabulary=pa.concat_arrays([words.vocabulary, _END_TOKEN]),
    )


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` of counts ``n`` per ``token``, with the total and distinct token counts."""

    table: DataFrame
    total: int
    distinct: int

    @property
    def smoothed_total(self) -> float:
        """The total token count plus pseudo-counts for the vocabulary and one unknown token."""
        return self.total + PSEUDO_COUNT * (self.distinct + 1)


def count_words(documents: DataFrame) -> WordCounts:
    """Count tokens across all rows, including duplicates. Null text yields only the end token."""

    def merge_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(buffer).group_by("token", use_threads=False)
        return (
            groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).to_batches()
        )

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for chunk in chunks(batches):
            tokens = tokenize(chunk["text"])
            vocabulary = tokens.vocabulary.cast(pa.binary())
            buffer.append(
                pa.record_batch({"token": vocabulary, "n": np.bincount(tokens.codes)})
            )
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "token binary, n bigint"
    )
    table = stored(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n")), "word-counts"
    )
    return WordCounts(table, *table.agg(F.zeroifnull(F.sum("n")), F.count("*")).first())


def unigram_scores(
    documents: DataFrame, counts: WordCounts, broadcast_words: int = 250_000
) -> DataFrame:
    """Return ``key``, ``n_tokens``, ``n_known`` and the log10 probability ``base_score`` per row.

    Up to ``broadcast_words`` frequent short tokens are broadcast for a map-side lookup. The rest
    are joined to the count table, so counts are exact at any scale and hot keys are not shuffled.
    """
    top_tokens = _most_frequent(counts, broadcast_words).toArrow()
    top_tokens_bc = documents.sparkSession.sparkContext.broadcast(top_tokens)

    # Score every token as unknown, then add each known token's log-probability gain over that.
    def score_frequent_tokens(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            tokens = tokenize(chunk["text"])
            indices = pc.index_in(tokens.vocabulary, top_tokens_bc.value["token"])
            n = top_tokens_bc.value["n"].take(indices).fill_null(0).to_numpy()
            is_known = (n > 0)[tokens.codes]
            gains = np.log10(1 + n / PSEUDO_COUNT)[tokens.codes]
            n_known = segment_sums(is_known, tokens.bounds)
            unmatched = tokens.vocabulary.take(tokens.codes[~is_known]).cast(
                pa.binary()
            )
            columns = {
                "key": chunk["key"],
                "n_tokens": tokens.counts,
                "n_known": n_known,
                "gain": segment_sums(gains, tokens.bounds, float),
                "others": pa.ListArray.from_arrays(
                    lengths_to_offsets(tokens.counts - n_known), unmatched
                ),
            }
            yield pa.record_batch(columns)

    schema = (
        "key struct<doc_id bigint, version bigint>, n_tokens bigint, n_known bigint, "
        "gain double, others array<binary>"
    )
    texts = documents.select(document_key(), "text")
    frequent_scores = stored(
        texts.mapInArrow(score_frequent_tokens, schema), "unigram-scores"
    )
    deduplicated_df = frequent_scores.select("key", "others").dropDuplicates(["key"])
    unmatched_df = deduplicated_df.select("key", F.explode("others").alias("token"))
    rare_scores = (
        skew_join(unmatched_df, counts.table, ["token"])
        .groupBy("key")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("n") / PSEUDO_COUNT)).alias("rare_gain"),
        )
    )
    unknown_score = F.col("n_tokens") * math.log10(PSEUDO_COUNT / counts.smoothed_total)
    return skew_join(frequent_scores, rare_scores, ["key"], "left").select(
        "key",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        (unknown_score + F.col("gain") + F.zeroifnull("rare_gain")).alias("base_score"),
    )


def _most_frequent(counts: WordCounts, max_tokens: int) -> DataFrame:
    """Return up to ``max_tokens`` short tokens, using the lowest power-of-two count cutoff."""
    short_df = counts.table.filter(F.length("token") <= _BROADCAST_WORD_BYTES)
    log_count = F.log2("n")
    running_total = 0
    # Safe to collect: one row per power of two.
    for bucket, size in sorted(
        short_df.groupBy(F.floor(log_count)).count().collect(), reverse=True
    ):
        if (running_total := running_total + size) > max_tokens:
            return short_df.filter(log_count >= bucket + 1)
    return short_df

"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

All training n-grams are counted by hash, without pruning. Each task pre-aggregates its counts,
which are then hash-partitioned across the filter's shards. Shard size is bounded, so the number of
shards grows with the corpus.

Scoring broadcasts the filter and scans the texts. If the filter exceeds the broadcast limit, it
stays in its table and each chunk's distinct lookup keys are shuffled to the shards instead. Both
strategies give the same result.

Token probabilities interpolate relative frequencies from the longest context down to a smoothed
unigram. More frequent contexts get more weight.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.batches import (
    SMALL_CHUNK_BYTES,
    Batches,
    sum_by_key,
    lengths_to_offsets,
    chunks,
    concat_ranges,
    iter_runs,
    segment_sums,
    window_hashes,
)
from creditmart.llm.frames import document_key, stored
from creditmart.llm.frequency_filter import build_filter, probe_levels, typical_counts
from creditmart.llm.word_counts import (
    PSEUDO_COUNT,
    WordCounts,
    count_words,
    tokenize,
    unigram_scores,
)
from creditmart.operators.joins import skew_join, union_tables

MAX_BROADCAST_BYTES = 256 * 2**20

_NGRAMS_PER_SHARD = 4_000_000
_MIN_SHARDS = 16
# A context with count c reserves 4 * c ** 0.75 pseudo-counts for unseen continuations.
_RESERVE_FACTOR, _RESERVE_POWER = 4.0, 0.75

_KEY_TYPE = "struct<doc_id bigint, version bigint>"
_SCORE_SCHEMA = f"key {_KEY_TYPE}, score double"
_PROBE_TYPE = pa.struct({"shard": pa.int64(), "keys": pa.binary()})


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model. ``filters`` holds the ``bits`` of each non-empty ``shard``."""

    order: int
    words: WordCounts
    shards: int
    filters: DataFrame
    filter_bytes: int


def train_language_model(documents: DataFrame, order: int = 2) -> NgramModel:
    """Train a model by counting n-grams of up to ``order`` tokens, including in duplicate rows.

    Null texts are treated as empty. Empty input gives a model with an empty vocabulary.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    word_counts = count_words(documents)
    n_shards = max(
        math.ceil(word_counts.total * order / _NGRAMS_PER_SHARD), _MIN_SHARDS
    )

    def count_ngrams(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            ngrams, lengths = _hash_ngrams(chunk["text"], order, n_shards)
            unique_ngrams, counts = np.unique(
                ngrams[_valid_ngram_mask(lengths, order)], return_counts=True
            )
            counts = counts.astype(np.uint32)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": shard,
                        "keys": keys.tobytes(),
                        "counts": counts[shard_slice].tobytes(),
                    }
                    for shard, keys, shard_slice in _split_by_shard(unique_ngrams)
                ]
            )

    def build_shard(batches: Batches) -> Batches:
        keys = counts = np.empty(0, np.uint32)
        for batch in batches:
            shard = batch["shard"][:1]
            keys, counts = sum_by_key(
                _append_packed(keys, batch["keys"]),
                _append_packed(counts, batch["counts"]),
            )
        if len(keys):
            yield pa.record_batch(
                {"shard": shard, "bits": [build_filter(keys, counts)]}
            )

    partial_counts = documents.select("text").mapInArrow(
        count_ngrams, "shard bigint, keys binary, counts binary"
    )
    partitioned = partial_counts.repartitionById(n_shards, F.col("shard").cast("int"))
    filters = stored(
        partitioned.mapInArrow(build_shard, "shard bigint, bits binary"),
        "frequency-filter",
    )
    filter_bytes = filters.agg(F.zeroifnull(F.sum(F.length("bits")))).first()[0]
    return NgramModel(order, word_counts, n_shards, filters, filter_bytes)


def score_documents(
    documents: DataFrame,
    model: NgramModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute each full text's log10 probability under the model and an exact unigram baseline.

    Returns one row per input row with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``base_score`` (unigram baseline) and ``score`` (n-gram model). Words are split on
    ASCII whitespace, with A-Z lowercased. Every text gets one end token, which is the only token of
    a null or empty text. Ids may be null or duplicated. Empty input gives empty output.
    """
    texts = documents.select(document_key(), "text")
    if model.filter_bytes <= max_broadcast_bytes:
        scores = _score_with_broadcast(texts, model)
    else:
        scores = _score_with_shuffle(texts, model)
    deduplicated_scores = scores.groupBy("key").agg(F.max("score").alias("score"))
    joined = skew_join(
        unigram_scores(documents, model.words), deduplicated_scores, ["key"]
    )
    return joined.select("key.doc_id", "n_tokens", "n_known", "base_score", "score")


def _score_with_broadcast(texts: DataFrame, model: NgramModel) -> DataFrame:
    order = model.order
    n_shards = model.shards
    smoothed_total = model.words.smoothed_total
    sc = texts.sparkSession.sparkContext
    broadcast_filters = {
        shard: sc.broadcast(bits) for shard, bits in model.filters.toLocalIterator()
    }

    def score_partition(batches: Batches) -> Batches:
        for chunk in chunks(batches, SMALL_CHUNK_BYTES):
            ngrams, lengths = _hash_ngrams(chunk["text"], order, n_shards)
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            levels = np.zeros(len(unique_ngrams), np.uint8)
            for shard, keys, shard_slice in _split_by_shard(unique_ngrams):
                if shard in broadcast_filters:
                    levels[shard_slice] = probe_levels(
                        broadcast_filters[shard].value, keys
                    )
            scores = _log_probabilities(levels[inverse], lengths, smoothed_total)
            yield pa.record_batch({"key": chunk["key"], "score": scores})

    return texts.mapInArrow(score_partition, _SCORE_SCHEMA)


def _score_with_shuffle(texts: DataFrame, model: NgramModel) -> DataFrame:
    order = model.order
    n_shards = model.shards
    smoothed_total = model.words.smoothed_total

    def build_probes(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            ngrams, lengths = _hash_ngrams(chunk["text"], order, n_shards)
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            probes = [
                {"shard": shard, "keys": keys.tobytes()}
                for shard, keys, _ in _split_by_shard(unique_ngrams)
            ]
            columns = {
                "chunk": [uuid.uuid4().bytes],
                "texts": pa.ListArray.from_arrays([0, len(chunk)], chunk["key"]),
                "lengths": [lengths],
                "places": [inverse.astype(np.uint32).tobytes()],
                "probes": pa.array([probes], pa.list_(_PROBE_TYPE)),
            }
            yield pa.record_batch(columns)

    def probe_shard(batches: Batches) -> Batches:
        bits = build_filter(np.empty(0, np.uint32), np.empty(0, np.uint32))
        for batch in batches:
            bits = batch["bits"][0].as_py() or bits
            probes = batch.select(["chunk", "shard", "keys"]).drop_null()
            key_arrays = (
                np.frombuffer(packed, np.uint32)
                for packed in probes["keys"].to_pylist()
            )
            levels = pa.array(
                [probe_levels(bits, keys).tobytes() for keys in key_arrays], pa.binary()
            )
            yield probes.drop_columns("keys").append_column("levels", levels)

    def score_partition(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in batch.to_struct_array():
                levels = np.frombuffer(b"".join(chunk["levels"].as_py()), np.uint8)
                inverse = np.frombuffer(chunk["places"].as_py(), np.uint32).reshape(
                    order, -1
                )
                lengths = chunk["lengths"].values.to_numpy()
                scores = _log_probabilities(levels[inverse], lengths, smoothed_total)
                yield pa.record_batch({"key": chunk["texts"].values, "score": scores})

    # Materialize the chunks so probes and their results share chunk ids even if a task is retried.
    schema = (
        f"chunk binary, texts array<{_KEY_TYPE}>, lengths array<bigint>, places binary, "
        "probes array<struct<shard bigint, keys binary>>"
    )
    prepared = stored(texts.mapInArrow(build_probes, schema), "probes")
    probe_results = (
        union_tables([model.filters, prepared.select("chunk", F.inline("probes"))])
        .repartitionById(n_shards, F.col("shard").cast("int"))
        .sortWithinPartitions(F.isnull("bits"))
        .mapInArrow(probe_shard, "chunk binary, shard bigint, levels binary")
        .groupBy("chunk")
        .agg(
            F.sort_array(F.collect_list(F.struct("shard", "levels")))["levels"].alias(
                "levels"
            )
        )
    )
    return (
        prepared.drop("probes")
        .join(probe_results, "chunk")
        .mapInArrow(score_partition, _SCORE_SCHEMA)
    )


def _hash_ngrams(
    texts: pa.Array, order: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the n-grams ending at each token (one row per n) and token counts per text.

    Each hash holds the shard id in its upper 32 bits and the key in its lower 32 bits. The end
    token also serves as the start token of each text.
    """
    tokens = tokenize(texts)
    hashes = tokens.hashes()
    padded = np.append(np.repeat(hashes[-1], order - 1), hashes)
    ngrams = np.stack(
        [window_hashes(padded[order - n :], n) for n in range(1, order + 1)]
    )
    return (ngrams >> 32) * n_shards >> 32 << 32 | ngrams & 0xFFFFFFFF, tokens.counts


def _valid_ngram_mask(lengths: np.ndarray, order: int) -> np.ndarray:
    """Return a mask of n-grams that start no earlier than the end token preceding their text."""
    return concat_ranges(np.ones_like(lengths), lengths) >= np.arange(order)[:, None]


def _split_by_shard(
    sorted_hashes: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, slice]]:
    for shard, shard_slice in iter_runs(sorted_hashes >> 32):
        yield shard, sorted_hashes[shard_slice].astype(np.uint32), shard_slice


def _append_packed(values: np.ndarray, packed: pa.Array) -> np.ndarray:
    return np.append(values, np.frombuffer(b"".join(packed.to_pylist()), np.uint32))


def _log_probabilities(
    levels: np.ndarray, lengths: np.ndarray, smoothed_total: float
) -> np.ndarray:
    """Compute each text's log10 probability from its quantized n-gram counts (``levels``)."""
    counts = typical_counts(levels[0])
    probabilities = np.minimum((counts + PSEUDO_COUNT) / smoothed_total, 1)
    for ngram_levels, is_valid in zip(
        levels[1:], _valid_ngram_mask(lengths, len(levels))[1:]
    ):
        context_counts = np.roll(counts, 1) * is_valid
        # An n-gram cannot be more frequent than its prefix or suffix. Capping its count also
        # removes most Bloom filter false positives.
        counts = np.minimum(
            typical_counts(ngram_levels), np.minimum(counts, context_counts)
        )
        backoff_mass = _RESERVE_FACTOR * np.maximum(context_counts, 1) ** _RESERVE_POWER
        probabilities = (counts + backoff_mass * probabilities) / (
            context_counts + backoff_mass
        )
    return segment_sums(np.log10(probabilities), lengths_to_offsets(lengths), float)

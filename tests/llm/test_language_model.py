"""Tests for the log-frequency Bloom filter and for n-gram scores against an in-memory reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from creditmart.llm import frequency_filter, queries, queries_sql
from creditmart.llm.language_model import score_documents, train_language_model
from creditmart.llm.word_counts import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, to_multiset

TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *[(100 + i, generate_text(i, 80, vocabulary=12)) for i in range(40)],
]
SCORING_ROWS = [
    *EDGE_CASE_ROWS,
    *[(200 + i, generate_text(i, 80, vocabulary=14)) for i in range(50, 60)],
]


@pytest.fixture(scope="module")
def trigrams(spark):
    return train_language_model(documents(spark, TRAINING_ROWS), order=3)


@pytest.fixture(scope="module")
def scores(spark, trigrams):
    return score_documents(documents(spark, SCORING_ROWS), trigrams).collect()


def extract_ngrams(text: str | None) -> list[list[tuple]]:
    """Return the n-grams of order 1 to 3 ending at each token."""
    tokens = ["", *words_of(text), ""]
    return [
        [tuple(tokens[i - context_len : i + 1]) for context_len in range(min(i, 2) + 1)]
        for i in range(1, len(tokens))
    ]


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(8)
    keys = rng.choice(2**32, 60_000, replace=False).astype(np.uint32)
    counts = np.append(np.minimum(rng.zipf(1.8, 40_000), 10**12), np.zeros(20_000, int))
    bits = frequency_filter.build_filter(keys[:40_000], counts[:40_000])
    errors = frequency_filter.probe_levels(bits, keys) - frequency_filter.quantise(
        counts
    )
    assert errors.min() == 0 and np.mean(errors > 0) < 0.01
    assert list(frequency_filter.typical_counts(np.arange(4))) == [0, 1, 2.5, 5.5]


def test_scores_match_reference_model_with_quantised_counts(scores):
    counts = Counter(
        ngram
        for _, text in TRAINING_ROWS
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def get_quantised_count(ngram: tuple) -> float:
        return counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2

    def log_probability(ngrams: list[tuple]) -> float:
        probability = (get_quantised_count(ngrams[0]) + 0.1) / total
        for ngram in ngrams[1:]:
            if context_count := get_quantised_count(ngram[:-1]):
                smoothing = 4 * context_count**0.75
                probability = (get_quantised_count(ngram) + smoothing * probability) / (
                    context_count + smoothing
                )
        return math.log10(probability)

    actual = {(row.doc_id, row.n_tokens): row.score for row in scores}
    assert to_multiset([row.doc_id] for row in scores) == to_multiset(
        row[:1] for row in SCORING_ROWS
    )
    for doc_id, text in SCORING_ROWS:
        expected = sum(map(log_probability, extract_ngrams(text)))
        assert actual[doc_id, len(words_of(text)) + 1] == pytest.approx(
            expected, rel=0.02
        )


def test_scores_are_unchanged_when_filter_exceeds_broadcast_limit(
    spark, trigrams, scores
):
    non_broadcast_df = score_documents(
        documents(spark, SCORING_ROWS), trigrams, max_broadcast_bytes=0
    )
    assert_same_rows(non_broadcast_df, scores)


def test_words_outside_broadcast_vocabulary_use_exact_counts(spark, trigrams, scores):
    joined_df = unigram_scores(
        documents(spark, SCORING_ROWS), trigrams.words, broadcast_words=5
    )
    assert_same_rows(
        joined_df.select("key.doc_id", *joined_df.columns[1:]),
        [row[:4] for row in scores],
    )


def test_empty_model_treats_all_tokens_as_unknown(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_documents(documents(spark, []), model).collect() == []


def test_language_model_query_fits_on_training_split_only(
    spark, corpus_dir, corpus_rows, duck
):
    training_ids = [doc_id for doc_id in corpus_rows if zlib.crc32(b"%d" % doc_id) % 10]
    duck.register("training_ids", pa.table({"doc_id": training_ids}))
    result_df = queries.language_model_scores(spark, corpus_dir)
    assert_matches_sql(
        result_df.drop("held_out", "score"), queries_sql.UNIGRAM_SCORES, duck
    )
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows if not row.held_out) == sorted(
        training_ids
    )
    assert all(-math.inf < row.score < 0 for row in rows)
    assert all(
        row.score > row.base_score
        for row in rows
        if not row.held_out and row.n_tokens > 50
    )

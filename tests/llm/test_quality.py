"""Tests for document statistics, array-based boosted trees and quality classifier accuracy."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditmart.llm import quality, queries
from creditmart.llm.document_stats import STATISTICS, document_statistics
from creditmart.llm.flat_trees import TreeSettings, fit_trees
from creditmart.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id int, quality int")
    )


def test_statistics_match_hand_computed_values():
    (row,) = document_statistics(pa.array(["Buy now!\nBuy now!\n\n#1 Buy"]))
    expected = {
        "upper_case": 3 / 25,
        "exclamations": 2 / 25,
        "symbols": 1 / 25,
        "mean_word_bytes": 19 / 6,
        "short_words": 4 / 6,
        "top_word": 3 / 6,
        "repeated_words": 3 / 6,
        "repeated_pairs": 1 / 6,
        "repeated_five_grams": 0,
        "words_per_line": 2,
        "repeated_lines": 1 / 3,
    }
    assert {name: row[STATISTICS.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_statistics_are_independent_of_batching():
    batched = document_statistics(pa.array(EDGE_CASE_TEXTS))
    unbatched = [
        document_statistics(pa.array([text], pa.string()))[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert np.isfinite(batched).all() and not batched[:2].any()
    assert np.array_equal(batched, unbatched)


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(10).random((3_000, 4), np.float32)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(float)
    model = fit_trees(rows[:2_000], labels[:2_000], TreeSettings(n_trees=20, depth=3))
    scores = model.probabilities(rows[2_000:])
    assert np.mean((scores >= 0.5) == labels[2_000:]) > 0.97

    for row, score in zip(rows[2_000:2_020], scores):
        margin = model.base_margin
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_ignores_dirty_labels_and_scores_all_edge_case_rows(spark):
    # The all-caps adverts are synthetic low-quality examples.
    rows = [
        (i, generate_text(i, 40) if i % 2 else "BUY NOW!! " * i)
        for i in range(100, 160)
    ]
    docs_df = documents(spark, [*rows, *rows[:9], *EDGE_CASE_ROWS])
    clean_labels = [(doc_id, doc_id % 2) for doc_id, _ in rows]
    dirty_labels = [
        *clean_labels[:5],
        (None, 1),
        (3, None),
        (4, 0),
        (4, 1),
        (999, 0),
        (5, 7),
    ]
    model = quality.fit_quality_model(
        docs_df, make_labels_df(spark, clean_labels + dirty_labels), max_rows=40
    )
    baseline = quality.fit_quality_model(
        documents(spark, rows), make_labels_df(spark, clean_labels), max_rows=40
    )
    assert np.array_equal(model.leaves, baseline.leaves)

    scored = quality.score_quality(docs_df, model).collect()
    assert to_multiset([row.doc_id] for row in scored) == to_multiset(
        docs_df.select("doc_id")
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert set(clean_labels) <= {(row.doc_id, row.predicted) for row in scored}


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = documents(spark, [(1, "text")])
    model = quality.fit_quality_model(docs_df, make_labels_df(spark, []))
    assert quality.score_quality(docs_df, model).collect() == [(1, 0.5, 1)]


def test_held_out_documents_are_classified_correctly(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir).toArrow().to_pandas()
    labelled = scores.merge(
        pq.read_table(Path(medium_dir, "labels.parquet")).to_pandas()
    )
    acceptance_rates = labelled[labelled.held_out].groupby("quality").predicted.mean()
    assert acceptance_rates[0] <= 0.1 and acceptance_rates[1] >= 0.97

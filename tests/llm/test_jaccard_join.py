"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from creditmart.llm import jaccard_join, queries, queries_sql
from creditmart.llm.components import connected_components
from creditmart.llm.frames import document_key
from creditmart.llm.shingles import compute_shingle_stats
from creditmart.llm.sparse_product import Block, count_overlaps
from creditmart.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    assert_matches_sql,
    documents,
    generate_text,
    words_of,
)
from tests.support import to_multiset


def brute_force_clusters(rows, threshold: Fraction, width: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = words_of(text)
        shingles = {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        }
        shingle_sets[doc_id] = max(
            shingle_sets.get(doc_id, set()), shingles - {()}, key=len
        )
    shingle_sets.pop(None, None)
    neighbours = {doc_id: [] for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            neighbours[left_id].append(right_id)
            neighbours[right_id].append(left_id)
    component = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component:
                component[doc_id] = root_id
                stack += neighbours[doc_id]
    return [
        (node, len(shingle_sets[node]), component[node], len(neighbours[node]))
        for node in shingle_sets
    ]


def make_boundary_rows() -> list[tuple]:
    """Return edge-case rows plus varied texts with similarities above and below the threshold."""
    rng = random.Random(1)
    base = generate_text(30, 120).split()
    chain = generate_text(31, 400).split()

    def make_edited_text(n_edits: int) -> str:
        positions = rng.sample(range(len(base)), n_edits)
        return " ".join(
            "edit" if i in positions else word for i, word in enumerate(base)
        )

    texts = [make_edited_text(rng.randrange(4)) for _ in range(80)]
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 290, 11)]
    texts += [
        f"{generate_text(32, 60)} {generate_text(100 + i, i)}" for i in range(1, 40)
    ]
    texts += [generate_text(33, length) for length in (83, 84, 104, 131)]
    texts += [generate_text(seed, 12, vocabulary=2) for seed in range(60)]
    texts += [VERY_LONG_TEXT.upper()[5_000:], "again " * 9]
    rng.shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]


@pytest.mark.parametrize(
    ("threshold", "width", "block_entries"), [(0.8, 5, 2000), (0.5, 2, 10**5)]
)
def test_edges_and_components_match_brute_force(spark, threshold, width, block_entries):
    rows = make_boundary_rows()
    clusters_df = jaccard_join.cluster_near_duplicates(
        documents(spark, rows), threshold, width, block_entries
    )
    assert to_multiset(clusters_df) == to_multiset(
        brute_force_clusters(rows, Fraction(str(threshold)), width)
    )


def test_multiplies_each_template_once_and_counts_all_edges(spark, monkeypatch):
    def fill_template(template_seed: int, n_words: int) -> list[str]:
        suffixes = [" ".join([f"t{template_seed}n{i}"] * n_words) for i in range(50)]
        return [f"{generate_text(template_seed, 24)} {suffix}" for suffix in suffixes]

    # Three groups of variants: matching each other, matching only the bare template, and unmatched.
    texts = [
        *fill_template(40, 1),
        *fill_template(41, 4),
        generate_text(41, 24),
        *fill_template(42, 4),
    ]
    rows = list(enumerate([*texts, *texts[::7]]))
    original_tiles = jaccard_join._tiles
    multiplied_rows = []

    def spy_on_tiles(blocks_df):
        multiplied_rows.extend(
            row for block in blocks_df.collect() for row in block.rows
        )
        return original_tiles(blocks_df)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    clusters_df = jaccard_join.cluster_near_duplicates(documents(spark, rows))
    assert to_multiset(clusters_df) == to_multiset(
        brute_force_clusters(rows, Fraction(4, 5), 5)
    )
    assert len(multiplied_rows) == 4


def test_near_copies_query_matches_sql(spark, corpus_dir, duck):
    assert_matches_sql(
        queries.near_copies(spark, corpus_dir), queries_sql.NEAR_COPIES, duck
    )


def test_shingle_stats_prune_unique_texts_despite_shared_passage(spark):
    rows = [
        (i, f"{generate_text(i, 600)} {generate_text(99, 60)}") for i in range(12)
    ] + [(50, generate_text(0, 600))]
    texts_df = (
        documents(spark, rows).select(document_key(), "text").select("key.*", "text")
    )
    candidates_df = compute_shingle_stats(texts_df, Fraction(4, 5), 5).filter(
        "may_link"
    )
    assert sorted(row.doc_id for row in candidates_df.collect()) == [0, 50]


def test_count_overlaps_matches_matrix_product_for_dense_and_sparse_columns():
    rng = np.random.default_rng(2)
    left, right = (
        rng.random((n, 5_000)) < np.linspace(0, 0.2, 5_000) for n in (70, 90)
    )
    blocks = [
        Block.of(matrix.sum(axis=1), np.nonzero(matrix)[1]) for matrix in (left, right)
    ]
    assert np.array_equal(count_overlaps(*blocks), left.astype(int) @ right.T)


def test_connected_components_handles_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, node) for node in range(100, 200)],
        (900, 900),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    star_labels = dict.fromkeys([*range(101, 200), 500], 100)
    assert dict(components_df.collect()) == dict.fromkeys(range(1, 40), 0) | star_labels


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join.cluster_near_duplicates(documents(spark, []), threshold=0)

"""Tests for source mixing against brute-force subset sums and iterative budget redistribution."""

from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditmart.llm import mixing, queries
from creditmart.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import to_multiset


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=4), st.floats(0, 1)
)
@settings(deadline=None, database=None)
def test_small_budget_fit_matches_brute_force_optimum(histogram, fraction):
    lengths, counts = (
        np.fromiter(values, np.int64) for values in (histogram, histogram.values())
    )
    budget = int(lengths @ counts * fraction)
    selected_counts = mixing.fit_budget(lengths, counts, budget)
    subsets = product(*[range(count + 1) for count in counts])
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(lengths @ selected_counts - budget) == min(
        abs(lengths @ subset - budget) for subset in subsets
    )


def test_large_budget_fit_is_exact_and_preserves_length_distribution():
    lengths = np.arange(7, 5_000, 3)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) // 3 + 1
    selected_counts = mixing.fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, rel=1e-3)


def test_source_mix_query_redistributes_excess_and_meets_targets(
    spark, corpus_dir, corpus_rows
):
    sizes = Counter()
    for row in corpus_rows.values():
        sizes[row["source"]] += len(words_of(row["text"]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([3, 1, 2])))
    targets = {}
    while weights:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 2 * sizes[source]
            )

    plan = queries.source_mix(spark, corpus_dir).collect()
    sampled_words = Counter()
    assert sorted(row.doc_id for row in plan) == sorted(corpus_rows)
    for row in plan:
        assert row.size == len(words_of(corpus_rows[row.doc_id]["text"]))
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    for source, target in targets.items():
        max_doc_size = max(row.size for row in plan if row.source == source)
        assert abs(sampled_words[source] - target) <= (max_doc_size + 1) / 2


def test_sampling_is_deterministic_per_seed_and_handles_edge_case_rows_and_weights(
    spark,
):
    rows = [(1_000 + i, generate_text(i, 10), "hot") for i in range(300)]
    rows += [(doc_id, text, "unweighted") for doc_id, text in EDGE_CASE_ROWS]
    rows += [(7, "two words", None)] * 2 + [(None, None, None)]
    docs_df = documents(spark, rows, "source string")
    weights = [
        ("hot", 0.5),
        ("hot", 0.5),
        (None, 1.0),
        ("absent", 9.0),
        ("unweighted", None),
    ]
    weights = create_small_df(spark, weights, "source string, weight double")
    fraction = 1_008 / sum(len(words_of(text)) for _, text, _ in rows)

    plan = mixing.plan_mix(docs_df, weights, fraction, max_repeats=2).collect()
    assert to_multiset((row.source, row.copies) for row in plan) == {
        ("hot", 1): 100,
        ("hot", 0): 200,
        (None, 2): 2,
        (None, 0): 1,
        ("unweighted", 0): len(EDGE_CASE_ROWS),
    }
    assert to_multiset(
        mixing.plan_mix(docs_df.repartition(5), weights, fraction, 2)
    ) == to_multiset(plan)
    assert to_multiset(
        mixing.plan_mix(docs_df, weights, fraction, 2, seed=1)
    ) != to_multiset(plan)

"""Tests for counting quotient filters and exact deduplication."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditmart.llm import queries, queries_sql
from creditmart.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from creditmart.llm.quotient_filter import QuotientFilter
from tests.llm.corpus import assert_matches_sql, documents
from tests.support import to_multiset


@given(st.data(), st.sampled_from([2, 5, 9, 60]))
@settings(deadline=None, database=None)
def test_merge_is_lossless_for_any_filter_sizes(data, bits):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1), st.sampled_from([1, 1, 2, 3, 700])
    )
    counters = [
        Counter(counts)
        for counts in data.draw(st.lists(counts_strategy, min_size=1, max_size=4))
    ]
    filters = [
        QuotientFilter.of(np.fromiter(counts.elements(), np.int64), bits)
        for counts in counters
    ]
    merged = list(zip(*QuotientFilter.merge(filters).entries()))
    assert merged == sorted(sum(counters, Counter()).items())


def test_large_count_uses_few_slots():
    hot_key_filter = QuotientFilter.from_counts(np.array([5]), np.array([10**12]), 60)
    assert len(hot_key_filter.slots) <= 16 and hot_key_filter.entries()[1] == [10**12]


def test_finds_only_duplicate_fingerprints_across_partitions(spark):
    fingerprints_df = spark.range(9_000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 0, id % 8000) * 1000003 AS fingerprint"
    )
    expected_df = (
        fingerprints_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    assert to_multiset(find_duplicate_fingerprints(fingerprints_df, 40)) == to_multiset(
        expected_df
    )


def test_exact_copies_query_matches_sql(spark, corpus_dir, duck):
    assert_matches_sql(
        queries.exact_copies(spark, corpus_dir), queries_sql.EXACT_COPIES, duck
    )


@pytest.mark.parametrize("bits", [2, 60])
def test_groups_edge_case_rows_by_content_despite_fingerprint_collisions(spark, bits):
    rows = [
        (9, "a  b"),
        (4, "a\r\n\tb"),
        (4, "a\r\n\tb"),
        (None, "a b"),
        (5, "a b "),
        (6, "A b"),
    ]
    rows += [(7, None), (8, ""), (8, "a\u00a0b"), (None, "alone")]
    actual = find_exact_duplicates(documents(spark, rows), bits).collect()
    assert to_multiset(row[:4] for row in actual) == {
        (9, 4, 4, False): 1,
        (4, 4, 4, True): 2,
        (None, 4, 4, False): 1,
        (5, 5, 1, True): 1,
        (6, 6, 1, True): 1,
        (7, 7, 2, True): 1,
        (8, 7, 2, False): 1,
        (8, 8, 1, True): 1,
        (None, None, 1, True): 1,
    }
    digests = {row.text_sha256 for row in actual if row.keep_id == 4}
    assert digests == {hashlib.sha256(b"a b").hexdigest()}


def test_keeps_one_complete_row_per_distinct_text(spark):
    expected = [(1, "a b"), (1, "c"), (3, None), (None, "alone")]
    docs_df = documents(
        spark, [*expected, (1, "a b"), (2, "a\nb"), (2, "c"), (None, "")]
    )
    assert to_multiset(drop_exact_duplicates(docs_df)) == to_multiset(
        documents(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []

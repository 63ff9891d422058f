"""Tests for tokenizing and chunking text batches, and for filtering rows by key."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from creditmart.llm import frames
from creditmart.llm.batches import Words, chunks
from creditmart.operators import joins
from tests.llm.corpus import EDGE_CASE_ROWS, documents, words_of
from tests.support import to_multiset

TEXTS = st.lists(
    st.none() | st.text("aB \t\n\x0b\x1fÉ\u00a0東", max_size=12), min_size=1
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_split_matches_regex_tokenizer(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    tokens = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )


def test_chunks_preserve_rows_and_order():
    texts = ["a" * 40, None, "b", "c" * 7, "d" * 7, ""]
    text_chunks = [
        chunk["text"].to_pylist()
        for chunk in chunks([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(text_chunks, []) == texts and len(text_chunks) > 1


def test_key_filters_are_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(joins, "_SIEVE_ADDRESS_BITS", 1)
    df = documents(
        spark, [*EDGE_CASE_ROWS, *[(doc_id, "filler") for doc_id in range(100, 400)]]
    )
    predicate = "doc_id % 2 = 0 OR text IS NULL"
    keys = df.filter(predicate).select(frames.document_key())
    assert to_multiset(frames.filter_by_keys(df, keys)) == to_multiset(
        df.filter(predicate)
    )
    assert to_multiset(frames.exclude_by_keys(df, keys)) == to_multiset(
        df
    ) - to_multiset(df.filter(predicate))

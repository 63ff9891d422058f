"""Tests for directly addressable codes and token store round trips."""

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditmart.llm import direct_codes, queries
from creditmart.llm.token_store import TokenStore
from creditmart.session import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset


def get_tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def pack_token_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, queries.END_ID], "<u4").tobytes()


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1)), st.integers(1, 40))
@settings(deadline=None, database=None)
def test_codes_round_trip_and_support_random_access(values, repeats):
    values = np.array(values * repeats, np.uint32)
    levels = direct_codes.encode(values)
    assert np.array_equal(direct_codes.decode(levels, len(values)), values)
    assert np.array_equal(
        direct_codes.access(levels, np.arange(len(values))[::-1]), values[::-1]
    )


def test_skewed_ids_encode_compactly_across_multiple_levels():
    values = np.minimum(np.random.default_rng(5).zipf(1.3, 50_000), 49_000).astype(
        np.uint32
    )
    levels = direct_codes.encode(values)
    encoded_size = sum(
        len(level.chunks + level.goes_on + level.ranks) for level in levels
    )
    assert len(levels) > 2 and encoded_size < len(values)


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_store_round_trips_edge_case_rows_and_supports_random_access(
    spark, many_partitions, tmp_path, name, word_by_word
):
    store = TokenStore(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    store.write(
        documents(spark, EDGE_CASE_ROWS), get_tokenizer_path(name), 1, word_by_word, 100
    )
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert to_multiset((row.doc_id, row.ids) for row in stored_rows) == to_multiset(
        (doc_id, pack_token_ids(tokenizer, text)) for doc_id, text in EDGE_CASE_ROWS
    )
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]

    stream = np.frombuffer(b"".join(row.ids for row in stored_rows), "<u4")
    valid_positions = [
        0,
        len(stream) - 1,
        *random.Random(6).choices(range(len(stream)), k=2_000),
    ]
    positions_df = create_small_df(
        spark, zip([*valid_positions, -1, len(stream), None]), "position bigint"
    )
    assert to_multiset(store.tokens_at(positions_df)) == to_multiset(
        (pos, stream[pos]) for pos in set(valid_positions)
    )


def test_token_ids_query_returns_offset_and_checksum_per_document(
    spark, corpus_dir, corpus_rows
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    offset = 0
    for doc_id in sorted(corpus_rows):
        packed_ids = pack_token_ids(tokenizer, corpus_rows[doc_id]["text"])
        expected.append((doc_id, offset, len(packed_ids) // 4, zlib.crc32(packed_ids)))
        offset += len(packed_ids) // 4
    assert to_multiset(queries.token_ids(spark, corpus_dir)) == to_multiset(expected)


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), get_tokenizer_path(), 1)
    assert store.documents().collect() == []
    with pytest.raises(Exception, match="already exists"):
        store.write(documents(spark, []), get_tokenizer_path(), 1)

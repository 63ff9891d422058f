"""Tests for sharding by vector bin packing: placement heuristic, load balance and slot numbering."""

import random
import zlib

import numpy as np
import pytest

from creditmart.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_ROWS, documents, words_of
from tests.support import to_multiset


def assert_contiguous_slots(assignments) -> None:
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_assigns_group_to_shard_with_best_matching_residual_capacity():
    capacity = np.array([[5, 9, 1], [5, 1, 9], [1, 99, 99]])
    vectors = np.array([[2, 1, 4], [2, 4, 1], [1, 1, 1], [9, 0, 0]])
    assert list(sharding.pack(vectors, capacity)) == [1, 0, 2, 0]


def test_balances_bytes_tokens_and_rows_regardless_of_input_partitioning(spark):
    rng = random.Random(9)
    texts = [
        f"{i} " + ("x" * rng.choice([1, 4, 20]) + " ") * int(rng.lognormvariate(3, 1))
        for i in range(6_000)
    ]
    docs_df = documents(spark, enumerate(texts + texts[:500]))
    assignments = (
        sharding.assign_shards(docs_df, 6, lane_groups=700).toArrow().sort_by("doc_id")
    )
    repartitioned = sharding.assign_shards(
        docs_df.repartition(7), 6, lane_groups=700
    ).toArrow()
    assert repartitioned.sort_by("doc_id") == assignments
    assignments = assignments.to_pandas().assign(rows=1)
    loads = assignments.groupby("shard")[["size", "n_tokens", "rows"]].sum()
    assert ((loads / loads.mean() - 1).abs().max() <= [0.01, 0.05, 0.05]).all()
    assert list(assignments.shard[:500]) == list(assignments.shard[6_000:])
    assert_contiguous_slots(assignments)


def test_splits_oversized_group_across_shards(spark):
    rows = [(i, "copied text" if i % 3 == 0 else f"text {i:06}") for i in range(3_000)]
    assignments = (
        sharding.assign_shards(documents(spark, rows), 8).toArrow().to_pandas()
    )
    sizes = assignments.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() <= 1.02 * sizes.min()


def test_edge_case_rows_get_size_metrics_and_unique_slots(spark):
    assignments_df = sharding.assign_shards(documents(spark, EDGE_CASE_ROWS), 3)
    encoded = [
        (doc_id, (text or "").encode(), words_of(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(assignments_df.drop("shard", "slot")) == to_multiset(
        (doc_id, len(data) + 8, len(words), zlib.crc32(data))
        for doc_id, data, words in encoded
    )
    assert_contiguous_slots(assignments_df.toArrow().to_pandas())


def test_balanced_shards_query_fills_all_shards_and_output_is_writable(
    spark, medium_dir, tmp_path
):
    result_df = queries.balanced_shards(spark, medium_dir)
    sharding.write_shards(result_df, str(tmp_path / "shards"))
    assignments = spark.read.parquet(str(tmp_path / "shards")).toArrow().to_pandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24)) and sizes.max() <= 1.02 * sizes.min()
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1
    assert set(assignments.law) == {"bytes"} and assignments.grown_shard.isna().all()
    assert_contiguous_slots(assignments)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least 1"):
        sharding.assign_shards(documents(spark, []), 0)

"""Sharding by vector bin packing, balancing bytes, tokens and row counts simultaneously.

Each group of identical texts is represented by a vector of its normalized byte, token and row
counts. Among the shards with room for its bytes, a group is assigned to the one whose residual
capacity has the highest dot product with that vector (Panigrahy, Talwar, Uyeda and Wieder, 2011).

The heuristic is sequential, so groups are hash-partitioned into lanes of a few thousand groups
that are packed in parallel. Heavy groups, which are bounded in number, are packed first. Each
remaining lane then fills a proportional share of the residual capacity.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.llm.frames import (
    attach_rows,
    row_key,
    stored,
    text_or_empty,
    word_count,
)
from creditmart.operators.joins import skew_join
from creditmart.operators.ordering import with_row_index
from creditmart.scratch import checkpoint

# Storage overhead per row, excluding the text.
ROW_OVERHEAD_BYTES = 8

_DIMENSIONS = ["n_bytes", "n_tokens", "n_rows"]
_GROUP_KEYS = ["digest", "piece"]

# Groups above this fraction of a shard are heavy, so there are at most 256 per shard and dimension.
_HEAVY_GROUP_SHARE = 1 / 256
# Groups larger than a shard are split into pieces of about this fraction of a shard.
_PIECE_SHARE = 1 / 8


def assign_shards(
    documents: DataFrame, n_shards: int, lane_groups: int = 4096
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it in id order, both 0-based.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 8), ``n_tokens`` (words), ``text_crc32``,
    ``shard`` and ``slot``. Identical texts are co-located unless their total bytes exceed a shard,
    in which case the group is split into pieces that fit. The result does not depend on input
    order or partitioning.

    Null text is treated as empty, and null ids sort first. Duplicate rows stay together and each
    get a slot. A single text larger than a shard is not split. Empty input returns no rows.
    """
    assigned = _assign_rows(documents.select("doc_id", "text"), n_shards, lane_groups)
    return assigned.select(
        "key.doc_id", "size", "n_tokens", "text_crc32", "shard", "slot"
    )


def with_shards(
    documents: DataFrame, n_shards: int, lane_groups: int = 4096
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, computed as in ``assign_shards``."""
    assigned = _assign_rows(documents, n_shards, lane_groups).select(
        "key", "shard", "slot"
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return attach_rows(assigned, documents).select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with a sorted slot range in each file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def pack(vectors: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each vector to a bin (a row of ``capacity``) and return the bin indices.

    Only the first dimension has to fit. If no bin has room, the one that overflows least is used.
    """
    residual = capacity.astype(float)
    assignments = np.empty(len(vectors), np.int32)
    for i, vector in enumerate(vectors):
        has_room = residual[:, 0] >= min(vector[0], residual[:, 0].max())
        assignments[i] = np.where(has_room, residual @ vector, -np.inf).argmax()
        residual[assignments[i]] -= vector
    return assignments


def _packing_order(vectors: np.ndarray) -> np.ndarray:
    """Order the largest vectors first, while bins have room, and the smallest last to fill gaps.

    The middle keeps its input order, so short texts remain available throughout packing for shards
    that need more rows.
    """
    order = np.argsort(-vectors.sum(axis=1), kind="stable")
    order[int(0.2 * len(order)) : int(0.85 * len(order))].sort()
    return order


def _assign_rows(documents: DataFrame, n_shards: int, lane_groups: int) -> DataFrame:
    if n_shards < 1 or lane_groups < 1:
        raise ValueError("shards and lane_groups must be at least 1")
    text = text_or_empty()
    row_sizes = documents.select(
        row_key(documents),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        word_count(text).alias("n_tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = stored(row_sizes, "row-sizes")
    totals = np.array(
        [total or 1 for total in rows.agg(*_load_aggregates()).first()], float
    )
    target_load = totals / n_shards

    fill_ratio = F.sum("size") / float(target_load[0])
    oversized = (
        rows.groupBy("digest").agg(fill_ratio.alias("filled")).where("filled > 1")
    )
    salt = F.zeroifnull(
        F.pmod(F.xxhash64("key.doc_id"), F.ceil(F.col("filled") / _PIECE_SHARE))
    )
    rows = checkpoint(
        skew_join(rows, oversized, ["digest"], "left").withColumn("piece", salt)
    )
    groups = checkpoint(rows.groupBy(*_GROUP_KEYS).agg(*_load_aggregates()))
    group_shards = _assign_groups(groups, target_load, n_shards, lane_groups)

    assigned = checkpoint(
        skew_join(rows, group_shards, _GROUP_KEYS).drop(*_GROUP_KEYS, "filled")
    )
    indexed = with_row_index(assigned, ["shard", "key"], "position")
    shard_offsets = indexed.groupBy("shard").agg(F.min("position").alias("first"))
    slot = F.col("position") - F.col("first")
    return indexed.join(F.broadcast(shard_offsets), "shard").withColumn("slot", slot)


def _load_aggregates() -> list[Column]:
    sums = F.sum("size"), F.sum("n_tokens"), F.count("*")
    return [total.alias(name) for total, name in zip(sums, _DIMENSIONS)]


def _assign_groups(
    groups: DataFrame, target_load: np.ndarray, n_shards: int, lane_groups: int
) -> DataFrame:
    """Assign each group to a shard. Only per-shard loads are collected to the driver."""
    shares = [
        F.col(name) / float(target) for name, target in zip(_DIMENSIONS, target_load)
    ]
    is_heavy = F.greatest(*shares) > _HEAVY_GROUP_SHARE
    schema = groups.withColumns({"lane": F.lit(0), "shard": F.lit(0)}).schema

    def pack_lane(lane: pd.DataFrame, capacity: np.ndarray) -> pd.DataFrame:
        lane = lane.sort_values(_GROUP_KEYS)
        vectors = lane[_DIMENSIONS].to_numpy() / target_load
        order = _packing_order(vectors)
        # Rotate the tie-breaking order per lane so small overflows do not accumulate on one shard.
        shard_ids = np.roll(np.arange(n_shards, dtype=np.int32), lane["lane"].iat[0])
        return lane.iloc[order].assign(
            shard=shard_ids[pack(vectors[order], capacity[shard_ids])]
        )

    def pack_heavy(lane: pd.DataFrame) -> pd.DataFrame:
        return pack_lane(lane, np.ones((n_shards, len(_DIMENSIONS))))

    heavy_lane = groups.where(is_heavy).withColumn("lane", F.lit(0)).groupBy("lane")
    heavy_groups = checkpoint(heavy_lane.applyInPandas(pack_heavy, schema))
    residual = np.ones((n_shards, len(_DIMENSIONS)))
    for shard, *load in heavy_groups.groupBy("shard").sum(*_DIMENSIONS).collect():
        residual[shard] = np.maximum(1 - load / target_load, np.finfo(float).eps)

    def pack_light(lane: pd.DataFrame) -> pd.DataFrame:
        lane_load = lane[_DIMENSIONS].to_numpy().sum(axis=0) / target_load
        return pack_lane(lane, residual / residual.sum(axis=0) * lane_load)

    n_lanes = max(math.ceil(groups.count() / lane_groups), 1)
    lane_id = F.pmod(F.xxhash64(*_GROUP_KEYS), F.lit(n_lanes)).cast("int")
    light_lanes = groups.where(~is_heavy).withColumn("lane", lane_id).groupBy("lane")
    light_groups = light_lanes.applyInPandas(pack_light, schema)
    return heavy_groups.unionByName(light_groups).select(*_GROUP_KEYS, "shard")

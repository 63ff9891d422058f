"""Build the rows of the document-shingle incidence matrix, with shingles sorted rarest first.

Sorting requires each shingle's global frequency. Rows are processed in chunks, and a chunk requests
each of its distinct shingles once, in one packed message per hash range. The response is one byte
per shingle. A shingle that appears in every row therefore costs only one entry per chunk.
"""

import uuid
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.batches import (
    Batches,
    sum_by_key,
    lengths_to_offsets,
    chunks,
    iter_runs,
)
from creditmart.llm.frames import stored, task_count
from creditmart.llm.shingles import min_overlap, shingle_sets

_SHINGLES_PER_RANGE = 2_000_000
_CHUNK_SCHEMA = "chunk binary, nodes array<bigint>, copies array<bigint>, sizes array<bigint>, shingles binary"
_ROW_SCHEMA = "node bigint, copies bigint, size bigint, shingles array<bigint>, shared_digest binary"


def incidence_rows(texts: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Convert each ``node``'s ``text`` to its shingle set ``size`` and its shared ``shingles``.

    ``copies`` is passed through, and ``shared_digest`` is a hash of the shared shingles. ``prefix``
    holds the leading shingles for prefix filtering: similar sets must have overlapping prefixes.
    Rows with too few shared shingles to reach ``threshold`` are dropped.
    """
    # Materialise so that requests and responses use the same chunk ids even if a task is retried.
    sets = stored(
        texts.mapInArrow(lambda batches: _hash_texts(batches, width), _CHUNK_SCHEMA),
        "shingle-sets",
    )
    n_shingles = (
        sets.select(F.explode("sizes").alias("size")).agg(F.sum("size")).first()[0]
    )
    n_ranges = task_count(texts.sparkSession, n_shingles, _SHINGLES_PER_RANGE)
    request_schema = "chunk binary, range bigint, shingles binary, counts binary"
    responses = (
        sets.select("chunk", "shingles")
        .mapInArrow(
            lambda batches: _emit_rank_requests(batches, n_ranges), request_schema
        )
        .repartitionById(n_ranges, F.col("range").cast("int"))
        .mapInArrow(_rank_shingles, "chunk binary, range bigint, ranks binary")
        .groupBy("chunk")
        .agg(
            F.sort_array(F.collect_list(F.struct("range", "ranks")))["ranks"].alias(
                "ranks"
            )
        )
    )
    rows = sets.join(responses, "chunk").mapInArrow(
        _sort_shingles_by_rarity, _ROW_SCHEMA
    )
    prefix_len = (F.size("shingles") - min_overlap(F.col("size"), threshold) + 1).cast(
        "int"
    )
    with_prefix = rows.filter(prefix_len > 0).withColumn(
        "prefix", F.slice("shingles", 1, prefix_len)
    )
    return stored(with_prefix, "incidence")


def _hash_texts(batches: Batches, width: int) -> Batches:
    for chunk in chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        columns = {
            "chunk": [uuid.uuid4().bytes],
            "nodes": [chunk["node"].to_numpy()],
            "copies": [chunk["copies"].to_numpy()],
            "sizes": [list(map(len, sets))],
            "shingles": [np.concatenate(sets).tobytes()],
        }
        yield pa.record_batch(columns)


def _emit_rank_requests(batches: Batches, n_ranges: int) -> Batches:
    for batch in batches:
        for chunk_id, shingles in zip(batch["chunk"].to_pylist(), batch["shingles"]):
            distinct, counts = np.unique(_hashes(shingles), return_counts=True)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "chunk": chunk_id,
                        "range": range_id,
                        "shingles": distinct[span].tobytes(),
                        "counts": counts[span].astype(np.uint32).tobytes(),
                    }
                    for range_id, span in iter_runs((distinct >> 32) * n_ranges >> 32)
                ]
            )


def _rank_shingles(batches: Batches) -> Batches:
    """Rank the shingles in a hash range by log frequency. Shingles that occur once get rank 0."""
    if not (buffered := list(batches)):
        return
    requests = pa.concat_batches(buffered)
    request_hashes = list(map(_hashes, requests["shingles"]))
    counts = np.frombuffer(b"".join(requests["counts"].to_pylist()), np.uint32)
    distinct, totals = sum_by_key(np.concatenate(request_hashes), counts)
    ranks = np.ceil(4 * np.log2(totals)).astype(np.uint8)
    responses = pa.array(
        [ranks[distinct.searchsorted(hashes)].tobytes() for hashes in request_hashes]
    )
    yield requests.select(["chunk", "range"]).append_column("ranks", responses)


def _sort_shingles_by_rarity(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in batch.to_struct_array():
            shingles = _hashes(chunk["shingles"])
            sizes = chunk["sizes"].values
            rank_lookup = np.frombuffer(b"".join(chunk["ranks"].as_py()), np.uint8)
            ranks = rank_lookup[np.unique(shingles, return_inverse=True)[1]]
            rows = []
            for start, stop in pairwise(lengths_to_offsets(sizes).tolist()):
                # Each set is already sorted by hash; a stable sort preserves that order for ties.
                order = start + np.argsort(ranks[start:stop], kind="stable")
                rows.append(shingles[order[ranks[order] > 0]].view(np.int64))
            columns = {
                "node": chunk["nodes"].values,
                "copies": chunk["copies"].values,
                "size": sizes,
                "shingles": rows,
                "shared_digest": list(map(xxhash.xxh3_128_digest, rows)),
            }
            yield pa.record_batch(columns)


def _hashes(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.uint64)

"""Word shingle sets and a prefilter that prunes documents that cannot have a near-duplicate.

A document with too many globally unique shingles cannot reach the similarity threshold with any
other document. This holds for most documents in a corpus, and short fingerprints sampled from a
fixed range of the hash space are enough to prove it. All remaining documents go to the exact join,
so neither sampling nor fingerprint collisions can cause false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditmart.llm.batches import (
    SMALL_CHUNK_BYTES,
    Batches,
    Words,
    chunks,
    segment_ids,
    record_batch,
    run_starts,
    iter_runs,
    mix64,
    window_hashes,
)
from creditmart.llm.frames import task_count

# The sampled fraction of the hash space, as a multiple of the allowed mismatch (1 - threshold).
_SAMPLING_MARGIN = Fraction(7, 4)
_TEXT_BYTES_PER_BUCKET = 32 * 2**20

_DOC_STATS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "version", "size", "n_unique")]
    + [("digest", pa.binary())]
)
# Each bucket receives document stats and fingerprints: first a chunk's singletons, with their
# delta-encoded document ids, then its repeated fingerprints, deduplicated. Replies hold only ids.
_MESSAGE_SCHEMA = pa.schema(
    [
        *_DOC_STATS_SCHEMA,
        ("bucket", pa.int32()),
        ("fingerprints", pa.binary()),
        ("id_steps", pa.binary()),
    ]
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``width`` words has a single shingle, and
    a text with no words has none.
    """
    text_chunks = chunks([pa.record_batch({"text": texts})], SMALL_CHUNK_BYTES)
    return [
        shingles
        for chunk in text_chunks
        for shingles in _iter_shingle_sets(
            Words.split(chunk["text"], lower=True), width
        )
    ]


def _iter_shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    hashes = words.hashes()
    windows = window_hashes(hashes, width)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= width:
            shingles = np.sort(windows[start : stop - width + 1])
            yield shingles[run_starts(shingles)]
        else:
            yield window_hashes(hashes[start:stop], max(stop - start, 1))


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of this size must share to meet ``threshold``."""
    return F.ceil(size * threshold.numerator / threshold.denominator)


def compute_shingle_stats(
    texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Compute shingle statistics per ``doc_id`` from rows that also have ``version`` and ``text``.

    Returns ``n_rows``; the ``size``, ``digest`` and ``version`` of the largest shingle set; and
    ``may_link``, which is false only if no other set can meet the similarity threshold.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    n_buckets = task_count(texts.sparkSession, text_bytes, _TEXT_BYTES_PER_BUCKET)
    hash_cutoff = np.uint64(
        min(int((1 - threshold) * _SAMPLING_MARGIN * 2**64), 2**64 - 1)
    )

    def emit_messages(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            yield from _emit_unique_shingles(chunk, width, hash_cutoff, n_buckets)

    # Sort so that a retried task produces the same chunks and emits the same messages.
    doc_stats = (
        texts.sortWithinPartitions("doc_id", "version")
        .mapInArrow(emit_messages, from_arrow_schema(_MESSAGE_SCHEMA))
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(
            lambda batches: _find_cross_chunk_duplicates(batches, n_buckets),
            from_arrow_schema(_MESSAGE_SCHEMA),
        )
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(_correct_unique_counts, from_arrow_schema(_DOC_STATS_SCHEMA))
    )
    largest = F.max(F.struct("size", "digest", "version"))
    max_unique = F.col("largest.size") - min_overlap(F.col("largest.size"), threshold)
    is_candidate = (F.col("n_unique") <= max_unique) | (F.col("n_rows") > 1)
    return (
        doc_stats.groupBy("doc_id")
        .agg(
            largest.alias("largest"),
            F.count("size").alias("n_rows"),
            F.sum("n_unique").alias("n_unique"),
        )
        .withColumn("may_link", (F.col("largest.size") > 0) & is_candidate)
        .select("doc_id", "n_rows", "largest.*", "may_link")
    )


def _singleton_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    run_lengths = np.diff(run_starts(values[order]), append=len(values))
    is_unique = np.empty(len(values), bool)
    is_unique[order] = np.repeat(run_lengths == 1, run_lengths)
    return is_unique


def _emit_unique_shingles(
    chunk: pa.RecordBatch, width: int, hash_cutoff: np.uint64, n_buckets: int
) -> Batches:
    """Emit per-document counts of sampled shingles unique in the chunk, then the fingerprints."""
    ids = chunk["doc_id"].to_numpy()
    sets = shingle_sets(chunk["text"], width)
    samples = [shingles[: shingles.searchsorted(hash_cutoff)] for shingles in sets]
    hashes = np.concatenate(samples)
    doc_indices = segment_ids([len(sample) for sample in samples])
    is_unique = _singleton_mask(hashes)
    yield record_batch(
        _MESSAGE_SCHEMA,
        doc_id=ids,
        version=chunk["version"],
        size=[len(shingles) for shingles in sets],
        n_unique=np.bincount(doc_indices[is_unique], minlength=len(ids)),
        digest=[xxhash.xxh3_128_digest(shingles) for shingles in sets],
        bucket=(ids[0] % n_buckets + np.arange(len(ids))) % n_buckets,
    )

    duplicates = np.sort(hashes[~is_unique])
    distinct_hashes = np.append(hashes[is_unique], duplicates[run_starts(duplicates)])
    singleton_doc_ids = ids[doc_indices[is_unique]]
    bucket_ids = ((distinct_hashes >> 32) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    messages = []
    for bucket, extent in iter_runs(bucket_ids[order]):
        indices = order[extent]
        id_deltas = np.diff(
            singleton_doc_ids[indices[indices < len(singleton_doc_ids)]], prepend=0
        )
        fingerprints = distinct_hashes[indices].astype(np.uint32)
        messages.append(
            {
                "bucket": bucket,
                "fingerprints": fingerprints.tobytes(),
                "id_steps": id_deltas.tobytes(),
            }
        )
    yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _find_cross_chunk_duplicates(batches: Batches, n_buckets: int) -> Batches:
    """Pass stats through and emit the document id of each singleton also found in another chunk."""
    singletons = [np.empty(0, np.uint32)]
    doc_ids = [np.empty(0, np.int64)]
    duplicates = []
    for batch in batches:
        yield batch.filter(batch["size"].is_valid()).cast(_MESSAGE_SCHEMA)
        for message in (
            batch.select(["fingerprints", "id_steps"]).drop_null().to_pylist()
        ):
            fingerprints = np.frombuffer(message["fingerprints"], np.uint32)
            doc_ids.append(_delta_decode_ids(message["id_steps"]))
            singletons.append(fingerprints[: len(doc_ids[-1])])
            duplicates.append(fingerprints[len(doc_ids[-1]) :])
    doc_ids = np.concatenate(doc_ids)
    matched_ids = doc_ids[
        ~_singleton_mask(np.concatenate(singletons + duplicates))[: len(doc_ids)]
    ]
    bucket_ids = mix64(matched_ids.view(np.uint64)) % n_buckets
    order = np.lexsort([matched_ids, bucket_ids])
    replies = [
        {
            "bucket": bucket,
            "id_steps": np.diff(matched_ids[order[extent]], prepend=0).tobytes(),
        }
        for bucket, extent in iter_runs(bucket_ids[order])
    ]
    yield pa.RecordBatch.from_pylist(replies, _MESSAGE_SCHEMA)


def _correct_unique_counts(batches: Batches) -> Batches:
    """Pass stats through and emit a negative ``n_unique`` correction for each matched document."""
    matched_ids = [np.empty(0, np.int64)]
    for batch in batches:
        yield batch.filter(batch["size"].is_valid()).select(_DOC_STATS_SCHEMA.names)
        matched_ids += map(_delta_decode_ids, batch["id_steps"].drop_null().to_pylist())
    ids, counts = np.unique(np.concatenate(matched_ids), return_counts=True)
    yield record_batch(_DOC_STATS_SCHEMA, doc_id=ids, n_unique=-counts)


def _delta_decode_ids(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, np.int64))

"""Exact deduplication with counting quotient filters.

Each partition counts its text fingerprints in one filter per slice of the fingerprint space, so
even a huge duplicate group costs one entry per partition. The filters for a slice are merged in one
task. Only texts whose fingerprint occurs more than once are then shuffled and compared byte by
byte, so a fingerprint collision never groups different texts together.
"""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditmart.llm.batches import Batches, iter_runs
from creditmart.llm.frames import (
    document_key,
    deduplicate_by_group,
    stored,
    task_count,
    text_or_empty,
    filter_by_keys,
)
from creditmart.llm.quotient_filter import QuotientFilter
from creditmart.operators.joins import skew_join
from creditmart.scratch import checkpoint

MAX_FINGERPRINT_BITS = 60

_FINGERPRINTS_PER_TASK = 1_000_000
_FILTER_SCHEMA = pa.schema(
    [(name, pa.int32()) for name in ("slice", "fingerprint_bits", "remainder_bits")]
    + [(name, pa.binary()) for name in ("occupied", "run_ends", "is_digit", "slots")]
)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = MAX_FINGERPRINT_BITS
) -> DataFrame:
    """Group the documents whose texts are identical after ``collapse_whitespace``.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``
    (its row count), ``kept`` and the ``text_sha256`` of the normalised text. Lowering
    ``fingerprint_bits`` sends more texts to the byte comparison but does not change the result.

    Null text is treated as empty. Duplicate rows are each counted and get the same result. Null ids
    sort last and are kept only if every id in the group is null. Empty input returns no rows.
    """
    assignments = _assign_duplicate_groups(documents, fingerprint_bits)
    return assignments.select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one full row for each group found by ``find_exact_duplicates``."""
    duplicates = _assign_duplicate_groups(documents, MAX_FINGERPRINT_BITS).where(
        "group_size > 1"
    )
    members = duplicates.selectExpr("key", "text_sha256 AS group", "kept AS stays")
    return deduplicate_by_group(documents, checkpoint(members))


def _assign_duplicate_groups(documents: DataFrame, fingerprint_bits: int) -> DataFrame:
    if not 2 <= fingerprint_bits <= MAX_FINGERPRINT_BITS:
        raise ValueError(f"fingerprint_bits must be from 2 to {MAX_FINGERPRINT_BITS}")
    normalised = collapse_whitespace(text_or_empty()).cast("binary")
    leading_bits = F.conv(
        F.substring("text_sha256", 1, MAX_FINGERPRINT_BITS // 4), 16, 10
    )
    fingerprint = F.shiftright(
        leading_bits.cast("bigint"), MAX_FINGERPRINT_BITS - fingerprint_bits
    )
    digests = documents.select(
        document_key(), F.sha2(normalised, 256).alias("text_sha256")
    )
    digests = stored(digests.withColumn("fingerprint", fingerprint), "digests")

    duplicates = find_duplicate_fingerprints(
        digests.select("fingerprint"), fingerprint_bits
    )
    candidate_keys = checkpoint(
        skew_join(digests, duplicates, ["fingerprint"], "left_semi").select("key")
    )
    candidate_docs = filter_by_keys(documents.select("doc_id", "text"), candidate_keys)
    groups = _compare_bytes(
        candidate_docs.select(document_key(), normalised.alias("bytes"))
    )

    keep_id = F.coalesce("keep_id", "key.doc_id")
    return skew_join(digests, groups, ["key"], "left").select(
        "key",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
        "text_sha256",
    )


def find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return the distinct ``fingerprint`` values that occur more than once."""
    n_slices = task_count(
        fingerprints.sparkSession, fingerprints.count(), _FINGERPRINTS_PER_TASK
    )

    def build_filter_batch(arrays: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(arrays)
        values = values[np.argsort(values % n_slices)]
        filters = [
            {"slice": slice_id, **asdict(QuotientFilter.of(values[span], bits))}
            for slice_id, span in iter_runs(values % n_slices)
        ]
        return pa.RecordBatch.from_pylist(filters, _FILTER_SCHEMA)

    def build_filters(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch["fingerprint"].to_numpy())
            if sum(map(len, buffer)) >= _FINGERPRINTS_PER_TASK:
                yield build_filter_batch(buffer)
                buffer = []
        if buffer:
            yield build_filter_batch(buffer)

    def merge_filters(batches: Batches) -> Batches:
        merged = []
        for batch in batches:
            incoming = [
                QuotientFilter(**row) for row in batch.drop_columns("slice").to_pylist()
            ]
            merged = [QuotientFilter.merge(merged + incoming)]
        for values, counts in map(QuotientFilter.entries, merged):
            yield pa.record_batch({"fingerprint": values[counts > 1]})

    filters = fingerprints.mapInArrow(build_filters, from_arrow_schema(_FILTER_SCHEMA))
    return filters.repartitionById(n_slices, "slice").mapInArrow(
        merge_filters, "fingerprint bigint"
    )


def _compare_bytes(texts: DataFrame) -> DataFrame:
    """For each ``key``, return the smallest id and count of the rows with identical ``bytes``."""
    texts = stored(texts, "suspected-copies")
    groups = texts.groupBy("bytes").agg(
        F.min("key.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return skew_join(texts, groups, ["bytes"]).drop("bytes").distinct()

"""Benchmark decontamination using size-partitioned MinHash containment search.

A short benchmark item has near-zero Jaccard similarity to a long document that fully contains it,
so fixed-length signatures would miss it. Signature length scales with size instead:

1. Items are partitioned by size, in powers of two. Each partition sets its bottom-k MinHash
   signature length: slightly more than the number of shingles its largest item may be missing.
2. A document's signature is its smallest hashes, up to the maximum signature value of the
   partitions whose items it is large enough to contain. It therefore grows with the document.
3. A pair is a candidate if the number of item signature values absent from the document's signature
   is within the item's allowed missing shingles. This step has no false negatives.
4. Candidates are verified by counting shared shingles with exact string comparison.

Only built-in DataFrame functions are used. Size-bounded Bloom filters keep the hashes of clean
documents and the texts of non-candidates out of the shuffles.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creditmart.llm.frames import (
    document_key,
    text_or_empty,
    filter_by_keys,
    exclude_by_keys,
)
from creditmart.operators.joins import split_by_bloom_filter, skew_join, union_tables
from creditmart.scratch import checkpoint

_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"

# Minimum number of matching signature values, so one common phrase does not create a candidate.
_SIGNATURE_SLACK = 2

_join_words = partial(F.concat_ws, " ")


def find_contamination(
    documents: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Find the pairs in which a document contains at least ``threshold`` of an item's shingles.

    ``items`` has ``item_id`` and ``text``. Words are lowercased runs of letters and digits, so
    matching ignores spacing and punctuation. Shingles are the distinct n-grams of ``width`` words;
    a shorter item is a single shingle that must match in full. Returns ``doc_id``, ``item_id``,
    ``item_shingles``, ``shared_shingles`` and their ratio ``containment``.

    Texts that are null or have no words never match. Duplicate rows are reported once. Ids may be
    null or duplicated: each text is searched independently. Empty input returns no pairs.
    """
    return _verified_pairs(documents, items, threshold, width).select(
        "key.doc_id",
        "item.item_id",
        F.col("size").alias("item_shingles"),
        F.col("shared").alias("shared_shingles"),
        (F.col("shared") / F.col("size")).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all others unchanged."""
    contaminated_keys = _verified_pairs(documents, items, threshold, width).select(
        "key"
    )
    return exclude_by_keys(documents, checkpoint(contaminated_keys))


def _verified_pairs(
    documents: DataFrame, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    documents = documents.select("doc_id", "text")
    index = checkpoint(
        _index_items(items, Fraction(threshold).limit_denominator(10_000), width)
    )
    # Safe to collect: one row per power of two, plus one per item length below the shingle width.
    partitions = (
        index.groupBy("width", "partition")
        .agg(
            F.min("needed").alias("needed"),
            F.max(F.array_max("signature")).alias("ceiling"),
        )
        .collect()
    )
    widths = sorted({row.width for row in partitions}) or [width]
    signatures = union_tables([_signatures(documents, partitions, w) for w in widths])
    candidates = checkpoint(_candidates(signatures, index))

    item_shingles = index.select(
        "item", "size", "needed", F.explode("shingles").alias("shingle")
    )
    candidate_docs = filter_by_keys(documents, candidates)
    shingles = F.concat(*[_shingles(_words(), w, _join_words) for w in widths])
    doc_shingles, _ = split_by_bloom_filter(
        candidate_docs.select(document_key(), "text").select(
            "key", F.explode(shingles).alias("shingle")
        ),
        item_shingles,
        ["shingle"],
    )
    return (
        skew_join(candidates, item_shingles, ["item"])
        .join(doc_shingles.distinct(), ["key", "shingle"])
        .groupBy("key", "item", "size", "needed")
        .agg(F.count("*").alias("shared"))
        .filter("shared >= needed")
    )


def _index_items(items: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Compute each item's shingles, required overlap (``needed``), size partition and signature."""

    def required_overlap(size: Column) -> Column:
        return F.ceil(size * threshold.numerator / threshold.denominator)

    def distinct_shingles(combine: Callable[..., Column]) -> Column:
        by_width = [
            F.when(F.col("width") == w, _shingles(F.col("words"), w, combine))
            for w in range(1, width + 1)
        ]
        return F.array_distinct(F.coalesce(*by_width))

    max_size = F.pow(2, "partition").cast("bigint")
    length = (max_size - required_overlap(max_size) + _SIGNATURE_SLACK).cast("int")
    item_key = F.struct("item_id", F.xxhash64("text").alias("version"))
    return (
        items.select(item_key.alias("item"), _words().alias("words"))
        .distinct()
        .withColumn("width", F.least(F.size("words"), F.lit(width)))
        .filter("width > 0")
        .withColumn("shingles", distinct_shingles(_join_words))
        .withColumn("size", F.size("shingles").cast("bigint"))
        .withColumns(
            {
                "needed": required_overlap(F.col("size")),
                "partition": F.ceil(F.log2("size")),
            }
        )
        .withColumn(
            "signature", F.slice(F.sort_array(distinct_shingles(F.xxhash64)), 1, length)
        )
        .drop("words")
    )


def _signatures(documents: DataFrame, partitions: list[Row], width: int) -> DataFrame:
    """Return each document's ``width``-word shingle hashes, up to the largest an item may need."""

    def filter_hashes(hashes: Column) -> Column:
        max_hash = F.lit(None).cast("bigint")
        for row in sorted(partitions, key=lambda row: row.ceiling):
            if row.width == width:
                max_hash = F.when(F.size(hashes) >= row.needed, row.ceiling).otherwise(
                    max_hash
                )
        return F.filter(hashes, lambda value: value <= max_hash)

    signature = _evaluate_once(_shingles(_words(), width, F.xxhash64), filter_hashes)
    keyed_docs = documents.select(document_key(), "text")
    return keyed_docs.select("key", F.explode(signature).alias("value"))


def _candidates(signatures: DataFrame, index: DataFrame) -> DataFrame:
    """Return the candidate (document ``key``, ``item``) pairs with enough signature overlap."""
    min_matches = F.size("signature") - (F.col("size") - F.col("needed"))
    postings = index.select(
        "item", min_matches.alias("least"), F.explode("signature").alias("value")
    )
    probes, _ = split_by_bloom_filter(signatures, postings, ["value"])
    matches = skew_join(probes.distinct(), postings, ["value"]).groupBy(
        "key", "item", "least"
    )
    return matches.count().filter("count >= least").select("key", "item")


def _words() -> Column:
    return F.array_remove(F.split(F.lower(text_or_empty()), _WORD_SEPARATOR), "")


def _shingles(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to every sliding window of ``width`` words."""

    def map_windows(tokens: Column) -> Column:
        last_start = F.size(tokens) - width
        starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
            F.array()
        )
        return F.transform(
            starts, lambda i: combine(*[tokens[i + k] for k in range(width)])
        )

    return _evaluate_once(words, map_windows)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once per row, however often ``func`` references it inside a lambda."""
    return F.transform(F.array(expr), lambda x: func(x))[0]

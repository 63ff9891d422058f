"""Weighted data mixing, with each source's word budget solved as a subset-sum problem.

Each source is repeated in full as many times as fits in its target. To fill the remainder, its
documents are bucketed by exact length. Most of the remainder is sampled proportionally from all
buckets, preserving the source's length distribution, and a bounded knapsack over the bucket counts
fills the rest to the exact word count. Within a bucket, documents are selected in seeded hash order.

The task for a source receives one row per distinct length, fewer than sqrt(2 * total words). The
documents themselves are ranked across all tasks, so neither a large source nor a common length
causes partition skew.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.frames import (
    attach_rows,
    row_key,
    stored,
    text_or_empty,
    word_count,
)
from creditmart.operators.joins import skew_join
from creditmart.operators.ordering import with_row_index, with_running_totals
from creditmart.scratch import checkpoint

# Word budget reserved for the knapsack step. Twice the longest document is used if that is larger.
_KNAPSACK_WORDS = 2**15


def round_robin_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign ``pattern`` weights round-robin to the sources, sorted by code point, nulls last."""
    sources = checkpoint(documents.select("source").distinct())
    indexed = with_row_index(sources, [F.asc_nulls_last("source")], "number")
    weight = F.lit([float(value) for value in pattern])[F.col("number") % len(pattern)]
    return indexed.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    ``weights`` has ``source`` and ``weight`` columns. The budget, ``budget_share`` times the total
    word count, is allocated to sources by weight. Each target is capped at ``max_repeats`` times
    the source's size, and the excess is redistributed to the other sources. Returns one row per
    input row with ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words),
    ``source`` and ``copies``.

    A null source is treated like any other. Sources without a positive weight get no budget, and
    multiple weights for one source are summed. Rows without words, including null texts, are never
    selected. Duplicate rows and rows with a null id count as separate documents. Empty input gives
    empty output.
    """
    projected = documents.select("doc_id", "text", "source")
    return _compute_copy_counts(
        projected, weights, budget_share, max_repeats, seed
    ).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "origin.source",
        "copies",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each full input row, repeated according to its copy count from ``plan_mix``."""
    plan = _compute_copy_counts(documents, weights, budget_share, max_repeats, seed)
    selected = attach_rows(plan.filter("copies > 0").select("key", "copies"), documents)
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive length to select to total ``budget`` words.

    If the knapsack cannot meet the budget exactly, the closest reachable total is used. The error
    is at most half the length of the longest document.
    """
    total_words = int(lengths @ counts)
    proportional_budget = max(
        budget - max(_KNAPSACK_WORDS, 2 * int(lengths.max(initial=0))), 0
    )
    selected = np.zeros_like(counts)
    cumulative_words = selected_words = 0
    for i in np.argsort(-lengths):
        length, count = int(lengths[i]), int(counts[i])
        cumulative_words += length * count
        selected[i] = min(
            count,
            (cumulative_words * proportional_budget // total_words - selected_words)
            // length,
        )
        selected_words += length * int(selected[i])
    return selected + _bounded_knapsack(
        lengths, counts - selected, budget - selected_words, seed
    )


def _bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Select up to ``counts`` documents of each length, with a total closest to ``budget``."""
    # Binary splitting: bundles of 1, 2, 4, ... documents, each used at most once, form any count.
    bundles = []
    for length_index, count in enumerate(
        np.minimum(counts, 2 * budget // lengths).tolist()
    ):
        for power in range(count.bit_length()):
            bundles.append((length_index, min(2**power, count - 2**power + 1)))
    np.random.default_rng(seed).shuffle(bundles)
    bundles.sort(key=lambda bundle: bundle[1])

    reachable = np.arange(2 * budget + 1) == 0
    last_bundle = np.zeros(len(reachable), np.int32)
    for bundle_index, (length_index, count) in enumerate(bundles):
        if reachable[budget]:
            break
        n_words = int(lengths[length_index]) * count
        new_sums = np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:]) + n_words
        reachable[new_sums], last_bundle[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while remaining:
        length_index, count = bundles[last_bundle[remaining]]
        selected[length_index] += count
        remaining -= lengths[length_index] * count
    return selected


def _compute_copy_counts(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    if budget_share < 0 or max_repeats < 1:
        raise ValueError("budget_share must be at least 0 and max_repeats at least 1")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    size = word_count(text_or_empty()).alias("size")
    sizes = stored(
        documents.select(row_key(documents), source_key, size), "word-counts"
    )
    sample_hash = F.xxhash64(F.lit(seed), "key.doc_id")
    ranked = with_row_index(sizes, ["origin", "size", sample_hash, "key"], "rank")
    buckets = checkpoint(
        ranked.groupBy("origin", "size").agg(
            F.count("*").alias("n"), F.min("rank").alias("first")
        )
    )
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    weights = valid_weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    buckets = skew_join(
        buckets,
        _compute_source_targets(buckets, weights, budget_share, max_repeats),
        ["origin"],
    )

    def compute_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        lengths = table["size"].to_numpy()
        counts = table["n"].to_numpy()
        source_size = table["source_size"][0].as_py()
        target = table["target"][0].as_py()
        passes, remainder = divmod(round(target), max(source_size, 1))
        has_words = lengths > 0
        quota = np.zeros_like(counts)
        quota[has_words] = fit_budget(
            lengths[has_words], counts[has_words], remainder, seed
        )
        return table.append_column("passes", [passes * has_words]).append_column(
            "quota", [quota]
        )

    quota_columns = dict.fromkeys(["passes", "quota"], F.lit(None).cast("bigint"))
    schema = buckets.withColumns(quota_columns).schema.toNullable()
    quotas = buckets.groupBy("origin").applyInArrow(compute_quotas, schema)
    within_quota = (F.col("rank") - F.col("first") < F.col("quota")).cast("bigint")
    joined = skew_join(ranked, quotas, ["origin", "size"])
    return joined.withColumn("copies", (F.col("passes") + within_quota).cast("int"))


def _compute_source_targets(
    buckets: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` in words, using water-filling.

    Sources reach their limits in ascending order of limit / weight. For each source, assuming that
    all earlier ones are at their limit gives a candidate level in words per unit of weight. The
    actual level is the maximum of these candidates.
    """
    sizes = buckets.groupBy("origin").agg(
        F.sum(F.expr("size * n")).alias("source_size")
    )
    limit = F.col("source_size") * max_repeats
    sources = checkpoint(
        sizes.join(weights, "origin", "left").withColumn("limit", limit)
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    order = [F.col("limit") / F.col("weight"), "origin"]
    running_totals = with_running_totals(
        sources.dropna(subset="weight"), [], order, ["limit", "weight"]
    )
    words_per_weight = F.try_divide(
        budget - F.col("limit_before"), F.col("weight_total") - F.col("weight_before")
    )
    level = running_totals.agg(F.max(words_per_weight)).first()[0] or 0.0
    target = F.least(F.col("limit").cast("double"), F.zeroifnull("weight") * level)
    return sources.select("origin", "source_size", target.alias("target"))

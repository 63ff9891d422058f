"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both inputs
come directly from a shuffle, nothing downstream depends on the join's partitioning, and the join
type allows splitting the skewed side. These joins always produce such a plan. Only the bounded-size
Bloom filter is explicitly broadcast; Spark chooses a broadcast join when a side is small enough.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.scratch import checkpoint

# Frequency weight: the number of identical rows a row represents. Profiling and model metrics apply
# it, so they can be computed for a many-to-many join without materialising the join.
WEIGHT = "row_weight"

# Target number of rows per key that one task reads from each side of a salted join.
TILE = 1000

# With at most this many rows on one side, a key's join output stays linear in the input size.
_HARMLESS_REPEATS = 4
_MAX_TASKS = 100_000
_SIDES = ("_left", "_right")

# The Bloom filter has at most 2**20 rows of two integers, regardless of the number of keys.
_SIEVE_ADDRESS_BITS = 20


def with_default_weight(rows: DataFrame) -> DataFrame:
    """Add a weight column set to 1 if there is none."""
    return rows if WEIGHT in rows.columns else rows.withColumn(WEIGHT, F.lit(1))


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` so AQE can split skewed partitions on the left (both sides if inner).

    A hash of the keys is added as an extra join key. It does not change the result, but forces
    dedicated shuffles; sharing them with an adjacent aggregation or join on the same keys would
    prevent splitting. It also lets the sort compare integers instead of similar strings.
    """
    _require_same_types(left, right, keys)
    key_hash = F.xxhash64(*keys)
    left = left.withColumn("_route", key_hash)
    right = right.withColumn("_route", key_hash)
    return left.join(right, ["_route", *keys], how).drop("_route")


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for ``keys`` in ``lookup_df``.

    A bounded-size Bloom filter is broadcast, so non-matches need no shuffle. False positives grow
    beyond ten million lookup keys, so possible matches must be confirmed with an exact join.
    """
    _require_same_types(rows, lookup_df, keys)
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 64 - _SIEVE_ADDRESS_BITS).alias(
        "_address"
    )
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), bits.bitwiseAND(63).cast("int")
        )
        for bits in (key_hash, F.shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bitmap = lookup_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = rows.select("*", word_index).join(F.broadcast(bitmap), "_address", "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed.filter(cond).drop("_address", "_bits")
        for cond in (may_match, ~may_match)
    )


def bloom_semi_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join to ``lookup_df`` on ``keys``, using a Bloom filter to reduce the shuffle.

    ``lookup_df`` is read twice, so it should be materialised. Null keys never match.
    """
    candidates, _ = split_by_bloom_filter(rows, lookup_df, keys)
    return skew_join(candidates, lookup_df.select(*keys).distinct(), keys, "left_semi")


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if join key types differ, since equal values would hash differently."""
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise ValueError(f"{key} must have the same type on both sides of a join")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tile: int = TILE,
) -> DataFrame:
    """Run a many-to-many inner or left join where both sides may have skewed keys.

    Rows are first counted per key to handle two cases that AQE cannot. AQE detects skew by input
    size, so it misses keys where a few thousand rows per side produce millions of pairs; these are
    salted into tiles of about ``tile`` by ``tile`` rows. AQE also cannot split the right side of a
    left join, so unmatched left rows are unioned with an inner join instead.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    num_pairs = F.col("_left").cast("double") * F.col("_right")
    is_skewed = (num_pairs > tile**2) & (F.least("_left", "_right") > _HARMLESS_REPEATS)
    is_unmatched = F.col("_right") == 0
    key_counts = _count_rows_per_key(left, right, keys)
    flagged_keys = checkpoint(
        key_counts.filter(is_skewed | is_unmatched if how == "left" else is_skewed)
    )

    if num_tiles := flagged_keys.agg(F.ceil(F.sum(num_pairs) / tile**2)).first()[0]:
        salt_counts = flagged_keys.filter(is_skewed).withColumns(
            {s: F.ceil(F.col(s) / tile) for s in _SIDES}
        )
        unsalted = skew_join(
            skew_join(left, salt_counts, keys, "left_anti"), right, keys
        )
        parts = [
            unsalted,
            _grid_salted_join(
                left, right, keys, salt_counts, min(num_tiles, _MAX_TASKS)
            ),
        ]
    else:
        parts = [skew_join(left, right, keys)]
    if how == "left":
        # Wrap the keys in a struct to make the lookup null-safe.
        key = F.struct(*keys).alias("_key")
        unmatched = flagged_keys.filter(is_unmatched).select(key)
        parts.append(skew_join(left.select("*", key), unmatched, ["_key"], "left_semi"))
    return union_tables(parts).drop("_key")


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count rows per key as ``_left`` and ``_right``. Null keys never match: ``_right`` is 0."""
    can_match = reduce(operator.and_, [F.col(name).isNotNull() for name in keys])
    tagged = [
        rows.select(*keys, F.lit(1).alias(side))
        for rows, side in zip((left, right.filter(can_match)), _SIDES)
    ]
    return (
        union_tables(tagged)
        .groupBy(*keys)
        .agg(*[F.count(side).alias(side) for side in _SIDES])
    )


def _grid_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_counts: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Join the keys in ``salt_counts``, which holds the number of salt buckets for each side."""
    salted_keys = [*keys, *_SIDES]

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        # Duplicate rows need different salts, so the salt is nondeterministic and must be
        # checkpointed to stay stable across task retries.
        salt = F.pmod(F.monotonically_increasing_id(), F.col(side))
        salted = checkpoint(skew_join(rows, salt_counts, keys).withColumn(side, salt))
        replicated = salted.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
        )
        return replicated.repartition(num_partitions, *salted_keys).hint("merge")

    joined = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), salted_keys
    )
    return joined.drop(*_SIDES)


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_join_weights(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Replace an inner join with a weighted union, for analysing each table's columns separately.

    Each row is weighted by the number of times it would appear in the join.
    A key with a million rows in each of two tables yields two million rows, not their product.
    """
    indices = range(len(tables))
    tagged = [table.withColumn("_table", F.lit(i)) for i, table in enumerate(tables)]
    rows = checkpoint(union_tables(tagged))
    counts = [F.count_if(F.col("_table") == i) for i in indices]
    fan_outs = [
        math.prod(counts[:i] + counts[i + 1 :], start=F.lit(1)) for i in indices
    ]
    weights = (
        rows.groupBy(key)
        .agg(
            F.array(*fan_outs).alias("_repeats"),
            F.array_min(F.array(*counts)).alias("_least"),
        )
        .filter("_least > 0")
    )
    matched = skew_join(rows, weights, [key]).withColumn(
        WEIGHT, F.expr("_repeats[_table]")
    )
    return matched.drop("_table", "_repeats", "_least")

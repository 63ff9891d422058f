"""Per-customer feature means and standard deviations: overall, merged or cumulative.

The *moments* of a set of rows are ``n_rows`` and, for each feature, the non-null count (``_n``),
the sum (``_sum``) and the sum of squared deviations from the mean (``_m2``). Moments of disjoint
sets can be merged without the source rows, using the pairwise formulas of Chan, Golub and LeVeque
(1979). These add only non-negative terms, so large values with low variance lose no precision.

Spark's shuffle, sort and storage costs grow with the column count. When there are about as many
moment rows as source rows, they are therefore *packed* into one binary column, ``packed``, with a
``features`` column describing its layout.
"""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from creditmart.functions.sql_text import quoted
from creditmart.functions.wide import exclude_from_whole_stage_codegen
from creditmart.operators import moment_batches
from creditmart.operators.cleaning import feature_columns
from creditmart.schemas import DOUBLE, LONG

_STAT_SUFFIXES = ("n", "sum", "m2", "mean", "std")

# Relative tolerance for the rounding error from merging partial aggregates of constant values.
_EPSILON_SQL = "1e-15D"


def _render_feature_exprs(features: Sequence[str], *templates: str) -> list[str]:
    """Render SQL templates per feature: ``{x}`` is its column and ``{n}`` the column ``<x>_n``."""
    return [
        template.format(
            x=quoted(name),
            **{stat: quoted(f"{name}_{stat}") for stat in _STAT_SUFFIXES},
        )
        for name in features
        for template in templates
    ]


def _aggregate(
    rows: DataFrame, keys: Sequence[str], *expressions: Column | str
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[F.expr(e) if isinstance(e, str) else e for e in expressions]
    )


def get_feature_names(moments_df: DataFrame) -> list[str]:
    """Return the feature names in a DataFrame of unpacked moments."""
    return [
        name.removesuffix("_m2") for name in moments_df.columns if name.endswith("_m2")
    ]


def entity_stats(
    rows: DataFrame, key: str = "customer_id", also: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``<feature>_mean`` and the sample ``<feature>_std`` per key.

    Extra aggregates in ``also`` precede these columns. Nulls are ignored per feature. The standard
    deviation requires two values and is 0 when all are equal. Supports streaming DataFrames.
    """
    stat_exprs = _render_feature_exprs(
        feature_columns(rows),
        "avg({x}) AS {mean}",
        f"if(stddev({{x}}) <= abs(avg({{x}})) * {_EPSILON_SQL}, 0D, stddev({{x}})) AS {{std}}",
    )
    if not stat_exprs:
        raise ValueError("the table has no feature columns")
    return _aggregate(rows, [key], *also, *stat_exprs)


def _key_fields(rows: DataFrame, keys: Sequence[str]) -> list[StructField]:
    return rows.select(*map(quoted, keys)).schema.fields


def _packed_schema(rows: DataFrame, keys: Sequence[str]) -> StructType:
    return StructType([*_key_fields(rows, keys), StructField("packed", BinaryType())])


def _unpacked_schema(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> StructType:
    dtypes = {"n": LONG, "sum": DOUBLE, "m2": DOUBLE}
    fields = [
        StructField(f"{name}_{stat}", dtypes[stat])
        for name in features
        for stat in dtypes
    ]
    return StructType([*_key_fields(rows, keys), StructField("n_rows", LONG), *fields])


def _repartition_and_sort(
    df: DataFrame, keys: Sequence[str], *order_by: str
) -> DataFrame:
    """Repartition by key and sort within partitions.

    Sorting on the key's hash first avoids costly comparisons of similar strings.
    """
    key_cols = list(map(quoted, keys))
    hashed_df = df.repartition(*key_cols).withColumn("_hash", F.xxhash64(*key_cols))
    return hashed_df.sortWithinPartitions("_hash", *key_cols, *order_by).drop("_hash")


def _pack_source_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack source rows, pre-aggregating duplicate keys within each batch.

    When most keys have a single row, a regular aggregation would shuffle five numbers per value.
    """
    cast_exprs = _render_feature_exprs(feature_columns(rows), "double({x}) AS {x}")
    pack = partial(moment_batches.pack_values, n_keys=len(keys))
    return (
        rows.selectExpr(*map(quoted, keys), *cast_exprs)
        .mapInArrow(pack, _packed_schema(rows, keys))
        .withColumn("features", F.lit(None).cast("string"))
    )


def moments(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the rows into packed moments per key."""
    features = feature_columns(rows)
    merge = partial(moment_batches.merge_packed, features=features)
    merged_df = _repartition_and_sort(_pack_source_rows(rows, keys), keys).mapInArrow(
        merge, _packed_schema(rows, keys)
    )
    return merged_df.withColumn("features", F.lit(json.dumps(features)))


def pack_moments(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert unpacked moments to the packed format so they can be merged again."""
    features = get_feature_names(rows)
    reordered_df = rows.select(
        *map(quoted, _unpacked_schema(rows, keys, features).names)
    )
    pack = partial(moment_batches.pack_columns, n_keys=len(keys))
    packed_df = reordered_df.mapInArrow(pack, _packed_schema(rows, keys))
    return packed_df.withColumn("features", F.lit(json.dumps(features)))


def merge_moments(
    df: DataFrame, key: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Merge packed moments into one unpacked row per key.

    Features are matched by name. If ``features`` is omitted, an extra pass collects all feature
    names from the input. A null ``packed`` value represents zero rows.
    """
    if features is None:
        layouts = sorted(df.select("features").dropna().distinct().collect())
        features = [name for (layout,) in layouts for name in json.loads(layout)]
    features = list(dict.fromkeys(features))
    schema = _unpacked_schema(df, [key], features)
    merge = partial(
        moment_batches.merge_to_columns,
        features=features,
        schema=to_arrow_schema(schema),
    )
    layout_override = F.nullif("features", F.lit(json.dumps(features))).alias(
        "features"
    )
    projected_df = df.select(quoted(key), "packed", layout_override)
    return _repartition_and_sort(projected_df, [key]).mapInArrow(merge, schema)


def stats_from_moments(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive ``n_rows`` and the :func:`entity_stats` columns from unpacked moments."""
    stddev_sql = "sqrt({m2} / ({n} - 1))"
    stat_exprs = _render_feature_exprs(
        get_feature_names(rows),
        "try_divide({sum}, {n}) AS {mean}",
        f"CASE WHEN {{n}} < 2 THEN NULL WHEN {stddev_sql} <= abs({{sum}} / {{n}}) * {_EPSILON_SQL} THEN 0D"
        f" ELSE {stddev_sql} END AS {{std}}",
    )
    n_rows = exclude_from_whole_stage_codegen(F.col("n_rows")).alias("n_rows")
    return rows.select(*map(quoted, keys), n_rows, *map(F.expr, stat_exprs))


def cumulative_stats(rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """Compute each key's cumulative statistics as of each of its snapshot dates.

    Uses a single shuffle of rows about as wide as the input. Rows with the same key and date are
    aggregated before and after the shuffle, so a task holds at most one row per day even for a hot
    key. Rows with a null key or date are dropped.
    """
    keys = [key, "snapshot_date"]
    features = feature_columns(rows)
    schema = _unpacked_schema(rows, keys, features)
    accumulate = partial(
        moment_batches.running, features=features, schema=to_arrow_schema(schema)
    )
    partials_df = _repartition_and_sort(
        _pack_source_rows(rows.dropna(subset=keys), keys), [key], "snapshot_date"
    )
    return stats_from_moments(partials_df.mapInArrow(accumulate, schema), keys)

"""Column distributions for histograms, density curves and heat maps.

:func:`weighted_observations` unpivots any number of columns into long format. Histograms and
density curves take two passes over it and shuffle only partial aggregates. Exact quantiles use
:func:`frequencies`, which has one row per distinct value, so skewed values add no extra cost.
Everything except the sketches honours row weights.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from creditmart.functions.sql_text import number, quoted
from creditmart.operators.cleaning import drop_incomplete
from creditmart.operators.joins import WEIGHT, with_default_weight
from creditmart.operators.matrix_sums import sum_over_batches
from creditmart.operators.ordering import with_row_index, with_running_totals
from creditmart.scratch import checkpoint
from creditmart.session import create_small_df

BINS = 30
PERCENTILES = (1, 25, 50, 75, 99)

# Densities below the floor are reported as 0. Terms too small to affect the result are skipped.
DENSITY_FLOOR = 1e-30
_DENSITY_EPSILON = DENSITY_FLOOR * 1e-17

# With 99% confidence, the rank error of a KLL sketch of size k is below ERROR / k ** DECAY.
_KLL_ERROR = 2.296
_KLL_DECAY = 0.9723
_KLL_MAX_SIZE = 65_535


def row_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows, per group or overall, as ``n_rows``."""
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count each non-null value of a column and rank by descending frequency as ``place``."""
    non_null = with_default_weight(df).filter(F.col(column).isNotNull())
    counts = non_null.groupBy(column).agg(F.sum(WEIGHT).alias("n"))
    ranked = with_row_index(counts, [F.desc("n"), column], "place")
    return ranked.withColumn("place", (F.col("place") + 1).cast("int"))


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns to ``column_no`` and ``value``, converting NaN to null."""
    values = F.expr(f"array({', '.join(map(number, columns))})")
    return df.select(*keep, F.posexplode(values).alias("column_no", "value"))


def weighted_observations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns to ``feature``, ``value`` and weight ``n``, dropping null and NaN values."""
    feature = F.lit(list(columns))[F.col("column_no")].alias("feature")
    non_null = unpivot_numeric(with_default_weight(df), columns, keep=[WEIGHT]).filter(
        F.col("value").isNotNull()
    )
    return non_null.select(feature, "value", F.col(WEIGHT).cast("bigint").alias("n"))


def frequencies(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    keep_missing: bool = False,
) -> DataFrame:
    """Build a frequency table of numeric columns, with ``feature``, ``value`` and ``n``.

    Null and NaN are skipped unless ``keep_missing`` is set, which counts them together as null.
    The result is checkpointed because callers read it several times.
    """
    counts = (
        unpivot_numeric(with_default_weight(df), columns, keep=[*by, WEIGHT])
        .filter(F.col("value").isNotNull() | F.lit(keep_missing))
        .groupBy("column_no", *by, "value")
        .agg(F.sum(WEIGHT).alias("n"))
    )
    feature = F.lit(list(columns))[F.col("column_no")]
    return checkpoint(counts.select(feature.alias("feature"), *by, "value", "n"))


def collect_summary_stats(observations: DataFrame) -> list[Row]:
    """Collect per-feature summary statistics from :func:`weighted_observations` in one pass.

    Each row has ``size`` (total weight), ``least``, ``greatest``, ``mean`` and ``spread`` (sum of
    squared deviations from the mean). Spark has no weighted variance, so values are grouped by
    weight first.
    """
    stats_by_weight = observations.groupBy("feature", "n").agg(
        F.sum("n").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.avg("value").alias("own_mean"),
        F.var_pop("value").alias("variance"),
    )
    size = F.col("size")
    feature_window = Window.partitionBy("feature")
    mean = F.sum(size * F.col("own_mean")).over(feature_window) / F.sum(size).over(
        feature_window
    )
    return (
        stats_by_weight.withColumn("mean", mean)
        .groupBy("feature")
        .agg(
            F.sum(size).alias("size"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            F.max("mean").alias("mean"),
            F.sum(size * F.expr("variance + pow(own_mean - mean, 2)")).alias("spread"),
        )
        .collect()
    )


def histogram(observations: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute an equal-width histogram per feature from :func:`weighted_observations`.

    Empty bins are kept, and the last bin includes the maximum. The range of a constant feature is
    padded by 0.5 on each side.
    """
    min_value = F.min("value")
    max_value = F.max("value")
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    # Collects only one row per feature.
    bound_rows = (
        observations.groupBy("feature")
        .agg(min_value - padding, max_value + padding)
        .collect()
    )
    bounds = create_small_df(
        observations.sparkSession, bound_rows, "feature string, a double, b double"
    )
    lower = F.col("a")
    upper = F.col("b")
    bin_index = F.col("bin")
    bin_expr = F.least(
        F.floor(F.try_divide(bins * (F.col("value") - lower), upper - lower)),
        F.lit(bins - 1),
    )
    binned = observations.join(F.broadcast(bounds), "feature").select(
        "feature", lower, upper, bin_expr.cast("int").alias("bin"), "n"
    )
    empty_bins = bounds.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))), F.lit(0)
    )

    def bin_edge(index: Column) -> Column:
        return F.when(index < bins, lower + (index * (upper - lower)) / bins).otherwise(
            upper
        )

    return (
        binned.union(empty_bins)
        .groupBy("feature", lower, upper, bin_index)
        .agg(F.sum("n").alias("n"))
        .select(
            "feature",
            bin_index,
            bin_edge(bin_index).alias("lo"),
            bin_edge(bin_index + 1).alias("hi"),
            "n",
        )
    )


def density_curve(
    observations: DataFrame, num_points: int = 200, bins: int = BINS
) -> DataFrame:
    """Compute each feature's Gaussian kernel density estimate on a uniform grid over its range.

    The bandwidth follows Scott's rule. ``scaled`` is the density scaled to match a histogram with
    ``bins`` bins. Features with fewer than two distinct values in :func:`weighted_observations` are
    skipped. Each grid point sums only the values within the kernel's cutoff radius, a fraction that
    shrinks with the bandwidth as the table grows.
    """
    feature_stats = [
        stats
        for stats in collect_summary_stats(observations)
        if stats.least < stats.greatest
    ]
    bandwidths = [
        math.sqrt(stats.spread / (stats.size - 1)) * stats.size**-0.2
        for stats in feature_stats
    ]
    grids = [
        s.least + np.arange(num_points) * (s.greatest - s.least) / (num_points - 1)
        for s in feature_stats
    ]

    def compute_kernel_sums(batch: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(grids), num_points))
        for feature_index, (grid, h) in enumerate(zip(grids, bandwidths)):
            feature_rows = batch[batch[:, 0] == feature_index + 1]
            _, values, weights = feature_rows[feature_rows[:, 1].argsort()].T
            radius = h * math.sqrt(
                2 * max(-math.log(h) - math.log(_DENSITY_EPSILON), 0)
            )
            starts = values.searchsorted(grid - radius)
            stops = values.searchsorted(grid + radius)
            for point_index in np.flatnonzero(starts < stops):
                neighbours = slice(starts[point_index], stops[point_index])
                z = (grid[point_index] - values[neighbours]) / h
                sums[feature_index, point_index] = weights[neighbours] @ np.exp(
                    -0.5 * z * z
                )
        return sums

    feature_names = F.lit([stats.feature for stats in feature_stats]).cast(
        "array<string>"
    )
    indexed = observations.select(
        F.array_position(feature_names, F.col("feature")).alias("no"), "value", "n"
    )
    kernel_sums = sum_over_batches(
        indexed, compute_kernel_sums, (len(grids), num_points)
    )
    curve_rows = []
    for stats, grid, h, kernel_sum in zip(
        feature_stats, grids, bandwidths, kernel_sums
    ):
        density = kernel_sum / (stats.size * h * math.sqrt(2 * math.pi))
        density[density < DENSITY_FLOOR] = 0
        scaled = density * stats.size * (stats.greatest - stats.least) / bins
        curve_rows += zip(
            [stats.feature] * num_points, range(num_points), grid, density, scaled
        )
    schema = "feature string, point_no int, x double, density double, scaled double"
    return create_small_df(observations.sparkSession, curve_rows, schema)


def value_at(position: Column) -> Column:
    """Build an aggregate expression for the value at a zero-based sorted position.

    Expects a frequency table with running totals.
    """
    offset = position - F.col("n_before")
    return F.max(F.when((offset >= 0) & (offset < F.col("n")), F.col("value")))


def quantiles(
    counts: DataFrame, features: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles from :func:`frequencies` using linear interpolation.

    Spark's ``percentile`` holds all distinct values of a column in one task; this ranks them across
    tasks. A feature without values gets ``n`` 0 and a null ``quantile``.
    """
    if not all(isinstance(pct, int) and 0 <= pct <= 100 for pct in percentiles):
        raise ValueError("percentiles are whole numbers from 0 to 100")
    total_count = F.max("n_total")

    def interpolate_quantile(pct: int) -> Column:
        lower_index = F.expr(f"(n_total - 1) * {pct} div 100")
        low = value_at(lower_index)
        high = value_at(F.least(lower_index + 1, F.col("n_total") - 1))
        return low + ((total_count - 1) * pct % 100) / 100 * (high - low)

    feature_quantiles = (
        with_running_totals(counts, ["feature"], ["value"], ["n"])
        .groupBy("feature")
        .agg(
            total_count.alias("n"),
            F.array(*map(interpolate_quantile, percentiles)).alias("found"),
        )
    )
    requested = create_small_df(
        counts.sparkSession,
        [
            (name, index, pct)
            for name in features
            for index, pct in enumerate(percentiles)
        ],
        "feature string, place int, pct int",
    )
    return requested.join(F.broadcast(feature_quantiles), "feature", "left").select(
        "feature",
        "pct",
        F.zeroifnull("n").alias("n"),
        F.expr("found[place]").alias("quantile"),
    )


def percentile(df: DataFrame, column: str, pct: int = 99) -> float | None:
    """Return one exact percentile of a column, or None if it has no values."""
    return quantiles(frequencies(df, [column]), [column], [pct]).first()["quantile"]


def trim_above_quantile(df: DataFrame, column: str, pct: int = 99) -> DataFrame:
    """Drop rows where a column is missing or above the given percentile. Values are not clipped."""
    return df.filter(F.col(column) <= F.lit(percentile(df, column, pct)))


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per group in one pass, within a normalised rank error of ``rank_error``.

    Each column gets a KLL sketch (Karnin, Lang and Liberty, 2016). The error is probabilistic, so
    the sketch is sized to stay within a quarter of ``rank_error`` with 99% confidence. Results for
    small groups are exact.
    """
    sketch_size = math.ceil((_KLL_ERROR / (rank_error / 4)) ** (1 / _KLL_DECAY))
    if sketch_size > _KLL_MAX_SIZE:
        raise ValueError(f"a rank error of {rank_error} needs exact quantiles")
    sketches = [
        F.struct(
            F.lit(name).alias("feature"),
            F.expr(f"count({number(name)}) AS n"),
            F.expr(
                f"kll_sketch_agg_double({number(name)}, {max(sketch_size, 8)}) AS sketch"
            ),
        )
        for name in columns
    ]
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    return (
        df.groupBy(*by)
        .agg(F.array(*sketches).alias("sketches"))
        .select(*by, F.inline("sketches"))
        .filter("n > 0")
        .select(*by, "feature", "n", F.posexplode(estimates).alias("place", "estimate"))
        .withColumn("pct", F.lit(list(percentiles))[F.col("place")])
        .select(*by, "feature", "pct", "n", "estimate")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns, using only complete rows.

    The correlation is null if either column is constant. Takes two passes regardless of the number
    of columns: one for the means and one for the sums of centred cross-products.
    """
    complete_df = checkpoint(
        with_default_weight(drop_incomplete(df, columns)).select(*columns, WEIGHT)
    )
    quoted_columns = [quoted(name) for name in columns]
    total_weight, means, has_variance = complete_df.selectExpr(
        f"coalesce(sum({WEIGHT}), 0)",
        f"array({', '.join(f'sum(double({c}) * {WEIGHT}) / sum({WEIGHT})' for c in quoted_columns)})",
        f"array({', '.join(f'min({c}) < max({c})' for c in quoted_columns)})",
    ).first()
    mean_vector = np.array(means, dtype=float)
    num_columns = len(columns)

    def compute_weighted_cross_products(batch: np.ndarray) -> np.ndarray:
        deviations = batch[:, :-1] - mean_vector
        return deviations.T @ (deviations * batch[:, -1:])

    cross_products = sum_over_batches(
        complete_df, compute_weighted_cross_products, (num_columns, num_columns)
    )
    norms = np.sqrt(np.diag(cross_products))

    def compute_correlation(i: int, j: int) -> float | None:
        if not (has_variance[i] and has_variance[j]):
            return None
        return (
            1.0
            if i == j
            else float(np.clip(cross_products[i, j] / (norms[i] * norms[j]), -1, 1))
        )

    pairs = [
        (feature_a, feature_b, total_weight, compute_correlation(i, j))
        for i, feature_a in enumerate(columns)
        for j, feature_b in enumerate(columns)
    ]
    schema = "feature_a string, feature_b string, n bigint, correlation double"
    return create_small_df(df.sparkSession, pairs, schema)

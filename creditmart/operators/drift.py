"""Distribution metrics: monthly drift from a baseline, and separation of good and bad loans.

All metrics sum ``(a - e) * ln(a / e)`` over bins, where ``a`` and ``e`` are a bin's proportions in
the two populations. Each metric scans its input once and then works on aggregated counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditmart.dates import DateLike, as_date
from creditmart.functions.stats import psi_term, total
from creditmart.operators.cleaning import is_in_date_range
from creditmart.operators.ordering import with_running_totals
from creditmart.operators.profiling import frequencies, value_at


def _bin_sizes(bins: range) -> list[Column]:
    sizes = [
        total(F.when(F.col("bin") == b, F.col("n"))).alias(f"bin_{b}") for b in bins
    ]
    return [F.sum("n").alias("n_rows"), *sizes]


def _psi(bins: range, in_baseline: Column, window: WindowSpec) -> Column:
    """Compute the PSI of each row's bin counts against the baseline rows in its window."""

    def sum_baseline(column: str) -> Column:
        return F.sum(F.when(in_baseline, F.col(column))).over(window)

    return sum(
        psi_term(
            F.col(f"bin_{b}") / F.col("n_rows"),
            sum_baseline(f"bin_{b}") / sum_baseline("n_rows"),
        )
        for b in bins
    )


def _psi_by_group(
    counts: DataFrame,
    group: str,
    ref_counts: DataFrame,
    in_baseline: Column,
    num_bins: int,
) -> DataFrame:
    """Compute ``n_rows`` and ``psi`` per feature and group from a frequency table.

    Bin edges are the exact quantiles of ``ref_counts``, and missing values get a separate bin.
    Duplicate edges only produce empty bins, which do not contribute to the PSI.
    """
    value, bins = F.col("value"), range(num_bins + 1)
    quantiles = [
        value_at(F.expr(f"({k} * n_total - 1) div {num_bins}"))
        for k in range(1, num_bins)
    ]
    # One row per feature.
    edges = (
        with_running_totals(
            ref_counts.filter(value.isNotNull()), ["feature"], ["value"], ["n"]
        )
        .groupBy("feature")
        .agg(F.array(*quantiles).alias("edges"))
    )
    bin_index = F.size(
        F.filter(F.coalesce("edges", F.array()), lambda edge: edge < value)
    )
    return (
        counts.join(F.broadcast(edges), "feature", "left")
        .withColumn("bin", F.when(value.isNull(), num_bins).otherwise(bin_index))
        .groupBy("feature", group)
        .agg(*_bin_sizes(bins))
        .withColumn("psi", _psi(bins, in_baseline, Window.partitionBy("feature")))
        .select("feature", group, "n_rows", "psi")
    )


def feature_drift(
    df: DataFrame,
    features: Sequence[str],
    baseline_start: DateLike,
    baseline_end: DateLike,
    num_bins: int = 10,
) -> DataFrame:
    """Compute each feature's population stability index (PSI) per snapshot date after the baseline.

    Uses ``num_bins`` quantile bins derived from the baseline (deciles by default).
    """
    day = F.col("snapshot_date")
    # Pool all baseline dates into one group with a null date.
    pooled = df.filter(day >= as_date(baseline_start)).withColumn(
        "snapshot_date", F.when(day > as_date(baseline_end), day)
    )
    counts = frequencies(pooled, features, by=["snapshot_date"], keep_missing=True)
    baseline = counts.filter(day.isNull())
    psi_by_date = _psi_by_group(
        counts, "snapshot_date", baseline, day.isNull(), num_bins
    )
    return psi_by_date.filter(day.isNotNull())


def information_value(
    df: DataFrame, features: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute each feature's information value (IV), the scorecard measure of class separation.

    Unlike AUC, IV captures non-monotonic risk and predictive missing values. Bins are quantiles of
    all rows (deciles by default). The result is null unless both classes are present.
    """
    counts = frequencies(df, features, by=["label"], keep_missing=True)
    overall_counts = counts.groupBy("feature", "value").agg(F.sum("n").alias("n"))
    label = F.col("label")
    return (
        _psi_by_group(counts, "label", overall_counts, label == 0, num_bins)
        .groupBy("feature")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max(F.when(label == 1, F.col("psi"))).alias("information_value"),
        )
    )


def score_drift(
    predictions: DataFrame,
    baseline_start: DateLike,
    baseline_end: DateLike,
    num_bins: int = 10,
) -> DataFrame:
    """Compute one model's mean prediction and ``psi`` per snapshot date, using equal-width bins."""
    prediction = F.col("model_predictions")
    bins = range(num_bins)
    bin_index = F.least(F.floor(num_bins * prediction), F.lit(num_bins - 1))
    monthly = (
        predictions.groupBy("snapshot_date", bin_index.alias("bin"))
        .agg(F.count("*").alias("n"), F.sum(prediction).alias("mass"))
        .groupBy("snapshot_date")
        .agg((F.sum("mass") / F.sum("n")).alias("mean_prediction"), *_bin_sizes(bins))
    )
    # The unpartitioned window holds only one row per snapshot date.
    psi = _psi(
        bins, is_in_date_range(baseline_start, baseline_end), Window.partitionBy()
    )
    return monthly.select(
        "snapshot_date", "n_rows", "mean_prediction", psi.alias("psi")
    )

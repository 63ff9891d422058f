"""Binary classification metrics for default prediction.

Ranking metrics are computed from *score counts*: the number of ``positive`` and ``negative`` labels
for each distinct ``score``. This evaluates any number of groups in one job and handles ties at no
extra cost. Row weights are honoured.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.stats import total
from creditmart.operators.joins import WEIGHT, with_default_weight
from creditmart.operators.ordering import with_running_totals
from creditmart.scratch import checkpoint

_LABELS = ("positive", "negative")


def _weighted_count(condition: Column) -> Column:
    return total(F.when(condition, F.col(WEIGHT)))


def label_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the ``positive`` and ``negative`` labels per group."""
    label = F.col("label")
    counts = _weighted_count(label == 1).alias("positive"), _weighted_count(
        label == 0
    ).alias("negative")
    return with_default_weight(df).groupBy(*group_cols).agg(*counts)


def score_counts(
    df: DataFrame, score: Column | str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the labels per group and score."""
    scored_df = df.withColumn(
        "score", F.col(score) if isinstance(score, str) else score
    )
    return label_counts(scored_df, [*group_cols, "score"])


def merge_score_counts(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate score counts to one row per group and score."""
    return counts_df.groupBy(*group_cols, "score").agg(
        *[F.sum(name).alias(name) for name in _LABELS]
    )


def ranking_metrics(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute exact ranking metrics from score counts with one row per group and score.

    ``auc`` is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counted as half. ``advantage`` is ``2 * auc - 1`` and ``gini`` is the same value rounded to
    3 decimals. ``ks`` is the Kolmogorov-Smirnov statistic: the maximum distance between the two
    classes' score CDFs. All four are null unless both classes are present.
    """
    cumulative_df = with_running_totals(counts_df, group_cols, ["score"], _LABELS)
    positive, negative = (F.col(name).cast("double") for name in _LABELS)
    total_pairs = F.sum(positive) * F.sum(negative)
    concordant_pairs = F.sum(positive * (F.col("negative_before") + negative / 2))
    gini = F.try_divide(2 * concordant_pairs - total_pairs, total_pairs)
    cdfs = [
        F.expr(f"try_divide({name}_before + {name}, {name}_total)") for name in _LABELS
    ]
    row_count = positive + negative
    return cumulative_df.groupBy(*group_cols).agg(
        total("positive").alias("n_positive"),
        total("negative").alias("n_negative"),
        F.try_divide(F.sum(F.col("score") * row_count), F.sum(row_count)).alias(
            "mean_score"
        ),
        F.try_divide(concordant_pairs, total_pairs).alias("auc"),
        gini.alias("advantage"),
        F.bround(gini, 3).alias("gini"),
        F.max(F.abs(cdfs[0] - cdfs[1])).alias("ks"),
    )


def roc_auc(
    df: DataFrame, score: Column | str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return label counts, exact ``auc`` and ``gini`` per group. Scores must be non-null."""
    metrics_df = ranking_metrics(score_counts(df, score, group_cols), group_cols)
    return metrics_df.select(*group_cols, "n_positive", "n_negative", "auc", "gini")


def confusion_matrix(
    df: DataFrame,
    score_col: str,
    group_cols: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute the confusion matrix, predicting positive for scores above the threshold.

    ``hard_auc`` is the AUC of these binary predictions, which equals balanced accuracy: the mean of
    the true positive and true negative rates.
    """
    predicted_positive = F.col(score_col) > threshold
    actual_positive = F.col("label") == 1
    hard_auc = F.expr("(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2")
    return (
        with_default_weight(df)
        .groupBy(*group_cols)
        .agg(
            _weighted_count(actual_positive & predicted_positive).alias("tp"),
            _weighted_count(actual_positive & ~predicted_positive).alias("fn"),
            _weighted_count(~actual_positive & predicted_positive).alias("fp"),
            _weighted_count(~actual_positive & ~predicted_positive).alias("tn"),
        )
        .withColumn("hard_auc", hard_auc)
    )


def approx_auc(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    max_error: float = 0.005,
    n_bins: int = 4096,
) -> DataFrame:
    """Estimate AUC to within ``max_error`` from a histogram of predicted probabilities.

    The error is bounded because only pairs in the same bin can be misranked, each by at most 0.5,
    and bins with one distinct score are exact. Falls back to exact ranking if the scores are so
    concentrated that the bound exceeds ``max_error``.
    """
    binned_df = counts_df.groupBy(
        *group_cols, F.floor(F.col("score") * n_bins).alias("bin")
    ).agg(
        *[F.sum(name).alias(name) for name in _LABELS],
        (F.min("score") < F.max("score")).alias("mixed"),
    )
    positive, negative = (F.col(name).cast("double") for name in _LABELS)
    total_pairs = F.sum(positive) * F.sum(negative)
    cumulative_negatives = F.sum(negative).over(
        Window.partitionBy(*group_cols).orderBy("bin")
    )
    ambiguous_pairs = total(F.when(F.col("mixed"), positive * negative))
    estimates_df = checkpoint(
        binned_df.withColumn("beaten", cumulative_negatives - negative / 2)
        .groupBy(*group_cols)
        .agg(
            F.sum("positive").alias("n_positive"),
            F.sum("negative").alias("n_negative"),
            F.try_divide(F.sum(positive * F.col("beaten")), total_pairs).alias("auc"),
            F.try_divide(ambiguous_pairs / 2, total_pairs).alias("error_bound"),
        )
    )
    if not estimates_df.filter(F.col("error_bound") > max_error).isEmpty():
        estimates_df = ranking_metrics(
            merge_score_counts(counts_df, group_cols), group_cols
        )
    return estimates_df.select(
        *group_cols, "n_positive", "n_negative", F.col("auc").alias("auc_estimate")
    )

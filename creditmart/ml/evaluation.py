"""Evaluate stored models and individual features against labels, applying row weights."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.stats import sigmoid
from creditmart.ml import metrics, scoring
from creditmart.ml.bank import TreeModel
from creditmart.ml.splits import PERIODS
from creditmart.operators.joins import (
    WEIGHT,
    split_by_bloom_filter,
    skew_join,
    union_tables,
    with_default_weight,
)
from creditmart.operators.matrix_sums import sum_over_batches
from creditmart.operators.ordering import with_running_totals
from creditmart.operators.profiling import unpivot_numeric
from creditmart.scratch import checkpoint
from creditmart.session import create_small_df


def feature_auc_ranking(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by the distance of their univariate AUC from 0.5, ignoring missing values."""
    values = unpivot_numeric(
        with_default_weight(df), features, keep=["label", WEIGHT]
    ).dropna()
    keys = ["column_no"]
    metrics_df = metrics.ranking_metrics(
        metrics.score_counts(values, "value", keys), keys
    )
    names = create_small_df(
        df.sparkSession, enumerate(features), "column_no int, feature string"
    )
    # The unpartitioned window is safe: there is only one row per feature from here on.
    rank_window = Window.orderBy(F.abs("advantage").desc_nulls_last(), *keys)
    return names.join(F.broadcast(metrics_df), keys, "left").select(
        "feature",
        F.zeroifnull(F.col("n_positive") + F.col("n_negative")).alias("n"),
        "auc",
        F.row_number().over(rank_window).alias("place"),
    )


def feature_importance(df: DataFrame, model: TreeModel) -> DataFrame:
    """Compare a model's full AUC with its AUC when each feature in turn is fixed at its mean."""
    used_features = [
        feature for feature in model.features if model.split_count(feature)
    ]
    margins = scoring.ablation_margins(
        with_default_weight(df), model, used_features, keep=["label", WEIGHT]
    )
    auc_df = metrics.roc_auc(margins, sigmoid(F.col("margin")), ["muted"])
    # Safe to collect: one row per feature, plus one for the full model.
    aucs = dict(auc_df.select("muted", "auc").collect())
    full_auc = aucs.get(None)
    return create_small_df(
        df.sparkSession,
        [
            (name, model.split_count(name), full_auc, aucs.get(name, full_auc))
            for name in model.features
        ],
        "feature string, n_splits int, auc_full double, auc_without double",
    )


def compute_boosting_losses(df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Compute each model's log loss by period and boosting round, to show where it stops improving.

    A single pass evaluates each tree once per row; margins are cumulative sums of the leaf values.
    """
    return union_tables(
        [_staged_losses(df, batch) for batch in scoring.batch_models(models)]
    )


def _staged_losses(df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    stages = [
        (model.name, n_trees)
        for model in models
        for n_trees in range(len(model.trees) + 1)
    ]
    offsets = [i for i, (_, n_trees) in enumerate(stages) if n_trees == 0]
    weight_cols = [
        F.when(F.col("period") == p, F.col(WEIGHT)).otherwise(0).alias(p)
        for p in PERIODS
    ]
    terms = scoring.margin_terms(
        with_default_weight(df), models, keep=["label", *weight_cols]
    )
    shape = len(PERIODS), 1 + len(stages)

    def sum_weights_and_losses(batch: np.ndarray) -> np.ndarray:
        label, weights, leaf_values = np.hsplit(batch, [1, 1 + shape[0]])
        margins = np.hstack(
            [block.cumsum(axis=1) for block in np.hsplit(leaf_values, offsets)]
        )
        losses = np.logaddexp(0, margins) - label * margins
        return np.column_stack([weights.sum(axis=0), weights.T @ losses])

    totals = sum_over_batches(terms, sum_weights_and_losses, shape)
    curves = [
        (name, period, n_trees, int(n_rows), loss / n_rows)
        for period, (n_rows, *losses) in zip(PERIODS, totals.tolist())
        if n_rows
        for (name, n_trees), loss in zip(stages, losses)
    ]
    schema = (
        "model_name string, period string, n_trees int, n_rows bigint, log_loss double"
    )
    return create_small_df(df.sparkSession, curves, schema)


def score_labels(
    labels: DataFrame, features: DataFrame, models: Sequence[TreeModel]
) -> DataFrame:
    """Return score counts by ``model_name`` and ``snapshot_date`` for labels that have features.

    Each label gets the maximum prediction over the feature rows for its customer and date. Labels
    are pre-aggregated by join key to prevent fan-out when both sides have duplicates, and only
    matched feature rows are scored.
    """
    join_keys = ["customer_id", "snapshot_date"]
    counts = checkpoint(metrics.label_counts(labels, join_keys))
    candidates_df, _ = split_by_bloom_filter(features, counts, join_keys)
    matched_df = skew_join(candidates_df, counts, join_keys)

    def compute_max_margins(batch: Sequence[TreeModel]) -> DataFrame:
        max_margins = (
            scoring.with_margins(matched_df, batch)
            .groupBy(*join_keys, "positive", "negative")
            .agg(*[F.max(name).alias(name) for name in scoring.margin_columns(batch)])
        )
        return scoring.unpivot_margins(
            max_margins, batch, ["snapshot_date", "positive", "negative"]
        )

    margins = union_tables(
        [compute_max_margins(batch) for batch in scoring.batch_models(models)]
    )
    return margins.withColumn("score", sigmoid(F.col("margin"))).drop("margin")


def match_predictions(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the same score counts as :func:`score_labels` from stored predictions."""
    join_keys = ["customer_id", "snapshot_date"]
    max_scores = predictions.groupBy(*join_keys, "model_name").agg(
        F.max("model_predictions").alias("score")
    )
    return max_scores.join(metrics.label_counts(labels, join_keys), join_keys).drop(
        "customer_id"
    )


def monthly_performance(counts: DataFrame) -> DataFrame:
    """Compute monthly performance metrics per model from the output of :func:`score_labels`."""
    keys = ["model_name", "snapshot_date"]
    n_labels = F.col("n_positive") + F.col("n_negative")
    return metrics.ranking_metrics(
        metrics.merge_score_counts(counts, keys), keys
    ).select(
        *keys,
        n_labels.alias("n_labels"),
        (F.col("n_positive") / n_labels).alias("default_rate"),
        F.col("mean_score").alias("mean_prediction"),
        "auc",
        "ks",
    )


def approx_model_auc(
    counts: DataFrame, models: Sequence[TreeModel], max_error: float = 0.005
) -> DataFrame:
    """Estimate each model's AUC across all months from the output of :func:`score_labels`."""
    names = create_small_df(
        counts.sparkSession, [[m.name] for m in models], "model_name string"
    )
    estimates = metrics.approx_auc(counts, ["model_name"], max_error)
    # Safe to broadcast: both sides have one row per model.
    joined_df = names.join(F.broadcast(estimates), "model_name", "left")
    return joined_df.fillna(0, ["n_positive", "n_negative"])


def score_deciles(counts: DataFrame) -> DataFrame:
    """Compare one model's predicted and observed default rates by decile, riskiest first.

    Tied predictions share a decile, so some deciles may be missing. ``captured_share`` is the
    cumulative fraction of all defaults in the decile and all riskier deciles.
    """
    scores = metrics.merge_score_counts(counts).withColumn(
        "n", F.col("positive") + F.col("negative")
    )
    deciles = (
        with_running_totals(scores, [], [F.desc("score")], ["n"])
        .groupBy(F.expr("int(1 + 10 * n_before div n_total)").alias("decile"))
        .agg(
            F.sum("n").alias("n_labels"),
            F.sum("positive").alias("n_defaults"),
            F.min("score").alias("min_prediction"),
            (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_prediction"),
        )
    )
    cumulative_defaults = F.sum("n_defaults").over(Window.orderBy("decile"))
    return deciles.select(
        "*",
        (F.col("n_defaults") / F.col("n_labels")).alias("default_rate"),
        F.try_divide(
            cumulative_defaults, F.sum("n_defaults").over(Window.partitionBy())
        ).alias("captured_share"),
    )

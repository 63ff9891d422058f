"""Compare challenger and champion AUCs with DeLong's test (DeLong et al., 1988).

A row's *placement value* is the fraction of opposite-class rows that a model ranks correctly
against it, with ties counting as half. The AUC is the mean placement value of either class. Both
models score the same rows, so the standard error of the AUC difference follows from the variance
of the paired differences in placement values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.ml import metrics
from creditmart.ml.bank import TreeModel
from creditmart.ml.scoring import predict
from creditmart.operators.joins import WEIGHT, skew_join, with_default_weight
from creditmart.operators.ordering import with_running_totals
from creditmart.schemas import MODEL_COMPARISON
from creditmart.scratch import checkpoint
from creditmart.session import create_small_df

# Critical z-value for a one-sided test at the 5% significance level.
CRITICAL_VALUE = 1.645

_LABELS = ("positive", "negative")


def compare_with_champion(
    df: DataFrame, models: Sequence[TreeModel], champion: TreeModel
) -> DataFrame:
    """Return each model's ``auc``, ``auc_gain`` over the champion and standard error ``gain_se``.

    All three are null unless each class has at least two rows; row weights are applied.
    ``is_better`` flags a significant gain. ``is_chosen`` flags the significantly better model with
    the highest AUC, breaking ties by name descending, or the champion if there is none. The
    champion must be included in ``models``.
    """
    # Safe to collect: one row per model.
    stats = {
        name: values
        for name, *values in _compute_auc_gains(df, models, champion).collect()
    }
    better = {
        name: auc
        for name, (auc, gain, se) in stats.items()
        if gain > CRITICAL_VALUE * se
    }
    chosen = max(better, key=lambda name: (better[name], name), default=champion.name)
    names = [model.name for model in models]
    rows = [
        (name, *stats.get(name, [None] * 3), name in better, name == chosen)
        for name in names
    ]
    return create_small_df(df.sparkSession, rows, MODEL_COMPARISON)


def _compute_auc_gains(
    df: DataFrame, models: Sequence[TreeModel], champion: TreeModel
) -> DataFrame:
    df = with_default_weight(df)
    champion_df = predict(df, [champion], df.columns).drop("model_name")
    champion_df = checkpoint(
        champion_df.withColumnRenamed("model_predictions", "rival_score")
    )
    scored = predict(champion_df, models, ["label", WEIGHT, "rival_score"])
    keys = ["model_name", "rival_score"]
    counts = checkpoint(metrics.score_counts(scored, "model_predictions", keys))

    # Keep placement values as exact row counts and normalise them only at the end.
    ranked = with_running_totals(
        metrics.merge_score_counts(counts, keys[:1]), keys[:1], ["score"], _LABELS
    )
    placements = checkpoint(
        ranked.filter("positive_total > 1 AND negative_total > 1").selectExpr(
            "model_name",
            "score",
            "negative_before + negative / 2 AS positive_wins",
            "positive_total - positive_before - positive / 2 AS negative_wins",
        )
    )
    champion_placements = placements.filter(F.col("model_name") == champion.name).drop(
        "model_name"
    )
    champion_placements = champion_placements.toDF(
        *[f"rival_{c}" for c in champion_placements.columns]
    )
    model_placements = skew_join(counts, placements, ["model_name", "score"])
    paired = checkpoint(
        skew_join(model_placements, champion_placements, ["rival_score"])
    )

    def placement_diff(label: str) -> Column:
        return F.col(f"{label}_wins") - F.col(f"rival_{label}_wins")

    def weighted_mean(label: str, value: Column) -> Column:
        return F.sum(F.col(label) * value) / F.sum(label)

    def variance_term(label: str, other_label: str) -> Column:
        deviation = placement_diff(label) - F.col(f"{label}_mean")
        return (
            weighted_mean(label, deviation**2)
            / (F.sum(label) - 1)
            / F.sum(other_label) ** 2
        )

    means = paired.groupBy("model_name").agg(
        *[
            weighted_mean(label, placement_diff(label)).alias(f"{label}_mean")
            for label in _LABELS
        ]
    )
    return (
        paired.join(F.broadcast(means), "model_name")
        .groupBy("model_name")
        .agg(
            weighted_mean("positive", F.col("positive_wins")) / F.sum("negative"),
            weighted_mean("positive", placement_diff("positive")) / F.sum("negative"),
            F.sqrt(variance_term(*_LABELS) + variance_term(*_LABELS[::-1])),
        )
    )

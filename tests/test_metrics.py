"""Tests for ranking metrics and logistic regression against brute-force references."""

import random
from datetime import date

import numpy as np
import pytest

from creditmart.ml import logistic, metrics
from creditmart.ml.bank import ModelInput, Node, TreeModel
from creditmart.ml.scoring import margin_columns, with_margins
from creditmart.plans import monitoring, training
from creditmart.plans.monitoring_sql import EXACT_MODEL_AUC
from creditmart.plans.training_sql import SCALER_TRANSFORM
from creditmart.schemas import CLICKSTREAM_FEATURES
from creditmart.session import create_small_df
from tests.support import connect_duckdb, compute_pairwise_auc


def scored(spark, negatives, positives):
    rows = [("all", 0, score) for score in negatives] + [
        ("all", 1, score) for score in positives
    ]
    return create_small_df(spark, rows, "group string, label int, score double")


def compute_log_loss_gradient(
    features: np.ndarray, labels: np.ndarray, coefficients
) -> np.ndarray:
    design = np.column_stack([np.ones(len(labels)), features])
    return design.T @ (1 / (1 + np.exp(-design @ coefficients)) - labels) / len(labels)


def test_auc_counts_ties_as_half(spark):
    df = scored(spark, [0.1, 0.4], [0.35, 0.4, 0.8])
    assert tuple(metrics.roc_auc(df, "score").first()) == (3, 2, 0.75, 0.5)


def test_auc_is_null_for_single_class_or_empty_input(spark):
    assert tuple(metrics.roc_auc(scored(spark, [0.1], []), "score").first()) == (
        0,
        1,
        None,
        None,
    )
    assert tuple(metrics.roc_auc(scored(spark, [], []), "score").first()) == (
        0,
        0,
        None,
        None,
    )


def test_hard_auc_is_chance_level_for_perfect_ranking_below_threshold(spark):
    df = scored(spark, [0.1, 0.2], [0.3, 0.5])
    assert tuple(metrics.confusion_matrix(df, "score").first()) == (0, 2, 0, 2, 0.5)
    assert metrics.roc_auc(df, "score").first().auc == 1.0


def test_gini_rounds_half_to_even_and_large_counts_do_not_overflow(spark):
    rows = [(0.1, 0, 2245 * 10**9), (0.2, 10**12, 0), (0.3, 0, 1755 * 10**9)]
    counts = create_small_df(
        spark, rows, "score double, positive bigint, negative bigint"
    )
    assert metrics.ranking_metrics(counts).first().auc == pytest.approx(0.56125)
    scaled = counts.selectExpr(
        "score", "sign(positive) AS positive", "negative / 1e9 AS negative"
    )
    assert metrics.ranking_metrics(scaled).first().gini == 0.122


def test_auc_across_range_partitions_matches_pairwise_auc(spark, many_partitions):
    rng = random.Random(2)
    negatives, positives = (
        [round(rng.gauss(mu, 1), 2) for _ in range(700)] for mu in (0, 1)
    )
    expected = compute_pairwise_auc([0] * 700 + [1] * 700, negatives + positives)
    actual = metrics.roc_auc(scored(spark, negatives, positives), "score").first()
    assert actual.auc == pytest.approx(expected, abs=1e-12)


def test_approx_model_auc_is_within_tolerance(spark, messy_dir):
    with connect_duckdb(messy_dir) as connection:
        exact = sorted(connection.execute(EXACT_MODEL_AUC).fetchall())
    actual = sorted(monitoring.approx_model_auc(spark, messy_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], abs=0.005
    )


def test_approx_auc_is_accurate_for_tightly_clustered_scores(spark):
    df = scored(spark, [0.2, 0.2 + 1e-9], [0.2 + 2e-9, 0.2 + 3e-9])
    counts = metrics.score_counts(df, "score", ["group"])
    assert metrics.approx_auc(counts, ["group"]).first().auc_estimate == 1.0


def test_logistic_baseline_converges_to_stationary_point(spark, messy_dir):
    with connect_duckdb(messy_dir) as connection:
        train_pdf = (
            connection.execute(SCALER_TRANSFORM).df().query("period == 'train_test'")
        )
    fitted = dict(training.logistic_baseline(spark, messy_dir).collect())
    coefficients = np.array(
        [fitted[term] for term in ("intercept", *CLICKSTREAM_FEATURES)]
    )
    features = train_pdf[list(CLICKSTREAM_FEATURES)].fillna(0).to_numpy()
    gradient = compute_log_loss_gradient(
        features, train_pdf["label"].to_numpy(), coefficients
    )
    gradient[1:] += 2 * 0.005 * coefficients[1:]
    assert len(fitted) == 21
    assert np.abs(gradient).max() <= 1e-9


def test_coefficients_are_zero_for_constant_feature_and_null_for_single_class(spark):
    rows = [(0, -1.0, 0.0), (1, 1.0, 0.0), (0, None, 0.0)]
    df = create_small_df(spark, rows, "label int, x double, constant double")
    fitted = dict(logistic.logistic_baseline(df, ["x", "constant"]).collect())
    assert fitted["constant"] == 0 and fitted["x"] > 0
    single_class_fit = logistic.logistic_baseline(df.where("label = 0"), ["x"])
    assert dict(single_class_fit.collect()) == {"intercept": None, "x": None}


def test_recalibration_minimises_log_loss_per_model(spark, messy, messy_dir):
    models = messy.models()
    pdf = with_margins(messy.modelling_rows(), models).toArrow().to_pandas()
    train = pdf[pdf.period == "train_test"]
    oot = pdf[pdf.period == "oot"]
    fits = {
        row[0]: row
        for row in monitoring.score_recalibration(spark, messy_dir).collect()
    }

    def compute_oot_loss(margins):
        return np.log1p(np.exp(np.where(oot.label == 1, -margins, margins))).mean()

    for model, column in zip(models, margin_columns(models)):
        _, intercept, slope, loss_before, loss_after = fits[model.name]
        gradient = compute_log_loss_gradient(
            train[column], train.label.to_numpy(), [intercept, slope]
        )
        assert np.abs(gradient).max() <= 1e-9
        assert loss_before == pytest.approx(compute_oot_loss(oot[column]))
        assert loss_after == pytest.approx(
            compute_oot_loss(intercept + slope * oot[column])
        )


def test_recalibration_is_null_for_separable_or_constant_scores(spark):
    split = Node(0, 0, "x", 0.5, 1, 2, 1)
    stump = (split, Node(0, 1, leaf_value=-1.0), Node(0, 2, leaf_value=1.0))
    models = [
        TreeModel(name, date(2024, 1, 1), 0.0, (ModelInput("x", 0.0, 1.0),), nodes)
        for name, nodes in (("separating", stump), ("constant", ()))
    ]
    rows = [
        ("train_test", 0, 0),
        ("train_test", 1, 0),
        ("train_test", 1, 1),
        ("oot", 1, 1),
    ]
    df = create_small_df(spark, rows, "period string, label int, x int")
    for fit in logistic.score_recalibration(df, models).collect():
        assert (fit.intercept, fit.slope, fit.oot_loss_after) == (None, None, None)
        assert fit.oot_loss_before > 0

"""Tests for model promotion and explanations against pairwise AUC and exact Shapley values."""

import itertools
import math
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from creditmart.jobs import scoring as jobs
from creditmart.ml.bank import ModelInput, Node, TreeModel
from creditmart.ml.comparison import compare_with_champion
from creditmart.ml.explanations import explain
from creditmart.ml.scoring import predict, with_margins
from creditmart.ml.splits import TrainingWindow
from creditmart.plans import scoring
from creditmart.plans.standard import MODEL_NAME, MONTHS, WINDOW
from creditmart.schemas import CLICKSTREAM_FEATURES, MODEL_BANK
from creditmart.session import create_small_df
from tests.support import assert_same_rows, to_multiset


def stump(name: str, high_value: float) -> TreeModel:
    leaves = Node(0, 1, leaf_value=0.0), Node(0, 2, leaf_value=high_value)
    nodes = (Node(0, 0, "fe_1", 0.5, 1, 2, 1), *leaves)
    return TreeModel(
        name, WINDOW.oot_start, 0.0, (ModelInput("fe_1", 0.0, 1.0),), nodes
    )


def test_auc_gains_and_standard_errors_match_pairwise_reference(
    spark, messy, messy_dir
):
    models = messy.models()
    pdf = with_margins(
        messy.modelling_rows().where("period = 'oot'"), models
    ).toPandas()
    concordance_by_model = {}
    for no, model in enumerate(models):
        pos, neg = (
            pdf[f"margin_{no}"][pdf.label == label].to_numpy() for label in (1, 0)
        )
        concordance_by_model[model.name] = (np.sign(pos[:, None] - neg) + 1) / 2
    expected = []
    for name, concordance in concordance_by_model.items():
        diff = concordance - concordance_by_model[MODEL_NAME]
        variance = sum(
            np.var(d, ddof=1) / len(d) for d in (diff.mean(axis=0), diff.mean(axis=1))
        )
        gain, std_error = diff.mean(), math.sqrt(variance)
        expected.append(
            (name, concordance.mean(), gain, std_error, bool(gain > 1.645 * std_error))
        )
    assert_same_rows(
        scoring.model_promotion(spark, messy_dir).drop("is_chosen"), expected
    )


def test_significantly_better_model_is_promoted_until_next_decision(spark, mart):
    df = spark.range(40).selectExpr(
        "string(id) AS loan_id",
        "string(id) AS customer_id",
        "DATE '2024-08-01' AS snapshot_date",
        "int(id % 2) AS label",
        "'30dpd_6mob' AS label_def",
        "'test' AS written_by",
        "int(id % 2) AS fe_1",
    )
    mart.labels.write(df)
    models = [
        stump("a", 1.0),
        stump("b", 2.0),
        stump("champion", 0.0),
        stump("worse", -1.0),
    ]
    bank = create_small_df(spark, [model.to_row() for model in models], MODEL_BANK)
    promotion_df = jobs.promote_model(df, bank, mart, "champion", WINDOW)
    assert to_multiset(
        promotion_df.select("model_name", "auc", "is_better")
    ) == to_multiset(
        [
            ("a", 1.0, True),
            ("b", 1.0, True),
            ("champion", 0.5, False),
            ("worse", 0.0, False),
        ]
    )
    jobs.promote_model(df, bank, mart, "champion", TrainingWindow(date(2025, 1, 1)))
    assert jobs.promoted_model(mart, "2024-12-01") == "b"
    assert jobs.promoted_model(mart, "2025-01-01") == "champion"
    with pytest.raises(LookupError):
        jobs.promoted_model(mart, "2024-08-31")
    with pytest.raises(LookupError):
        jobs.promote_model(df, bank, mart, "unknown", WINDOW)


def test_comparison_with_single_positive_has_null_metrics_and_keeps_champion(spark):
    df = create_small_df(spark, [(1, 1), (0, 0), (0, 0)], "label int, fe_1 int")
    models = [stump("challenger", 1.0), stump("champion", 0.0)]
    assert compare_with_champion(df, models, models[1]).collect() == [
        ("challenger", None, None, None, False, False),
        ("champion", None, None, None, False, True),
    ]


def brute_force_shapley(model: TreeModel, row) -> dict[str, float]:
    """Compute exact Shapley values by enumerating subsets of the features each tree uses."""
    scaled = {
        f: None if row[f] is None else (row[f] - mean) / std
        for f, mean, std in model.inputs
    }
    shap_values = dict.fromkeys(CLICKSTREAM_FEATURES, 0.0)

    def evaluate_tree(tree: dict[int, Node], coalition: tuple[str, ...]) -> float:
        node = tree[0]
        while node.leaf_value is None:
            value = scaled[node.feature] if node.feature in coalition else 0
            child_no = (
                node.low_node if (value or 0) < node.threshold else node.high_node
            )
            node = tree[node.missing_node if value is None else child_no]
        return node.leaf_value

    for tree in model.trees.values():
        features = {node.feature for node in tree.values()} - {None}
        for feature, size in itertools.product(features, range(len(features))):
            for subset in itertools.combinations(features - {feature}, size):
                delta = evaluate_tree(tree, (*subset, feature)) - evaluate_tree(
                    tree, subset
                )
                shap_values[feature] += delta / (
                    len(features) * math.comb(len(features) - 1, size)
                )
    return shap_values


def test_contributions_match_brute_force_shapley_values(spark, messy):
    model, source = messy.model(), messy.clickstream()
    rows = [
        *source.dropna().take(4),
        *source.where("fe_3 IS NULL OR fe_1 IS NULL").take(4),
    ]
    actual = explain(
        create_small_df(spark, rows, source.schema), model, CLICKSTREAM_FEATURES
    ).collect()
    for row, explanation in zip(rows, actual, strict=True):
        expected = brute_force_shapley(model, row)
        assert explanation[5:25] == pytest.approx(tuple(expected.values()), abs=1e-11)
        positive_contributors = [name for name in expected if expected[name] > 1e-12]
        assert explanation.top_reason == max(
            positive_contributors, key=expected.get, default=None
        )


def test_top_reason_is_first_feature_on_ties_and_null_without_positive_contribution(
    spark,
):
    base_model = stump("twins", 1.0)
    fe_2_tree = [
        node._replace(tree_no=1, feature=node.feature and "fe_2")
        for node in base_model.nodes
    ]
    inputs = (ModelInput("fe_2", 0.0, 1.0), *base_model.inputs)
    model = replace(base_model, inputs=inputs, nodes=(*base_model.nodes, *fe_2_tree))
    df = create_small_df(spark, [(1, 1), (None, 1), (0, None)], "fe_1 int, fe_2 int")
    assert explain(df, model, ["fe_1", "fe_2", "fe_3"], keep=[]).collect() == [
        ("twins", 0.0, 2.0, 1.0, 1.0, 0.0, "fe_1"),
        ("twins", 0.0, 1.0, 0.0, 1.0, 0.0, "fe_2"),
        ("twins", 0.0, 0.0, 0.0, 0.0, 0.0, None),
    ]


def test_explanations_cover_all_predictions_and_sum_to_margin(spark, messy, messy_dir):
    rows = scoring.score_explanations(spark, messy_dir).collect()
    assert all(
        abs(row.baseline_margin + sum(row[5:25]) - row.margin) < 1e-9 for row in rows
    )
    source = messy.clickstream()
    assert_same_rows(
        predict(source.where(source.snapshot_date.isin(MONTHS)), [messy.model()]),
        [(*row[:3], 1 / (1 + math.exp(-row.margin))) for row in rows],
    )

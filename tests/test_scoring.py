"""Tests for stored model validation, tree traversal and prediction persistence."""

import math
from dataclasses import replace
from datetime import date, timedelta

import pytest

from creditmart.jobs import monthly, scoring
from creditmart.ml.bank import ModelInput, Node, TreeModel, load_model, load_models
from creditmart.ml.scoring import (
    batch_models,
    predict,
    predict_with_latest_model,
    with_margins,
)
from creditmart.plans.standard import MODEL_NAME
from creditmart.schemas import MODEL_BANK
from creditmart.session import create_small_df
from creditmart.streaming.clickstream import start_scoring_stream
from creditmart.streaming.runtime import read_parquet_stream
from tests.odd_rows import NAN
from tests.support import assert_same_rows, to_multiset, list_parquet_files

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
INPUT_SCHEMA = "customer_id string, snapshot_date date, x double"

ROOT = Node(0, 0, "x", 1.0, low_node=1, high_node=2, missing_node=3)
LEAVES = (
    Node(0, 1, leaf_value=-1.0),
    Node(0, 2, leaf_value=1.0),
    Node(0, 3, leaf_value=0.25),
)
MODEL = TreeModel("stump", FEB, 0.5, (ModelInput("x", 10.0, 2.0),), (ROOT, *LEAVES))


@pytest.mark.parametrize(("missing_node", "margin"), [(1, -0.5), (2, 1.5), (3, 0.75)])
def test_routes_threshold_to_high_node_and_null_or_nan_to_missing_node(
    spark, missing_node, margin
):
    model = replace(MODEL, nodes=(ROOT._replace(missing_node=missing_node), *LEAVES))
    values = {"below": 11.9, "on": 12.0, "null": None, "nan": NAN}
    df = create_small_df(
        spark, [(name, JAN, x) for name, x in values.items()], INPUT_SCHEMA
    )
    actual = dict(with_margins(df, [model]).select("customer_id", "margin_0").collect())
    assert actual == {"below": -0.5, "on": 1.5, "null": margin, "nan": margin}


def test_supports_shared_leaves_and_missingness_only_splits(spark):
    missingness_split = Node(
        0, 0, "x", math.inf, low_node=4, high_node=1, missing_node=1
    )
    model = replace(MODEL, nodes=(missingness_split, ROOT._replace(node_no=4), *LEAVES))
    df = create_small_df(
        spark,
        [("low", JAN, 0.0), ("high", JAN, 99.0), ("null", JAN, None)],
        INPUT_SCHEMA,
    )
    actual = dict(with_margins(df, [model]).select("customer_id", "margin_0").collect())
    assert actual == {"low": -0.5, "high": 1.5, "null": -0.5}


def test_scores_model_with_1000_trees(spark):
    leaves = [leaf._replace(leaf_value=leaf.leaf_value / 1000) for leaf in LEAVES]
    nodes = tuple(
        node._replace(tree_no=i) for i in range(1000) for node in (ROOT, *leaves)
    )
    df = create_small_df(spark, [("a", JAN, 20.0)], INPUT_SCHEMA).repartition(1)
    actual = predict(df, [replace(MODEL, nodes=nodes)]).first()
    assert actual.model_predictions == pytest.approx(1 / (1 + math.exp(-1.5)))


@pytest.mark.parametrize(
    "damage",
    [
        {"nodes": (ROOT, *LEAVES[:2])},
        {"nodes": LEAVES},
        {"nodes": (ROOT, ROOT, *LEAVES)},
        {"nodes": (ROOT._replace(low_node=0), *LEAVES)},
        {"nodes": (ROOT._replace(feature="y"), *LEAVES)},
        {"nodes": (ROOT._replace(threshold=None), *LEAVES)},
        {"nodes": (Node(0, 0, leaf_value=NAN),)},
        {"inputs": (ModelInput("x", 0.0, 0.0),)},
        {"base_margin": None},
    ],
)
def test_rejects_malformed_models(damage):
    with pytest.raises(ValueError, match="malformed"):
        replace(MODEL, **damage)


def test_load_model_requires_exactly_one_matching_name(spark):
    bank = MODEL.to_frame(spark)
    assert load_model(bank, "stump") == MODEL
    with pytest.raises(LookupError):
        load_model(bank, "unknown")
    with pytest.raises(LookupError):
        load_model(bank.union(bank), "stump")


def test_scores_tree_of_depth_2000(spark):
    splits = [
        Node(0, 2 * n, "x", float(n), 2 * n + 1, 2 * n + 2, 4000) for n in range(2000)
    ]
    leaves = [Node(0, 2 * n + 1, leaf_value=float(n)) for n in range(2000)]
    model = replace(MODEL, nodes=(*splits, *leaves, Node(0, 4000, leaf_value=-1.0)))
    values = {"first": 0.0, "on": 3010.0, "beyond": 1e9, "null": None}
    df = create_small_df(
        spark, [(name, JAN, x) for name, x in values.items()], INPUT_SCHEMA
    ).repartition(1)
    actual = dict(with_margins(df, [model]).select("customer_id", "margin_0").collect())
    assert actual == {"first": 0.5, "on": 1501.5, "beyond": -0.5, "null": -0.5}


def test_scores_100_models_in_batch_and_streaming(spark, mart, tmp_path):
    leaves = [leaf._replace(leaf_value=leaf.leaf_value / 12) for leaf in LEAVES]
    nodes = tuple(
        node._replace(tree_no=i) for i in range(12) for node in (ROOT, *leaves)
    )
    days = [JAN + timedelta(i) for i in range(100)]
    originals = [
        TreeModel(f"m{i}", day, i / 50, MODEL.inputs, nodes)
        for i, day in enumerate(days)
    ]
    bank = create_small_df(spark, [model.to_row() for model in originals], MODEL_BANK)
    models = load_models(bank)
    assert models == originals and len(batch_models(models)) > 1

    def build_expected_row(model_index: int, day: date) -> tuple:
        return "a", day, f"m{model_index}", 1 / (1 + math.exp(-1 - model_index / 50))

    df = create_small_df(spark, [("a", day, 20.0) for day in days], INPUT_SCHEMA)
    scoring.score_dates(df, bank, mart, [JAN])
    predictions_df = mart.predictions.read().drop("written_by")
    assert_same_rows(predictions_df, [build_expected_row(i, JAN) for i in range(100)])

    df.coalesce(1).write.parquet(input_dir := str(tmp_path / "inbox"))
    start_scoring_stream(
        read_parquet_stream(spark, input_dir, df.schema), mart, models
    ).awaitTermination()
    assert_same_rows(
        mart.live_predictions.read().drop("batch"),
        map(build_expected_row, range(100), days),
    )


def test_predict_rejects_missing_feature_column(spark):
    with pytest.raises(ValueError, match="lacks the column"):
        predict(create_small_df(spark, [], INPUT_SCHEMA).drop("x"), [MODEL])


def test_uses_latest_model_as_of_snapshot_date(spark):
    models = [replace(MODEL, name="b", train_date=MAR), MODEL, replace(MODEL, name="a")]
    df = create_small_df(
        spark, [("c", day, 0.0) for day in (None, JAN, FEB, MAR)], INPUT_SCHEMA
    )
    actual = predict_with_latest_model(df, models).select("snapshot_date", "model_name")
    assert dict(actual.collect()) == {FEB: "stump", MAR: "b"}
    assert predict_with_latest_model(df, []).count() == 0


def test_rerun_overwrites_only_requested_models_and_dates(spark, mart):
    bank = MODEL.to_frame(spark).union(replace(MODEL, name="other").to_frame(spark))
    df = create_small_df(
        spark, [("a", JAN, 0.0), ("a", JAN, 0.0), (None, FEB, None)], INPUT_SCHEMA
    )
    assert scoring.score_dates(df, bank, mart, [JAN, FEB], run="old") == {
        JAN: 4,
        FEB: 2,
    }
    february_df = df.filter("customer_id IS NULL")
    scoring.score_dates(february_df, bank, mart, [JAN, FEB], ["stump"], run="new")
    assert to_multiset(
        scoring.prediction_summary(mart).drop("mean_prediction")
    ) == to_multiset(
        [("other", JAN, 2, "old"), ("other", FEB, 1, "old"), ("stump", FEB, 1, "new")]
    )


def test_monthly_run_is_idempotent_and_preserves_earlier_months(messy, mart):
    def run_month(month):
        monthly.run_months(messy, messy.model_bank(), mart, [month], MODEL_NAME)
        return monthly.month_report(mart, month, MODEL_NAME).collect()

    run_month(JAN)
    january_files = list_parquet_files(mart.root)
    assert_same_rows(run_month(FEB), run_month(FEB))
    assert january_files <= list_parquet_files(mart.root)
    with pytest.raises(ValueError, match="firsts of month"):
        run_month("2024-02-15")

"""Tests for training windows, stratified splits, folds and feature scaling."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from creditmart.ml import splits
from creditmart.ml.scaler import Scaler
from creditmart.ml.splits import TrainingWindow
from creditmart.plans import training
from creditmart.plans.training_sql import MODELLING_ROWS
from creditmart.session import create_small_df
from tests.odd_rows import NAN
from tests.support import assert_matches_sql, to_multiset


def test_default_training_window():
    window = TrainingWindow(date(2024, 9, 1))
    assert window.model_version == "credit_model_2024_09_01"
    assert (window.train_test_start, window.train_test_end) == (
        date(2023, 7, 1),
        date(2024, 6, 30),
    )
    assert (window.oot_start, window.oot_end) == (date(2024, 7, 1), date(2024, 8, 31))


def test_periods_are_contiguous_at_end_of_short_month():
    window = TrainingWindow(date(2024, 4, 30), train_test_months=1)
    assert window.train_test_start == date(2024, 1, 29)
    assert (window.train_test_end, window.oot_start) == (
        date(2024, 2, 28),
        date(2024, 2, 29),
    )


@pytest.mark.parametrize(
    ("counts", "share", "expected"),
    [
        ({0: 80, 1: 20}, 0.8, {0: 16, 1: 4}),
        ({0: 9, 1: 2}, 0.8, {0: 2, 1: 1}),
        ({0: 1, 1: 1}, 0.8, {0: 1, 1: 0}),
        ({0: 5, 1: 5}, 0.7, {0: 2, 1: 1}),
        ({1: 6}, 0.8, {1: 2}),
        ({}, 0.8, {}),
    ],
)
def test_holdout_sizes_use_largest_remainder_method(counts, share, expected):
    assert splits.holdout_sizes(counts, share) == expected


def test_training_set_contains_each_modelling_row_once(spark, messy_dir):
    df = training.training_set(spark, messy_dir)
    assert_matches_sql(df.drop("split"), MODELLING_ROWS, messy_dir)
    assert set(to_multiset(df.select("period", "split"))) == {
        ("train_test", "train"),
        ("train_test", "test"),
        ("oot", "oot"),
    }


def test_split_depends_on_seed_but_not_partitioning(messy, many_partitions):
    df = messy.modelling_rows()
    baseline = to_multiset(splits.stratified_split(df))
    assert (
        to_multiset(
            splits.stratified_split(df.repartition(5).sortWithinPartitions("fe_3"))
        )
        == baseline
    )
    assert to_multiset(splits.stratified_split(df, seed=1)) != baseline


def test_split_is_independent_of_date_and_keeps_exact_ratio_for_duplicates(
    spark, many_partitions
):
    df = spark.range(12_000, numPartitions=4).selectExpr(
        "if(id < 4000, 'copy', string(id)) AS loan_id",
        "add_months('2024-01-01', if(id < 4000, 0, id div 2000)) AS snapshot_date",
        "int(id < 4000) AS label",
    )
    test_fraction = F.avg((F.col("split") == "test").cast("int"))
    fractions = dict(
        splits.stratified_split(df)
        .groupBy("snapshot_date")
        .agg(test_fraction)
        .collect()
    )
    assert fractions.pop(date(2024, 1, 1)) == 0.2
    assert list(fractions.values()) == pytest.approx([0.2] * 4, abs=0.03)


def test_split_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="0 or 1"):
        splits.stratified_split(
            create_small_df(spark, [("a", None)], "loan_id string, label int")
        )


def test_folds_are_balanced_overall_and_per_label(
    spark, messy, messy_dir, many_partitions
):
    folds_df = training.stratified_folds(spark, messy_dir)
    source_df = (
        messy.modelling_rows()
        .filter("period = 'train_test'")
        .select(*splits.ID_COLUMNS, "label")
    )
    assert to_multiset(folds_df.drop("fold")) == to_multiset(source_df)
    assert to_multiset(
        splits.stratified_folds(source_df.repartition(3)).drop(splits.SHUFFLE_INDEX_COL)
    ) == to_multiset(folds_df)
    for labels in ({0}, {1}, {0, 1}):
        fold_sizes = Counter(
            row.fold for row in folds_df.collect() if row.label in labels
        )
        assert fold_sizes.keys() == {0, 1, 2}
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_scaler_skips_missing_values_and_leaves_constants_unscaled(spark):
    values = [(x, 0.1, None) for x in (1.0, 2.0, 3.0, None, NAN)]
    train_df = create_small_df(spark, values, "x double, constant double, empty int")
    scaler = Scaler.fit(train_df, train_df.columns)
    assert scaler.scales == (
        ("x", 3, 2.0, pytest.approx(math.sqrt(2 / 3))),
        ("constant", 5, pytest.approx(0.1), 1.0),
        ("empty", 0, None, 1.0),
    )
    test_df = create_small_df(spark, [(NAN, 1.1, 4)], train_df.schema)
    assert tuple(scaler.transform(test_df).first()) == (None, pytest.approx(1.0), None)

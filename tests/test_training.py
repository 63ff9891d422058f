"""Tests for model training, tuning and registration, with evaluation on held-out data."""

import json
from collections import Counter
from dataclasses import asdict, replace
from datetime import date
from functools import partial
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from creditmart.jobs import training as jobs
from creditmart.ml import search
from creditmart.ml.bank import load_models
from creditmart.ml.boosting import (
    FIT_PARTITIONS,
    DEFAULT_TREE_PARAMS,
    FittedTrees,
    TrainRows,
    TreeParams,
)
from creditmart.ml.splits import (
    TrainingWindow,
    split_stats,
    stratified_folds,
    stratified_split,
)
from creditmart.operators.cleaning import filter_snapshot_dates
from creditmart.operators.labels import LabelDefinition
from creditmart.plans import training
from creditmart.plans.standard import MONTHS, WINDOW, StandardInputs
from creditmart.schemas import CLICKSTREAM_FEATURES
from creditmart.session import run_concurrently
from tests.support import to_multiset, list_parquet_files, compute_pairwise_auc

FAST_TREE_SETTINGS = TreeParams(n_trees=3)


def compute_expected_auc(rows, score_col: str) -> float:
    return compute_pairwise_auc(
        [row.label for row in rows], [row[score_col] for row in rows]
    )


@pytest.fixture(scope="module")
def medium(spark, medium_dir):
    return StandardInputs(spark, medium_dir)


@pytest.fixture(scope="module")
def split_rows(messy):
    return stratified_split(messy.modelling_rows())


@pytest.fixture(scope="module")
def quick_fit(split_rows):
    return jobs.fit_train_split(split_rows, FAST_TREE_SETTINGS)


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    """Run the standard training plans concurrently, since a single fit leaves most cores idle."""
    plans = [
        training.random_search,
        training.rolling_retrain,
        training.boosted_trees,
        training.register_model,
        training.train_then_score,
        training.reload_and_rescore,
        training.application_model,
    ]
    return dict(
        zip(
            plans,
            run_concurrently(
                spark, [partial(plan, spark, medium_dir) for plan in plans]
            ),
        )
    )


def test_boosted_trees_meet_auc_threshold_and_match_label_rate(medium, results):
    result_df = results[training.boosted_trees]
    input_cols = ["loan_id", "customer_id", "snapshot_date", "label", "period"]
    assert to_multiset(result_df.select(input_cols)) == to_multiset(
        medium.modelling_rows().select(input_cols)
    )
    rows = result_df.collect()
    assert all(0 <= row.probability <= 1 for row in rows)
    for split in ("train", "test", "oot"):
        assert (
            compute_expected_auc(
                [row for row in rows if row.split == split], "probability"
            )
            >= 0.6
        )
    residuals = [row.probability - row.label for row in rows if row.split == "train"]
    assert abs(sum(residuals) / len(residuals)) <= 0.05


def test_fit_is_independent_of_holdout_rows_and_partitioning(split_rows, quick_fit):
    is_holdout = F.col("split") != "train"
    corrupted_df = split_rows.repartition(7).withColumns(
        {
            "label": F.when(is_holdout, 1 - F.col("label")).otherwise(F.col("label")),
            "fe_1": F.when(is_holdout, 10**6).otherwise(F.col("fe_1")),
        }
    )
    scores_df = jobs.fit_train_split(corrupted_df, FAST_TREE_SETTINGS).predict(
        quick_fit.predict(split_rows, "a"), "b"
    )
    assert scores_df.agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0] < 1e-9


def test_rejects_single_class_training_data_and_leaf_penalties(split_rows):
    with pytest.raises(ValueError, match="both labels"):
        jobs.fit_train_split(split_rows.filter("label = 0"), FAST_TREE_SETTINGS)
    with pytest.raises(ValueError, match="penalty"):
        TreeParams(l2=1.0)


def test_fit_is_independent_of_cluster_size(spark, configure, split_rows, quick_fit):
    # The scheduler reads its default parallelism from this configuration on every call.
    scheduler_conf = spark.sparkContext._jsc.sc().conf()
    cores = spark.sparkContext.defaultParallelism
    scheduler_conf.set("spark.default.parallelism", str(cores + 3))
    configure({"spark.sql.shuffle.partitions": "3"})
    try:
        assert spark.sparkContext.defaultParallelism == cores + 3
        refitted_model = jobs.fit_train_split(split_rows, FAST_TREE_SETTINGS)
    finally:
        scheduler_conf.remove("spark.default.parallelism")
    scores_df = refitted_model.predict(quick_fit.predict(split_rows, "a"), "b")
    assert scores_df.agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0] < 1e-9
    train_data = TrainRows.prepare(
        split_rows, CLICKSTREAM_FEATURES, quick_fit.partitions
    )
    assert (
        train_data.rows.select(F.spark_partition_id()).distinct().count()
        == FIT_PARTITIONS
        > 1
    )


def test_failed_validation_preserves_registered_model(
    mart, split_rows, quick_fit, monkeypatch
):
    version = WINDOW.model_version
    to_model = FittedTrees.to_model
    jobs.register_model(quick_fit, split_rows, mart, WINDOW)
    files_before = list_parquet_files(mart.model_bank.path)
    monkeypatch.setattr(
        FittedTrees, "to_model", lambda *args: replace(to_model(*args), base_margin=1.0)
    )
    with pytest.raises(RuntimeError, match="away from the fitted one"):
        jobs.register_model(quick_fit, split_rows, mart, WINDOW)
    assert list_parquet_files(mart.model_bank.path) == files_before

    rescored_rows = jobs.rescore_with_stored(
        quick_fit, split_rows, mart.model_bank, version
    ).collect()
    assert len(rescored_rows) == split_rows.count()
    assert max(abs(row.score_before - row.score_after) for row in rescored_rows) < 1e-12


def test_reregistering_overwrites_only_the_same_version(mart, split_rows, quick_fit):
    other_window = TrainingWindow(date(2024, 10, 1), 9, 1)
    jobs.register_model(
        quick_fit, split_rows, mart, other_window, 0.7, LabelDefinition(60, 3)
    )
    other_version_files = list_parquet_files(mart.root)
    for _ in range(2):
        (record,) = jobs.register_model(quick_fit, split_rows, mart, WINDOW).collect()
    versions = [WINDOW.model_version, other_window.model_version]
    assert [model.name for model in load_models(mart.model_bank.read())] == versions
    assert to_multiset(
        jobs.read_records(mart, versions).select("model_version")
    ) == to_multiset(zip(versions))
    (provenance,) = jobs.read_provenance(mart, other_window.model_version).collect()
    assert provenance[1:6] == (other_window.train_date, 9, 1, 0.7, "60dpd_3mob")
    assert (provenance.fit_partitions, provenance.candidate) == (FIT_PARTITIONS, None)
    assert other_version_files <= list_parquet_files(mart.root)
    scored_rows = quick_fit.predict(split_rows).collect()
    for split in ("train", "test", "oot"):
        auc = compute_expected_auc(
            [row for row in scored_rows if row.split == split], "probability"
        )
        assert record[f"auc_{split}"] == pytest.approx(auc, abs=1e-12)
        assert record[f"gini_{split}"] == round(2 * auc - 1, 3)


def test_sampled_candidates_are_distinct_and_deterministic():
    candidates = search.sample_candidates(100)
    assert len(set(candidates)) == 100 and candidates == search.sample_candidates(100)
    with pytest.raises(ValueError):
        search.sample_candidates(0)


@pytest.mark.parametrize("measure", search.CV_METRICS)
def test_search_refits_first_candidate_with_best_metric(spark, split_rows, measure):
    train_df = split_rows.filter("split = 'train'")
    search_space = {"n_trees": (1, 3), "max_depth": (1, 3)}
    result = search.random_search(
        train_df, CLICKSTREAM_FEATURES, 4, measure, space=search_space
    )
    rows = sorted(result.to_frame(spark).collect())
    best = max(rows, key=lambda row: row[measure])
    assert [row.candidate for row in rows] == [1, 2, 3, 4]
    assert [row for row in rows if row.is_best] == [best]
    assert result.best.trees.getNumTrees == best.n_trees
    assert result.best.scaler.scales[0].n == train_df.filter("fe_1 IS NOT NULL").count()


@pytest.mark.parametrize("copies", [1, 2])
def test_cross_validation_auc_is_near_chance_on_noise(spark, copies):
    ids_df = spark.range(900 * copies).selectExpr("id % 900 AS id")
    noise_df = ids_df.selectExpr(
        "string(id) AS loan_id",
        "hash(id) & 1 AS label",
        "hash(id, 1) AS a",
        "hash(id, 2) AS b",
    )
    search_space = {"n_trees": (3,), "max_depth": (9,), "learning_rate": (1.0,)}
    result = search.random_search(noise_df, ["a", "b"], 1, space=search_space)
    assert result.trials[0].cv_auc == pytest.approx(0.5, abs=0.07)
    assert (
        compute_expected_auc(result.best.predict(noise_df).collect(), "probability")
        > 0.7
    )


def test_truncated_ensemble_metrics_match_standalone_fit(split_rows):
    folds_df = stratified_folds(split_rows.filter("split = 'train'"))
    train_data = TrainRows.prepare(
        folds_df, CLICKSTREAM_FEATURES, FIT_PARTITIONS, ["fold"]
    )
    params = TreeParams(n_trees=2, learning_rate=0.5)
    trial, _ = search.cross_validate(
        train_data, [params, replace(params, n_trees=3)], 3, 3
    )
    hard_aucs, aucs = [], []
    for fold in range(3):
        model = replace(train_data, rows=train_data.rows.filter(f"fold != {fold}")).fit(
            params
        )
        rows = model.predict(folds_df.filter(f"fold = {fold}")).collect()
        correct_by_label = [
            [(r.probability > 0.5) == r.label for r in rows if r.label == y]
            for y in (0, 1)
        ]
        hard_aucs.append(fmean(map(fmean, correct_by_label)))
        aucs.append(compute_expected_auc(rows, "probability"))
    assert trial[1:] == pytest.approx((fmean(hard_aucs), fmean(aucs)))
    assert trial.cv_hard_auc != 0.5


def test_candidates_reuse_fit_unless_split_constraints_are_binding(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "string(id) AS loan_id",
        "id % 2 AS a",
        "id % 3 AS b",
        "int(pmod(hash(id), 8) < 1 + 2 * a + 2 * b) AS label",
    )
    train_data = TrainRows.prepare(stratified_folds(df, 2), ["a", "b"], 2, ["fold"])
    base_params = TreeParams(n_trees=2, max_depth=2, feature_share=1.0)
    non_binding = [
        replace(base_params, min_child_weight=5.0),
        replace(base_params, n_trees=1, min_split_gain=0.1),
    ]
    binding = [
        replace(base_params, min_child_weight=100.0),
        replace(base_params, min_split_gain=1000.0),
    ]
    fit_calls, original_fit = [], TrainRows.fit
    monkeypatch.setattr(
        TrainRows,
        "fit",
        lambda self, params: fit_calls.append(params) or original_fit(self, params),
    )
    trials = search.cross_validate(train_data, non_binding + binding, 2, 4)
    assert Counter(fit_calls) == dict.fromkeys([base_params, *binding], 2)

    standalone_runs = [
        partial(search.cross_validate, train_data, [trial.settings], 2, 2)
        for trial in trials
    ]
    for trial, (standalone_trial,) in zip(
        trials, run_concurrently(spark, standalone_runs), strict=True
    ):
        assert trial[1:] == pytest.approx(standalone_trial[1:], abs=1e-12)


def test_fit_parallelism_decreases_with_training_set_size(spark):
    cores = spark.sparkContext.defaultParallelism
    small_dataset = TrainRows(None, spark.range(0), 1000, cores)
    assert search._choose_fit_parallelism(small_dataset, 12) == 12
    assert (
        search._choose_fit_parallelism(
            replace(small_dataset, size=2_000_000 * cores), 12
        )
        == 2
    )


def test_default_search_has_ten_candidates_and_best_meets_auc_threshold(results):
    rows = sorted(results[training.random_search].collect())
    assert [row.candidate for row in rows] == list(range(1, 11))
    assert [TreeParams(*row[1:10]) for row in rows] == search.sample_candidates(10)
    (best,) = [row for row in rows if row.is_best]
    assert best == max(rows, key=lambda row: row.cv_hard_auc) and best.cv_auc >= 0.6


def test_training_job_stores_model_with_provenance_and_meets_auc_threshold(
    spark, medium, medium_dir, mart, monkeypatch
):
    monkeypatch.setattr(StandardInputs, "new_mart", lambda inputs: mart)
    trials = sorted(training.model_provenance(spark, medium_dir).collect())
    (record,) = jobs.read_records(mart, [WINDOW.model_version]).collect()
    expected_provenance = (
        WINDOW.model_version,
        WINDOW.train_date,
        12,
        2,
        0.8,
        "30dpd_6mob",
        record.n_train,
    )
    assert [row[:8] for row in trials] == [
        (*expected_provenance, candidate) for candidate in range(1, 11)
    ]
    (best,) = [row for row in trials if row.is_best]
    assert best.hp_params == record.hp_params
    assert best.best_score == best.cv_hard_auc == max(row.cv_hard_auc for row in trials)
    assert record[:5] == (
        "credit_model_2024_09_01",
        date(2023, 7, 1),
        date(2024, 6, 30),
        date(2024, 7, 1),
        date(2024, 8, 31),
    )
    for row in split_stats(stratified_split(medium.modelling_rows())).collect():
        assert record[f"n_{row.split}"] == row.n_rows
        assert record[f"rate_{row.split}"] == row.label_rate
        assert record[f"auc_{row.split}"] >= 0.6
    assert json.loads(record.hp_params) in map(
        asdict, search.sample_candidates(training.CANDIDATES)
    )


def test_stored_model_meets_auc_threshold_after_training_window(medium, results):
    predictions_df = results[training.train_then_score]
    join_keys = ["customer_id", "snapshot_date"]
    scoring_df = filter_snapshot_dates(medium.clickstream(), MONTHS[-4:])
    assert to_multiset(predictions_df.select(join_keys)) == to_multiset(
        scoring_df.select(join_keys)
    )
    assert (
        compute_expected_auc(
            predictions_df.join(medium.labels(), join_keys).collect(),
            "model_predictions",
        )
        >= 0.6
    )


def test_reloading_preserves_out_of_time_auc(medium, results):
    after, before = sorted(results[training.reload_and_rescore].collect())
    assert after.auc == pytest.approx(before.auc) and after.auc >= 0.6
    oot_count = medium.modelling_rows().filter("period = 'oot'").count()
    assert after.n_positive + after.n_negative == oot_count


def test_each_retrained_version_has_its_own_window(results):
    records = sorted(results[training.rolling_retrain].collect())
    assert [
        (row.model_version, row.train_test_start, row.oot_end) for row in records
    ] == [
        ("credit_model_2024_07_01", date(2023, 5, 1), date(2024, 6, 30)),
        ("credit_model_2024_10_01", date(2023, 8, 1), date(2024, 9, 30)),
        ("credit_model_2025_01_01", date(2023, 11, 1), date(2024, 12, 31)),
    ]
    for row in records:
        assert row.n_test == -(-(row.n_train + row.n_test) // 5)
        assert min(row.auc_train, row.auc_test, row.auc_oot) >= 0.6


def test_application_model_meets_out_of_time_auc_threshold(medium, results):
    rows = results[training.application_model].collect()
    assert len(rows) == WINDOW.take(medium.labels()).count()
    assert (
        compute_expected_auc(
            [row for row in rows if row.period == "train_test"], "probability"
        )
        >= 0.65
    )
    assert (
        compute_expected_auc(
            [row for row in rows if row.period == "oot"], "probability"
        )
        >= 0.58
    )


def test_untuned_model_records_default_hyperparameters(results):
    (record,) = results[training.register_model].collect()
    assert json.loads(record.hp_params) == asdict(DEFAULT_TREE_PARAMS)

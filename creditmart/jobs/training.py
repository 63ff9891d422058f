"""Train loan default models from the label store and register them in the datamart's model bank."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.jobs.labels import read_labels
from creditmart.jobs.run_log import log
from creditmart.ml import splits
from creditmart.ml.bank import load_model
from creditmart.ml.boosting import (
    FIT_PARTITIONS,
    DEFAULT_TREE_PARAMS,
    FittedTrees,
    TreeParams,
    fit_boosted_trees,
)
from creditmart.ml.metrics import roc_auc
from creditmart.ml.scaler import FeatureScale, Scaler
from creditmart.ml.scoring import predict
from creditmart.ml.search import SearchResult, random_search
from creditmart.ml.splits import TrainingWindow, train_split
from creditmart.operators.cleaning import feature_columns, add_constant_columns
from creditmart.operators.labels import DEFAULT_LABEL_DEFINITION, LabelDefinition
from creditmart.schemas import SCALER
from creditmart.scratch import checkpoint
from creditmart.session import run_concurrently, create_small_df
from creditmart.sources.datamart import Datamart
from creditmart.sources.tables import PartitionedTable

# Maximum allowed differences in probability and AUC between the fitted and reloaded models.
SCORE_TOLERANCE = 1e-9
AUC_TOLERANCE = 1e-6


def build_training_set(
    features: DataFrame,
    mart: Datamart,
    window: TrainingWindow,
    train_fraction: float = splits.TRAIN_FRACTION,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> DataFrame:
    """Join one definition's labels to features and assign train, test and out-of-time splits."""
    labels_df, features = window.take(read_labels(mart, definition)), window.take(
        features
    )
    n_labels, n_features, dataset_df = run_concurrently(
        mart.spark,
        [
            labels_df.count,
            features.count,
            lambda: splits.stratified_split(
                splits.modelling_rows(labels_df, features, window), train_fraction
            ),
        ],
    )
    log.info(
        "%s takes %d labels and %d feature rows",
        window.model_version,
        n_labels,
        n_features,
    )
    return dataset_df


def fit_train_split(
    dataset_df: DataFrame,
    params: TreeParams = DEFAULT_TREE_PARAMS,
    partitions: int = FIT_PARTITIONS,
) -> FittedTrees:
    """Fit a scaler and boosted trees on the train split only."""
    return fit_boosted_trees(
        train_split(dataset_df), feature_columns(dataset_df), params, partitions
    )


def rescore_with_stored(
    fitted: FittedTrees,
    dataset_df: DataFrame,
    model_table: PartitionedTable,
    version: str,
) -> DataFrame:
    """Score a dataset with the fitted and reloaded models, and raise if their scores differ."""
    reloaded_model = load_model(model_table.read(model_name=[version]), version)
    passthrough_columns = [*splits.ID_COLUMNS, "label", "split", "score_before"]
    scores_df = predict(
        fitted.predict(dataset_df, "score_before"),
        [reloaded_model],
        passthrough_columns,
    )
    scores_df = checkpoint(
        scores_df.select(
            *passthrough_columns, F.col("model_predictions").alias("score_after")
        )
    )
    max_diff = scores_df.agg(
        F.max(F.abs(F.col("score_before") - F.col("score_after")))
    ).first()[0]
    if max_diff is not None and not max_diff <= SCORE_TOLERANCE:
        raise RuntimeError(
            f"the stored {version} scores up to {max_diff} away from the fitted one"
        )
    return scores_df


def auc_before_and_after(rescored: DataFrame) -> DataFrame:
    """Return the AUC of both scores from :func:`rescore_with_stored`, by ``stage``.

    The two models sum their trees in different orders. Scores are rounded so that floating-point
    error does not break a tie for one model but not the other.
    """
    scores_df = rescored.unpivot(
        "label", ["score_before", "score_after"], "stage", "probability"
    )
    return roc_auc(scores_df, F.round("probability", 10), ["stage"])


def _validate_auc(rescored: DataFrame, version: str) -> None:
    aucs = [row.auc or 0.0 for row in auc_before_and_after(rescored).collect()]
    if aucs and max(aucs) - min(aucs) > AUC_TOLERANCE:
        raise RuntimeError(f"storing {version} changed its AUC: {aucs}")


def _as_json(params: TreeParams) -> str:
    return json.dumps(asdict(params))


def _build_model_record(
    fitted: FittedTrees, rescored: DataFrame, window: TrainingWindow
) -> dict:
    """Return a model's date windows, split sizes and metrics, keyed by column name."""
    record = {
        "model_version": window.model_version,
        "train_test_start": window.train_test_start,
        "train_test_end": window.train_test_end,
        "oot_start": window.oot_start,
        "oot_end": window.oot_end,
        "hp_params": _as_json(fitted.settings),
    }
    for row in splits.split_stats(rescored).collect():
        record |= {f"n_{row.split}": row.n_rows, f"rate_{row.split}": row.label_rate}
    for row in roc_auc(rescored, "score_before", ["split"]).collect():
        record |= {f"auc_{row.split}": row.auc, f"gini_{row.split}": row.gini}
    return record


def _search_report(search: SearchResult) -> dict:
    trials = [
        {
            "candidate": trial_number,
            "hp_params": _as_json(params),
            "cv_hard_auc": cv_hard_auc,
            "cv_auc": cv_auc,
            "is_best": params == search.best.settings,
        }
        for trial_number, (params, cv_hard_auc, cv_auc) in enumerate(
            search.trials, start=1
        )
    ]
    return {
        "measure": search.measure,
        "best_score": search.best_score,
        "trials": trials,
    }


def register_model(
    fitted: FittedTrees,
    dataset_df: DataFrame,
    mart: Datamart,
    window: TrainingWindow,
    train_fraction: float = splits.TRAIN_FRACTION,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
    search: SearchResult | None = None,
) -> DataFrame:
    """Register a model with its evaluation metrics and provenance, and return its record.

    The model is first written to a staging table and reloaded. Its version in the model bank is
    overwritten, in a single write, only if the reloaded copy reproduces every fitted score.
    """
    spark, version = mart.spark, window.model_version
    model = fitted.to_model(spark, version, window.train_date)

    def write_model(
        model_table: PartitionedTable, record: dict | None, provenance: dict | None
    ) -> None:
        model_df = create_small_df(
            spark, [(*model.to_row(), record, provenance)], model_table.schema
        )
        model_table.replace(model_df, clustered=True, model_name=[version])

    write_model(mart.staged_models, None, None)
    rescored = rescore_with_stored(fitted, dataset_df, mart.staged_models, version)
    record, _ = run_concurrently(
        spark,
        [
            partial(_build_model_record, fitted, rescored, window),
            partial(_validate_auc, rescored.filter("split = 'oot'"), version),
        ],
    )
    provenance = {
        "train_test_months": window.train_test_months,
        "oot_months": window.oot_months,
        "train_share": train_fraction,
        "label_def": definition.name,
        "fit_partitions": fitted.partitions,
    }
    write_model(
        mart.model_bank, record, provenance | (_search_report(search) if search else {})
    )
    log.info("registered %s", record)
    return read_records(mart, [version])


def read_records(mart: Datamart, versions: Sequence[str]) -> DataFrame:
    """Read the date windows, split sizes, metrics and hyperparameters of registered models."""
    mart.model_bank.require_written(model_name=versions)
    return mart.model_bank.read(model_name=versions).select("record.*")


def read_provenance(mart: Datamart, version: str) -> DataFrame:
    """Read a registered model's provenance: one row per search trial, or one row if untuned."""
    mart.model_bank.require_written(model_name=[version])
    model_df = mart.model_bank.read(model_name=[version])
    return model_df.select("train_date", "record", "provenance.*").select(
        "record.model_version",
        "train_date",
        "train_test_months",
        "oot_months",
        "train_share",
        "label_def",
        "record.n_train",
        F.inline_outer("trials"),
        "best_score",
        "measure",
        "fit_partitions",
    )


def train_model(
    features: DataFrame,
    mart: Datamart,
    window: TrainingWindow,
    n_candidates: int = 100,
    metric: str = "cv_hard_auc",
    train_fraction: float = splits.TRAIN_FRACTION,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
    partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """Split the data, tune on the train split, register the best model and return its record."""
    dataset_df = build_training_set(features, mart, window, train_fraction, definition)
    search = random_search(
        train_split(dataset_df),
        feature_columns(dataset_df),
        n_candidates,
        metric,
        partitions=partitions,
    )
    log.info(
        "the best %s is %.4f, with %s", metric, search.best_score, search.best.settings
    )
    return register_model(
        search.best, dataset_df, mart, window, train_fraction, definition, search
    )


def retrain(
    features: DataFrame,
    mart: Datamart,
    windows: Sequence[TrainingWindow],
    params: TreeParams = DEFAULT_TREE_PARAMS,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
    partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """Fit and register one version per window with fixed hyperparameters. Returns their records."""
    versions = [window.model_version for window in windows]
    if len(set(versions)) < len(versions):
        raise ValueError("each training date can be given only once")

    def train(window: TrainingWindow) -> None:
        dataset_df = build_training_set(features, mart, window, definition=definition)
        fitted = fit_train_split(dataset_df, params, partitions)
        register_model(fitted, dataset_df, mart, window, definition=definition)

    run_concurrently(mart.spark, [partial(train, window) for window in windows])
    return read_records(mart, versions)


def store_scaler(scaler: Scaler, mart: Datamart, name: str) -> None:
    """Save a scaler's statistics under ``name`` so they can be applied to other data later."""
    stats_df = add_constant_columns(scaler.to_frame(mart.spark), scaler_name=name)
    mart.scalers.replace(stats_df, scaler_name=[name])


def load_scaler(mart: Datamart, name: str) -> Scaler:
    """Load a stored scaler, which has one row per feature."""
    rows = mart.scalers.read(scaler_name=[name]).select(*SCALER.names).collect()
    if not rows:
        raise LookupError(f"there is no scaler named {name!r}")
    return Scaler(tuple(FeatureScale(*row) for row in sorted(rows)))

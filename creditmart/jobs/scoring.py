"""Batch scoring: select a model and write its predictions and explanations."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.dates import DateLike, as_date, as_dates, month_starts
from creditmart.jobs.labels import read_labels
from creditmart.jobs.run_log import rows_per_date
from creditmart.ml.bank import load_model, load_models
from creditmart.ml.comparison import compare_with_champion
from creditmart.ml.explanations import explain
from creditmart.ml.scoring import predict
from creditmart.ml.splits import TrainingWindow, weighted_modelling_rows
from creditmart.operators.cleaning import (
    filter_date_range,
    filter_snapshot_dates,
    add_constant_columns,
)
from creditmart.operators.labels import DEFAULT_LABEL_DEFINITION, LabelDefinition
from creditmart.schemas import CLICKSTREAM_FEATURES, PREDICTIONS
from creditmart.sources.datamart import Datamart


def score_dates(
    features: DataFrame,
    model_bank_df: DataFrame,
    mart: Datamart,
    dates: Iterable[DateLike],
    model_names: Sequence[str] | None = None,
    run: str | None = None,
) -> dict[date, int]:
    """Score the given dates in a single scan, using the named models or all models in the bank.

    Overwrites only the partitions for these models and dates. Returns row counts per date.
    """
    snapshot_dates = as_dates(dates)
    models = load_models(model_bank_df, model_names)
    partitions = {
        "model_name": [model.name for model in models],
        "snapshot_date": snapshot_dates,
    }
    mart.predictions.replace(
        add_constant_columns(predict(features, models), written_by=run), **partitions
    )
    return rows_per_date(mart.predictions, **partitions)


def backfill_scores(
    features: DataFrame,
    model_bank_df: DataFrame,
    mart: Datamart,
    model_name: str,
    start: DateLike,
    end: DateLike,
) -> DataFrame:
    """Score every first of month in a range and return all stored predictions of the model.

    A run after a stop replaces missing and partly written months alike. Months from before the
    model's training date are scored too, so their scores say little about its quality.
    """
    score_dates(features, model_bank_df, mart, month_starts(start, end), [model_name])
    return read_predictions(mart, model_name)


def read_predictions(mart: Datamart, model_name: str) -> DataFrame:
    """Read all stored predictions for one model."""
    return mart.predictions.read(model_name=[model_name]).select(*PREDICTIONS.names)


def prediction_summary(mart: Datamart) -> DataFrame:
    """Return the row count, mean prediction and run ID for each stored model and date."""
    return (
        mart.predictions.read()
        .groupBy("model_name", "snapshot_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("model_predictions").alias("mean_prediction"),
            F.max("written_by").alias("written_by"),
        )
    )


def backfill_explanations(
    features: DataFrame,
    model_bank_df: DataFrame,
    mart: Datamart,
    model_name: str,
    start: DateLike,
    end: DateLike,
) -> DataFrame:
    """Explain a model's predictions for every first of month in a range, replacing just those.

    Returns all stored explanations of the model.
    """
    months = month_starts(start, end)
    model = load_model(model_bank_df, model_name)
    explanations_df = explain(
        filter_snapshot_dates(features, months), model, CLICKSTREAM_FEATURES
    )
    mart.explanations.replace(
        explanations_df, model_name=[model_name], snapshot_date=months
    )
    return mart.explanations.read(model_name=[model_name])


def promote_model(
    features: DataFrame,
    model_bank_df: DataFrame,
    mart: Datamart,
    champion_name: str,
    window: TrainingWindow,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> DataFrame:
    """Compare all models with the champion on out-of-time data and record which one to use next.

    Overwrites only the decision for the window's training date. Returns the comparison.
    """
    champion = load_model(model_bank_df, champion_name)
    labels_df, features = (
        filter_date_range(df, window.oot_start, window.oot_end)
        for df in (read_labels(mart, definition), features)
    )
    oot_df = weighted_modelling_rows(labels_df, features, window)
    comparison_df = compare_with_champion(oot_df, load_models(model_bank_df), champion)
    decided_on = window.train_date
    mart.promotions.replace(
        add_constant_columns(comparison_df, decided_on=decided_on),
        decided_on=[decided_on],
    )
    return mart.promotions.read(decided_on=[decided_on]).drop("decided_on")


def promoted_model(mart: Datamart, as_of_date: DateLike) -> str:
    """Return the name of the model most recently promoted on or before ``as_of_date``."""
    promotions_df = mart.promotions.read().filter(
        F.col("decided_on") <= as_date(as_of_date)
    )
    name = (
        promotions_df.filter("is_chosen")
        .agg(F.max_by("model_name", "decided_on"))
        .first()[0]
    )
    if name is None:
        raise LookupError(f"no model was promoted on or before {as_of_date}")
    return name

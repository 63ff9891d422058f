"""Plans for training credit default models as of 2024-09-01, from training set to model bank."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditmart.jobs import training as jobs
from creditmart.jobs.scoring import backfill_scores
from creditmart.ml import logistic, search, splits
from creditmart.ml.boosting import fit_boosted_trees
from creditmart.ml.scaler import Scaler
from creditmart.ml.splits import SHUFFLE_INDEX_COL, ID_COLUMNS, TrainingWindow
from creditmart.operators.cleaning import feature_columns
from creditmart.plans.features import application_time_features
from creditmart.plans.standard import END, WINDOW, StandardInputs
from creditmart.schemas import DOUBLE
from creditmart.scratch import checkpoint
from creditmart.sources.datamart import Datamart

CANDIDATES = 10
RETRAIN_DATES = (date(2024, 7, 1), date(2024, 10, 1), date(2025, 1, 1))

_FITTING_PERIOD = "period = 'train_test'"


def _split_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.stratified_split(StandardInputs(spark, data_dir).modelling_rows())


def _prepare_training_set(inputs: StandardInputs) -> tuple[Datamart, DataFrame]:
    mart = inputs.new_labelled_mart()
    return mart, jobs.build_training_set(inputs.clickstream(), mart, WINDOW)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored labels to clickstream features and split into train, test and out-of-time."""
    _, df = _prepare_training_set(StandardInputs(spark, data_dir))
    return df.drop(SHUFFLE_INDEX_COL)


def split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and label rate of the train, test and out-of-time splits."""
    return splits.split_stats(_split_modelling_rows(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the rows of the train-test period to three folds stratified by label."""
    df = StandardInputs(spark, data_dir).modelling_rows().filter(_FITTING_PERIOD)
    return splits.stratified_folds(df.select(*ID_COLUMNS, "label")).drop(
        SHUFFLE_INDEX_COL
    )


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a scaler on the train-test period, and return each feature's mean and scale."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    df = inputs.modelling_rows().filter(_FITTING_PERIOD)
    jobs.store_scaler(Scaler.fit(df, feature_columns(df)), mart, WINDOW.model_version)
    return jobs.load_scaler(mart, WINDOW.model_version).to_frame(spark)


def scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features of both periods with the statistics of the train-test period."""
    df = checkpoint(StandardInputs(spark, data_dir).modelling_rows())
    scaler = Scaler.fit(df.filter(_FITTING_PERIOD), feature_columns(df))
    return scaler.transform(df.select(*ID_COLUMNS, "label", "period", *scaler.features))


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression as an interpretable baseline for the boosted trees."""
    df = (
        StandardInputs(spark, data_dir)
        .weighted_modelling_rows()
        .filter(_FITTING_PERIOD)
    )
    scaler = Scaler.fit_weighted(df, feature_columns(df))
    return logistic.logistic_baseline(scaler.transform(df), scaler.features)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 50 boosted trees on the train split and predict a probability for every modelling row."""
    df = _split_modelling_rows(spark, data_dir)
    scored_df = jobs.fit_train_split(df).predict(df)
    return scored_df.select(*ID_COLUMNS, "label", "period", "split", "probability")


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate ten random hyperparameter sets on the train split and refit the best."""
    train_df = splits.train_split(_split_modelling_rows(spark, data_dir))
    return search.random_search(
        train_df, feature_columns(train_df), CANDIDATES
    ).to_frame(spark)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job with ten candidates and return the stored model record."""
    inputs = StandardInputs(spark, data_dir)
    return jobs.train_model(
        inputs.clickstream(), inputs.new_labelled_mart(), WINDOW, CANDIDATES
    )


def model_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, then load its configuration and search trials using only the model bank."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_labelled_mart()
    jobs.train_model(inputs.clickstream(), mart, WINDOW, CANDIDATES)
    provenance_df = jobs.read_provenance(
        Datamart(spark, mart.root), WINDOW.model_version
    )
    return provenance_df.drop("measure", "fit_partitions")


def register_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with default hyperparameters, register the model and return its record."""
    mart, df = _prepare_training_set(StandardInputs(spark, data_dir))
    return jobs.register_model(jobs.fit_train_split(df), df, mart, WINDOW)


def model_reload_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a reloaded model reproduces its original score for each out-of-time row."""
    mart = StandardInputs(spark, data_dir).new_mart()
    df = _split_modelling_rows(spark, data_dir)
    model = jobs.fit_train_split(df)
    jobs.register_model(model, df, mart, WINDOW)
    oot_df = df.filter("split = 'oot'")
    version = WINDOW.model_version
    return jobs.rescore_with_stored(model, oot_df, mart.model_bank, version).drop(
        "split"
    )


def reload_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a model's out-of-time AUC before saving and after reloading."""
    return jobs.auc_before_and_after(model_reload_rescore(spark, data_dir))


def train_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a model, load it by name and backfill scores from its training date."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    df = _split_modelling_rows(spark, data_dir)
    jobs.register_model(jobs.fit_train_split(df), df, mart, WINDOW)
    bank_df = mart.model_bank.read()
    model_name = WINDOW.model_version
    return backfill_scores(
        inputs.clickstream(), bank_df, mart, model_name, WINDOW.train_date, END
    )


def rolling_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain at three dates and keep every version to track model performance over time."""
    inputs = StandardInputs(spark, data_dir)
    windows = [TrainingWindow(train_date) for train_date in RETRAIN_DATES]
    records_df = jobs.retrain(inputs.clickstream(), inputs.new_labelled_mart(), windows)
    detail_columns = [
        name
        for name in records_df.columns
        if name.startswith(("rate_", "gini_", "hp_"))
    ]
    return records_df.drop(*detail_columns)


def application_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit untuned boosted trees on features known at loan origination and score both periods."""
    df = splits.out_of_time_split(application_time_features(spark, data_dir), WINDOW)
    features = [field.name for field in df.schema if field.dataType == DOUBLE]
    df = splits.shuffle(df)
    model = fit_boosted_trees(df.filter(_FITTING_PERIOD), features)
    return model.predict(df).select(*ID_COLUMNS, "label", "period", "probability")

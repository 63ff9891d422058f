"""Plans for monitoring stored models: performance, feature importance and drift."""

from pyspark.sql import DataFrame, SparkSession

from creditmart.ml import evaluation, logistic, metrics
from creditmart.ml.bank import TreeModel
from creditmart.ml.scoring import predict
from creditmart.operators import drift
from creditmart.operators.cleaning import feature_columns, filter_snapshot_dates
from creditmart.operators.joins import WEIGHT
from creditmart.plans.standard import MONTHS, WINDOW, StandardInputs

BASELINE = (WINDOW.train_test_start, WINDOW.train_test_end)

_MODEL_AND_PERIOD = ("model_name", "period")


def _load_train_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        StandardInputs(spark, data_dir)
        .weighted_modelling_rows()
        .filter("period = 'train_test'")
    )


def _score_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = StandardInputs(spark, data_dir)
    return predict(
        inputs.weighted_modelling_rows(), inputs.models(), ["period", "label", WEIGHT]
    )


def _score_labels(inputs: StandardInputs, models: list[TreeModel]) -> DataFrame:
    return evaluation.score_labels(
        inputs.labels(), filter_snapshot_dates(inputs.clickstream(), MONTHS), models
    )


def roc_auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's exact AUC and Gini for the train-test and out-of-time periods."""
    scored = _score_modelling_rows(spark, data_dir)
    return metrics.roc_auc(scored, "model_predictions", _MODEL_AND_PERIOD)


def hard_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's confusion matrix and hard-label (0/1) AUC, per period."""
    scored = _score_modelling_rows(spark, data_dir)
    return metrics.confusion_matrix(scored, "model_predictions", _MODEL_AND_PERIOD)


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the clickstream features by univariate discriminatory power (AUC) for default."""
    train_test_df = _load_train_test_rows(spark, data_dir)
    return evaluation.feature_auc_ranking(train_test_df, feature_columns(train_test_df))


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clickstream feature's information value, including missing values."""
    train_test_df = _load_train_test_rows(spark, data_dir)
    return drift.information_value(train_test_df, feature_columns(train_test_df))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's contribution to the production model's out-of-time AUC."""
    inputs = StandardInputs(spark, data_dir)
    oot_df = inputs.weighted_modelling_rows().filter("period = 'oot'")
    return evaluation.feature_importance(oot_df, inputs.model())


def boosting_round_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's log loss per boosting round."""
    inputs = StandardInputs(spark, data_dir)
    return evaluation.compute_boosting_losses(
        inputs.weighted_modelling_rows(), inputs.models()
    )


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration intercept and slope for each stored model and evaluate them out of time."""
    inputs = StandardInputs(spark, data_dir)
    return logistic.score_recalibration(
        inputs.weighted_modelling_rows(), inputs.models()
    )


def monthly_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to observed labels and compare the stored models' performance by month."""
    inputs = StandardInputs(spark, data_dir)
    return evaluation.monthly_performance(_score_labels(inputs, inputs.models()))


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's AUC over the whole label history, to within 0.005."""
    inputs = StandardInputs(spark, data_dir)
    models = inputs.models()
    return evaluation.approx_model_auc(_score_labels(inputs, models), models)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the production model's predicted and observed default rates by score decile."""
    inputs = StandardInputs(spark, data_dir)
    return evaluation.score_deciles(_score_labels(inputs, [inputs.model()]))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's monthly drift against the training baseline."""
    monthly_snapshots = (
        StandardInputs(spark, data_dir)
        .clickstream()
        .filter("dayofmonth(snapshot_date) = 1")
    )
    return drift.feature_drift(
        monthly_snapshots, feature_columns(monthly_snapshots), *BASELINE
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly prediction drift against the training baseline."""
    return drift.score_drift(StandardInputs(spark, data_dir).predictions(), *BASELINE)

"""Batch scoring with models from the supplied model bank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.jobs import monthly
from creditmart.jobs import scoring as jobs
from creditmart.plans.standard import (
    END,
    MODEL_NAME,
    MONTHS,
    NEXT_MONTH,
    SCORING_DATE,
    START,
    WINDOW,
    StandardInputs,
)


def score_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the 2024-09-01 clickstream with the production model and store the predictions."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    jobs.score_dates(
        inputs.clickstream(), inputs.model_bank(), mart, [SCORING_DATE], [MODEL_NAME]
    )
    return jobs.read_predictions(mart, MODEL_NAME)


def score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every standard month with the production model and return the stored predictions."""
    inputs = StandardInputs(spark, data_dir)
    return jobs.backfill_scores(
        inputs.clickstream(),
        inputs.model_bank(),
        inputs.new_mart(),
        MODEL_NAME,
        START,
        END,
    )


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for each of the production model's predictions."""
    inputs = StandardInputs(spark, data_dir)
    return jobs.backfill_explanations(
        inputs.clickstream(),
        inputs.model_bank(),
        inputs.new_mart(),
        MODEL_NAME,
        START,
        END,
    )


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote a challenger to production only if its out-of-time AUC is significantly higher."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_labelled_mart()
    return jobs.promote_model(
        inputs.clickstream(), inputs.model_bank(), mart, MODEL_NAME, WINDOW
    )


def prediction_store_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all models into one store, then overwrite a month and add another for one model."""
    inputs = StandardInputs(spark, data_dir)
    features_df = inputs.clickstream()
    model_bank = inputs.model_bank()
    mart = inputs.new_mart()
    jobs.score_dates(features_df, model_bank, mart, MONTHS, run="1")
    jobs.score_dates(
        features_df, model_bank, mart, [SCORING_DATE, NEXT_MONTH], [MODEL_NAME], run="2"
    )
    summary_df = jobs.prediction_summary(mart)
    return summary_df.withColumn("run_no", F.col("written_by").cast("int")).drop(
        "written_by"
    )


def monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the loan, label and prediction stores, then load and report on the next month."""
    inputs = StandardInputs(spark, data_dir)
    model_bank = inputs.model_bank()
    mart = inputs.new_mart()
    monthly.run_months(inputs, model_bank, mart, MONTHS, MODEL_NAME)
    monthly.run_months(inputs, model_bank, mart, [NEXT_MONTH], MODEL_NAME)
    return monthly.month_report(mart, NEXT_MONTH, MODEL_NAME)

"""Replay full source tables through the streaming jobs, with a stop and restart partway through."""

from pyspark.sql import DataFrame, SparkSession

from creditmart.jobs.corrections import store_statements
from creditmart.jobs.exports import export_report
from creditmart.plans.standard import MONTHS, StandardInputs
from creditmart.streaming import clickstream, loans
from creditmart.streaming.runtime import replay


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports as a stream and report each file's line counts by status."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    replay(
        [inputs.export_lines()], lambda df: loans.start_export_landing_stream(df, mart)
    )
    return export_report(mart)


def stream_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver rows and labels from a stream of statements, and return the stored labels."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    replay([inputs.loans()], lambda df: loans.start_labels_stream(df, mart, MONTHS))
    return mart.live_labels.read().drop("batch")


def stream_bad_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the bad rate per snapshot month and month on book as statements arrive."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    replay([inputs.loans()], lambda df: loans.start_bad_rates_stream(df, mart, MONTHS))
    return mart.live_bad_rates.read()


def stream_first_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each loan first reached 30 days past due and whether it is still in arrears."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    replay(
        [inputs.loans()], lambda df: loans.start_first_defaults_stream(df, mart, MONTHS)
    )
    return mart.live_first_defaults.read()


def stream_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of out-of-order corrections into the stored statements and read them back."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    store_statements(inputs.loans(), mart)
    replay([inputs.corrections()], lambda df: loans.start_corrections_stream(df, mart))
    return mart.corrected_loans.read()


def stream_clickstream_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's clickstream means and standard deviations as rows arrive."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    replay([inputs.clickstream()], lambda df: clickstream.start_stats_stream(df, mart))
    return mart.live_clickstream_stats.read()


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming clickstream row with the latest model as of its snapshot date."""
    inputs = StandardInputs(spark, data_dir)
    mart, models = inputs.new_mart(), inputs.models()
    replay(
        [inputs.clickstream()],
        lambda df: clickstream.start_scoring_stream(df, mart, models),
    )
    return mart.live_predictions.read().drop("batch")


def stream_label_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two streams into labelled training rows, regardless of which side arrives first."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    replay(
        [inputs.loans(), inputs.clickstream()],
        lambda statements_df, features_df: clickstream.start_training_rows_stream(
            statements_df, features_df, mart, MONTHS
        ),
    )
    return mart.live_training_rows.read().drop("batch")

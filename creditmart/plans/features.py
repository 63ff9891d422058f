"""Plans for the customer feature store, its incremental updates and point-in-time features."""

from pyspark.sql import DataFrame, SparkSession

from creditmart.jobs import clickstream
from creditmart.jobs import features as jobs
from creditmart.operators import moments, point_in_time
from creditmart.operators.cleaning import filter_date_range
from creditmart.operators.labels import DEFAULT_LABEL_DEFINITION
from creditmart.plans.standard import END, START, StandardInputs

# An initial load, three monthly incremental loads and a replay of November.
CLICKSTREAM_LOADS = (
    ("2023-01-01", "2024-09-30"),
    ("2024-10-01", "2024-10-31"),
    ("2024-11-01", "2024-11-30"),
    ("2024-12-01", "2024-12-01"),
    ("2024-11-01", "2024-11-30"),
)

# Out-of-order loads: the 2023 profiles arrive after the 2024 profiles.
PROFILE_LOADS = (("2024-01-01", "2024-12-31"), ("2023-01-01", "2023-12-31"))


def bronze_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three customer sources into bronze and return counts by source and date."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    jobs.land_customers(inputs, mart, START, END)
    return jobs.bronze_counts(mart)


def _materialise_silver(inputs: StandardInputs, table: str) -> DataFrame:
    mart = inputs.new_mart()
    jobs.land_customers(inputs, mart, START, END, [table])
    jobs.refine_customers(mart, table)
    return mart.silver_customers[table].read()


def silver_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the financial profiles, write them to silver and return the table."""
    return _materialise_silver(StandardInputs(spark, data_dir), "financials")


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the demographic profiles, write them to silver and return the table."""
    return _materialise_silver(StandardInputs(spark, data_dir), "attributes")


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-customer mean and standard deviation of each clickstream feature to silver."""
    return _materialise_silver(StandardInputs(spark, data_dir), "clickstream")


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store and return its wide gold table."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    jobs.build_feature_store(inputs, mart, START, END)
    return mart.gold_features.read()


def feature_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store and return row and customer counts for its seven tables."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    jobs.build_feature_store(inputs, mart, START, END)
    return jobs.feature_store_summary(mart)


def clickstream_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored clickstream statistics by month, replaying one month."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    source = inputs.clickstream()
    for start, end in CLICKSTREAM_LOADS:
        clickstream.load_clickstream(source, mart, start, end)
    return clickstream.read_clickstream_stats(mart)


def customer_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order profile batches, keeping the latest profile for each customer."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    profiles = inputs.silver_attributes()
    for start, end in PROFILE_LOADS:
        jobs.upsert_profiles(filter_date_range(profiles, start, end), mart)
    return mart.customer_profiles.read()


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's demographic and financial profile."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    for table in jobs.land_customers(
        inputs, mart, START, END, ["attributes", "financials"]
    ):
        jobs.refine_customers(mart, table)
    jobs.build_profile_history(mart)
    return mart.profile_history.read()


def clickstream_stats_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's cumulative clickstream statistics as of each snapshot date."""
    clickstream_df = filter_date_range(
        StandardInputs(spark, data_dir).clickstream(), START, END
    )
    return moments.cumulative_stats(clickstream_df)


def application_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to the customer's point-in-time features as of the loan start date."""
    inputs = StandardInputs(spark, data_dir)
    return point_in_time.application_time_features(
        inputs.silver_loans_at_mob(DEFAULT_LABEL_DEFINITION.mob),
        inputs.clickstream(),
        inputs.silver_financials(),
        inputs.silver_attributes(),
    )


def repayment_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the borrower's repayment history before each loan's start date."""
    return point_in_time.repayment_history_features(
        StandardInputs(spark, data_dir).silver_loans()
    )

"""Customer feature profiling: summary statistics for exploratory charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import customers, profiling
from creditmart.operators.cleaning import feature_columns, filter_snapshot_dates
from creditmart.plans.standard import MONTHS, StandardInputs
from creditmart.schemas import CLICKSTREAM_FEATURES
from creditmart.scratch import checkpoint

INCOME = "annual_income"
CLICKSTREAM_MEANS = tuple(f"{name}_mean" for name in CLICKSTREAM_FEATURES)

# Columns to profile: age, then income, debt and clickstream features.
PROFILED = (
    "age",
    INCOME,
    "monthly_inhand_salary",
    "monthly_balance",
    "amount_invested_monthly",
    "num_bank_accounts",
    "num_credit_card",
    "num_of_loan",
    "outstanding_debt",
    "total_emi_per_month",
    "credit_utilization_ratio",
    *CLICKSTREAM_MEANS,
)


def _load_weighted_gold_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    silver_dfs = StandardInputs(spark, data_dir).silver_customers()
    return customers.weighted_gold_features(*silver_dfs, columns)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each profiled gold feature."""
    gold_df = checkpoint(_load_weighted_gold_features(spark, data_dir, PROFILED))
    return profiling.histogram(profiling.weighted_observations(gold_df, PROFILED))


def feature_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each profiled feature and for trimmed income."""
    gold_df = checkpoint(_load_weighted_gold_features(spark, data_dir, PROFILED))
    trimmed_name = f"{INCOME}_trimmed"
    trimmed_income = F.when(
        F.col(INCOME) <= F.lit(profiling.percentile(gold_df, INCOME)), F.col(INCOME)
    )
    observations_df = profiling.weighted_observations(
        gold_df.withColumn(trimmed_name, trimmed_income), [*PROFILED, trimmed_name]
    )
    return profiling.density_curve(observations_df)


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1st, 25th, 50th, 75th and 99th percentiles of each profiled gold feature."""
    counts_df = profiling.frequencies(
        _load_weighted_gold_features(spark, data_dir, PROFILED), PROFILED
    )
    return profiling.quantiles(counts_df, PROFILED)


def income_trimmed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual income histogram, excluding values above the 99th percentile."""
    counts_df = profiling.frequencies(
        _load_weighted_gold_features(spark, data_dir, [INCOME]), [INCOME]
    )
    cutoff = F.lit(
        profiling.quantiles(counts_df, [INCOME], [99]).first()["quantile"]
    ).cast("double")
    histogram_df = profiling.histogram(counts_df.filter(F.col("value") <= cutoff)).drop(
        "feature"
    )
    return histogram_df.withColumn("cutoff", cutoff)


def occupation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold feature rows per occupation, most frequent first."""
    return profiling.value_counts(
        _load_weighted_gold_features(spark, data_dir, ["occupation"]), "occupation"
    )


def clickstream_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the 20 clickstream means in the gold features."""
    gold_df = _load_weighted_gold_features(spark, data_dir, CLICKSTREAM_MEANS)
    return profiling.correlation_matrix(gold_df, CLICKSTREAM_MEANS)


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by occupation, credit mix and payment behaviour."""
    gold_df = _load_weighted_gold_features(spark, data_dir, customers.SEGMENT_COLUMNS)
    return customers.default_rate_by_segment(
        StandardInputs(spark, data_dir).labels(), gold_df
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of every raw clickstream feature to a rank error of 0.1%."""
    clickstream_df = filter_snapshot_dates(
        StandardInputs(spark, data_dir).clickstream(), MONTHS
    )
    return profiling.approx_quantiles(
        clickstream_df, feature_columns(clickstream_df), by=["snapshot_date"]
    )

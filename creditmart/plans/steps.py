"""Individual job steps, each applied in isolation to a full table.

Use these to debug an unexpected job result by inspecting the output of a single step.
"""

from pyspark.sql import DataFrame, SparkSession

from creditmart import schemas
from creditmart.functions import delinquency
from creditmart.jobs.labels import land_loans
from creditmart.jobs.scoring import score_dates
from creditmart.ml import metrics, splits
from creditmart.ml.scoring import predict
from creditmart.operators import (
    cleaning,
    customers,
    loans,
    moments,
    ordering,
    profiling,
)
from creditmart.operators.joins import WEIGHT
from creditmart.operators.labels import DEFAULT_LABEL_DEFINITION, bad_rates
from creditmart.plans.standard import (
    END,
    MATURED_BEFORE,
    MONTHS,
    SCORING_DATE,
    START,
    WINDOW,
    StandardInputs,
)
from creditmart.scratch import new_scratch_path
from creditmart.sources import csv_files, raw

_STATEMENT = ("loan_id", "snapshot_date")


# Sources and sinks


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one date partition of the label store without listing or scanning the others."""
    mart = StandardInputs(spark, data_dir).new_labelled_mart()
    labels_df = mart.labels.read(
        label_def=[DEFAULT_LABEL_DEFINITION.name], snapshot_date=[SCORING_DATE]
    )
    return labels_df.select(*schemas.LABELS.names)


def store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all date partitions of the bronze loan table."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    land_loans(inputs.loans(), mart, MONTHS)
    return mart.bronze_loans.read()


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all monthly partitions, overwrite one, and count the stored rows per date."""
    inputs = StandardInputs(spark, data_dir)
    table = inputs.new_mart().bronze_loans
    source_df = inputs.loans()
    table.replace(source_df, snapshot_date=MONTHS)
    table.replace(source_df, snapshot_date=[SCORING_DATE])
    return profiling.row_counts(table.read(), ["snapshot_date"])


def prediction_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every model's predictions for one date and read them back."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    score_dates(inputs.clickstream(), inputs.model_bank(), mart, [SCORING_DATE])
    return mart.predictions.read().select(*schemas.PREDICTIONS.names)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw attributes through CSV, preserving commas, quotes and spaces."""
    attributes_df = StandardInputs(spark, data_dir).attributes()
    path = csv_files.write_csv(
        attributes_df, new_scratch_path(spark, "export"), raw.ATTRIBUTES
    )
    return csv_files.read_csv(spark, path, schemas.ATTRIBUTES, multiline=True)


# Filters


def snapshot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the clickstream to the scoring date."""
    return cleaning.filter_snapshot_dates(
        StandardInputs(spark, data_dir).clickstream(), [SCORING_DATE]
    )


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the demographic profiles to the standard date range."""
    return cleaning.filter_date_range(
        StandardInputs(spark, data_dir).attributes(), START, END
    )


def matured_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the silver rows to loans that started before 2024."""
    return loans.filter_matured_loans(
        StandardInputs(spark, data_dir).silver_loans(), MATURED_BEFORE
    )


def loans_at_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the silver rows to month 6 on book, when labels are assigned."""
    return StandardInputs(spark, data_dir).silver_loans_at_mob(
        DEFAULT_LABEL_DEFINITION.mob
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop financial profiles that contain a null."""
    return cleaning.drop_incomplete(StandardInputs(spark, data_dir).financials())


def drop_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop financial profiles with a sentinel value or null in any checked column."""
    financials_df = StandardInputs(spark, data_dir).financials()
    return cleaning.drop_sentinels(financials_df, customers.FINANCIAL_PLACEHOLDERS)


def drop_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip a trailing underscore, then keep financial profiles with non-negative counts."""
    return cleaning.drop_negative(
        strip_suffix(spark, data_dir), customers.COUNT_COLUMNS
    )


def keep_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip a trailing underscore, then keep demographic profiles with a plausible age."""
    stripped_df = cleaning.strip_suffix(StandardInputs(spark, data_dir).attributes())
    return cleaning.filter_in_range(stripped_df, "age", *customers.AGE_RANGE)


# Projections


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw loan statements to the silver layer's types."""
    column_types = {field.name: field.dataType for field in schemas.TYPED_LOANS}
    return cleaning.enforce_schema(
        StandardInputs(spark, data_dir).loans(), column_types
    )


def cast_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw financial columns to double, except the ID, date and text columns."""
    excluded_columns = (
        "customer_id",
        "snapshot_date",
        "credit_history_age",
        *schemas.FINANCIAL_CATEGORICAL_COLUMNS,
    )
    financials_df = StandardInputs(spark, data_dir).financials()
    return cleaning.cast_remaining(financials_df, schemas.DOUBLE, excluded_columns)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop names and SSNs from the silver attributes and rename the date column."""
    return cleaning.project_columns(
        StandardInputs(spark, data_dir).silver_attributes(),
        drop=["full_name", "ssn"],
        rename={"snapshot_date": "profile_date"},
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the customer ID and the clickstream columns with the feature prefix."""
    return cleaning.select_features(
        StandardInputs(spark, data_dir).clickstream(), ["customer_id"]
    )


def tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the label definition name as a constant column to the statements to be labelled."""
    statements_df = loans_at_mob(spark, data_dir).select(*_STATEMENT)
    return cleaning.add_constant_columns(
        statements_df, label_def=DEFAULT_LABEL_DEFINITION.name
    )


def strip_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove one trailing underscore from every string value in the financial profiles."""
    return cleaning.strip_suffix(StandardInputs(spark, data_dir).financials())


def history_age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each financial profile's credit history age into years."""
    financials_df = StandardInputs(spark, data_dir).financials()
    return cleaning.parse_history_age_years(
        financials_df.select("customer_id", "credit_history_age")
    )


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null and NaN with 0 in every numeric column of the raw loan statements."""
    return cleaning.fill_numeric(StandardInputs(spark, data_dir).loans())


# Delinquency columns and default flag


def _select_statement_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return loans.silver_loans(StandardInputs(spark, data_dir).loans()).select(
        *_STATEMENT, *columns
    )


def months_on_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's month on book: its instalment number, regardless of dates."""
    return _select_statement_columns(
        spark, data_dir, "loan_start_date", "installment_num", "mob"
    )


def installments_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's missed instalment count and the amounts it is derived from."""
    return _select_statement_columns(
        spark, data_dir, "due_amt", "overdue_amt", "installments_missed"
    )


def first_missed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the due date of each statement's oldest unpaid instalment."""
    return _select_statement_columns(
        spark, data_dir, "installments_missed", "first_missed_date"
    )


def days_past_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's days past due, overdue amount and first missed date."""
    return _select_statement_columns(
        spark, data_dir, "overdue_amt", "first_missed_date", "dpd"
    )


def default_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the statements that are 30 or more days past due."""
    return _select_statement_columns(spark, data_dir, "dpd").withColumn(
        "dpd_flag", delinquency.default_flag()
    )


# Joins and aggregations


def join_customer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned financials, attributes and clickstream statistics without writing tables."""
    return customers.gold_features(*StandardInputs(spark, data_dir).silver_customers())


def join_labels_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the labels for all months to the clickstream on customer and snapshot date."""
    inputs = StandardInputs(spark, data_dir)
    features_df = cleaning.filter_snapshot_dates(inputs.clickstream(), MONTHS)
    return splits.join_labels_features(inputs.labels(), features_df)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw loan statements per snapshot date."""
    return profiling.row_counts(
        StandardInputs(spark, data_dir).loans(), ["snapshot_date"]
    )


def entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time clickstream means and standard deviations per customer, without writing."""
    return moments.entity_stats(StandardInputs(spark, data_dir).clickstream())


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw occupation value, most frequent first."""
    return profiling.value_counts(
        StandardInputs(spark, data_dir).attributes(), "occupation"
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the months on book by descending bad rate."""
    rates_df = bad_rates(StandardInputs(spark, data_dir).silver_loans(), ["mob"])
    return ordering.sort_rows(rates_df, ["bad_rate", "mob"], descending=["bad_rate"])


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 clickstream rows in a deterministic order."""
    df = StandardInputs(spark, data_dir).clickstream()
    return ordering.head_rows(df, df.columns)


# Profiling of raw loan amounts


def _unpivot_loan_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.weighted_observations(
        StandardInputs(spark, data_dir).loans(), schemas.AMOUNT_COLUMNS
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each loan amount column."""
    return profiling.histogram(_unpivot_loan_amounts(spark, data_dir))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each loan amount column."""
    return profiling.density_curve(_unpivot_loan_amounts(spark, data_dir))


def quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles for each loan amount column."""
    counts_df = profiling.frequencies(
        StandardInputs(spark, data_dir).loans(), schemas.AMOUNT_COLUMNS
    )
    return profiling.quantiles(counts_df, schemas.AMOUNT_COLUMNS)


def trim_above_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the statements whose loan amount is at most the 99th percentile."""
    return profiling.trim_above_quantile(
        StandardInputs(spark, data_dir).loans(), "loan_amt"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlations between the loan amount columns."""
    return profiling.correlation_matrix(
        StandardInputs(spark, data_dir).loans(), schemas.AMOUNT_COLUMNS
    )


# Modelling


def out_of_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each label in the standard training window to the train-test or out-of-time period."""
    return splits.out_of_time_split(StandardInputs(spark, data_dir).labels(), WINDOW)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stratified 80/20 split to all labels and count the rows per split and label."""
    split_df = splits.stratified_split(StandardInputs(spark, data_dir).labels())
    return profiling.row_counts(split_df, ["split", "label"])


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each modelling row's probability of default with the production model."""
    inputs = StandardInputs(spark, data_dir)
    return predict(
        inputs.modelling_rows(),
        [inputs.model()],
        [*splits.ID_COLUMNS, "label", "period"],
    )


def _score_weighted_rows(spark: SparkSession, data_dir: str, by: str) -> DataFrame:
    inputs = StandardInputs(spark, data_dir)
    return predict(
        inputs.weighted_modelling_rows(), [inputs.model()], [by, "label", WEIGHT]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's exact AUC for each month of the training window."""
    scored_df = _score_weighted_rows(spark, data_dir, "snapshot_date")
    return metrics.roc_auc(scored_df, "model_predictions", ["snapshot_date"]).drop(
        "gini"
    )


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's Gini for the train-test and out-of-time periods."""
    scored_df = _score_weighted_rows(spark, data_dir, "period")
    return metrics.roc_auc(scored_df, "model_predictions", ["period"]).select(
        "period", "gini"
    )

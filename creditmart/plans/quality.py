"""Data quality reports on source issues and on records dropped by cleaning and joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.jobs import features
from creditmart.operators import audits
from creditmart.operators.cleaning import filter_snapshot_dates
from creditmart.operators.exports import infer_column_types
from creditmart.operators.joins import union_tables
from creditmart.plans.standard import END, MONTHS, START, StandardInputs
from creditmart.sources import raw

# Expected unique key of each source.
SOURCE_KEYS = {
    raw.LOANS: ("loan_id", "snapshot_date"),
    raw.CLICKSTREAM: ("customer_id", "snapshot_date"),
    raw.ATTRIBUTES: ("customer_id",),
    raw.FINANCIALS: ("customer_id",),
}


def _union_by_source(reports: dict[str, DataFrame]) -> DataFrame:
    return union_tables(
        [
            report.select(F.lit(name).alias("source_name"), "*")
            for name, report in reports.items()
        ]
    )


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine customer profiles rejected by cleaning, each with its first failed rule."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    features.quarantine_customers(inputs, mart, START, END)
    return features.read_rejects(mart)


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the four sources have one row per key, as the joins assume."""
    inputs = StandardInputs(spark, data_dir)
    return _union_by_source(
        {
            name: audits.audit_key_uniqueness(inputs.read(name), key_cols)
            for name, key_cols in SOURCE_KEYS.items()
        }
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for missing values, trailing underscores and cardinality."""
    inputs = StandardInputs(spark, data_dir)
    return _union_by_source(
        {name: audits.column_profile(inputs.read(name)) for name in SOURCE_KEYS}
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file and flag schema mismatches."""
    return infer_column_types(StandardInputs(spark, data_dir).export_lines())


def loan_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans with missing or duplicate statements, or balances that do not reconcile."""
    return audits.audit_loan_history(StandardInputs(spark, data_dir).loans())


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every first of month that the loan source spans, with the statements dated on it."""
    return audits.month_spine(StandardInputs(spark, data_dir).loans())


def customer_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by source coverage and label presence to show gold feature join losses."""
    inputs = StandardInputs(spark, data_dir)
    return audits.customer_coverage(
        {
            "in_financials": inputs.silver_financials(),
            "in_attributes": inputs.silver_attributes(),
            "in_clickstream": inputs.silver_clickstream(),
            "has_label": inputs.labels(),
        }
    )


def label_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels per month that match zero or multiple clickstream rows."""
    inputs = StandardInputs(spark, data_dir)
    return audits.label_feature_coverage(
        inputs.labels(), filter_snapshot_dates(inputs.clickstream(), MONTHS)
    )

"""Plans for the label store and its inputs: ingestion, corrections, backfills and definitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.jobs import corrections, exports
from creditmart.jobs import labels as jobs
from creditmart.operators import labels
from creditmart.operators.corrections import label_restatements as restatements
from creditmart.operators.labels import LabelDefinition
from creditmart.operators.loans import filter_matured_loans
from creditmart.plans.standard import END, MATURED_BEFORE, MONTHS, START, StandardInputs
from creditmart.schemas import LABELS

LANDING_DATE = date(2023, 1, 1)
THRESHOLDS = (30, 60, 90)


def bronze_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the 2023-01-01 loan snapshot into bronze unchanged and read it back."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    jobs.land_loans(inputs.loans(), mart, [LANDING_DATE])
    return mart.bronze_loans.read(snapshot_date=[LANDING_DATE])


def silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver loan table, with month on book and days past due."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    jobs.land_loans(inputs.loans(), mart, MONTHS)
    jobs.refine_loans(mart, MONTHS)
    return mart.silver_loans.read()


def gold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label store, flagging loans that are 30 or more days past due at month 6 on book."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    jobs.run_layers(inputs.loans(), mart, MONTHS)
    return jobs.read_labels(mart)


def label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze, silver and gold for every month, and reconcile the layers by month."""
    inputs = StandardInputs(spark, data_dir)
    return jobs.backfill_labels(inputs.loans(), inputs.new_mart(), START, END)


def label_definition_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labels for 30, 60 and 90 days past due at months 3, 6 and 9 to one label store."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    definitions = [LabelDefinition(dpd, mob) for dpd in THRESHOLDS for mob in (3, 6, 9)]
    jobs.store_labels(inputs.silver_loans(), mart, MONTHS, definitions)
    return jobs.read_labels(mart)


def label_store_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 stored labels and the label store's total row count."""
    return jobs.preview_labels(StandardInputs(spark, data_dir).new_labelled_mart())


def label_late_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label store, then reprocess only the months affected by late corrections."""
    inputs = StandardInputs(spark, data_dir)
    mart, loans = inputs.new_mart(), inputs.loans()
    jobs.run_layers(loans, mart, MONTHS, run="backfill")
    jobs.rerun_corrected_months(
        loans, inputs.corrections(), mart, START, END, run="rerun"
    )
    return mart.labels.read().select(
        *LABELS.names, (F.col("written_by") == "rerun").alias("rerun")
    )


def label_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels that late corrections add, remove or flip."""
    inputs = StandardInputs(spark, data_dir)
    return restatements(inputs.loans(), inputs.corrections(), MONTHS)


def loan_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all loan statements, merge in the late corrections and return the merged table."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    corrections.store_statements(inputs.loans(), mart)
    corrections.merge_corrections(inputs.corrections(), mart, batch="all")
    return mart.corrected_loans.read()


def loan_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest branch office CSV lines as typed loan statements, quarantining malformed lines."""
    inputs = StandardInputs(spark, data_dir)
    mart = inputs.new_mart()
    exports.land_exports(inputs.export_lines(), mart, batch="all")
    return exports.read_branch_loans(mart)


def bad_rate_by_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of matured loans that are 30 or more days past due, by month on book."""
    matured_loans = filter_matured_loans(
        StandardInputs(spark, data_dir).silver_loans(), MATURED_BEFORE
    )
    return labels.bad_rates(matured_loans, ["mob"]).orderBy("mob")


def matured_loan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of matured loans at their tenth instalment."""
    loans = StandardInputs(spark, data_dir).silver_loans_at_mob(
        labels.FINAL_INSTALLMENT
    )
    return labels.loan_outcomes(loans, MATURED_BEFORE)


def ever_default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label loans that ever reached 30 days past due by month 6, alongside the standard label."""
    mobs = range(1, labels.DEFAULT_LABEL_DEFINITION.mob + 1)
    return labels.ever_default_labels(
        StandardInputs(spark, data_dir).silver_loans_at_mob(*mobs)
    )


def label_against_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well 27 label definitions predict the outcome at the tenth instalment."""
    definitions = [
        LabelDefinition(dpd, mob) for dpd in THRESHOLDS for mob in range(1, 10)
    ]
    loans = StandardInputs(spark, data_dir).silver_loans()
    return labels.label_against_outcome(loans, definitions, MATURED_BEFORE)

"""Standard plan parameters and the tables derived from raw inputs using them."""

from datetime import date

from pyspark.sql import DataFrame

from creditmart.dates import month_starts
from creditmart.jobs.labels import store_labels
from creditmart.ml.bank import TreeModel, load_model, load_models
from creditmart.ml.scoring import predict
from creditmart.ml.splits import TrainingWindow, modelling_rows, weighted_modelling_rows
from creditmart.operators import customers
from creditmart.operators.cleaning import (
    filter_date_range,
    filter_month_starts,
    filter_snapshot_dates,
)
from creditmart.operators.labels import label_statements
from creditmart.operators.loans import silver_loans, filter_statements_at_mob
from creditmart.operators.moments import entity_stats
from creditmart.scratch import new_scratch_path
from creditmart.sources.datamart import Datamart
from creditmart.sources.raw import RawSources

START, END = date(2023, 1, 1), date(2024, 12, 1)
MONTHS = month_starts(START, END)
NEXT_MONTH = date(2025, 1, 1)

# Loans originated before this date have matured by the end of the date range.
MATURED_BEFORE = date(2024, 1, 1)

WINDOW = TrainingWindow(date(2024, 9, 1))

# The production model and the snapshot date used for single-date scoring.
MODEL_NAME = "credit_model_2024_06_01"
SCORING_DATE = date(2024, 9, 1)


class StandardInputs(RawSources):
    """Raw inputs and their derived tables, computed without a datamart."""

    def silver_loans(self) -> DataFrame:
        """Return silver loans for the standard months."""
        return silver_loans(filter_snapshot_dates(self.loans(), MONTHS))

    def silver_loans_at_mob(self, *mobs: int) -> DataFrame:
        """Return the standard silver loans at the given months on book, using filter pushdown."""
        return silver_loans(
            filter_statements_at_mob(filter_snapshot_dates(self.loans(), MONTHS), *mobs)
        )

    def loan_histories(self) -> DataFrame:
        """The silver loans of every first of month in the source, whatever the year."""
        return silver_loans(filter_month_starts(self.loans()))

    def labels(self) -> DataFrame:
        """Return labels for the standard months: 30+ days past due at 6 months on book."""
        return label_statements(self.loans(), MONTHS)

    def silver_financials(self) -> DataFrame:
        """Return cleaned financial profiles for the standard date range."""
        return customers.silver_financials(
            filter_date_range(self.financials(), START, END)
        )

    def silver_attributes(self) -> DataFrame:
        """Return cleaned demographic profiles for the standard date range."""
        return customers.silver_attributes(
            filter_date_range(self.attributes(), START, END)
        )

    def silver_clickstream(self) -> DataFrame:
        """Return per-customer clickstream statistics over the standard date range."""
        return entity_stats(filter_date_range(self.clickstream(), START, END))

    def silver_customers(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the gold feature table's inputs: silver financials, attributes and clickstream."""
        return (
            self.silver_financials(),
            self.silver_attributes(),
            self.silver_clickstream(),
        )

    def modelling_rows(self) -> DataFrame:
        """Return labels in the standard training window with their features and period."""
        return modelling_rows(self.labels(), self.clickstream(), WINDOW)

    def weighted_modelling_rows(self) -> DataFrame:
        """Return modelling rows with identical labels aggregated, which suffices for evaluation."""
        return weighted_modelling_rows(self.labels(), self.clickstream(), WINDOW)

    def model(self) -> TreeModel:
        """Load the production model."""
        return load_model(self.model_bank(), MODEL_NAME)

    def models(self) -> list[TreeModel]:
        """Load all models from the model bank."""
        return load_models(self.model_bank())

    def predictions(self) -> DataFrame:
        """Return the production model's predictions for the standard months."""
        return predict(
            filter_snapshot_dates(self.clickstream(), MONTHS), [self.model()]
        )

    def new_mart(self) -> Datamart:
        """Create an empty datamart in the shared scratch directory."""
        return Datamart(self.spark, new_scratch_path(self.spark, "datamart"))

    def new_labelled_mart(self) -> Datamart:
        """Create a datamart and populate its label store with the standard labels."""
        mart = self.new_mart()
        store_labels(self.silver_loans(), mart, MONTHS)
        return mart

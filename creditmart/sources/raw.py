"""Readers for the raw input datasets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditmart import schemas
from creditmart.operators.cleaning import (
    conform_to_schema,
    enforce_schema,
    feature_columns,
)
from creditmart.sources import files
from creditmart.sources.csv_files import read_csv

LOANS = "lms_loan_daily"
CORRECTIONS = "lms_loan_corrections"
EXPORT_LINES = "lms_export_lines"
CLICKSTREAM = "feature_clickstream"
ATTRIBUTES = "features_attributes"
FINANCIALS = "features_financials"
MODEL_BANK = "model_bank"

SCHEMAS = {
    LOANS: schemas.LOANS,
    CORRECTIONS: schemas.CORRECTIONS,
    EXPORT_LINES: schemas.EXPORT_LINES,
    CLICKSTREAM: schemas.CLICKSTREAM,
    ATTRIBUTES: schemas.ATTRIBUTES,
    FINANCIALS: schemas.FINANCIALS,
    MODEL_BANK: schemas.MODEL_BANK,
}


@dataclass(frozen=True)
class RawSources:
    """Reads inputs stored in a directory as ``<name>.parquet`` or ``<name>.csv`` with a header.

    Set ``multiline_csv`` if quoted CSV fields may contain line breaks.
    """

    spark: SparkSession
    folder: str
    multiline_csv: bool = False

    def read(self, name: str) -> DataFrame:
        """Read an input with its declared schema, raising an error if a column is missing."""
        parquet_path, csv_path = (
            f"{self.folder}/{name}.{suffix}" for suffix in ("parquet", "csv")
        )
        if files.exists(self.spark, parquet_path):
            return conform_to_schema(
                self.spark.read.parquet(parquet_path), SCHEMAS[name], name
            )
        if files.exists(self.spark, csv_path):
            df = read_csv(self.spark, csv_path, SCHEMAS[name], self.multiline_csv)
            extra_features = [
                c for c in feature_columns(df) if c not in SCHEMAS[name].names
            ]
            return enforce_schema(df, dict.fromkeys(extra_features, schemas.DOUBLE))
        raise FileNotFoundError(f"found neither {parquet_path} nor {csv_path}")

    def loans(self) -> DataFrame:
        """Statements of the loan system, meant as one row per loan and first of month."""
        return self.read(LOANS)

    def corrections(self) -> DataFrame:
        """Read late-arriving upserts and deletes of loan statements."""
        return self.read(CORRECTIONS)

    def export_lines(self) -> DataFrame:
        """Read the CSV exports from branch offices, one row per line."""
        return self.read(EXPORT_LINES)

    def clickstream(self) -> DataFrame:
        """Read clickstream features per customer and month, including undeclared features."""
        return self.read(CLICKSTREAM)

    def attributes(self) -> DataFrame:
        """Read each customer's personal attributes."""
        return self.read(ATTRIBUTES)

    def financials(self) -> DataFrame:
        """Read each customer's income, debts and payment behaviour."""
        return self.read(FINANCIALS)

    def model_bank(self) -> DataFrame:
        """Read previously trained tree models, one complete model per row."""
        return self.read(MODEL_BANK)

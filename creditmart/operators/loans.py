"""Transform raw loan statements into typed rows with delinquency metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.dates import DateLike, as_date
from creditmart.functions import delinquency
from creditmart.operators.cleaning import conform_to_schema, fill_numeric
from creditmart.schemas import TYPED_LOANS


def silver_loans(statements: DataFrame) -> DataFrame:
    """Cast the statements and add ``mob``, ``installments_missed``, ``first_missed_date``, ``dpd``.

    Amounts are cast to 32-bit floats and missing numbers are filled with 0. ``dpd`` uses calendar
    days, so one instalment missed over February is 28 or 29 days and stays under a 30-day
    threshold. It is null if there is an overdue amount but nothing is due. No rows are dropped.
    """
    typed = fill_numeric(conform_to_schema(statements, TYPED_LOANS, "the loan table"))
    snapshot_date = F.col("snapshot_date")
    overdue = F.col("overdue_amt")
    return (
        typed.withColumn("mob", F.col("installment_num"))
        .withColumn(
            "installments_missed",
            delinquency.installments_missed(overdue, F.col("due_amt")),
        )
        .withColumn(
            "first_missed_date",
            delinquency.first_missed_date(snapshot_date, F.col("installments_missed")),
        )
        .withColumn(
            "dpd",
            delinquency.days_past_due(
                snapshot_date, F.col("first_missed_date"), overdue
            ),
        )
    )


def filter_matured_loans(loans: DataFrame, started_before: DateLike) -> DataFrame:
    """Keep rows for matured loans, defined as those that started before ``started_before``."""
    return loans.filter(F.col("loan_start_date") < as_date(started_before))


def filter_loans_at_mob(loans: DataFrame, *mobs: int) -> DataFrame:
    """Keep the silver rows at the given months on book."""
    return loans.filter(F.col("mob").isin(*mobs))


def filter_statements_at_mob(statements: DataFrame, *mobs: int) -> DataFrame:
    """Keep the raw statements at the given months on book, treating a null instalment number as 0.

    Filtering after nulls are filled would prevent predicate pushdown to the scan.
    """
    installment = F.col("installment_num")
    return statements.filter(
        installment.isin(*mobs) | (installment.isNull() & F.lit(0 in mobs))
    )


def drop_null_ids(loans: DataFrame, *id_columns: str) -> DataFrame:
    """Drop rows with a null in ``loan_id`` or any of ``id_columns``."""
    for name in ("loan_id", *id_columns):
        loans = loans.filter(F.col(name).isNotNull())
    return loans

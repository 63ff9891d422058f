"""Loan delinquency metrics: missed instalments, days past due (DPD), default flags and buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DPD = 30

# Inclusive DPD upper bound for each bucket. Larger values map to '90+' and nulls to 'unknown'.
BUCKET_LIMITS = {"current": 0, "1-29": 29, "30-59": 59, "60-89": 89}
BUCKETS = (*BUCKET_LIMITS, "90+", "unknown")

# The earliest full month representable as a 32-bit day count, encoded as year * 12 + month.
_EARLIEST_MONTH = -5_877_641 * 12 + 7


def installments_missed(overdue_amt: Column, due_amt: Column) -> Column:
    """Count the instalments in arrears, rounding up: 0 if nothing is due, null on overflow."""
    return F.coalesce(F.ceil(F.try_divide(overdue_amt, due_amt)), F.lit(0)).try_cast(
        "int"
    )


def first_missed_date(snapshot_date: Column, num_missed: Column) -> Column:
    """Return the snapshot date minus one month per missed instalment; null if none was missed."""
    max_months = F.year(snapshot_date) * 12 + F.month(snapshot_date) - _EARLIEST_MONTH
    return F.when(
        (num_missed > 0) & (num_missed <= max_months),
        F.add_months(snapshot_date, -num_missed),
    )


def days_past_due(
    snapshot_date: Column, first_missed: Column, overdue_amt: Column
) -> Column:
    """Count the days since the first missed date: 0 if nothing is overdue, null if unknown."""
    days = F.try_subtract(F.unix_date(snapshot_date), F.unix_date(first_missed))
    return F.when(overdue_amt > 0, days).otherwise(0)


def is_bad(dpd_threshold: int = DEFAULT_DPD) -> Column:
    """Return whether the ``dpd`` column is at or above the threshold; false if it is null."""
    return F.coalesce(F.col("dpd") >= dpd_threshold, F.lit(False))


def default_flag(dpd_threshold: int = DEFAULT_DPD) -> Column:
    """Return :func:`is_bad` as a 0/1 flag."""
    return is_bad(dpd_threshold).cast("int")


def dpd_bucket(dpd: Column) -> Column:
    """Map days past due to a delinquency bucket in :data:`BUCKETS`."""
    bucket = F.when(dpd.isNull(), "unknown")
    for name, upper_bound in BUCKET_LIMITS.items():
        bucket = bucket.when(dpd <= upper_bound, name)
    return bucket.otherwise("90+")

"""Loan default labels and analyses for choosing a label definition."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.dates import DateLike, as_date
from creditmart.functions.delinquency import DEFAULT_DPD, default_flag, is_bad
from creditmart.operators.cleaning import filter_snapshot_dates
from creditmart.operators.loans import (
    drop_null_ids,
    filter_loans_at_mob,
    filter_matured_loans,
    silver_loans,
    filter_statements_at_mob,
)

FINAL_INSTALLMENT = 10


@dataclass(frozen=True)
class LabelDefinition:
    """A loan has defaulted if it is at least ``dpd`` days past due at ``mob`` months on book."""

    dpd: int = DEFAULT_DPD
    mob: int = 6

    def __post_init__(self) -> None:
        if self.dpd < 1 or self.mob < 0:
            raise ValueError(
                f"{self.name} needs at least 1 day past due and a month from 0 on"
            )

    @property
    def name(self) -> str:
        """The identifier stored in ``label_def``, such as '30dpd_6mob'."""
        return f"{self.dpd}dpd_{self.mob}mob"


DEFAULT_LABEL_DEFINITION = LabelDefinition()


def default_labels(
    loans: DataFrame,
    definitions: Sequence[LabelDefinition] = (DEFAULT_LABEL_DEFINITION,),
) -> DataFrame:
    """Label each silver row under every definition matching its month on book, in one scan."""
    if not definitions:
        raise ValueError("give at least one label definition")
    label_structs = [
        F.struct(
            default_flag(definition.dpd).alias("label"),
            F.lit(definition.name).alias("label_def"),
            F.lit(definition.mob).alias("label_mob"),
        )
        for definition in dict.fromkeys(definitions)
    ]
    return (
        filter_loans_at_mob(loans, *{definition.mob for definition in definitions})
        .select(
            "loan_id",
            "customer_id",
            F.inline(F.array(*label_structs)),
            "snapshot_date",
            "mob",
        )
        .filter("mob = label_mob")
        .drop("mob", "label_mob")
    )


def label_statements(
    statements: DataFrame,
    months: Sequence[DateLike],
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> DataFrame:
    """Label raw statements for the given months directly, without intermediate tables."""
    candidates = filter_statements_at_mob(
        filter_snapshot_dates(statements, months), definition.mob
    )
    return default_labels(silver_loans(candidates), [definition])


def bad_rates(
    loans: DataFrame, group_columns: Sequence[str], dpd: int = DEFAULT_DPD
) -> DataFrame:
    """Compute the bad rate of silver rows per group. Cured loans no longer count as bad."""
    counts = loans.groupBy(*group_columns).agg(
        F.count("*").alias("n_rows"), F.count_if(is_bad(dpd)).alias("n_bad")
    )
    return counts.withColumn("bad_rate", F.col("n_bad") / F.col("n_rows"))


def loan_outcomes(
    loans: DataFrame,
    started_before: DateLike,
    installment: int = FINAL_INSTALLMENT,
    dpd: int = DEFAULT_DPD,
) -> DataFrame:
    """Return matured loans at their final instalment, with ``dpd_flag`` marking bad loans."""
    return filter_loans_at_mob(
        filter_matured_loans(loans, started_before), installment
    ).select(
        "loan_id",
        "customer_id",
        "loan_start_date",
        "snapshot_date",
        "overdue_amt",
        "balance",
        "dpd",
        default_flag(dpd).alias("dpd_flag"),
    )


def ever_default_labels(
    loans: DataFrame, definition: LabelDefinition = DEFAULT_LABEL_DEFINITION
) -> DataFrame:
    """Return each loan's point-in-time label and its ever-bad label up to the same month."""
    mob = F.col("mob")
    bad_flag = default_flag(definition.dpd)
    is_label_mob = mob == definition.mob
    # Sum one flag per month to count distinct months without a second shuffle.
    month_flags = [
        F.max((mob == month).cast("int")) for month in range(1, definition.mob + 1)
    ]
    return (
        drop_null_ids(loans)
        .filter(mob.between(1, definition.mob))
        .groupBy("loan_id")
        .agg(
            F.min(F.when(is_label_mob, F.col("snapshot_date"))).alias("snapshot_date"),
            F.max(F.when(is_label_mob, bad_flag)).alias("label"),
            F.max(bad_flag).alias("ever_label"),
            F.min(F.when(bad_flag == 1, mob)).alias("first_bad_mob"),
            sum(month_flags, F.lit(0)).alias("months_seen"),
        )
        .filter(F.col("label").isNotNull())
    )


def label_against_outcome(
    loans: DataFrame,
    definitions: Sequence[LabelDefinition],
    started_before: DateLike,
    installment: int = FINAL_INSTALLMENT,
    dpd: int = DEFAULT_DPD,
) -> DataFrame:
    """Evaluate how well each label definition predicts the final outcome of matured loans.

    ``hit_rate`` (precision) is the share of flagged loans that end bad, and ``capture_rate``
    (recall) is the share of loans ending bad that were flagged. All definitions share one shuffle,
    which aggregates to one row per loan.
    """
    mobs = sorted({definition.mob for definition in definitions})
    mob = F.col("mob")
    is_outcome = (mob == installment) & (
        F.col("loan_start_date") < as_date(started_before)
    )
    per_loan = (
        drop_null_ids(filter_loans_at_mob(loans, installment, *mobs))
        .groupBy("loan_id")
        .agg(
            F.max(F.when(is_outcome, is_bad(dpd))).alias("ends_bad"),
            *[
                F.max(F.when(mob == m, F.zeroifnull("dpd"))).alias(f"dpd_at_{m}")
                for m in mobs
            ],
        )
        .filter(F.col("ends_bad").isNotNull())
    )

    def count_outcomes(definition: LabelDefinition) -> Column:
        max_dpd = F.col(f"dpd_at_{definition.mob}")
        ends_bad = F.col("ends_bad")
        return F.struct(
            F.lit(definition.dpd).alias("dpd_threshold"),
            F.lit(definition.mob).alias("mob"),
            F.count(max_dpd).alias("n_loans"),
            F.count_if(max_dpd >= definition.dpd).alias("n_flagged"),
            F.count_if(max_dpd.isNotNull() & ends_bad).alias("n_bad"),
            F.count_if((max_dpd >= definition.dpd) & ends_bad).alias("n_caught"),
        )

    return (
        per_loan.agg(F.array(*map(count_outcomes, definitions)).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn("hit_rate", F.try_divide("n_caught", "n_flagged"))
        .withColumn("capture_rate", F.try_divide("n_caught", "n_bad"))
    )

"""Loan portfolio reports built from silver loan statements.

Every report first aggregates the statements to at most one row per loan and month. This removes
duplicates and bounds each loan's window partition by the number of months.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditmart.dates import DateLike, as_date, as_dates
from creditmart.functions.delinquency import BUCKETS, DEFAULT_DPD, dpd_bucket, is_bad
from creditmart.functions.stats import total
from creditmart.operators.cleaning import collect_snapshot_dates, filter_snapshot_dates
from creditmart.operators.loans import drop_null_ids
from creditmart.scratch import checkpoint
from creditmart.session import create_small_df

ABSENT = "absent"

# Larger than any 32-bit days-past-due value.
_DPD_SPAN = 2**32

# 2**14 entries give a distinct-count sketch of 128 KiB with a standard error of 0.8%.
_SKETCH_BITS = 14


def loan_states(loans: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each loan's maximum ``dpd``, ``balance`` and ``overdue_amt`` per snapshot date."""
    return (
        drop_null_ids(loans, *extra_keys)
        .groupBy(*extra_keys, "loan_id", "snapshot_date")
        .agg(*[F.max(name).alias(name) for name in ("dpd", "balance", "overdue_amt")])
    )


def _loan_history_window() -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy("snapshot_date")


def _has_next_month() -> Column:
    return (
        F.lead("snapshot_date")
        .over(_loan_history_window())
        .eqNullSafe(F.add_months("snapshot_date", 1))
    )


def _share_of_loans(*partition_cols: str) -> Column:
    return F.col("n_loans") / F.sum("n_loans").over(Window.partitionBy(*partition_cols))


def portfolio_delinquency(loans: DataFrame) -> DataFrame:
    """Aggregate loan counts and amounts per month and days-past-due bucket."""
    return (
        loan_states(loans)
        .groupBy("snapshot_date", dpd_bucket(F.col("dpd")).alias("bucket"))
        .agg(
            F.count("*").alias("n_loans"),
            F.sum("balance").alias("total_balance"),
            F.sum("overdue_amt").alias("total_overdue"),
        )
        .withColumn("loan_share", _share_of_loans("snapshot_date"))
    )


def _bucket_transitions(loans: DataFrame) -> DataFrame:
    next_bucket = dpd_bucket(F.lead("dpd").over(_loan_history_window()))
    return loan_states(loans).select(
        "snapshot_date",
        dpd_bucket(F.col("dpd")).alias("from_bucket"),
        F.when(_has_next_month(), next_bucket).otherwise(ABSENT).alias("to_bucket"),
    )


def roll_rates(loans: DataFrame, last_month: DateLike) -> DataFrame:
    """Compute month-to-month bucket transition rates for each month before ``last_month``.

    A loan with no statement in the next month transitions to 'absent', even if it reappears later.
    """
    return (
        _bucket_transitions(loans)
        .filter(F.col("snapshot_date") < as_date(last_month))
        .groupBy("snapshot_date", "from_bucket", "to_bucket")
        .agg(F.count("*").alias("n_loans"))
        .withColumn("roll_rate", _share_of_loans("snapshot_date", "from_bucket"))
    )


def delinquency_projection(
    loans: DataFrame, last_month: DateLike, horizon: int = 12
) -> DataFrame:
    """Project bucket counts from ``last_month`` with a Markov chain fitted to earlier transitions.

    The 'absent' state and buckets with no observed outgoing transitions are absorbing states.
    """
    states = [*BUCKETS, ABSENT]
    last_date = as_date(last_month)
    # Safe to collect: at most two rows per bucket pair, regardless of portfolio size.
    counts = (
        _bucket_transitions(loans)
        .filter(F.col("snapshot_date") <= last_date)
        .groupBy(F.col("snapshot_date") == last_date, "from_bucket", "to_bucket")
        .count()
        .collect()
    )
    initial_counts = np.zeros(len(states))
    transition_counts = np.zeros((len(states), len(states)))
    for is_last_month, from_bucket, to_bucket, n_loans in counts:
        if is_last_month:
            initial_counts[states.index(from_bucket)] += n_loans
        else:
            transition_counts[states.index(from_bucket), states.index(to_bucket)] = (
                n_loans
            )
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    projection = [
        (step, state, float(expected))
        for step in range(horizon + 1)
        for state, expected in zip(
            states, initial_counts @ np.linalg.matrix_power(transition_matrix, step)
        )
    ]
    schema = "months_ahead int, bucket string, expected_loans double"
    return create_small_df(loans.sparkSession, projection, schema)


def delinquency_spells(loans: DataFrame) -> DataFrame:
    """Find spells of consecutive months in arrears. A spell is cured if the next month has a row."""
    month_index = F.year("snapshot_date") * 12 + F.month("snapshot_date")
    return (
        loan_states(loans)
        .withColumn("seen_next_month", _has_next_month())
        .filter(F.col("overdue_amt") > 0)
        .withColumn("spell", month_index - F.row_number().over(_loan_history_window()))
        .groupBy("loan_id", "spell")
        .agg(
            F.min("snapshot_date").alias("spell_start"),
            F.max("snapshot_date").alias("spell_end"),
            F.count("*").cast("int").alias("n_months"),
            F.max("dpd").alias("max_dpd"),
            F.bool_and("seen_next_month").alias("cured"),
        )
        .drop("spell")
    )


def first_defaults(
    loans: DataFrame, months: Sequence[DateLike], dpd: int = DEFAULT_DPD
) -> DataFrame:
    """Return the first default and latest status of each loan that was bad in any of ``months``.

    The aggregation state per loan is a minimum, a maximum and a bitmap of months, all packed into
    integers. It has a fixed size and is unaffected by row order or duplicates, so this supports
    both batch and streaming DataFrames.
    """
    dates = as_dates(months)
    date_array = F.lit(dates).cast("array<date>")
    in_default = is_bad(dpd)
    month_index = F.array_position(date_array, F.col("snapshot_date")) - 1
    # Encoded so that the minimum selects the earliest bad month, then the highest dpd within it.
    first_default = F.min(
        F.when(in_default, month_index * _DPD_SPAN + (_DPD_SPAN - 1 - F.col("dpd")))
    )
    latest_status = F.max(month_index * 2 + (F.col("overdue_amt") > 0).cast("int"))
    month_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (month_index % 64).cast("int")
    )
    bad_month_counts = [
        F.bit_count(
            F.bit_or(
                F.when(
                    in_default & (F.floor(month_index / 64) == word), month_bit
                ).otherwise(0)
            )
        )
        for word in range(len(dates) // 64 + 1)
    ]
    return (
        drop_null_ids(filter_snapshot_dates(loans, dates))
        .groupBy("loan_id")
        .agg(
            date_array[(first_default / _DPD_SPAN).cast("int")].alias(
                "first_default_date"
            ),
            (_DPD_SPAN - 1 - first_default % _DPD_SPAN)
            .cast("int")
            .alias("dpd_at_default"),
            sum(bad_month_counts).alias("bad_months"),
            date_array[(latest_status / 2).cast("int")].alias("last_snapshot"),
            (latest_status % 2 == 1).alias("in_arrears"),
        )
        .filter(F.col("bad_months") > 0)
    )


def vintage_curves(loans: DataFrame, dpd: int = DEFAULT_DPD) -> DataFrame:
    """Compute bad and ever-bad rates by vintage (start month) and month on book."""
    cumulative_window = Window.partitionBy("loan_id", "vintage").orderBy("mob")
    return (
        drop_null_ids(loans, "loan_start_date")
        .groupBy("loan_id", F.trunc("loan_start_date", "month").alias("vintage"), "mob")
        .agg(F.bool_or(is_bad(dpd)).alias("bad"))
        .withColumn("ever_bad", F.max("bad").over(cumulative_window))
        .groupBy("vintage", "mob")
        .agg(
            F.count("*").alias("n_loans"),
            F.count_if("bad").alias("n_bad"),
            F.count_if("ever_bad").alias("n_ever_bad"),
        )
        .withColumn("bad_rate", F.col("n_bad") / F.col("n_loans"))
        .withColumn("ever_bad_rate", F.col("n_ever_bad") / F.col("n_loans"))
    )


def default_survival_curve(loans: DataFrame, dpd: int = DEFAULT_DPD) -> DataFrame:
    """Estimate the cumulative default rate by month on book (Kaplan-Meier).

    A loan is at risk from its first observed month until it defaults or is last observed. Immature
    and settled loans are therefore right-censored, whereas a curve of matured loans must exclude
    them. Returns one row per month on book with at least one first default.

    Requires each loan's full history, or a default may be attributed to a later month. Rows at
    month 0 are ignored: nothing is due yet, and an unknown month on book is also stored as 0.
    """
    first_default_mob = F.min(F.when(is_bad(dpd), F.col("mob")))
    event_counts_df = (
        drop_null_ids(loans)
        .filter("mob > 0")
        .groupBy("loan_id")
        .agg(
            F.min("mob").alias("enters"),
            F.coalesce(first_default_mob, F.max("mob")).alias("leaves"),
            first_default_mob.isNotNull().cast("int").alias("bad"),
        )
        .selectExpr(
            "stack(2, enters, 1, 0, 0, leaves, 0, 1, bad) AS (mob, came, went, bad)"
        )
        .groupBy("mob")
        .agg(*[F.sum(name).alias(name) for name in ("came", "went", "bad")])
    )
    # An unpartitioned window is safe here: there is only one row per month on book.
    window = Window.orderBy("mob")
    at_risk = F.sum(F.col("came") - F.col("went")).over(window) + F.col("went")
    return (
        event_counts_df.select(
            "mob", at_risk.alias("n_at_risk"), F.col("bad").alias("n_defaults")
        )
        .filter("n_defaults > 0")
        .withColumn("hazard", F.col("n_defaults") / F.col("n_at_risk"))
        .withColumn(
            "cumulative_default_rate", 1 - F.product(1 - F.col("hazard")).over(window)
        )
    )


def default_recoveries(loans: DataFrame, dpd: int = DEFAULT_DPD) -> DataFrame:
    """Compute cumulative recoveries against the exposure at first default.

    Loans are grouped into cohorts by ``default_date``. Each cohort has a row for every later
    snapshot date in the portfolio, and ``recovered`` is the running total of its payments since
    default. Requires each loan's full history.
    """
    snapshot_date = F.col("snapshot_date")
    default_date = F.col("default_date")
    first_default = F.min(F.when(is_bad(dpd), snapshot_date)).over(
        Window.partitionBy("loan_id")
    )
    # At most one row per pair of dates, regardless of portfolio size.
    cash_flows_df = checkpoint(
        drop_null_ids(loans)
        .groupBy("loan_id", snapshot_date)
        .agg(*[F.max(name).alias(name) for name in ("dpd", "balance", "paid_amt")])
        .withColumn("default_date", first_default)
        .groupBy(default_date, snapshot_date)
        .agg(
            F.count("*").alias("n_loans"),
            F.sum("balance").alias("exposure"),
            F.sum("paid_amt").alias("paid"),
        )
    )
    date_array = F.lit(collect_snapshot_dates(cash_flows_df)).cast("array<date>")
    later_dates = F.explode(F.filter(date_array, lambda date: date > default_date))
    cohorts_df = (
        cash_flows_df.filter(snapshot_date == default_date)
        .drop("paid")
        .withColumn("snapshot_date", later_dates)
    )
    join_keys = ["default_date", "snapshot_date"]
    recovered = F.sum(F.zeroifnull("paid")).over(
        Window.partitionBy(default_date).orderBy(snapshot_date)
    )
    return (
        cohorts_df.join(cash_flows_df.select(*join_keys, "paid"), join_keys, "left")
        .withColumn(
            "months_since", F.months_between(snapshot_date, default_date).cast("int")
        )
        .select(
            *join_keys,
            "months_since",
            "n_loans",
            "exposure",
            recovered.alias("recovered")
        )
        .withColumn(
            "recovery_rate", F.expr("if(exposure > 0, recovered / exposure, NULL)")
        )
    )


def customer_exposure(loans: DataFrame, dpd: int = DEFAULT_DPD) -> DataFrame:
    """Aggregate each customer's monthly balance, arrears and worst delinquency across all loans."""
    return (
        loan_states(loans, "customer_id")
        .groupBy("customer_id", "snapshot_date")
        .agg(
            F.count("*").alias("n_loans"),
            F.count_if(is_bad(dpd)).alias("n_bad_loans"),
            F.sum("balance").alias("total_balance"),
            F.sum("overdue_amt").alias("total_overdue"),
            F.max("dpd").alias("worst_dpd"),
        )
    )


def _performing_borrowers(
    loans: DataFrame, predictions: DataFrame, dpd: int
) -> DataFrame:
    """Return each month's non-defaulted borrowers with a positive balance, and their max score."""
    join_keys = ["customer_id", "snapshot_date"]
    performing_df = customer_exposure(loans, dpd).filter(
        (F.col("total_balance") > 0) & (F.col("worst_dpd") < dpd)
    )
    scores_df = predictions.groupBy(*join_keys).agg(
        F.max("model_predictions").alias("model_predictions")
    )
    return performing_df.join(scores_df, join_keys, "left")


def top_risk_borrowers(
    loans: DataFrame, predictions: DataFrame, n: int = 100, dpd: int = DEFAULT_DPD
) -> DataFrame:
    """Return each month's ``n`` highest-risk non-defaulted borrowers with a positive balance.

    Spark pushes the window's rank limit down to each task before the shuffle, so a month's full set
    of borrowers is never shuffled to a single partition.
    """
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        F.desc("model_predictions"), "customer_id"
    )
    return (
        _performing_borrowers(loans, predictions, dpd)
        .filter(F.col("model_predictions").isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n)
        .select(
            "snapshot_date",
            "place",
            "customer_id",
            "model_predictions",
            "total_balance",
        )
    )


def balance_at_risk(
    loans: DataFrame, predictions: DataFrame, dpd: int = DEFAULT_DPD
) -> DataFrame:
    """Sum each month's performing balances, weighted by the borrower's probability of default.

    ``scored_balance`` is the performing balance covered by a prediction, and ``risk_share`` is the
    fraction of it that is expected to default.
    """
    balance = F.col("total_balance")
    default_prob = F.col("model_predictions")
    return (
        _performing_borrowers(loans, predictions, dpd)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("n_borrowers"),
            F.count(default_prob).alias("n_scored"),
            F.sum(balance).alias("performing_balance"),
            total(F.when(default_prob.isNotNull(), balance)).alias("scored_balance"),
            total(balance * default_prob).alias("balance_at_risk"),
        )
        .withColumn("risk_share", F.try_divide("balance_at_risk", "scored_balance"))
    )


def approx_distinct_borrowers(loans: DataFrame, dpd: int = DEFAULT_DPD) -> DataFrame:
    """Estimate active, delinquent and cumulative distinct borrower counts per month.

    Only fixed-size theta sketches are shuffled. They retain the smallest ID hashes, so the
    estimates are unaffected by row order or duplicates.
    """
    borrower_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    monthly_df = loans.groupBy("snapshot_date").agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg(borrower_hash, _SKETCH_BITS).alias("active"),
        F.theta_sketch_agg(F.when(is_bad(dpd), borrower_hash), _SKETCH_BITS).alias(
            "delinquent"
        ),
    )
    cumulative_sketch = F.theta_union_agg("active", _SKETCH_BITS).over(
        Window.orderBy("snapshot_date")
    )
    return monthly_df.select(
        "snapshot_date",
        "n_rows",
        F.theta_sketch_estimate("active").alias("borrowers"),
        F.theta_sketch_estimate("delinquent").alias("delinquent_borrowers"),
        F.theta_sketch_estimate(cumulative_sketch).alias("borrowers_to_date"),
    )

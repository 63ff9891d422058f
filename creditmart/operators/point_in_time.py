"""Point-in-time features as of each loan's start date, to prevent data leakage.

Joining loans to customer history and then filtering by date would produce a per-customer Cartesian
product, which is costly for hot keys. Instead, histories and start dates are reduced to one row per
customer and day, unioned into a single timeline, and evaluated with a cumulative window.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.delinquency import DEFAULT_DPD, default_flag, is_bad
from creditmart.operators.cleaning import select_features
from creditmart.operators.joins import skew_join, union_tables
from creditmart.operators.labels import DEFAULT_LABEL_DEFINITION, LabelDefinition
from creditmart.operators.loans import drop_null_ids, filter_loans_at_mob
from creditmart.scratch import checkpoint

FINANCIAL_INPUTS = (
    "annual_income",
    "outstanding_debt",
    "delay_from_due_date",
    "credit_history_age",
)
ATTRIBUTE_INPUTS = ("age",)

_CUSTOMER_DATE_KEYS = ("customer_id", "snapshot_date")


def as_of_join(
    df: DataFrame, as_of: str, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each row to its customer's latest values from each source, on or before ``as_of``.

    Each source has ``customer_id``, ``snapshot_date`` and numeric columns, and is keyed by the
    output name of its date column. Source rows for the same customer and date are averaged. Every
    input row appears exactly once, with nulls where there is no match.
    """
    join_keys = ["customer_id", as_of]
    lookup_keys_df = (
        df.select("customer_id", F.col(as_of).alias("snapshot_date"))
        .dropna()
        .distinct()
    )
    event_dfs = [lookup_keys_df.withColumn("_asks", F.lit(True))]
    for name, source in sources.items():
        means = [
            F.avg(column).alias(column)
            for column in source.columns
            if column not in _CUSTOMER_DATE_KEYS
        ]
        values = F.struct(F.col("snapshot_date").alias(name), *means).alias(name)
        event_dfs.append(
            source.dropna(subset=list(_CUSTOMER_DATE_KEYS))
            .groupBy(*_CUSTOMER_DATE_KEYS)
            .agg(values)
        )
    window = (
        Window.partitionBy("customer_id")
        .orderBy("snapshot_date", F.asc_nulls_first("_asks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_df = (
        union_tables(event_dfs)
        .withColumns(
            {name: F.last(name, ignorenulls=True).over(window) for name in sources}
        )
        .filter("_asks")
        .select(
            "customer_id",
            F.col("snapshot_date").alias(as_of),
            *[f"{n}.*" for n in sources],
        )
    )
    return skew_join(df, latest_df, join_keys, "left").select(
        *df.columns, *latest_df.columns[2:]
    )


def application_time_features(
    loans: DataFrame,
    clickstream: DataFrame,
    financials: DataFrame,
    attributes: DataFrame,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> DataFrame:
    """Join each label to clickstream, financial and demographic features as of the loan's start."""
    labels_df = filter_loans_at_mob(loans, definition.mob).select(
        "loan_id",
        "customer_id",
        "snapshot_date",
        default_flag(definition.dpd).alias("label"),
        "loan_start_date",
    )
    sources = {
        "clickstream_date": select_features(clickstream, _CUSTOMER_DATE_KEYS),
        "financials_date": financials.select(*_CUSTOMER_DATE_KEYS, *FINANCIAL_INPUTS),
        "attributes_date": attributes.select(*_CUSTOMER_DATE_KEYS, *ATTRIBUTE_INPUTS),
    }
    return as_of_join(labels_df, "loan_start_date", sources)


def repayment_history_features(loans: DataFrame, dpd: int = DEFAULT_DPD) -> DataFrame:
    """Compute the borrower's repayment history strictly before each loan's start date.

    A loan increments the prior loan count on the date it is first seen, and the bad loan count on
    the date it first goes bad, which turns the distinct counts into running sums.
    """
    valid_df = drop_null_ids(loans, "customer_id")
    bad_date = F.when(is_bad(dpd), F.col("snapshot_date"))
    loan_dates_df = checkpoint(
        valid_df.groupBy("loan_id", "customer_id", "loan_start_date").agg(
            F.min("snapshot_date").alias("first_seen"),
            F.min(bad_date).alias("first_bad"),
        )
    )
    loan_starts_df = drop_null_ids(loan_dates_df, "loan_start_date").drop(
        "first_seen", "first_bad"
    )
    increments_df = (
        loan_dates_df.groupBy("customer_id", "loan_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.min("first_bad").alias("first_bad"),
        )
        .selectExpr(
            "customer_id",
            "stack(2, first_seen, 1, 0, first_bad, 0, 1) AS (snapshot_date, new, newly_bad)",
        )
    )
    event_dfs = [
        increments_df.filter(F.col("snapshot_date").isNotNull()),
        valid_df.select(*_CUSTOMER_DATE_KEYS, "dpd"),
        loan_starts_df.selectExpr(
            "customer_id", "loan_start_date AS snapshot_date", "true AS asks"
        ),
    ]
    daily_df = (
        union_tables(event_dfs)
        .groupBy(*_CUSTOMER_DATE_KEYS)
        .agg(
            F.sum("new").alias("new"),
            F.sum("newly_bad").alias("newly_bad"),
            F.max("dpd").alias("dpd"),
            F.max("asks").alias("asks"),
        )
    )
    prior_window = (
        Window.partitionBy("customer_id")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_df = daily_df.select(
        "customer_id",
        F.col("snapshot_date").alias("loan_start_date"),
        F.coalesce(F.sum("new").over(prior_window), F.lit(0)).alias("prior_loans"),
        F.coalesce(F.sum("newly_bad").over(prior_window), F.lit(0)).alias(
            "prior_bad_loans"
        ),
        F.max("dpd").over(prior_window).alias("prior_max_dpd"),
        F.max(bad_date).over(prior_window).alias("last_bad_date"),
        "asks",
    )
    history_df = history_df.filter("asks").drop("asks")
    joined_df = skew_join(
        loan_starts_df, history_df, ["customer_id", "loan_start_date"]
    )
    return joined_df.select("loan_id", *history_df.columns)

"""Data quality checks that validate raw data against the jobs' assumptions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.stats import row_hash, total
from creditmart.operators.cleaning import is_complete, nan_to_null
from creditmart.operators.joins import union_tables
from creditmart.operators.loans import drop_null_ids
from creditmart.schemas import DATE, DOUBLE, FLOAT, INT, TEXT
from creditmart.session import create_small_df

# Allow for rounding to the nearest cent when reconciling balances.
BALANCE_TOLERANCE = 0.005


def audit_key_uniqueness(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of null, duplicate and conflicting keys.

    A key is *repeated* if it has multiple rows, and *conflicting* if those rows differ. Rows are
    compared by a 64-bit hash, so only the keys and three aggregates are shuffled, and full rows are
    never collected per key.
    """
    content_hash = row_hash(df.columns)
    key_stats_df = df.groupBy(*key_cols).agg(
        F.count("*").alias("_rows"),
        (F.min(content_hash) < F.max(content_hash)).alias("_conflicting"),
    )
    is_valid_key = is_complete(df, key_cols)
    n_rows = F.col("_rows")
    return key_stats_df.agg(
        total(n_rows).alias("n_rows"),
        total(F.when(~is_valid_key, n_rows)).alias("null_key_rows"),
        F.count_if(is_valid_key).alias("n_keys"),
        F.count_if(is_valid_key & (n_rows > 1)).alias("repeated_keys"),
        F.count_if(is_valid_key & F.col("_conflicting")).alias("conflicting_keys"),
        F.coalesce(F.max(F.when(is_valid_key, n_rows)), F.lit(0)).alias(
            "max_rows_per_key"
        ),
    )


def _normalise_cell(df: DataFrame, col_name: str) -> Column:
    """Convert a column to a common struct type, using a double if lossless and a string otherwise."""
    data_type = df.schema[col_name].dataType
    value = nan_to_null(df, col_name)
    number, text = F.lit(None), F.lit(None)
    if data_type == DATE:
        number = F.unix_date(value)
    elif data_type in (INT, FLOAT, DOUBLE):
        number = value
    else:
        text = value
    return F.struct(number.cast(DOUBLE).alias("number"), text.cast(TEXT).alias("text"))


def column_profile(df: DataFrame) -> DataFrame:
    """Count missing values, trailing underscores and distinct values per column in one scan."""
    cells = F.array(*[_normalise_cell(df, name) for name in df.columns])
    value_counts_df = (
        df.select(F.posexplode(cells).alias("place", "cell"))
        .groupBy("place", "cell.number", "cell.text")
        .agg(F.count("*").alias("n"))
    )
    n = F.col("n")
    is_missing = F.col("number").isNull() & F.col("text").isNull()
    metrics_df = value_counts_df.groupBy("place").agg(
        F.sum(n).alias("n_rows"),
        F.sum(F.when(is_missing, n)).alias("n_missing"),
        F.sum(F.when(F.col("text").endswith("_"), n)).alias("n_trailing_underscore"),
        F.count_if(~is_missing).alias("n_distinct"),
    )
    columns_df = create_small_df(
        df.sparkSession, enumerate(df.columns), "place int, column_name string"
    )
    return columns_df.join(metrics_df, "place", "left").drop("place").fillna(0)


def month_spine(df: DataFrame) -> DataFrame:
    """List every first of month that a table's dates span, with the rows dated on it.

    A month whose snapshot never arrived shows up with ``n_rows`` 0.
    """
    daily_counts_df = df.groupBy("snapshot_date").agg(F.count("*").alias("n_rows"))
    months_df = daily_counts_df.selectExpr(
        "sequence(trunc(min(snapshot_date), 'month'), max(snapshot_date), interval 1 month) AS all"
    ).select(F.explode("all").alias("snapshot_date"))
    return months_df.join(daily_counts_df, "snapshot_date", "left").fillna(0)


def audit_loan_history(statements: DataFrame) -> DataFrame:
    """Find loans with missing or duplicate monthly statements, or balances that do not reconcile.

    Balances are compared only between consecutive months that have one statement each.
    """
    monthly_df = (
        drop_null_ids(statements)
        .filter(F.dayofmonth("snapshot_date") == 1)
        .groupBy("loan_id", "snapshot_date")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.max(nan_to_null(statements, name)).alias(name)
                for name in ("balance", "paid_amt")
            ],
        )
    )
    loan_window = Window.partitionBy("loan_id").orderBy("snapshot_date")
    balance = F.when(F.col("n_rows") == 1, F.col("balance"))
    is_consecutive = F.lag("snapshot_date").over(loan_window) == F.add_months(
        "snapshot_date", -1
    )
    discrepancy = F.abs(F.lag(balance).over(loan_window) - F.col("paid_amt") - balance)
    first_date = F.min("snapshot_date")
    last_date = F.max("snapshot_date")
    return (
        monthly_df.withColumn(
            "broken", is_consecutive & (discrepancy > BALANCE_TOLERANCE)
        )
        .groupBy("loan_id")
        .agg(
            first_date.alias("first_snapshot"),
            last_date.alias("last_snapshot"),
            (F.months_between(last_date, first_date) + 1 - F.count("*"))
            .cast("int")
            .alias("missing_months"),
            F.count_if(F.col("n_rows") > 1).cast("int").alias("repeated_months"),
            F.count_if("broken").cast("int").alias("balance_breaks"),
        )
        .filter("missing_months > 0 OR repeated_months > 0 OR balance_breaks > 0")
    )


def customer_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count customers by the set of tables they appear in, with one boolean column per table."""
    membership_df = union_tables(
        [
            df.select("customer_id", F.lit(1 << bit).alias("tables"))
            for bit, df in enumerate(tables.values())
        ]
    )
    flags = [
        (F.getbit("tables", F.lit(bit)) == 1).alias(name)
        for bit, name in enumerate(tables)
    ]
    return (
        membership_df.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.bit_or("tables").alias("tables"))
        .groupBy(*flags)
        .agg(F.count("*").alias("n_customers"))
    )


def label_feature_coverage(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Count the labels per month that match zero or multiple feature rows.

    Both sides are pre-aggregated by customer and date to avoid running the row-level join being
    audited, which may fan out.
    """
    join_keys = ["customer_id", "snapshot_date"]
    label_counts_df = labels.groupBy(*join_keys).agg(
        F.count("*").alias("n"), F.sum("label").alias("bad")
    )
    feature_counts_df = features.groupBy(*join_keys).agg(F.count("*").alias("matches"))
    n_labels = F.col("n")
    n_matches = F.zeroifnull("matches")

    def default_rate(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("bad"))) / F.sum(
            F.when(condition, n_labels)
        )

    return (
        label_counts_df.join(feature_counts_df, join_keys, "left")
        .groupBy("snapshot_date")
        .agg(
            F.sum(n_labels).alias("n_labels"),
            total(F.when(n_matches == 0, n_labels)).alias("n_unmatched"),
            total(F.when(n_matches > 1, n_labels)).alias("n_multiple"),
            F.sum(n_labels * F.greatest(n_matches, F.lit(1))).alias("n_joined"),
            default_rate(n_matches > 0).alias("matched_default_rate"),
            default_rate(n_matches == 0).alias("unmatched_default_rate"),
        )
    )


def table_summary(df: DataFrame) -> DataFrame:
    """Count total rows, distinct customers and rows with missing values in a customer table."""
    return df.select("customer_id", is_complete(df).alias("complete")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_if(~F.col("complete")).alias("n_incomplete"),
    )

"""Clean customer financial and demographic profiles and join them into features.

Each table has one ordered set of validation rules. Rows that pass them all go to the silver table;
the rest are quarantined with their first failed rule, so the two always reconcile with the source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.text import to_number, without_suffix
from creditmart.functions.wide import exclude_from_whole_stage_codegen
from creditmart.operators import cleaning
from creditmart.operators.joins import (
    union_with_join_weights,
    salted_join,
    skew_join,
    union_tables,
)
from creditmart.schemas import (
    ATTRIBUTES,
    DOUBLE,
    FINANCIAL_CATEGORICAL_COLUMNS,
    FINANCIALS,
    NON_FEATURE_COLUMNS,
    PROFILE_HISTORY,
    TEXT,
)
from creditmart.scratch import checkpoint

Rules = Mapping[str, Column]

# Placeholders that the source systems use for missing values.
FINANCIAL_PLACEHOLDERS = {
    "changed_credit_limit": ["_"],
    "credit_mix": ["_"],
    "payment_behaviour": ["!@9#%8"],
}
ATTRIBUTE_PLACEHOLDERS = {"occupation": ["_______"]}
UNKNOWN_MIN_AMOUNT = "NM"

# Financial columns that must be non-negative, and the valid age range in years.
COUNT_COLUMNS = (
    "num_bank_accounts",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
)
AGE_RANGE = (0, 122)

SEGMENT_COLUMNS = (
    "occupation",
    "credit_mix",
    "payment_behaviour",
    "payment_of_min_amount",
)

# The latest profile is chosen by snapshot date; the other columns only break ties.
_PROFILE_ORDER = ("snapshot_date", "age", "occupation", "full_name", "ssn")


def _strip_column_suffix(name: str) -> Column:
    return without_suffix(F.col(name))


def financial_rules(raw: DataFrame) -> Rules:
    """Return the validation rules for raw financial profiles, in evaluation order.

    Placeholders are matched on the raw strings; other value checks strip a trailing underscore.
    """
    return {
        "null_value": cleaning.is_complete(raw),
        "placeholder": cleaning.has_no_placeholder(FINANCIAL_PLACEHOLDERS),
        "bad_count": cleaning.are_non_negative(
            to_number(_strip_column_suffix(name)) for name in COUNT_COLUMNS
        ),
        "min_amount_unknown": _strip_column_suffix("payment_of_min_amount")
        != UNKNOWN_MIN_AMOUNT,
    }


def attribute_rules(raw: DataFrame) -> Rules:
    """Return the validation rules for raw demographic profiles, in evaluation order."""
    return {
        "null_value": cleaning.is_complete(raw, ["occupation"]),
        "placeholder": cleaning.has_no_placeholder(ATTRIBUTE_PLACEHOLDERS),
        "bad_age": to_number(_strip_column_suffix("age")).between(*AGE_RANGE),
    }


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep rows that pass every rule."""
    for condition in rules.values():
        df = df.filter(condition)
    return df


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows :func:`filter_valid_rows` drops, with the first failed rule as ``reason``."""
    failures = [
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in rules.items()
    ]
    return df.withColumn("reason", F.coalesce(*failures)).filter(
        F.col("reason").isNotNull()
    )


def silver_financials(bronze: DataFrame) -> DataFrame:
    """Clean and cast financial profiles. Unparseable amounts become null; their rows are kept."""
    raw = cleaning.conform_to_schema(bronze, FINANCIALS, "the financials table")
    stripped = cleaning.strip_suffix(filter_valid_rows(raw, financial_rules(raw)))
    non_numeric = ("customer_id", "snapshot_date", *FINANCIAL_CATEGORICAL_COLUMNS)
    typed = cleaning.cast_remaining(
        cleaning.parse_history_age_years(stripped), DOUBLE, non_numeric
    )
    return typed.withColumn(
        "customer_id", exclude_from_whole_stage_codegen(F.col("customer_id"))
    )


def silver_attributes(bronze: DataFrame) -> DataFrame:
    """Clean and cast demographic profiles. Only occupation and age are required."""
    raw = cleaning.conform_to_schema(bronze, ATTRIBUTES, "the attributes table")
    stripped = cleaning.strip_suffix(filter_valid_rows(raw, attribute_rules(raw)))
    typed = cleaning.enforce_schema(stripped, {"age": DOUBLE})
    return cleaning.cast_remaining(typed, TEXT, keep=("age", "snapshot_date"))


def gold_features(
    financials: DataFrame, attributes: DataFrame, stats: DataFrame
) -> DataFrame:
    """Join the three silver tables into one wide table of customer features.

    Customers missing from any table are dropped, and those with multiple profiles get one row per
    combination. The result has no date and its clickstream statistics span all months, so training
    on it leaks future data; ``operators.point_in_time`` avoids this leakage.
    """
    enriched = skew_join(attributes.drop(*NON_FEATURE_COLUMNS), stats, ["customer_id"])
    return salted_join(financials.drop(*NON_FEATURE_COLUMNS), enriched, ["customer_id"])


def weighted_gold_features(
    financials: DataFrame,
    attributes: DataFrame,
    stats: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` of :func:`gold_features` as weighted rows, avoiding join fan-out.

    With row weights applied and nulls ignored, each column has the same distribution as in the
    gold table.
    """
    tables = [
        table.select(
            "customer_id", *[name for name in table.columns if name in columns]
        )
        for table in (financials, attributes, stats)
    ]
    return union_with_join_weights(tables, "customer_id")


def profile_history(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of both profiles per customer. ``valid_to`` is exclusive.

    Each version holds the latest values from each source; same-day ties go to the greatest row.
    Unchanged snapshots do not start a new version. Rows are first deduplicated by customer and
    day, which limits each window partition to one row per calendar day.
    """
    keys = ["customer_id", "snapshot_date"]
    sources = {"who": attributes, "money": financials}
    tracked_columns = [name for name in PROFILE_HISTORY.names if name not in keys]
    snapshots = [
        df.select(
            *keys,
            F.struct(*[c for c in tracked_columns if c in df.columns]).alias(name),
        )
        for name, df in sources.items()
    ]
    window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    state = F.struct(*[f"{name}.*" for name in sources]).alias("state")
    return (
        union_tables(snapshots)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(*[F.max(name).alias(name) for name in sources])
        .withColumns(
            {name: F.last(name, ignorenulls=True).over(window) for name in sources}
        )
        .select(*keys, state)
        .withColumn("is_new", ~F.lag("state").over(window).eqNullSafe(F.col("state")))
        .filter("is_new")
        .select(
            "customer_id",
            F.col("snapshot_date").alias("valid_from"),
            F.lead("snapshot_date").over(window).alias("valid_to"),
            "state.*",
        )
    )


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each customer's latest profile and first-seen date from the silver attributes.

    The input may include previous results, so batches can be merged incrementally in any order.
    """
    date_columns = [
        name for name in ("first_seen", "snapshot_date") if name in profiles.columns
    ]
    latest = (
        profiles.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(F.struct(*_PROFILE_ORDER)).alias("latest"),
            F.min(F.coalesce(*date_columns)).alias("first_seen"),
        )
    )
    return latest.select("customer_id", "latest.*", "first_seen").select(
        *ATTRIBUTES.names, "first_seen"
    )


def default_rate_by_segment(
    labels: DataFrame, features: DataFrame, dimensions: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute the default rate for each value of the categorical columns in ``dimensions``.

    A label is counted once per distinct value its customer has. Labels of customers with no value
    for a dimension are counted under a null segment.
    """
    key, names = ["customer_id"], list(dimensions)
    profiles = features.select(key + names).dropna(subset=key)
    segment_values = checkpoint(profiles.dropna(how="all", subset=names))
    missing_dims = F.array_compact(
        F.array(*[F.when(F.count(name) == 0, name) for name in names])
    )
    per_customer = (
        union_tables([labels.select(*key, "label"), segment_values])
        .groupBy(*key)
        .agg(
            F.count("label").alias("n_labels"),
            F.count_if(F.col("label") == 1).alias("n_defaults"),
            missing_dims.alias("lacking"),
        )
        .filter("n_labels > 0")
    )
    segments = (
        segment_values.unpivot(key, names, "dimension", "segment").dropna().distinct()
    )
    without_segment = per_customer.withColumn("dimension", F.explode("lacking"))
    return (
        union_tables([skew_join(segments, per_customer, key), without_segment])
        .groupBy("dimension", "segment")
        .agg(
            F.sum("n_labels").alias("n_labels"), F.sum("n_defaults").alias("n_defaults")
        )
        .withColumn("default_rate", F.col("n_defaults") / F.col("n_labels"))
    )

"""Per-customer clickstream statistics, updated incrementally without rescanning older raw data.

Monthly moments are stored alongside the totals so that any calendar month can be reloaded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.dates import DateLike, as_date, month_starts
from creditmart.operators.cleaning import filter_date_range, feature_columns
from creditmart.operators.joins import (
    bloom_semi_join,
    split_by_bloom_filter,
    union_tables,
)
from creditmart.operators.moments import (
    get_feature_names,
    merge_moments,
    moments,
    pack_moments,
    stats_from_moments,
)
from creditmart.scratch import checkpoint
from creditmart.sources import files
from creditmart.sources.datamart import Datamart
from creditmart.sources.tables import PartitionedTable

_KEY = "customer_id"


def load_clickstream(
    source_df: DataFrame, mart: Datamart, start: DateLike, end: DateLike
) -> None:
    """Make the raw rows from a first of month up to ``end`` the contribution of their months.

    Only the customers of these months are written. New months are merged into their totals. If a
    month was loaded before, their totals are merged afresh from their monthly moments, so nothing
    counts twice. After a load that stopped midway, the next one does that for all customers.
    """
    months = month_starts(start, end)
    if months[:1] != [as_date(start)]:
        raise ValueError(
            f"a load must run forward from a first of month, not {start} to {end}"
        )
    batch_df = filter_date_range(source_df, start, end).withColumn(
        "month", F.trunc("snapshot_date", "month")
    )
    moments_df = moments(batch_df, [_KEY, "month"])
    features = feature_columns(batch_df)
    path = f"{mart.clickstream_loads}/packed_moments"
    totals_table = mart.clickstream_moments
    monthly_table = PartitionedTable(
        mart.spark, path, moments_df.schema.toNullable(), ("month",)
    )
    _migrate_legacy_months(mart, monthly_table)

    load_id = files.count_matches(mart.spark, _marker_path(mart, "begun", "*"))
    totals_are_current = files.exists(
        mart.spark, _marker_path(mart, "finished", load_id - 1)
    )
    files.touch(mart.spark, _marker_path(mart, "begun", load_id))
    replaced_keys = checkpoint(monthly_table.read(month=months).select(_KEY).distinct())
    monthly_table.replace(moments_df, month=months)
    new_df = monthly_table.read(month=months).drop("month")
    all_months_df = monthly_table.read().drop("month")

    if not totals_are_current:
        totals_table.replace(merge_moments(all_months_df, _KEY, features))
    elif replaced_keys.isEmpty():
        existing_df = _filter_by_customers(totals_table.read(), new_df)
        combined_df = union_tables([new_df, pack_moments(existing_df, [_KEY])])
        totals_table.upsert(
            merge_moments(
                combined_df, _KEY, [*features, *get_feature_names(existing_df)]
            )
        )
    else:
        affected_keys = union_tables([new_df.select(_KEY), replaced_keys])
        # Prefilter with a Bloom filter; defer the exact join until there is one row per customer.
        candidates_df, _ = split_by_bloom_filter(all_months_df, affected_keys, [_KEY])
        # Customers that no longer appear in any month get a row count of zero.
        merged_df = merge_moments(
            union_tables([candidates_df, replaced_keys]), _KEY, features
        )
        totals_table.upsert(_filter_by_customers(merged_df, affected_keys))
    files.touch(mart.spark, _marker_path(mart, "finished", load_id))


def read_clickstream_stats(mart: Datamart) -> DataFrame:
    """Return each customer's row count, means and standard deviations across all loads."""
    return stats_from_moments(
        mart.clickstream_moments.read().filter("n_rows > 0"), [_KEY]
    )


def _migrate_legacy_months(mart: Datamart, monthly_table: PartitionedTable) -> None:
    """Run a one-time migration of monthly moments from the legacy wide schema to the packed one."""
    legacy_path = f"{mart.clickstream_loads}/moments"
    marker = _marker_path(mart, "adopted", "moments")
    if files.exists(mart.spark, marker) or not files.find_first_match(
        mart.spark, f"{legacy_path}/*/*.parquet"
    ):
        return
    legacy_df = mart.spark.read.parquet(legacy_path, mergeSchema=True)
    monthly_table.write(pack_moments(legacy_df, [_KEY, "month"]))
    files.touch(mart.spark, marker)


def _marker_path(mart: Datamart, status: str, marker_id: int | str) -> str:
    return f"{mart.clickstream_loads}/notes/{status}-{marker_id}"


def _filter_by_customers(df: DataFrame, customers_df: DataFrame) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(_KEY).alias("_key")
    return bloom_semi_join(
        df.select("*", join_key), customers_df.select(join_key), ["_key"]
    ).drop("_key")

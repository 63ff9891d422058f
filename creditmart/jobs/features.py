"""Build the feature store from three customer sources: bronze, silver and a single gold table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.dates import DateLike
from creditmart.jobs.run_log import log
from creditmart.operators import customers
from creditmart.operators.audits import table_summary
from creditmart.operators.cleaning import filter_date_range, is_in_date_range
from creditmart.operators.joins import skew_join, union_tables
from creditmart.operators.moments import entity_stats
from creditmart.session import run_concurrently
from creditmart.sources import raw
from creditmart.sources.datamart import Datamart
from creditmart.sources.raw import RawSources
from creditmart.sources.tables import Table

# The raw source and silver transformation for each customer table.
SOURCE_NAMES = {
    "financials": raw.FINANCIALS,
    "attributes": raw.ATTRIBUTES,
    "clickstream": raw.CLICKSTREAM,
}
TABLES = tuple(SOURCE_NAMES)
_SILVER_TRANSFORMS = {
    "financials": customers.silver_financials,
    "attributes": customers.silver_attributes,
    "clickstream": entity_stats,
}
_RULES = {
    "financials": customers.financial_rules,
    "attributes": customers.attribute_rules,
}


def land_customers(
    sources: RawSources,
    mart: Datamart,
    start: DateLike,
    end: DateLike,
    tables: Sequence[str] = TABLES,
) -> dict[str, int]:
    """Overwrite the bronze tables with the source rows in a date range and return the row counts.

    All sources are opened first, which validates their columns before anything is written.
    """
    source_dfs = {
        name: filter_date_range(sources.read(SOURCE_NAMES[name]), start, end)
        for name in tables
    }
    writes = [
        partial(mart.bronze_customers[name].replace, df)
        for name, df in source_dfs.items()
    ]
    counts = dict(zip(source_dfs, run_concurrently(mart.spark, writes)))
    log.info("landed in bronze: %s", counts)
    return counts


def refine_customers(mart: Datamart, table: str) -> tuple[int, int]:
    """Rebuild one silver table from bronze and return the bronze and silver row counts."""
    bronze_df = mart.bronze_customers[table].read()
    rows_in = bronze_df.count()
    rows_out = mart.silver_customers[table].replace(
        _SILVER_TRANSFORMS[table](bronze_df)
    )
    log.info("%s: %d bronze rows gave %d silver rows", table, rows_in, rows_out)
    return rows_in, rows_out


def join_customers(mart: Datamart) -> int:
    """Rebuild the gold feature table from the silver tables and return its row count."""
    silver_dfs = [mart.silver_customers[name].read() for name in TABLES]
    count = mart.gold_features.replace(customers.gold_features(*silver_dfs))
    log.info("the gold feature table has %d rows", count)
    return count


def build_feature_store(
    sources: RawSources, mart: Datamart, start: DateLike, end: DateLike
) -> None:
    """Build all seven tables. Each is fully overwritten, so rerunning recovers from a failure."""
    land_customers(sources, mart, start, end)
    run_concurrently(
        mart.spark, [partial(refine_customers, mart, name) for name in TABLES]
    )
    join_customers(mart)


def _union_sources(tables: Mapping[str, Table], *columns: str) -> DataFrame:
    return union_tables(
        [
            table.read().select(
                F.lit(SOURCE_NAMES[name]).alias("source_name"), *columns
            )
            for name, table in tables.items()
        ]
    )


def bronze_counts(mart: Datamart) -> DataFrame:
    """Count bronze rows and distinct customers per source and snapshot date."""
    return (
        _union_sources(mart.bronze_customers, "customer_id", "snapshot_date")
        .groupBy("source_name", "snapshot_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )


def feature_store_summary(mart: Datamart) -> DataFrame:
    """Count the rows, customers and incomplete rows in each feature store table."""
    layers = {
        "bronze": mart.bronze_customers,
        "silver": mart.silver_customers,
        "gold": {"features": mart.gold_features},
    }
    return union_tables(
        [
            table_summary(table.read()).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*"
            )
            for layer, tables in layers.items()
            for name, table in tables.items()
        ]
    )


def quarantine_customers(
    sources: RawSources, mart: Datamart, start: DateLike, end: DateLike
) -> dict[tuple[str, str], int]:
    """Quarantine invalid profiles with all their columns and return counts by source and reason."""

    def quarantine(table: str) -> None:
        df = sources.read(SOURCE_NAMES[table])
        rules = {"date": is_in_date_range(start, end), **_RULES[table](df)}
        mart.rejected_customers[table].replace(customers.filter_invalid_rows(df, rules))

    run_concurrently(mart.spark, [partial(quarantine, table) for table in _RULES])
    reject_summary = (
        read_rejects(mart).groupBy("source_name", "reason").count().collect()
    )
    counts = {
        (source, reason): count for source, reason, count in sorted(reject_summary)
    }
    log.info("quarantined: %s", counts)
    return counts


def read_rejects(mart: Datamart) -> DataFrame:
    """Return the raw id, date and rejection reason of quarantined profiles from both sources."""
    return _union_sources(
        mart.rejected_customers, "customer_id", "snapshot_date", "reason"
    )


def upsert_profiles(attributes_df: DataFrame, mart: Datamart) -> None:
    """Upsert a batch of silver attributes into the current profiles table.

    Only customers in the batch are written, and an older profile never overwrites a newer one.
    """
    updates_df = customers.get_latest_profiles(attributes_df)
    if mart.customer_profiles.exists():
        existing_df = skew_join(
            mart.customer_profiles.read(), updates_df, ["customer_id"], "left_semi"
        )
        updates_df = customers.get_latest_profiles(existing_df.unionByName(updates_df))
    mart.customer_profiles.upsert(updates_df)


def build_profile_history(mart: Datamart) -> int:
    """Rebuild the customer profile history from the silver tables and return its row count."""
    silver_dfs = [
        mart.silver_customers[name].read() for name in ("attributes", "financials")
    ]
    count = mart.profile_history.replace(customers.profile_history(*silver_dfs))
    log.info("the profile history has %d versions", count)
    return count

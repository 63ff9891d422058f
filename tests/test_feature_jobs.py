"""Tests for full rebuilds and incremental loads of the customer tables."""

import statistics
from datetime import date
from pathlib import Path

import pytest

from creditmart import schemas
from creditmart.jobs import clickstream, features
from creditmart.operators import moments
from creditmart.operators.customers import silver_attributes
from creditmart.plans.standard import END, START
from creditmart.session import create_small_df
from creditmart.sources import raw
from creditmart.sources.csv_files import write_csv
from creditmart.sources.raw import RawSources
from creditmart.sources.tables import KeyedTable
from tests.odd_rows import attributes
from tests.support import assert_same_rows, to_multiset, list_parquet_files, make_df

CLICKSTREAM_SCHEMA = "customer_id string, snapshot_date date, fe_1 int"


def test_rerun_repairs_partially_written_tables(messy, mart):
    features.build_feature_store(messy, mart, START, END)
    expected_summary = to_multiset(features.feature_store_summary(mart))
    for table in (mart.bronze_customers["attributes"], mart.gold_features):
        min(list_parquet_files(table.path)).write_bytes(b"cut short")
    features.build_feature_store(messy, mart, START, END)
    assert to_multiset(features.feature_store_summary(mart)) == expected_summary


def test_missing_required_column_fails_before_any_write(spark, messy, mart, tmp_path):
    write_csv(messy.financials(), str(tmp_path), raw.FINANCIALS)
    write_csv(messy.attributes().drop("age"), str(tmp_path), raw.ATTRIBUTES)
    with pytest.raises(ValueError, match="age"):
        features.build_feature_store(RawSources(spark, str(tmp_path)), mart, START, END)
    assert not Path(mart.root).exists()


def test_undeclared_csv_feature_propagates_to_silver(spark, messy, mart, tmp_path):
    write_csv(
        messy.clickstream().selectExpr("*", "1.5 AS fe_new"),
        str(tmp_path),
        raw.CLICKSTREAM,
    )
    sources = RawSources(spark, str(tmp_path))
    bronze_counts = features.land_customers(sources, mart, START, END, ["clickstream"])
    input_count, output_count = features.refine_customers(mart, "clickstream")
    silver_df = mart.silver_customers["clickstream"].read()
    assert (input_count, output_count) == (
        bronze_counts["clickstream"],
        silver_df.count(),
    )
    assert {row.fe_new_mean for row in silver_df.collect()} == {1.5}


def test_every_raw_profile_is_cleaned_or_quarantined_unchanged(messy, mart):
    counts = features.quarantine_customers(messy, mart, START, END)
    silver_dfs = {
        "financials": messy.silver_financials(),
        "attributes": messy.silver_attributes(),
    }
    for table, silver_df in silver_dfs.items():
        name = features.SOURCE_NAMES[table]
        source_df = messy.read(name)
        rejected_df = mart.rejected_customers[table].read()
        assert to_multiset(rejected_df.drop("reason")) <= to_multiset(source_df)
        assert (
            sum(n for (source, _), n in counts.items() if source == name)
            == rejected_df.count()
        )
        assert rejected_df.count() + silver_df.count() == source_df.count()


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_upsert_keeps_latest_profile_regardless_of_load_order(spark, mart, order):
    old_date = date(2023, 1, 1)
    new_date = date(2024, 1, 1)
    batches = [
        [
            attributes("a", age="50", snapshot_date=old_date),
            attributes("b"),
            attributes(None),
        ],
        [attributes("a", age=age, snapshot_date=new_date) for age in ("30", "31")],
    ]
    for batch_index in order:
        batch_df = silver_attributes(
            make_df(spark, batches[batch_index], schemas.ATTRIBUTES)
        )
        features.upsert_profiles(batch_df, mart)
    profiles_df = mart.customer_profiles.read()
    assert to_multiset(
        profiles_df.select("customer_id", "age", "snapshot_date", "first_seen")
    ) == to_multiset([("a", 31.0, new_date, old_date), ("b", 40.0, old_date, old_date)])


def test_reloading_month_replaces_its_contribution_to_stats(spark, mart):
    def load_month(month: int, *rows):
        month_start = date(2024, month, 1)
        source_df = create_small_df(
            spark,
            [(customer_id, month_start, value) for customer_id, value in rows],
            CLICKSTREAM_SCHEMA,
        )
        clickstream.load_clickstream(
            source_df, mart, month_start, month_start.replace(day=28)
        )

    load_month(2, ("a", 1), ("a", 3), (None, 7))
    load_month(1, ("a", 100), ("gone", 5))
    load_month(1, ("a", 5), (None, None))
    assert_same_rows(
        clickstream.read_clickstream_stats(mart),
        [("a", 3, 3.0, 2.0), (None, 2, 7.0, None)],
    )
    with pytest.raises(ValueError, match="first of month"):
        source_df = create_small_df(spark, [], CLICKSTREAM_SCHEMA)
        clickstream.load_clickstream(source_df, mart, "2024-02-15", "2024-03-15")


def test_reload_replaces_one_month_of_range_even_after_failure(
    spark, mart, monkeypatch
):
    def load_range(start: str, end: str, *rows):
        records = [
            (customer_id, date(2024, month, 9), value)
            for customer_id, month, value in rows
        ]
        clickstream.load_clickstream(
            create_small_df(spark, records, CLICKSTREAM_SCHEMA), mart, start, end
        )
        return clickstream.read_clickstream_stats(mart).select(
            "customer_id", "n_rows", "fe_1_mean"
        )

    load_range(
        "2024-01-01",
        "2024-03-31",
        ("a", 1, 1),
        ("a", 2, 50),
        ("b", 2, 4),
        ("idle", 3, 6),
    )
    reloaded_df = load_range("2024-02-01", "2024-02-29", ("a", 2, 3), ("c", 2, 8))
    assert to_multiset(reloaded_df) == to_multiset(
        [("a", 2, 2.0), ("c", 1, 8.0), ("idle", 1, 6.0)]
    )
    last_write_df = spark.read.parquet(
        str(max(list_parquet_files(mart.clickstream_moments.path)).parent)
    )
    assert {row.customer_id for row in last_write_df.collect()} == {"a", "b", "c"}

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(KeyedTable, "upsert")
        load_range("2024-02-01", "2024-02-29", ("a", 2, 5))
    recovered_df = load_range("2024-02-01", "2024-02-29", ("a", 2, 5))
    assert to_multiset(recovered_df) == to_multiset([("a", 2, 3.0), ("idle", 1, 6.0)])


def test_stddev_is_numerically_stable_for_large_values_with_low_variance(spark):
    values = [2_000_000_000 + i % 3 for i in range(24)]
    rows = [("a", date(2024, 1 + i // 2, 1), value) for i, value in enumerate(values)]
    source_df = create_small_df(spark, rows, CLICKSTREAM_SCHEMA)
    cumulative_rows = (
        moments.cumulative_stats(source_df).orderBy("snapshot_date").collect()
    )
    expected = [statistics.stdev(values[:count]) for count in range(2, 25, 2)]
    assert [row.fe_1_std for row in cumulative_rows] == pytest.approx(
        expected, rel=1e-6
    )
    daily_df = moments.moments(source_df, ["customer_id", "snapshot_date"]).drop(
        "snapshot_date"
    )
    merged_df = moments.merge_moments(daily_df, "customer_id")
    overall_stats = moments.stats_from_moments(merged_df, ["customer_id"]).first()
    assert overall_stats.fe_1_std == pytest.approx(expected[-1], rel=1e-6)


def test_stddev_of_constant_values_is_exactly_zero(spark):
    constant_df = spark.range(0, 196, numPartitions=4).selectExpr(
        "'a' AS customer_id",
        "DATE '2024-01-01' AS snapshot_date",
        "int(id >= 0) AS fe_1",
    )
    assert moments.entity_stats(constant_df).first().fe_1_std == 0.0
    assert moments.cumulative_stats(constant_df).first().fe_1_std == 0.0

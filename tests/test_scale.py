"""Tests for behaviour that only matters at scale, triggered here by lowering thresholds."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from creditmart.ml import metrics, splits
from creditmart.operators import joins, ordering, profiling
from creditmart.plans import labels, portfolio, steps
from creditmart.plans.standard import WINDOW
from creditmart.session import create_small_df
from creditmart.sources import tables
from tests.support import to_multiset, list_parquet_files, get_executed_plan


@pytest.fixture
def eager_skew_splits(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame of 30,000 rows, a third of which share one key."""
    df = spark.range(30_000, numPartitions=8)
    return df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )


@pytest.fixture
def lookup(spark):
    """Return one row per key, produced directly by an aggregation on the join key."""
    return (
        spark.range(20_000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.count("*").alias("n"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations(
    eager_skew_splits, hot, lookup, how
):
    aggs = F.count("*"), F.bit_xor(F.xxhash64("*"))
    joined = joins.skew_join(hot, lookup, ["key"], how).groupBy("key").agg(*aggs)
    assert "skew=true" in get_executed_plan(joined)
    assert to_multiset(joined) == to_multiset(
        hot.join(lookup, "key", how).groupBy("key").agg(*aggs)
    )


def test_salted_left_join_splits_hot_key_on_right(eager_skew_splits, hot, lookup):
    joined = joins.salted_join(lookup, hot, ["key"], "left")
    assert "skew=true" in get_executed_plan(joined)
    assert to_multiset(joined) == to_multiset(lookup.join(hot, "key", "left"))


def test_salted_left_join_preserves_and_splits_hot_null_key_on_left(
    eager_skew_splits, hot, lookup
):
    left, right = (
        df.withColumn("key", F.expr("nullif(key, 0)")) for df in (hot, lookup)
    )
    joined = joins.salted_join(left, right, ["key"], "left")
    assert "skew=true" in get_executed_plan(joined)
    assert to_multiset(joined) == to_multiset(left.join(right, "key", "left"))


def test_skew_join_rejects_mismatched_key_types(hot, lookup):
    with pytest.raises(ValueError, match="same type"):
        joins.skew_join(hot, lookup.selectExpr("int(key) AS key"), ["key"])


def test_chained_skew_joins_each_split_hot_key(eager_skew_splits, hot, lookup):
    first_join = joins.skew_join(hot, lookup, ["key"])
    second_join = joins.skew_join(
        first_join, lookup.withColumnRenamed("n", "m"), ["key"]
    )
    assert get_executed_plan(second_join).count("skew=true") == 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_many_to_many_key_across_partitions(spark, how):
    left = spark.range(900).selectExpr(
        "nullif(if(id < 300, 0, id), 899) AS key", "'copy' AS a"
    )
    right = spark.range(600).selectExpr(
        "nullif(if(id < 200, 0, id), 599) AS key", "id AS b"
    )
    joined = joins.salted_join(left, right, ["key"], how, tile=50)
    rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        left.join(right, "key", how)
    )
    assert max(to_multiset([row.task] for row in rows).values()) < len(rows) / 4


def test_bloom_filter_excludes_nearly_all_unmatched_rows(hot, lookup):
    candidates, unmatched = joins.split_by_bloom_filter(
        hot, lookup.filter("key BETWEEN 1 AND 300"), ["key"]
    )
    assert 200 <= candidates.count() <= 210
    assert candidates.count() + unmatched.count() == hot.count()


def test_bloom_semi_join_is_exact_with_saturated_filter(hot, lookup, monkeypatch):
    monkeypatch.setattr(joins, "_SIEVE_ADDRESS_BITS", 1)
    assert to_multiset(joins.bloom_semi_join(hot, lookup, ["key"])) == to_multiset(
        hot.filter("key < 20000")
    )


def test_histograms_shuffle_only_partial_sums(hot):
    plan = get_executed_plan(
        profiling.histogram(profiling.weighted_observations(hot, ["key"]))
    )
    (shuffle_keys,) = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert (
        "bin" in shuffle_keys and "value" not in shuffle_keys and "partial_sum" in plan
    )


def test_join_weights_avoid_row_explosion_for_many_to_many_key(hot):
    weighted = joins.union_with_join_weights(
        [hot, hot.withColumnRenamed("payload", "other")], "key"
    )
    first_table = weighted.filter("payload IS NOT NULL")
    assert first_table.agg(F.count("*"), F.sum(joins.WEIGHT)).first() == (
        30_000,
        10**8 + 20_000,
    )


def test_model_evaluation_avoids_row_explosion_for_hot_customer_key(spark):
    df = spark.range(200_000).selectExpr(
        "id", "'hot' AS customer_id", "DATE '2024-01-01' AS snapshot_date"
    )
    labels_df = df.selectExpr("*", "id % 2 AS label")
    features_df = df.selectExpr("*", "7 AS fe_1")
    weighted = splits.weighted_modelling_rows(labels_df, features_df, WINDOW)
    assert metrics.roc_auc(weighted, "fe_1").first() == (
        2 * 10**10,
        2 * 10**10,
        0.5,
        0.0,
    )


def test_row_index_distributes_duplicate_keys_across_partitions(many_partitions, hot):
    indexed = ordering.with_row_index(hot.select("key"), ["key"], "place")
    rows = indexed.withColumn("task", F.spark_partition_id()).orderBy("place").collect()
    assert [row.place for row in rows] == list(range(30_000))
    assert [row.key for row in rows] == sorted(row.key for row in rows)
    assert len({row.task for row in rows if row.key == 0}) > 1


def test_running_totals_accumulate_across_range_partitions(spark, many_partitions):
    rng = random.Random(5)
    amounts = {group: rng.choices(range(9), k=200) for group in ("a", "b", None)}
    rows = [
        (group, *entry)
        for group, values in amounts.items()
        for entry in enumerate(values)
    ]
    source = create_small_df(spark, rows, "group string, step int, n bigint")
    totals = ordering.with_running_totals(source, ["group"], ["step"], ["n"])
    assert to_multiset(
        totals.select("group", "step", "n_before", "n_total")
    ) == to_multiset(
        (group, step, prefix_sum, sum(values))
        for group, values in amounts.items()
        for step, prefix_sum in enumerate(itertools.accumulate(values[:-1], initial=0))
    )


def test_write_splits_skewed_partition_into_multiple_files(
    spark, eager_skew_splits, hot, tmp_path
):
    df = hot.filter("key < 3")
    table = tables.PartitionedTable(spark, str(tmp_path), df.schema, ("key",))
    table.write(df)
    assert len(list_parquet_files(f"{tmp_path}/key=0")) > 4
    assert len(list_parquet_files(f"{tmp_path}/key=1")) == 1
    assert to_multiset(table.read()) == to_multiset(df)


def test_sorting_puts_nulls_last_in_both_directions(spark):
    df = create_small_df(
        spark, [(1, "b"), (None, "a"), (2, None), (2, "a")], "n int, name string"
    )
    sorted_rows = ordering.sort_rows(df, ["n", "name"], descending=["n"]).collect()
    assert list(map(tuple, sorted_rows)) == [(2, "a"), (2, None), (1, "b"), (None, "a")]


def test_labels_use_predicate_pushdown_and_column_pruning_without_shuffle(
    configure, messy
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(messy.labels())
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert "Exchange" not in plan
    assert "snapshot_date" in pushed_filters and "installment_num" in pushed_filters
    assert "balance" not in read_schema and "loan_amt" not in read_schema


@pytest.mark.parametrize(
    "plan",
    [steps.loans_at_mob, labels.matured_loan_outcomes, labels.ever_default_labels],
)
def test_month_on_book_filter_is_pushed_down(spark, configure, small_dir, plan):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema", get_executed_plan(plan(spark, small_dir))
    )
    assert "installment_num" in pushed_filters[1]


def test_bad_rate_curve_is_sorted_by_month_on_book(spark, small_dir):
    months = [row.mob for row in labels.bad_rate_by_mob(spark, small_dir).collect()]
    assert months == sorted(months)


def test_top_borrowers_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_executed_plan(portfolio.top_risk_borrowers(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_tree_scoring_is_excluded_from_whole_stage_codegen(messy):
    plan = get_executed_plan(messy.predictions())
    (projection,) = [line for line in plan.splitlines() if "lambdafunction" in line]
    assert "Exchange" not in plan
    assert not re.search(r"\*\(\d+\) Project", projection)

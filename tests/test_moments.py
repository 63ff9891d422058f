"""Tests that moment aggregations shuffle few columns and do not depend on Arrow batch size."""

import random
import re
import statistics
from datetime import date

import pytest

from creditmart.jobs import clickstream
from creditmart.operators import moments
from creditmart.session import create_small_df
from tests.support import assert_same_rows

KEYS = ["customer_id", "snapshot_date"]
CLICKSTREAM_SCHEMA = "customer_id string, snapshot_date date, fe_1 int, fe_2 double"
NAN = float("nan")


@pytest.fixture(params=[7, 10_000])
def clicks(request, configure):
    """Return clickstream rows with a hot key, null keys, null and constant values, and a NaN."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(request.param)})
    choice = random.Random(3).choice
    days = [date(2024, month, 1) for month in range(1, 13)]
    customer_ids = ["hot"] * 10 + [None, "", *"abcdefghij"]
    rows = [
        (choice(customer_ids), choice(days), choice([None, -4, 0]), choice([None, 0.1]))
        for _ in range(400)
    ]
    nan_customer_rows = [
        ("nan", day, None, value) for day, value in zip(days, [1.0, NAN, 2.0])
    ]
    return [
        *rows,
        *nan_customer_rows,
        ("blank", days[0], None, None),
        ("a", None, 5, 0.1),
    ]


def compute_expected_stats(rows) -> list:
    stats = [len(rows)]
    for column_index in (2, 3):
        values = [row[column_index] for row in rows if row[column_index] is not None]
        stats.append(statistics.fmean(values) if values else None)
        if len(values) < 2:
            stats.append(None)
        else:
            # Match ``entity_stats``: NaN propagates to the mean, but the standard deviation is 0.
            stats.append(0.0 if NAN in values else statistics.stdev(values))
    return stats


def get_shuffle_column_counts(df, capsys) -> list[int]:
    df.explain("formatted")
    return list(
        map(int, re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out))
    )


def test_merge_moments_shuffles_moments_as_single_column(spark, clicks, capsys):
    daily = moments.moments(
        create_small_df(spark, clicks, CLICKSTREAM_SCHEMA), KEYS
    ).drop("snapshot_date")
    stats = moments.stats_from_moments(
        moments.merge_moments(daily, "customer_id"), KEYS[:1]
    )
    expected = [
        (
            customer_id,
            *compute_expected_stats([row for row in clicks if row[0] == customer_id]),
        )
        for customer_id in {row[0] for row in clicks}
    ]
    assert get_shuffle_column_counts(stats, capsys) == [3, 2]
    assert_same_rows(stats, expected)


def test_monthly_partitions_with_different_schemas_merge_by_feature_name(spark, mart):
    def load_month(month: int, schema: str, *values) -> None:
        day = date(2024, month, 1)
        source = create_small_df(spark, [("a", day, *values)], schema)
        clickstream.load_clickstream(source, mart, day, day)

    wide_schema = "customer_id string, n_rows bigint, fe_1_n bigint, fe_1_sum double, fe_1_m2 double"
    january_df = create_small_df(spark, [("a", 2, 2, 4.0, 2.0)], wide_schema)
    january_df.write.parquet(f"{mart.clickstream_loads}/moments/month=2024-01-01")
    load_month(
        2, "customer_id string, snapshot_date date, fe_2 double, fe_1 int", 0.5, 5
    )
    load_month(3, CLICKSTREAM_SCHEMA, 100, 100.0)
    load_month(3, CLICKSTREAM_SCHEMA, 7, -0.0)
    rows = [
        ("a", None, *values) for values in [(1, None), (3, None), (5, 0.5), (7, 0.0)]
    ]
    stats = clickstream.read_clickstream_stats(mart)
    actual = stats.select("n_rows", "fe_1_mean", "fe_1_std", "fe_2_mean", "fe_2_std")
    assert_same_rows(actual, [compute_expected_stats(rows)])


def test_cumulative_stats_use_single_three_column_shuffle(spark, clicks, capsys):
    stats = moments.cumulative_stats(create_small_df(spark, clicks, CLICKSTREAM_SCHEMA))
    valid_rows = [row for row in clicks if None not in row[:2]]
    expected = [
        (
            customer_id,
            day,
            *compute_expected_stats(
                [row for row in valid_rows if row[0] == customer_id and row[1] <= day]
            ),
        )
        for customer_id, day in {row[:2] for row in valid_rows}
    ]
    assert get_shuffle_column_counts(stats, capsys) == [3]
    assert_same_rows(stats, expected)

"""Exact ranks and running totals over data too large for a single task.

A window over a whole table, or over a few large groups, runs in only a few tasks. These operators
range-partition by the sort key instead, process each partition independently, and offset it by the
totals of the preceding partitions. Spark samples the range boundaries, so the partitioned data is
checkpointed to ensure both passes see the same partitions, even if an executor is lost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.scratch import checkpoint
from creditmart.session import create_small_df

Order = Sequence[Column | str]


def with_row_index(df: DataFrame, order_by: Order, index_col: str) -> DataFrame:
    """Add a zero-based row index in the given sort order. Tied rows get consecutive indices.

    The source partition ID is used as a tiebreaker, so even a very large group of duplicates is
    spread across several range partitions.
    """
    partitioned_df = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # Safe to collect: one row per partition, regardless of table size.
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, rows_before = [], 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, rows_before - first_id))
        rows_before += row_count
    offsets_df = create_small_df(df.sparkSession, offsets, "_range int, _shift bigint")
    indexed_df = partitioned_df.join(F.broadcast(offsets_df), "_range").withColumn(
        index_col, F.expr("_id + _shift")
    )
    return indexed_df.drop("_range", "_id", "_shift")


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_before`` and ``<col>_total`` for each value column, grouped by ``group_cols``.

    ``<col>_before`` sums the preceding rows by ``order_by``; ``<col>_total`` sums the whole group.
    The input should already be aggregated to one row per group and sort key.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # Struct fields are compared null-safely, so groups with null keys still match in the join.
    join_key = F.struct(*group_cols, "_range").alias("_piece")
    group_window = Window.partitionBy(*group_cols)
    prior_partitions = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            join_key,
            *[
                F.sum(name).over(prior_partitions).alias(f"{name}_before")
                for name in value_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ],
        )
    )
    prior_rows = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        f"{name}_before": F.zeroifnull(f"{name}_before")
        + F.coalesce(F.sum(name).over(prior_rows), F.lit(0))
        for name in value_cols
    }
    joined_df = partitioned_df.select("*", join_key).join(offsets_df, "_piece")
    return joined_df.withColumns(running_totals).drop("_piece", "_range")


def sort_rows(
    df: DataFrame, by: Sequence[str], descending: Sequence[str] = ()
) -> DataFrame:
    """Sort by the ``by`` columns with nulls last, ascending unless listed in ``descending``."""
    return df.orderBy(
        *[
            F.desc_nulls_last(name) if name in descending else F.asc_nulls_last(name)
            for name in by
        ]
    )


def head_rows(df: DataFrame, by: Sequence[str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows in ascending order, with a one-based ``row_no``.

    Each task keeps only its local top ``n`` rows, which avoids a global sort.
    """
    row_no = F.row_number().over(
        Window.orderBy(*[F.asc_nulls_last(name) for name in by])
    )
    return sort_rows(df, by).limit(n).select(row_no.alias("row_no"), "*")

"""Merge late-arriving corrections into the loan statements table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.jobs.run_log import log
from creditmart.operators import corrections as rules
from creditmart.operators.cleaning import collect_snapshot_dates
from creditmart.operators.joins import bloom_semi_join
from creditmart.scratch import cached
from creditmart.session import run_concurrently
from creditmart.sources import files
from creditmart.sources.datamart import Datamart


def store_statements(source_df: DataFrame, mart: Datamart) -> None:
    """Initialize the merge target table, partitioned by snapshot date (null dates included)."""
    mart.corrected_loans.write(
        source_df.withColumn("correction_id", F.lit(None).cast("bigint"))
    )


def merge_corrections(
    corrections_df: DataFrame, mart: Datamart, batch: str
) -> dict[str, int]:
    """Merge a named batch of corrections, rewriting only the affected date partitions.

    Invalid corrections are quarantined. Valid ones are logged by month, and the latest logged
    correction is applied for each of their keys, so an out-of-order correction cannot overwrite a
    newer one or restore a deleted row. Returns the counts of inserted, replaced and deleted keys.
    The merge is idempotent: replaying a batch changes nothing and returns zero counts.
    """
    _recover_interrupted_merge(mart)
    dates = _log_delivery(corrections_df, mart, batch)
    target_df = mart.corrected_loans.read(snapshot_date=dates)
    months = [day.replace(day=1) for day in dates]
    batch_df = mart.correction_log.read(month=months, batch=[batch])
    candidates_df = bloom_semi_join(
        mart.correction_log.read(month=months), batch_df, rules.MERGE_KEYS
    )
    with cached(rules.get_latest_corrections(candidates_df)) as latest_df:
        merged_df = rules.apply_latest_corrections(target_df, latest_df).hint(
            "rebalance", "snapshot_date"
        )
        action_counts, _ = run_concurrently(
            mart.spark,
            [
                lambda: rules.count_merge_actions(target_df, latest_df)
                .first()
                .asDict(),
                lambda: mart.staged_merge.replace(merged_df),
            ],
        )
    _write_merge_marker(mart, "staged")
    mart.corrected_loans.replace(
        mart.staged_merge.read(), clustered=True, snapshot_date=dates
    )
    _write_merge_marker(mart, "published")
    log.info("corrections %s: %s", batch, action_counts)
    return action_counts


def _log_delivery(df: DataFrame, mart: Datamart, batch: str) -> list[date]:
    """Log valid corrections, quarantine invalid ones, and return the affected snapshot dates."""
    valid_df = rules.filter_valid_corrections(df)
    invalid_df = rules.filter_invalid_corrections(df)
    log_df = valid_df.withColumn("month", F.trunc("snapshot_date", "month"))
    dates, *_ = run_concurrently(
        mart.spark,
        [
            lambda: collect_snapshot_dates(valid_df),
            lambda: mart.correction_log.write_batch(log_df, batch),
            lambda: mart.rejected_corrections.write_batch(invalid_df, batch),
        ],
    )
    return dates


def _recover_interrupted_merge(mart: Datamart) -> None:
    """Publish a staged merge left behind by an interrupted run.

    Spark replaces partitions one at a time, so a failure mid-commit can leave a date partition
    without its files. Merged rows are staged first because there is no other copy to recover from.
    """
    if _count_merge_markers(mart, "staged") > _count_merge_markers(mart, "published"):
        mart.corrected_loans.write(mart.staged_merge.read(), clustered=True)
        _write_merge_marker(mart, "published")


def _count_merge_markers(mart: Datamart, status: str) -> int:
    return files.count_matches(mart.spark, f"{mart.merge_notes}/{status}-*")


def _write_merge_marker(mart: Datamart, status: str) -> None:
    files.touch(
        mart.spark, f"{mart.merge_notes}/{status}-{_count_merge_markers(mart, status)}"
    )

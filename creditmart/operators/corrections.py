"""Merge late-arriving loan statement corrections, keeping the latest change per loan and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.dates import DateLike
from creditmart.functions.delinquency import default_flag
from creditmart.operators.cleaning import filter_snapshot_dates
from creditmart.operators.joins import bloom_semi_join, skew_join
from creditmart.operators.labels import (
    DEFAULT_LABEL_DEFINITION,
    LabelDefinition,
    label_statements,
)
from creditmart.operators.loans import silver_loans
from creditmart.schemas import CORRECTED_LOANS

MERGE_KEYS = ("loan_id", "snapshot_date")


def _rejection_reason() -> Column:
    return (
        F.when(F.col("loan_id").isNull() | F.col("snapshot_date").isNull(), "null_key")
        .when(F.col("change_kind").isin("upsert", "delete"), None)
        .otherwise("unknown_kind")
    )


def filter_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Keep upserts and deletes with non-null merge keys."""
    return corrections.filter(_rejection_reason().isNull())


def filter_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that cannot be applied, with a ``reason`` column."""
    return corrections.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the last valid correction received per key, breaking ties by highest ID."""
    values = F.struct(*[name for name in corrections.columns if name not in MERGE_KEYS])
    latest = F.max_by(values, F.struct("received_at", "correction_id")).alias("latest")
    return (
        filter_valid_corrections(corrections)
        .groupBy(*MERGE_KEYS)
        .agg(latest)
        .select(*MERGE_KEYS, "latest.*")
    )


def apply_latest_corrections(
    statements: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Remove all statements with a corrected key, then insert one row per upsert.

    ``correction_id`` identifies the correction a row came from and is null for original rows.
    """
    if "correction_id" not in statements.columns:
        statements = statements.withColumn("correction_id", F.lit(None).cast("bigint"))
    unchanged = skew_join(
        statements, latest_corrections.select(*MERGE_KEYS), MERGE_KEYS, "left_anti"
    )
    upserts = latest_corrections.filter(F.col("change_kind") == "upsert")
    return unchanged.select(*CORRECTED_LOANS.names).union(
        upserts.select(*CORRECTED_LOANS.names)
    )


def count_merge_actions(
    statements: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Count the keys that a merge into the corrected statements would insert, replace or delete."""
    matched = bloom_semi_join(
        statements.select(*MERGE_KEYS, "correction_id"), latest_corrections, MERGE_KEYS
    )
    existing = matched.groupBy(*MERGE_KEYS).agg(
        F.count("*").alias("stored_rows"), F.max("correction_id").alias("applied_id")
    )
    is_upsert = F.col("change_kind") == "upsert"
    key_exists = F.col("stored_rows").isNotNull()
    is_applied = F.col("applied_id").eqNullSafe(F.col("correction_id"))
    return latest_corrections.join(existing, list(MERGE_KEYS), "left").agg(
        F.count_if(is_upsert & ~key_exists).alias("inserted"),
        F.count_if(is_upsert & key_exists & ~is_applied).alias("replaced"),
        F.count_if(~is_upsert & key_exists).alias("deleted"),
    )


def label_restatements(
    statements: DataFrame,
    corrections: DataFrame,
    months: Sequence[DateLike],
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> DataFrame:
    """Return the labels in the given months that corrections add, remove or flip.

    Only corrected keys can change, and each new label depends only on the key's latest correction,
    so the full corrected table is never built.
    """
    has_label = (F.col("change_kind") == "upsert") & (F.col("mob") == definition.mob)
    new_labels = silver_loans(
        get_latest_corrections(filter_snapshot_dates(corrections, months))
    ).select(
        *MERGE_KEYS, F.when(has_label, default_flag(definition.dpd)).alias("new_label")
    )
    old_labels = (
        label_statements(statements, months, definition)
        .groupBy(*MERGE_KEYS)
        .agg(F.max("label").alias("old_label"))
    )
    old_label = F.col("old_label")
    new_label = F.col("new_label")
    change_type = (
        F.when(old_label.isNull(), "added")
        .when(new_label.isNull(), "removed")
        .otherwise("flipped")
    )
    return (
        new_labels.join(old_labels, list(MERGE_KEYS), "left")
        .filter(~old_label.eqNullSafe(new_label))
        .select(*MERGE_KEYS, old_label, new_label, change_type.alias("change_type"))
    )

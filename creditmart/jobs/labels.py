"""Label store pipeline: process loan statements from bronze to silver to gold by snapshot date.

Each layer is built from the stored upstream layer, with a single write for all dates in a run. A
run overwrites only its own date partitions, including those that are now empty. If the upstream
layer was never built for one of these dates, the run fails without changing anything.
"""

import itertools
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.dates import DateLike, as_dates, month_starts
from creditmart.functions.stats import total
from creditmart.jobs.run_log import log, rows_per_date
from creditmart.operators.cleaning import (
    collect_snapshot_dates,
    filter_snapshot_dates,
    add_constant_columns,
)
from creditmart.operators.corrections import (
    apply_latest_corrections,
    filter_valid_corrections,
    get_latest_corrections,
)
from creditmart.operators.joins import union_tables
from creditmart.operators.labels import (
    DEFAULT_LABEL_DEFINITION,
    LabelDefinition,
    default_labels,
)
from creditmart.operators.loans import silver_loans
from creditmart.operators.ordering import head_rows
from creditmart.schemas import LABELS
from creditmart.session import create_small_df
from creditmart.sources.datamart import Datamart


def land_loans(
    source_df: DataFrame, mart: Datamart, dates: Iterable[DateLike]
) -> dict[date, int]:
    """Ingest the raw statements for the given dates into bronze and return row counts per date."""
    snapshot_dates = as_dates(dates)
    mart.bronze_loans.replace(source_df, snapshot_date=snapshot_dates)
    return rows_per_date(mart.bronze_loans, snapshot_date=snapshot_dates)


def refine_loans(mart: Datamart, dates: Iterable[DateLike]) -> dict[date, int]:
    """Build silver loans from bronze for the given dates and return row counts per date."""
    snapshot_dates = as_dates(dates)
    _store_silver(mart, snapshot_dates)
    return rows_per_date(mart.silver_loans, snapshot_date=snapshot_dates)


def _store_silver(mart: Datamart, snapshot_dates: Sequence[date]) -> None:
    mart.bronze_loans.require_written(snapshot_date=snapshot_dates)
    mart.bronze_loans.check_columns(snapshot_date=snapshot_dates)
    silver_df = silver_loans(mart.bronze_loans.read(snapshot_date=snapshot_dates))
    mart.silver_loans.replace(silver_df, clustered=True, snapshot_date=snapshot_dates)


def store_labels(
    loans_df: DataFrame,
    mart: Datamart,
    dates: Iterable[DateLike],
    definitions: Sequence[LabelDefinition] = (DEFAULT_LABEL_DEFINITION,),
    run: str | None = None,
) -> None:
    """Label silver loans and overwrite the label partitions for these definitions and dates."""
    labels_df = add_constant_columns(
        default_labels(loans_df, definitions), written_by=run
    )
    definition_names = [definition.name for definition in definitions]
    mart.labels.replace(
        labels_df, label_def=definition_names, snapshot_date=as_dates(dates)
    )


def label_loans(
    mart: Datamart,
    dates: Iterable[DateLike],
    definitions: Sequence[LabelDefinition] = (DEFAULT_LABEL_DEFINITION,),
    run: str | None = None,
) -> None:
    """Build labels for the given dates and definitions from the silver table."""
    snapshot_dates = as_dates(dates)
    mart.silver_loans.require_written(snapshot_date=snapshot_dates)
    store_labels(
        mart.silver_loans.read(snapshot_date=snapshot_dates),
        mart,
        snapshot_dates,
        definitions,
        run,
    )


def run_layers(
    source_df: DataFrame,
    mart: Datamart,
    dates: Sequence[DateLike],
    definitions: Sequence[LabelDefinition] = (DEFAULT_LABEL_DEFINITION,),
    run: str | None = None,
) -> None:
    """Build the bronze, silver and label layers from the source for the given dates."""
    snapshot_dates = as_dates(dates)
    mart.bronze_loans.replace(source_df, snapshot_date=snapshot_dates)
    _store_silver(mart, snapshot_dates)
    label_loans(mart, snapshot_dates, definitions, run)
    log.info("stored bronze, silver and labels for %d dates", len(snapshot_dates))


def backfill_labels(
    source_df: DataFrame,
    mart: Datamart,
    start: DateLike,
    end: DateLike,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
    run: str | None = None,
    months_per_step: int = 12,
    redo: bool = False,
) -> DataFrame:
    """Run all three layers for every first of month in a range and return :func:`layer_counts`.

    A month is recorded as finished once all its layers are stored. Wherever a run stops, the same
    call therefore replaces what was half written and leaves the finished months alone. ``redo``
    forgets the range's records first, for when the source has changed.
    """
    months = month_starts(start, end)
    progress_table = mart.finished_months
    partitions = {"label_def": [definition.name], "snapshot_date": months}
    if redo:
        progress_table.replace(
            create_small_df(mart.spark, [], progress_table.schema),
            clustered=True,
            **partitions
        )
    completed_months = collect_snapshot_dates(progress_table.read(**partitions))
    log.info("%d of %d months are finished already", len(completed_months), len(months))
    pending_months = [month for month in months if month not in completed_months]
    for batch in itertools.batched(pending_months, months_per_step):
        run_layers(source_df, mart, batch, [definition], run)
        markers = [(definition.name, month, run) for month in batch]
        progress_table.write(
            create_small_df(mart.spark, markers, progress_table.schema), clustered=True
        )
    return layer_counts(mart, months, definition)


def rerun_corrected_months(
    source_df: DataFrame,
    corrections_df: DataFrame,
    mart: Datamart,
    start: DateLike,
    end: DateLike,
    definitions: Sequence[LabelDefinition] = (DEFAULT_LABEL_DEFINITION,),
    run: str | None = None,
) -> list[date]:
    """Apply corrections, rebuild only the affected months and return those months."""
    valid_df = filter_valid_corrections(
        filter_snapshot_dates(corrections_df, month_starts(start, end))
    )
    affected_months = collect_snapshot_dates(valid_df)
    corrected_df = apply_latest_corrections(
        filter_snapshot_dates(source_df, affected_months),
        get_latest_corrections(valid_df),
    )
    run_layers(corrected_df, mart, affected_months, definitions, run)
    return affected_months


def read_labels(mart: Datamart, definition: LabelDefinition | None = None) -> DataFrame:
    """Read all stored labels, optionally filtered to one definition."""
    labels_df = (
        mart.labels.read(label_def=[definition.name])
        if definition
        else mart.labels.read()
    )
    return labels_df.select(*LABELS.names)


def preview_labels(mart: Datamart, n: int = 20) -> DataFrame:
    """Return the first ``n`` labels in deterministic order, with the store's total row count."""
    labels_df = read_labels(mart)
    preview_df = head_rows(
        labels_df, ["snapshot_date", "loan_id", "customer_id", "label", "label_def"], n
    )
    return preview_df.withColumn("store_rows", labels_df.agg(F.count("*")).scalar())


def layer_counts(
    mart: Datamart, months: Sequence[date], definition: LabelDefinition
) -> DataFrame:
    """Return reconciliation totals across the layers, one row per month, including empty months."""
    bronze_df = mart.bronze_loans.read(snapshot_date=months)
    silver_df = mart.silver_loans.read(snapshot_date=months)
    labels_df = mart.labels.read(label_def=[definition.name], snapshot_date=months)
    count_dfs = [
        create_small_df(mart.spark, zip(months), "snapshot_date date"),
        bronze_df.selectExpr("snapshot_date", "1 AS bronze_rows"),
        silver_df.selectExpr("snapshot_date", "1 AS silver_rows", "dpd AS dpd_total"),
        labels_df.selectExpr(
            "snapshot_date", "1 AS label_rows", "label AS default_rows"
        ),
    ]
    union_df = union_tables(count_dfs)
    sum_exprs = [
        total(name).alias(name) for name in union_df.columns if name != "snapshot_date"
    ]
    return union_df.groupBy("snapshot_date").agg(*sum_exprs).orderBy("snapshot_date")

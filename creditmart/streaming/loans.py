"""Streaming jobs on loan statements, their CSV exports and their corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creditmart.dates import DateLike
from creditmart.functions.delinquency import DEFAULT_DPD
from creditmart.jobs.corrections import merge_corrections
from creditmart.jobs.exports import land_exports
from creditmart.operators.cleaning import filter_snapshot_dates
from creditmart.operators.labels import (
    DEFAULT_LABEL_DEFINITION,
    LabelDefinition,
    bad_rates,
    default_labels,
)
from creditmart.operators.loans import silver_loans
from creditmart.operators.portfolio import first_defaults
from creditmart.session import run_concurrently
from creditmart.sources.datamart import Datamart
from creditmart.streaming.runtime import start_foreach_batch, start_upsert_stream


def start_export_landing_stream(
    lines: DataFrame, mart: Datamart, every: str | None = None
) -> StreamingQuery:
    """Ingest incoming CSV lines, quarantining invalid ones and recording line counts per file."""
    return start_foreach_batch(
        lines,
        lambda batch_df, batch: land_exports(batch_df, mart, batch),
        mart,
        "exports",
        every,
    )


def start_corrections_stream(
    corrections: DataFrame, mart: Datamart, every: str | None = None
) -> StreamingQuery:
    """Merge corrections into stored statements, tolerating out-of-order and duplicate delivery."""
    return start_foreach_batch(
        corrections,
        lambda batch_df, batch: merge_corrections(batch_df, mart, batch),
        mart,
        "corrections",
        every,
    )


def start_labels_stream(
    statements: DataFrame,
    mart: Datamart,
    months: Sequence[DateLike],
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming statements for the given months to the live silver and label tables."""

    def process_batch(loans: DataFrame, batch: str) -> None:
        run_concurrently(
            mart.spark,
            [
                lambda: mart.live_loans.write_batch(loans, batch),
                lambda: mart.live_labels.write_batch(
                    default_labels(loans, [definition]), batch
                ),
            ],
        )

    return start_foreach_batch(
        silver_loans(filter_snapshot_dates(statements, months)),
        process_batch,
        mart,
        "labels",
        every,
    )


def start_bad_rates_stream(
    statements: DataFrame,
    mart: Datamart,
    months: Sequence[DateLike],
    dpd: int = DEFAULT_DPD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the bad rate by month and month on book, keeping two counters as state per group."""
    rates = bad_rates(
        silver_loans(filter_snapshot_dates(statements, months)),
        ["snapshot_date", "mob"],
        dpd,
    )
    return start_upsert_stream(rates, mart.live_bad_rates, mart, "bad_rates", every)


def start_first_defaults_stream(
    statements: DataFrame,
    mart: Datamart,
    months: Sequence[DateLike],
    dpd: int = DEFAULT_DPD,
    every: str | None = None,
) -> StreamingQuery:
    """Track each loan's first default within the given months and its latest status."""
    defaults = first_defaults(silver_loans(statements), months, dpd)
    return start_upsert_stream(
        defaults, mart.live_first_defaults, mart, "first_defaults", every
    )

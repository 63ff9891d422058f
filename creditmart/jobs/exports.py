"""Ingest CSV exports from branch offices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.operators import exports
from creditmart.schemas import EXPORT_LINE_COUNTS, LOANS
from creditmart.scratch import cached
from creditmart.session import run_concurrently
from creditmart.sources.datamart import Datamart


def land_exports(lines_df: DataFrame, mart: Datamart, batch: str) -> None:
    """Parse a named batch once and write its accepted rows, rejected lines and per-file counts."""
    with cached(
        exports.parse_lines(lines_df.select("file_name", "line_text"))
    ) as parsed_df:
        run_concurrently(
            mart.spark,
            [
                lambda: mart.branch_loans.write_batch(
                    exports.select_accepted_rows(parsed_df), batch
                ),
                lambda: mart.rejected_lines.write_batch(
                    exports.rejected_lines(parsed_df), batch
                ),
                lambda: mart.export_tallies.write_batch(
                    exports.count_lines_by_status(parsed_df), batch
                ),
            ],
        )


def read_branch_loans(mart: Datamart) -> DataFrame:
    """Read all ingested branch loan statements."""
    return mart.branch_loans.read().select(*LOANS.names)


def export_report(mart: Datamart) -> DataFrame:
    """Return each file's line counts by status, summed across all batches."""
    agg_exprs = [
        F.sum(name).alias(name)
        for name in EXPORT_LINE_COUNTS.names
        if name != "file_name"
    ]
    return mart.export_tallies.read().groupBy("file_name").agg(*agg_exprs)

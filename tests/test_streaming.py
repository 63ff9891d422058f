"""Tests for streaming jobs, covering late data and micro-batch replay after a crash."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from creditmart import schemas
from creditmart.jobs.corrections import store_statements
from creditmart.jobs.exports import export_report, read_branch_loans
from creditmart.plans.standard import MONTHS
from creditmart.streaming import clickstream, loans
from creditmart.streaming.runtime import read_parquet_stream
from tests.odd_rows import HEADER, JULY, clicks, make_correction, make_statement
from tests.support import to_multiset, make_df

MAY, JUNE = date(2023, 5, 1), date(2023, 6, 1)


class LandingDirectory:
    """A streaming source directory that tests append Parquet files to."""

    def __init__(self, spark, folder: Path, schema):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        folder.mkdir()

    def deliver(self, *rows: dict) -> None:
        make_df(self.spark, rows, self.schema).coalesce(1).write.parquet(
            self.folder, mode="append"
        )

    def stream(self, **options):
        return read_parquet_stream(self.spark, self.folder, self.schema, **options)


@pytest.fixture
def statements(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "statements", schemas.LOANS)


@pytest.fixture
def visits(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "visits", schemas.CLICKSTREAM)


def run_with_crash_recovery(start_query, mart) -> None:
    """Run the query to completion, delete its last commit to simulate a crash, and restart it."""
    start_query().awaitTermination()
    (commits_dir,) = Path(mart.root).glob("state/streams/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert restarted_query.lastProgress["batchId"] == int(last_commit.name)


def test_labels_are_written_exactly_once(mart, statements):
    statements.deliver(
        make_statement("a"),
        make_statement("a"),
        make_statement("young", installment_num=1),
    )
    statements.deliver(
        make_statement("a"), make_statement("late", MAY, overdue_amt=300.0)
    )
    stream_df = statements.stream(max_files_per_batch=1)
    run_with_crash_recovery(
        lambda: loans.start_labels_stream(stream_df, mart, MONTHS), mart
    )
    labels_df = mart.live_labels.read()
    assert to_multiset(labels_df.select("loan_id", "label")) == {
        ("a", 0): 3,
        ("late", 1): 1,
    }
    assert labels_df.select("batch").distinct().count() == 2
    assert mart.live_loans.read().count() == 5


def test_late_row_updates_bad_rate_for_its_snapshot_month(mart, statements):
    def start_query():
        return loans.start_bad_rates_stream(statements.stream(), mart, MONTHS)

    statements.deliver(make_statement("a", MAY), make_statement("a", JULY))
    start_query().awaitTermination()
    assert to_multiset(mart.live_bad_rates.read()) == to_multiset(
        [(MAY, 6, 1, 0, 0.0), (JULY, 6, 1, 0, 0.0)]
    )
    statements.deliver(make_statement("late", MAY, overdue_amt=300.0))
    run_with_crash_recovery(start_query, mart)
    assert to_multiset(mart.live_bad_rates.read()) == to_multiset(
        [(MAY, 6, 2, 1, 0.5), (JULY, 6, 1, 0, 0.0)]
    )


def test_late_row_moves_first_default_date_earlier(mart, statements):
    def start_query():
        return loans.start_first_defaults_stream(statements.stream(), mart, MONTHS)

    june_default = make_statement("a", JUNE, overdue_amt=200.0)
    statements.deliver(june_default, make_statement("a", JULY), make_statement("good"))
    start_query().awaitTermination()
    assert to_multiset(mart.live_first_defaults.read()) == to_multiset(
        [("a", JUNE, 61, 1, JULY, False)]
    )
    statements.deliver(june_default, make_statement("a", MAY, overdue_amt=100.0))
    run_with_crash_recovery(start_query, mart)
    assert to_multiset(mart.live_first_defaults.read()) == to_multiset(
        [("a", MAY, 30, 2, JULY, False)]
    )


def test_clickstream_stats_count_replayed_batch_once(mart, visits):
    visits.deliver(clicks("a", value=1), clicks("b", None), clicks(None))
    visits.deliver(clicks("a", MAY, value=3), clicks("a", MAY, value=5))
    stream_df = visits.stream(max_files_per_batch=1)
    run_with_crash_recovery(
        lambda: clickstream.start_stats_stream(stream_df, mart), mart
    )
    stats = mart.live_clickstream_stats.read().collect()
    assert to_multiset(row[:5] for row in stats) == to_multiset(
        [("a", 3, JULY, 3, 2), ("b", 1, None, 1, None)]
    )


def test_delete_persists_across_batches(spark, mart, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path / "corrections", schemas.CORRECTIONS)
    store_statements(
        make_df(spark, [make_statement("a"), make_statement("b")], schemas.LOANS), mart
    )
    landing_dir.deliver(make_correction(1, 9, "delete", loan_id="a"))
    loans.start_corrections_stream(landing_dir.stream(), mart).awaitTermination()
    landing_dir.deliver(
        make_correction(2, 1, "upsert", loan_id="a"),
        make_correction(3, 1, "upsert", loan_id="c"),
        make_correction(4, 1, "hold", loan_id="b"),
    )
    run_with_crash_recovery(
        lambda: loans.start_corrections_stream(landing_dir.stream(), mart), mart
    )
    corrected_df = mart.corrected_loans.read().select("loan_id", "correction_id")
    assert to_multiset(corrected_df) == to_multiset([("b", None), ("c", 3)])
    assert mart.rejected_corrections.read().count() == 1


def test_export_line_counts_accumulate_across_batches(spark, mart, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path / "lines", schemas.EXPORT_LINES)
    for lines in ([HEADER, "a,,,,,,,,,,2023-07-01"], ["b,,,,,,,,,,", "too,short"]):
        landing_dir.deliver(
            *[{"file_name": "north.csv", "line_text": line} for line in lines]
        )
    stream_df = landing_dir.stream(max_files_per_batch=1)
    run_with_crash_recovery(
        lambda: loans.start_export_landing_stream(stream_df, mart), mart
    )
    assert to_multiset(export_report(mart)) == to_multiset(
        [("north.csv", 4, 1, 1, 2, 1)]
    )
    ingested_df = read_branch_loans(mart).select("loan_id", "snapshot_date")
    assert to_multiset(ingested_df) == to_multiset([("a", JULY), ("b", None)])
    assert [row.line_text for row in mart.rejected_lines.read().collect()] == [
        "too,short"
    ]


def test_rows_without_a_model_are_counted_instead_of_scored(messy, mart, visits):
    snapshot_date = date(2024, 3, 15)
    models = messy.models()
    visits.deliver(
        clicks("early", JULY), clicks("undated", None), clicks("scored", snapshot_date)
    )
    run_with_crash_recovery(
        lambda: clickstream.start_scoring_stream(visits.stream(), mart, models), mart
    )
    predictions_df = mart.live_predictions.read().select(
        "customer_id", "snapshot_date", "model_name"
    )
    assert to_multiset(predictions_df) == to_multiset(
        [("scored", snapshot_date, "credit_model_2024_03_01")]
    )
    assert to_multiset(mart.scoring_tallies.read().drop("batch")) == to_multiset(
        [(3, 2)]
    )


def test_late_match_replaces_unmatched_label_row(mart, statements, visits):
    def start_query():
        return clickstream.start_training_rows_stream(
            statements.stream(), visits.stream(), mart, MONTHS
        )

    def read_training_rows():
        return to_multiset(mart.live_training_rows.read().select("loan_id", "fe_1"))

    statements.deliver(
        make_statement("waits", customer_id="x"),
        make_statement("alone", customer_id=None),
    )
    visits.deliver(clicks("y", MAY, value=9), clicks(None))
    start_query().awaitTermination()
    assert read_training_rows() == to_multiset([("waits", None), ("alone", None)])
    statements.deliver(make_statement("follows", MAY, customer_id="y"))
    visits.deliver(clicks("x", value=1), clicks("x", value=2))
    run_with_crash_recovery(start_query, mart)
    assert read_training_rows() == to_multiset(
        [("waits", 1), ("waits", 2), ("alone", None), ("follows", 9)]
    )


def test_join_key_skewed_in_both_streams_is_distributed_across_tasks(spark, mart):
    label = make_statement(label=0, label_def="30dpd_6mob")
    for batch in ("rows-0", "rows-1"):
        mart.arrived_labels.write_batch(
            make_df(spark, [label] * 100, schemas.LABELS), batch
        )
        mart.arrived_features.write_batch(
            make_df(spark, [clicks()] * 80, schemas.CLICKSTREAM), batch
        )
    matches_df = clickstream.find_new_matches(mart, [JULY], "rows-1", tile=20)
    partition_sizes = [
        count
        for _, count in matches_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 * 160 - 100 * 80
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_running_query_processes_new_files(mart, statements):
    query = loans.start_bad_rates_stream(
        statements.stream(), mart, MONTHS, every="100 milliseconds"
    )
    try:
        for count in (1, 2):
            statements.deliver(make_statement())
            query.processAllAvailable()
            assert mart.live_bad_rates.read().first().n_rows == count
    finally:
        query.stop()

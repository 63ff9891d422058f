"""Tests for reruns, crash recovery and late-arriving corrections in the loan and label tables."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from creditmart import schemas
from creditmart.dates import month_starts
from creditmart.jobs import corrections, exports, labels
from creditmart.operators.cleaning import filter_snapshot_dates
from creditmart.operators.labels import DEFAULT_LABEL_DEFINITION, LabelDefinition
from creditmart.operators.loans import silver_loans
from creditmart.sources.csv_files import read_lines
from creditmart.sources.datamart import Datamart
from creditmart.sources.tables import PartitionedTable
from tests.odd_rows import HEADER, JULY, make_correction, make_statement
from tests.support import to_multiset, list_parquet_files, make_df

AUGUST = date(2023, 8, 1)
SEPTEMBER = date(2023, 9, 1)
QUARTER = month_starts(JULY, SEPTEMBER)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def read_layers(mart):
    return [
        to_multiset(table.read())
        for table in (mart.bronze_loans, mart.silver_loans, mart.labels)
    ]


def test_backfill_matches_monthly_runs_and_is_idempotent(spark, messy, mart, tmp_path):
    incremental_mart = Datamart(spark, str(tmp_path / "other"))
    for month in QUARTER:
        labels.run_layers(messy.loans(), incremental_mart, [month])
    for _ in range(2):
        labels.backfill_labels(messy.loans(), mart, "2023-07-20", SEPTEMBER)
    assert read_layers(mart) == read_layers(incremental_mart)


def test_rerun_with_no_rows_clears_partition_in_every_layer(spark, mart):
    source_df = make_df(
        spark, [make_statement("a", JULY), make_statement("b", AUGUST)], schemas.LOANS
    )
    labels.run_layers(source_df, mart, [JULY, AUGUST])
    august_files = {
        path for path in list_parquet_files(mart.root) if str(AUGUST) in str(path)
    }
    counts_df = labels.backfill_labels(
        source_df.filter("loan_id = 'b'"), mart, JULY, JULY
    )
    assert to_multiset(counts_df) == to_multiset([(JULY, 0, 0, 0, 0, 0)])
    assert [{row[0] for row in layer} for layer in read_layers(mart)] == [{"b"}] * 3
    assert len(august_files) == 3 and august_files <= list_parquet_files(mart.root)


def test_jobs_report_row_counts_and_reject_invalid_dates(spark, mart):
    source_df = make_df(spark, [make_statement(), make_statement()], schemas.LOANS)
    assert labels.land_loans(source_df, mart, ["2023-07-01", AUGUST]) == {
        JULY: 2,
        AUGUST: 0,
    }
    assert labels.refine_loans(mart, [JULY]) == {JULY: 2}
    assert labels.backfill_labels(source_df, mart, AUGUST, JULY).collect() == []
    with pytest.raises(ValueError):
        labels.land_loans(source_df, mart, ["2023-02-30"])


def test_rejects_bronze_files_missing_required_column(spark, mart):
    invalid_df = make_df(spark, [make_statement()], schemas.LOANS).drop("due_amt")
    invalid_df.write.partitionBy("snapshot_date").parquet(mart.bronze_loans.path)
    with pytest.raises(ValueError, match="due_amt"):
        labels.refine_loans(mart, [JULY])


def test_overwriting_one_label_definition_preserves_others(messy, mart):
    strict_definition = LabelDefinition(90, 6)
    labels.store_labels(
        messy.silver_loans(),
        mart,
        QUARTER,
        [DEFAULT_LABEL_DEFINITION, strict_definition],
    )
    labels.store_labels(
        messy.silver_loans().filter("false"), mart, QUARTER, [strict_definition]
    )
    assert labels.read_labels(mart, strict_definition).count() == 0
    assert to_multiset(labels.read_labels(mart)) == to_multiset(
        filter_snapshot_dates(messy.labels(), QUARTER)
    )


@pytest.mark.parametrize("last_layer", ["bronze_loans", "silver_loans", "labels"])
def test_backfill_resumes_from_first_incomplete_month(
    messy, mart, monkeypatch, last_layer
):
    original_replace = PartitionedTable.replace

    def crash_after_august_write(table, rows, **options):
        original_replace(table, rows, **options)
        if table is getattr(mart, last_layer) and options["snapshot_date"] == [AUGUST]:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "replace", crash_after_august_write)
        labels.backfill_labels(
            messy.loans(), mart, JULY, SEPTEMBER, run="a", months_per_step=1
        )
    july_files = {
        path for path in list_parquet_files(mart.root) if str(JULY) in str(path)
    }

    labels.backfill_labels(
        messy.loans(), mart, JULY, SEPTEMBER, run="b", months_per_step=1
    )
    assert july_files <= list_parquet_files(mart.root)
    assert to_multiset(labels.read_labels(mart)) == to_multiset(
        filter_snapshot_dates(messy.labels(), QUARTER)
    )
    runs_df = mart.labels.read().select("snapshot_date", "written_by").distinct()
    assert to_multiset(runs_df) == to_multiset(
        [(JULY, "a"), (AUGUST, "b"), (SEPTEMBER, "b")]
    )
    files_before_rerun = list_parquet_files(mart.root)
    labels.backfill_labels(messy.loans(), mart, JULY, SEPTEMBER)
    assert list_parquet_files(mart.root) == files_before_rerun


def test_redo_rebuilds_completed_months(spark, mart):
    source_df = make_df(
        spark, [make_statement("a"), make_statement("b")], schemas.LOANS
    )
    labels.backfill_labels(source_df.filter("loan_id = 'a'"), mart, JULY, JULY)
    assert (
        labels.backfill_labels(source_df, mart, JULY, JULY, redo=True)
        .first()
        .label_rows
        == 2
    )


@pytest.mark.parametrize(
    ("lost", "job"),
    [("bronze_loans", labels.refine_loans), ("silver_loans", labels.label_loans)],
)
def test_missing_upstream_partition_fails_without_data_loss(spark, mart, lost, job):
    source_df = make_df(
        spark, [make_statement("a", JULY), make_statement("b", AUGUST)], schemas.LOANS
    )
    labels.run_layers(source_df, mart, [JULY, AUGUST])
    shutil.rmtree(Path(getattr(mart, lost).path, f"snapshot_date={AUGUST}"))
    existing_files = list_parquet_files(mart.root)
    with pytest.raises(FileNotFoundError, match=str(AUGUST)):
        job(mart, [JULY, AUGUST])
    assert list_parquet_files(mart.root) == existing_files


def test_empty_upstream_partition_clears_downstream_output(spark, mart):
    source_df = make_df(spark, [make_statement("a", JULY)], schemas.LOANS)
    labels.store_labels(silver_loans(source_df), mart, [JULY])
    labels.land_loans(source_df.filter("false"), mart, [JULY])
    assert labels.refine_loans(mart, [JULY]) == {JULY: 0}
    assert labels.read_labels(mart).count() == 1
    labels.label_loans(mart, [JULY])
    assert labels.read_labels(mart).count() == 0


def test_late_corrections_reprocess_only_affected_months(spark, mart):
    source_df = make_df(
        spark, [make_statement("a", month) for month in QUARTER], schemas.LOANS
    )
    late_corrections = [
        make_correction(1, 1, "delete", loan_id="a"),
        make_correction(
            2, 1, "upsert", loan_id="a", snapshot_date=AUGUST, overdue_amt=300.0
        ),
        make_correction(3, 1, "hold", loan_id="a", snapshot_date=SEPTEMBER),
    ]
    labels.run_layers(source_df, mart, QUARTER, run="old")
    affected_months = labels.rerun_corrected_months(
        source_df,
        make_df(spark, late_corrections, schemas.CORRECTIONS),
        mart,
        JULY,
        SEPTEMBER,
        run="new",
    )
    assert affected_months == [JULY, AUGUST]
    labels_df = mart.labels.read().select("snapshot_date", "label", "written_by")
    assert to_multiset(labels_df) == to_multiset(
        [(AUGUST, 1, "new"), (SEPTEMBER, 0, "old")]
    )


@pytest.fixture
def merge(spark, mart):
    """Seed five statements and return a function that merges a named batch of corrections."""
    rows = [
        make_statement("a"),
        make_statement("a"),
        make_statement("b"),
        make_statement("c", AUGUST),
    ]
    source_df = make_df(spark, [*rows, make_statement("d", SEPTEMBER)], schemas.LOANS)
    corrections.store_statements(source_df, mart)
    return lambda batch, *late_corrections: corrections.merge_corrections(
        make_df(spark, late_corrections, schemas.CORRECTIONS), mart, batch
    )


def read_correction_ids(mart):
    return to_multiset(mart.corrected_loans.read().select("loan_id", "correction_id"))


def test_merge_reports_change_counts_and_is_idempotent(mart, merge):
    september_files = list_parquet_files(
        f"{mart.corrected_loans.path}/snapshot_date={SEPTEMBER}"
    )
    late_corrections = [
        make_correction(1, 1, "upsert", loan_id="a"),
        make_correction(2, 1, "upsert", loan_id="new"),
        make_correction(3, 1, "delete", loan_id="c", snapshot_date=AUGUST),
        make_correction(4, 1, "delete", loan_id="unknown"),
        make_correction(5, 1, "hold", loan_id="b"),
        make_correction(6, 1, "delete", loan_id=None),
    ]
    assert merge("monday", *late_corrections) == {
        "inserted": 1,
        "replaced": 1,
        "deleted": 1,
    }
    assert merge("monday", *late_corrections) == {
        "inserted": 0,
        "replaced": 0,
        "deleted": 0,
    }
    assert read_correction_ids(mart) == to_multiset(
        [("a", 1), ("new", 2), ("b", None), ("d", None)]
    )
    quarantined_df = mart.rejected_corrections.read().select("correction_id", "reason")
    assert to_multiset(quarantined_df) == to_multiset(
        [(5, "unknown_kind"), (6, "null_key")]
    )
    assert september_files <= list_parquet_files(mart.corrected_loans.path)


def test_merge_does_not_read_unaffected_log_or_statement_partitions(mart, merge):
    merge("monday", make_correction(1, 1, "upsert", loan_id="c", snapshot_date=AUGUST))
    for table in (mart.correction_log, mart.corrected_loans):
        for path in list_parquet_files(table.path):
            if str(AUGUST) in str(path):
                path.write_bytes(b"made unreadable for the test")
    change_counts = merge("tuesday", make_correction(2, 1, "delete", loan_id="a"))
    assert change_counts == {"inserted": 0, "replaced": 0, "deleted": 1}


def test_merge_ignores_stale_corrections_in_later_batch(mart, merge):
    merge(
        "newer",
        make_correction(1, 9, "delete", loan_id="a"),
        make_correction(2, 9, "upsert", loan_id="b"),
    )
    merge(
        "older",
        make_correction(3, 1, "upsert", loan_id="a"),
        make_correction(4, 1, "delete", loan_id="b"),
    )
    assert read_correction_ids(mart) == to_multiset(
        [("b", 2), ("c", None), ("d", None)]
    )


def test_merge_recovers_from_crash_during_partition_swap(mart, merge, monkeypatch):
    def delete_partition_and_crash(table, *args, **kwargs):
        shutil.rmtree(Path(table.path, f"snapshot_date={JULY}"))
        raise SimulatedCrash

    correction = make_correction(1, 1, "upsert", loan_id="a")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "replace", delete_partition_and_crash)
        merge("monday", correction)
    merge("monday", correction)
    assert read_correction_ids(mart) == to_multiset(
        [("a", 1), ("b", None), ("c", None), ("d", None)]
    )


def test_csv_ingestion_is_idempotent_and_quarantines_rejected_lines(
    spark, mart, tmp_path
):
    valid_line = ",".join(map(str, make_statement().values()))
    (tmp_path / "north.csv").write_text(
        "\r\n".join([HEADER, valid_line, "", "too,short", valid_line])
    )
    for _ in range(2):
        exports.land_exports(read_lines(spark, str(tmp_path / "*.csv")), mart, "monday")
    assert to_multiset(exports.read_branch_loans(mart)) == to_multiset(
        [make_statement().values()] * 2
    )
    assert to_multiset(mart.rejected_lines.read()) == to_multiset(
        [("north.csv", "too,short", "monday")]
    )
    assert to_multiset(exports.export_report(mart)) == to_multiset(
        [("north.csv", 5, 2, 1, 2, 0)]
    )

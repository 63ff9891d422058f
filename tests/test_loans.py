"""Tests for days past due (DPD) and default labels against hand-calculated values."""

from datetime import date

import pytest

from creditmart import schemas
from creditmart.operators.labels import LabelDefinition, default_labels
from creditmart.operators.loans import silver_loans
from tests.odd_rows import JULY, NAN, make_statement
from tests.support import to_multiset, make_df

# name: ((snapshot_date, due_amt, overdue_amt), (installments_missed, first_missed_date, dpd, label))
CASES = {
    "just started": ((JULY, 0.0, 0.0), (0, None, 0, 0)),
    "up to date": ((JULY, 1000.0, 0.0), (0, None, 0, 0)),
    "on the threshold": ((JULY, 1000.0, 1000.0), (1, date(2023, 6, 1), 30, 1)),
    "february": ((date(2023, 3, 1), 1000.0, 1000.0), (1, date(2023, 2, 1), 28, 0)),
    "leap february": ((date(2024, 3, 1), 1000.0, 1000.0), (1, date(2024, 2, 1), 29, 0)),
    "part payment": ((JULY, 1000.0, 1500.0), (2, date(2023, 5, 1), 61, 1)),
    "overdue with nothing due": ((JULY, 0.0, 500.0), (0, None, None, 0)),
    "null overdue": ((JULY, 1000.0, None), (0, None, 0, 0)),
    "nan overdue": ((JULY, 1000.0, NAN), (0, None, 0, 0)),
    "overpaid": ((JULY, 1000.0, -1500.0), (-1, None, 0, 0)),
    "month end": ((date(2023, 3, 31), 1000.0, 1000.0), (1, date(2023, 2, 28), 31, 1)),
    "32-bit overshoot": ((JULY, 0.1, 0.3), (4, date(2023, 3, 1), 122, 1)),
    "count too large": ((JULY, 1.0, 2.0**40), (None, None, None, 0)),
    "date too early": ((JULY, 1.0, 2.0**30), (2**30, None, None, 0)),
    "amount too large": ((JULY, 1.0, 1e300), (None, None, None, 0)),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_delinquency_cases(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rows = [
        make_statement(name, snapshot_date, due_amt=due, overdue_amt=overdue)
        for name, ((snapshot_date, due, overdue), _) in CASES.items()
    ]
    silver_df = silver_loans(make_df(spark, rows, schemas.LOANS).repartition(2))
    labels = {row.loan_id: row.label for row in default_labels(silver_df).collect()}
    actual = {
        row.loan_id: (
            row.installments_missed,
            row.first_missed_date,
            row.dpd,
            labels[row.loan_id],
        )
        for row in silver_df.collect()
    }
    assert actual == {name: expected for name, (_, expected) in CASES.items()}


def test_numeric_nulls_become_zero_but_ids_and_dates_stay_null(spark):
    null_df = make_df(spark, [dict.fromkeys(schemas.LOANS.names)], schemas.LOANS)
    assert tuple(silver_loans(null_df).first()) == (
        None,
        None,
        None,
        *[0] * 7,
        None,
        0,
        0,
        None,
        0,
    )


def test_extra_columns_pass_through_and_missing_columns_raise(spark):
    loans_df = make_df(spark, [make_statement()], schemas.LOANS)
    assert (
        silver_loans(loans_df.selectExpr("*", "'north' AS branch")).first().branch
        == "north"
    )
    with pytest.raises(ValueError, match="due_amt"):
        silver_loans(loans_df.drop("due_amt"))


def test_each_definition_labels_only_its_month_on_book(spark):
    rows = [
        make_statement("a", overdue_amt=100.0),
        make_statement("b", installment_num=3, overdue_amt=200.0),
    ]
    definitions = [
        LabelDefinition(30, 6),
        LabelDefinition(60, 6),
        LabelDefinition(60, 3),
    ] * 2
    labels_df = default_labels(
        silver_loans(make_df(spark, rows, schemas.LOANS)), definitions
    )
    assert to_multiset(
        labels_df.select("loan_id", "label_def", "label")
    ) == to_multiset(
        [("a", "30dpd_6mob", 1), ("a", "60dpd_6mob", 0), ("b", "60dpd_3mob", 1)]
    )


def test_label_definition_requires_positive_dpd_threshold():
    with pytest.raises(ValueError):
        LabelDefinition(0, 6)

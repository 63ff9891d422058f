"""Tests for reports on a small synthetic loan portfolio, with hand-calculated expected results."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from creditmart import schemas
from creditmart.dates import add_months
from creditmart.operators import audits, customers, drift, point_in_time, portfolio
from creditmart.operators.loans import silver_loans
from creditmart.plans import portfolio as portfolio_plans
from creditmart.plans import steps
from creditmart.session import create_small_df
from creditmart.sources import raw
from tests.odd_rows import attributes, clicks, financials, make_statement
from tests.support import assert_same_rows, to_multiset, make_df

MARCH, APRIL, MAY, JUNE, JULY = (date(2023, month, 1) for month in range(3, 8))


def make_loan_statements(
    loan_id: str, start_date: date, arrears: list[int | None], **overrides
) -> list[dict]:
    """Build statements from overdue instalment counts, starting at month 1; None skips a month."""
    return [
        make_statement(
            loan_id,
            add_months(start_date, mob),
            loan_start_date=start_date,
            installment_num=mob,
            overdue_amt=100.0 * overdue_count,
            balance=1000.0 - 100 * mob,
        )
        | overrides
        for mob, overdue_count in enumerate(arrears, start=1)
        if overdue_count is not None
    ]


@pytest.fixture(scope="module", params=[1, 2], ids=["once", "repeated"])
def book(request, spark):
    """Build loans with these April-July days past due. Duplicate rows must not affect any report.

    good       0   0   0   0
    cured      0  30   0  30     same customer as 'good'
    sinking   31  61  92   -
    young      -   0   -   0     originated a month later, same customer as 'sinking'
    """
    rows = [
        *make_loan_statements("good", MARCH, [0, 0, 0, 0]),
        *make_loan_statements("cured", MARCH, [0, 1, 0, 1]),
        *make_loan_statements(
            "sinking", MARCH, [1, 2, 3], customer_id="C2", paid_amt=10.0
        ),
        *make_loan_statements("young", APRIL, [0, None, 0], customer_id="C2"),
    ]
    return silver_loans(make_df(spark, rows * request.param, schemas.LOANS))


def test_roll_rates(book):
    assert_same_rows(
        portfolio.roll_rates(book, JULY),
        [
            (APRIL, "current", "current", 1, 0.5),
            (APRIL, "current", "30-59", 1, 0.5),
            (APRIL, "30-59", "60-89", 1, 1.0),
            (MAY, "current", "current", 1, 0.5),
            (MAY, "current", "absent", 1, 0.5),
            (MAY, "30-59", "current", 1, 1.0),
            (MAY, "60-89", "90+", 1, 1.0),
            (JUNE, "current", "current", 1, 0.5),
            (JUNE, "current", "30-59", 1, 0.5),
            (JUNE, "90+", "absent", 1, 1.0),
        ],
    )


def test_delinquency_projection(book):
    # From 'current', 3/6 stay, 2/6 become delinquent and 1/6 exit. From '30-59', half cure.
    projection_df = portfolio.delinquency_projection(book, JULY)
    assert_same_rows(
        projection_df.filter("months_ahead < 2 AND expected_loans > 0"),
        [
            (0, "current", 2.0),
            (0, "30-59", 1.0),
            (1, "current", 1.5),
            (1, "30-59", 2 / 3),
            (1, "60-89", 0.5),
            (1, "absent", 1 / 3),
        ],
    )
    totals_df = projection_df.groupBy("months_ahead").agg(
        F.count("*"), F.sum("expected_loans")
    )
    assert_same_rows(totals_df, [(months_ahead, 7, 3.0) for months_ahead in range(13)])


def test_delinquency_spells(book):
    assert to_multiset(portfolio.delinquency_spells(book)) == to_multiset(
        [
            ("cured", MAY, MAY, 1, 30, True),
            ("cured", JULY, JULY, 1, 30, False),
            ("sinking", APRIL, JUNE, 3, 92, False),
        ]
    )


def test_vintage_curves(book):
    assert_same_rows(
        portfolio.vintage_curves(book),
        [
            (MARCH, 1, 3, 1, 1, 1 / 3, 1 / 3),
            (MARCH, 2, 3, 2, 2, 2 / 3, 2 / 3),
            (MARCH, 3, 3, 1, 2, 1 / 3, 2 / 3),
            (MARCH, 4, 2, 1, 1, 0.5, 0.5),
            (APRIL, 1, 1, 0, 0, 0.0, 0.0),
            (APRIL, 3, 1, 0, 0, 0.0, 0.0),
        ],
    )


def test_default_recoveries(book):
    assert_same_rows(
        portfolio.default_recoveries(book),
        [
            (APRIL, MAY, 1, 1, 900.0, 10.0, 10 / 900),
            (APRIL, JUNE, 2, 1, 900.0, 20.0, 20 / 900),
            (APRIL, JULY, 3, 1, 900.0, 20.0, 20 / 900),
            (MAY, JUNE, 1, 1, 800.0, 100.0, 0.125),
            (MAY, JULY, 2, 1, 800.0, 200.0, 0.25),
        ],
    )


def test_balance_at_risk(spark, book):
    scores = [
        ("C1", APRIL, 0.1),
        ("C1", APRIL, 0.25),
        ("C2", APRIL, 0.9),
        ("C2", JULY, 0.5),
    ]
    schema = "customer_id string, snapshot_date date, model_predictions double"
    assert_same_rows(
        portfolio.balance_at_risk(book, create_small_df(spark, scores, schema)),
        [
            (APRIL, 1, 1, 1800.0, 1800.0, 450.0, 0.25),
            (JUNE, 1, 0, 1400.0, 0.0, 0.0, None),
            (JULY, 1, 1, 700.0, 700.0, 350.0, 0.5),
        ],
    )


def test_repayment_history_features(spark, book):
    new_loan_df = silver_loans(
        make_df(spark, make_loan_statements("third", JUNE, [0]), schemas.LOANS)
    )
    assert to_multiset(
        point_in_time.repayment_history_features(book.union(new_loan_df))
    ) == to_multiset(
        [
            ("good", "C1", MARCH, 0, 0, None, None),
            ("cured", "C1", MARCH, 0, 0, None, None),
            ("third", "C1", JUNE, 2, 1, 30, MAY),
            ("sinking", "C2", MARCH, 0, 0, None, None),
            ("young", "C2", APRIL, 0, 0, None, None),
        ]
    )


def test_survival_curve_includes_early_defaults_and_skips_null_months(spark, tmp_path):
    rows = [
        *make_loan_statements("bad in 2022", date(2022, 10, 1), [1, 2, 3]),
        *make_loan_statements("bad in month 3", MARCH, [0, 0, 1]),
        make_statement("bad in month 3", JULY, installment_num=None, overdue_amt=200.0),
        *make_loan_statements("good", MARCH, [0, 0, 0]),
        *make_loan_statements("young", JUNE, [0]),
        make_statement("good", date(2023, 4, 30), installment_num=1, overdue_amt=100.0),
    ]
    make_df(spark, rows, schemas.LOANS).write.parquet(
        str(tmp_path / f"{raw.LOANS}.parquet")
    )
    assert_same_rows(
        portfolio_plans.default_survival_curve(spark, str(tmp_path)),
        [(1, 4, 1, 1 / 4, 1 / 4), (3, 2, 1, 1 / 2, 1 - 3 / 4 * 1 / 2)],
    )
    assert steps.days_past_due(spark, str(tmp_path)).count() == len(rows)


def test_loan_history_audit(spark):
    rows = [
        *make_loan_statements("tidy", MARCH, [0, 0, 0]),
        *make_loan_statements("gap", MARCH, [0, None, None, 0]),
        *make_loan_statements("twice", MARCH, [0, 0], paid_amt=7.0),
        *make_loan_statements("twice", MARCH, [0]),
        *make_loan_statements("unpaid", MARCH, [0, 0, 0], paid_amt=0.0),
        make_statement("tidy", date(2023, 5, 15)),
    ]
    assert to_multiset(
        audits.audit_loan_history(make_df(spark, rows, schemas.LOANS))
    ) == to_multiset(
        [
            ("gap", APRIL, JULY, 2, 0, 0),
            ("twice", APRIL, MAY, 0, 1, 0),
            ("unpaid", APRIL, JUNE, 0, 0, 2),
        ]
    )


def test_feature_information_value(spark):
    # The low, high and missing bins contain 4, 2 and 2 good loans, and 1, 2 and 1 bad loans.
    values_by_label = {0: [1, 1, 1, 1, 5, 5, None, None], 1: [1, 5, 5, None]}
    rows = [
        (label, value, 7)
        for label in values_by_label
        for value in values_by_label[label]
    ]
    source_df = create_small_df(spark, rows, "label int, x int, flat int")
    result_df = drift.information_value(source_df, ["x", "flat"])
    expected_iv = (1 / 4 - 1 / 2) * math.log(1 / 2) + (1 / 2 - 1 / 4) * math.log(2)
    assert_same_rows(result_df, [("x", 12, expected_iv), ("flat", 12, 0.0)])


def make_silver_profiles(spark, attribute_rows: list[dict], financial_rows: list[dict]):
    return (
        customers.silver_attributes(make_df(spark, attribute_rows, schemas.ATTRIBUTES)),
        customers.silver_financials(make_df(spark, financial_rows, schemas.FINANCIALS)),
    )


def test_application_time_features(spark):
    loan_rows = [make_statement("a", loan_start_date=APRIL)] * 2
    loan_rows.append(make_statement("unknown", customer_id=None, overdue_amt=100.0))
    click_rows = [
        clicks("C1", MARCH, 9),
        clicks("C1", APRIL, 1),
        clicks("C1", APRIL, 2),
    ]
    click_rows += [
        clicks("C1", APRIL, None),
        clicks("C1", MAY, 99),
        clicks(None, MARCH, 5),
    ]
    financial_row = financials(annual_income="50", snapshot_date=MARCH)
    attributes_df, financials_df = make_silver_profiles(
        spark, [attributes(snapshot_date=MAY)], [financial_row]
    )
    result_df = point_in_time.application_time_features(
        silver_loans(make_df(spark, loan_rows, schemas.LOANS)),
        make_df(spark, click_rows, schemas.CLICKSTREAM),
        financials_df,
        attributes_df,
    )
    output_cols = [
        "loan_id",
        "label",
        "clickstream_date",
        "fe_1",
        "financials_date",
        "annual_income",
    ]
    assert to_multiset(result_df.select(*output_cols, "age")) == {
        ("a", 0, APRIL, 1.5, MARCH, 50.0, None): 2,
        ("unknown", 1, None, None, None, None, None): 1,
    }


def test_profile_history(spark):
    ages = [(MARCH, "40"), (MARCH, "39"), (MAY, "40"), (JUNE, "41"), (JULY, "40")]
    attributes_df, financials_df = make_silver_profiles(
        spark,
        [
            attributes(None),
            *[
                attributes(age=age, snapshot_date=snapshot_date)
                for snapshot_date, age in ages
            ],
        ],
        [financials(annual_income="50", snapshot_date=APRIL)] * 2,
    )
    history_df = customers.profile_history(attributes_df, financials_df)
    assert to_multiset(
        history_df.select("valid_from", "valid_to", "age", "annual_income")
    ) == to_multiset(
        [
            (MARCH, APRIL, 40.0, None),
            (APRIL, JUNE, 40.0, 50.0),
            (JUNE, JULY, 41.0, 50.0),
            (JULY, None, 40.0, 50.0),
        ]
    )

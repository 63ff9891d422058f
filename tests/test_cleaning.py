"""Tests for parsing and cleaning dirty text. All corrupted values are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from creditmart import schemas
from creditmart.functions import text
from creditmart.operators import cleaning, customers, exports
from creditmart.session import create_small_df
from tests import odd_rows
from tests.odd_rows import NAN, attributes, financials
from tests.support import to_multiset, make_df


def check(spark, column_fn, cases: dict):
    df = create_small_df(spark, zip(cases), "raw string").repartition(2)
    assert dict(df.select("raw", column_fn(F.col("raw"))).collect()) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_parses_only_finite_decimals(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1,000",
        "1_",
        "1 0",
        "1e999",
        "1\n",
        ".",
    ]
    valid = {"23": 23.0, " -1.5e2 ": -150.0, "+.5": 0.5, "7.": 7.0, None: None}
    check(spark, text.to_number, valid | dict.fromkeys(invalid))


def test_integer_parsing_truncates_fractions_and_returns_null_on_overflow(spark):
    cases = {
        "10.0": 10,
        "-3.7": -3,
        "1e1": 10,
        "2147483647": 2**31 - 1,
        "2147483648": None,
    }
    check(spark, lambda col: text.parse(col, schemas.INT), cases)
    check(
        spark,
        lambda col: text.parse(col, schemas.LONG),
        {"9007199254740993": 2**53 + 1},
    )
    check(
        spark,
        lambda col: text.parse(col, DecimalType(6, 2)),
        {"300.30": Decimal("300.30")},
    )


def test_date_parsing_requires_valid_zero_padded_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2023-1-1",
        "01/07/2022",
        "2023-01",
        "2023-01-01T00",
        "0000-01-01",
    ]
    check(
        spark, text.to_day, {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )


def test_strips_exactly_one_trailing_underscore(spark):
    cases = {
        "23_": "23",
        "__10__": "__10_",
        "_": "",
        "a_\n": "a_\n",
        "é😀_": "é😀",
        None: None,
    }
    check(spark, text.without_suffix, cases)


def test_credit_history_age_requires_years_and_months(spark):
    invalid = ["1 Year and 2 Months", "5 Years", "2 years and 3 months", "NA"]
    check(
        spark,
        text.history_years,
        {"10 Years and 6 Months": 10.5} | dict.fromkeys(invalid),
    )


def test_completeness_and_range_filters_drop_nan(spark):
    df = create_small_df(spark, [(0.0,), (NAN,), (None,), (-1.0,)], "x double")
    assert to_multiset(cleaning.drop_incomplete(df)) == to_multiset([(0.0,), (-1.0,)])
    assert to_multiset(cleaning.drop_negative(df, ["x"])) == to_multiset([(0.0,)])
    assert to_multiset(cleaning.filter_in_range(df, "x", 0, 122)) == to_multiset(
        [(0.0,)]
    )


def test_financial_rules_apply_in_order(spark):
    rows = [
        financials("null first", type_of_loan=None, credit_mix="_"),
        financials("placeholder first", credit_mix="_", num_of_loan="-1"),
        financials("count first", num_of_loan="x", payment_of_min_amount="NM"),
        financials("stripped NM", payment_of_min_amount="NM_"),
        financials(
            "late placeholder_", payment_behaviour="!@9#%8_", annual_income="__7500__"
        ),
    ]
    raw_df = make_df(spark, rows, schemas.FINANCIALS)
    rejected_df = customers.filter_invalid_rows(
        raw_df, customers.financial_rules(raw_df)
    )
    assert dict(rejected_df.select("customer_id", "reason").collect()) == {
        "null first": "null_value",
        "placeholder first": "placeholder",
        "count first": "bad_count",
        "stripped NM": "min_amount_unknown",
    }
    (valid,) = customers.silver_financials(raw_df).collect()
    assert valid.customer_id == "late placeholder"
    assert (valid.payment_behaviour, valid.annual_income, valid[-1]) == (
        "!@9#%8",
        None,
        10.5,
    )


def test_attributes_require_only_valid_occupation_and_age(spark):
    rows = [attributes(age, age=age) for age in ("0", "122_", "-1", "123", None)]
    rows += [attributes("no job", occupation=None), attributes("no ssn", ssn=None)]
    silver_df = customers.silver_attributes(make_df(spark, rows, schemas.ATTRIBUTES))
    assert {row.customer_id: row.age for row in silver_df.collect()} == {
        "0": 0.0,
        "122": 122.0,
        "no ssn": 40.0,
    }


def test_csv_round_trip_preserves_fields(spark):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('a ,"\\é#', k=rng.randrange(4))) for _ in schemas.LOANS]
        for _ in range(300)
    ]
    lines = []
    for record in records:
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        lines.append(("f.csv", buffer.getvalue()))
    split_df = exports.split_lines(create_small_df(spark, lines, schemas.EXPORT_LINES))
    expected = [[field or None for field in record] for record in records]
    assert to_multiset(exports.select_accepted_rows(split_df)) == to_multiset(expected)


def test_rejects_lines_with_malformed_quotes_or_wrong_field_count(spark):
    lines_df = create_small_df(
        spark, [("f", line) for line in odd_rows.EDGE_CASE_LINES], schemas.EXPORT_LINES
    )
    status_by_line = dict(
        exports.parse_lines(lines_df).select("line_text", "status").collect()
    )
    assert [status_by_line[line] for line in odd_rows.EDGE_CASE_LINES] == [
        *["skipped"] * 2,
        "rejected",
        *["accepted"] * 5,
        *["rejected"] * 6,
        "accepted",
    ]

"""Build test inputs with edge cases and dirty data beyond those in the supplied datasets.

All IDs, names, SSNs and corrupted values in this module are synthetic.
"""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from creditmart import schemas
from creditmart.sources import raw

NAN = float("nan")
JULY = date(2023, 7, 1)
HEADER = ",".join(schemas.LOANS.names)


def make_statement(loan_id="L1", snapshot_date=JULY, **overrides) -> dict:
    """Build a loan statement that defaults to installment 6 with nothing overdue."""
    return {
        "loan_id": loan_id,
        "customer_id": "C1",
        "loan_start_date": date(2023, 1, 1),
        "tenure": 10,
        "installment_num": 6,
        "loan_amt": 1000.0,
        "due_amt": 100.0,
        "paid_amt": 100.0,
        "overdue_amt": 0.0,
        "balance": 400.0,
        "snapshot_date": snapshot_date,
    } | overrides


def make_correction(
    correction_id: int, day: int, kind: str | None, **overrides
) -> dict:
    """Build a correction received on the given day of January 2025."""
    received_at = datetime(2025, 1, day)
    metadata = {
        "correction_id": correction_id,
        "received_at": received_at,
        "change_kind": kind,
    }
    return metadata | make_statement(**overrides)


def clicks(customer_id="C1", snapshot_date=JULY, value=1, **overrides) -> dict:
    """Build a clickstream row with every feature set to `value` unless overridden."""
    features = dict.fromkeys(schemas.CLICKSTREAM_FEATURES, value)
    return (
        {"customer_id": customer_id, "snapshot_date": snapshot_date}
        | features
        | overrides
    )


def attributes(customer_id="C1", **overrides) -> dict:
    """Build a demographic profile with valid defaults and optional overrides."""
    return {
        "customer_id": customer_id,
        "full_name": "Test Person",
        "age": "40",
        "ssn": "000-00-0000",
        "occupation": "Clerk",
        "snapshot_date": date(2023, 1, 1),
    } | overrides


def financials(customer_id="C1", **overrides) -> dict:
    """Build a financial profile with valid defaults and optional overrides."""
    non_numeric_fields = {
        "customer_id": customer_id,
        "type_of_loan": "Car Loan, Other",
        "credit_mix": "Fair",
        "credit_history_age": "10 Years and 6 Months",
        "payment_of_min_amount": "Yes",
        "payment_behaviour": "Pays_on_time",
        "snapshot_date": date(2023, 1, 1),
    }
    return dict.fromkeys(schemas.FINANCIALS.names, "3") | non_numeric_fields | overrides


EDGE_CASE_STATEMENTS = [
    make_statement("february", date(2024, 3, 1), overdue_amt=100.0),
    make_statement("nothing due", due_amt=0.0, overdue_amt=50.0),
    make_statement("overshoot", due_amt=0.1, overdue_amt=0.3),
    make_statement("overflow", due_amt=1e-9, overdue_amt=5000.0),
    make_statement("overpaid", overdue_amt=-150.0, balance=-0.0),
    make_statement("not a number", due_amt=NAN, overdue_amt=NAN, balance=NAN),
    make_statement("twice", overdue_amt=300.0),
    make_statement("twice"),
    make_statement("", customer_id=""),
    make_statement("Ünï \U0001f600", customer_id="c1 "),
    make_statement(None, customer_id=None, overdue_amt=200.0),
    make_statement("undated", None),
    make_statement("mid-month", date(2023, 7, 15), overdue_amt=500.0),
    dict.fromkeys(schemas.LOANS.names),
]

EDGE_CASE_CORRECTIONS = [
    make_correction(1, 1, "upsert", loan_id="twice"),
    make_correction(2, 3, "upsert", loan_id="overshoot", balance=NAN),
    make_correction(3, 3, "delete", loan_id="overshoot"),
    make_correction(4, 2, "upsert", loan_id="overshoot", overdue_amt=900.0),
    make_correction(5, 1, "upsert", loan_id="brand new", overdue_amt=900.0),
    make_correction(5, 1, "upsert", loan_id="brand new", overdue_amt=900.0),
    make_correction(6, 9, "UPSERT", loan_id="overpaid"),
    make_correction(7, 9, None, loan_id="overpaid"),
    make_correction(8, 9, "delete", loan_id=None),
    make_correction(9, 9, "delete", loan_id="undated", snapshot_date=None),
    make_correction(
        10, 9, "delete", loan_id="mid-month", snapshot_date=date(2023, 7, 15)
    ),
    make_correction(11, 9, "delete", loan_id="never there"),
]

EDGE_CASE_CLICKSTREAM = [
    clicks(),
    clicks(value=2),
    clicks(snapshot_date=date(2023, 1, 1), value=5, fe_3=None),
    clicks(snapshot_date=date(2023, 1, 1), value=8),
    clicks("", value=7),
    clicks(None),
    clicks("blank", value=None),
    clicks("undated", None),
    clicks("extreme", fe_1=2**31 - 1, fe_2=-(2**31)),
    clicks("extreme", date(2024, 8, 1), fe_1=-(2**31), fe_2=-(2**31)),
]

EDGE_CASE_ATTRIBUTES = [
    attributes(),
    attributes("C1_", age=" 4e1 _", occupation="Clerk__", full_name='A, "B"\nC'),
    attributes("C1", full_name=None, ssn=""),
    attributes(None),
    *[
        attributes(f"age {age}", age=age)
        for age in ("0", "122", "122.5", "-0.5", "NaN", "4d", "")
    ],
    *[attributes("job", occupation=job) for job in (None, "_______", "________", "_")],
]

EDGE_CASE_FINANCIALS = [
    financials(),
    financials(
        "C1_", annual_income="__7500__", monthly_balance="1e999", credit_mix="__"
    ),
    financials("spaces", outstanding_debt=" 1.5E2 ", num_credit_card="3,399.38"),
    *[
        financials("count", num_of_loan=n)
        for n in ("-1", "-0.5", "NaN", "2__", "2_", "Infinity")
    ],
    *[
        financials("minimum", payment_of_min_amount=text)
        for text in ("NM", "NM_", "NM__", "nm")
    ],
    *[
        financials("habit", payment_behaviour=text)
        for text in ("!@9#%8", "!@9#%8_", None)
    ],
    *[
        financials("history", credit_history_age=text)
        for text in (
            "1 Year and 2 Months",
            "5 Years",
            "3 Months, 7\tYears",
            "2 years and 1 months",
        )
    ],
]

EDGE_CASE_LINES = [
    HEADER,
    "",
    " ",
    ",".join(f'"{name}"' for name in schemas.LOANS.names),
    ",,,,,,,,,,",
    '"","","","","","","","","","",""',
    '"a,""b""", c , 2023-01-01 ,10.9,-1e1,+5, 1.5E2 ,n/a,150.00_,"7,200.00",2023-07-01',
    "a,b,2023-1-1,3000000000,1e999,1e999,NaN,1d,0x10,1 0,2024-02-30",
    'a"b,c,2023-01-01,10,6,1,1,1,1,1,2023-07-01',
    '"a"b,c,2023-01-01,10,6,1,1,1,1,1,2023-07-01',
    ' "a",c,2023-01-01,10,6,1,1,1,1,1,2023-07-01',
    '"a,c,2023-01-01,10,6,1,1,1,1,1,2023-07-01',
    "a,c,2023-01-01,10,6,1,1,1,1,2023-07-01",
    "a,c,2023-01-01,10,6,1,1,1,1,1,2023-07-01,",
    '"' + 'long ""note"", ' * 5000 + '",c,2023-01-01,10,6,1,1,1,1,1,2023-07-01',
]

_EDGE_CASES_BY_SOURCE = {
    raw.LOANS: EDGE_CASE_STATEMENTS,
    raw.CORRECTIONS: EDGE_CASE_CORRECTIONS,
    raw.CLICKSTREAM: EDGE_CASE_CLICKSTREAM,
    raw.ATTRIBUTES: EDGE_CASE_ATTRIBUTES,
    raw.FINANCIALS: EDGE_CASE_FINANCIALS,
    raw.EXPORT_LINES: [
        {
            "line_id": -line_no,
            "file_name": "odd.csv",
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(EDGE_CASE_LINES, start=1)
    ],
    raw.MODEL_BANK: [],
}


def _make_noisy_copies(rows: list[dict], rng: random.Random) -> list[dict]:
    """Sample rows to create duplicates, rows with one field nulled, and skew on a hot key."""
    duplicates = rng.sample(rows, len(rows) // 10)
    with_nulls = [
        row | {rng.choice(list(row)): None} for row in rng.sample(rows, len(duplicates))
    ]
    skewed = [
        row | {"customer_id": "hot"} for row in rng.sample(rows, len(rows) * 6 // 10)
    ]
    return [*duplicates, *with_nulls, *skewed]


def write_messy_inputs(source_dir: Path, target_dir: Path) -> None:
    """Copy all raw inputs, mixing in edge cases, duplicates, nulls and key skew."""
    rng = random.Random(7)
    for name, edge_cases in _EDGE_CASES_BY_SOURCE.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name in (raw.LOANS, raw.CLICKSTREAM, raw.ATTRIBUTES, raw.FINANCIALS):
            rows += _make_noisy_copies(rows, rng)
        rows += edge_cases
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )

from datetime import date, datetime

import pytest

from creditmart.dates import add_months, as_date, month_starts


@pytest.mark.parametrize(
    "value", ["2023-02-30", "2023-1-1", "20230101", "", None, datetime(2023, 1, 1, 12)]
)
def test_as_date_rejects_invalid_dates(value):
    with pytest.raises(ValueError):
        as_date(value)


def test_add_months_clamps_to_month_end():
    assert add_months(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert add_months(date(2024, 11, 30), 3) == date(2025, 2, 28)


def test_month_starts_truncates_start_and_includes_end():
    assert month_starts("2023-11-15", "2024-01-01") == [
        date(2023, 11, 1),
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    assert month_starts("2023-11-15", "2023-11-02") == [date(2023, 11, 1)]


def test_month_starts_is_empty_for_reversed_range():
    assert month_starts("2023-03-01", "2023-02-28") == []

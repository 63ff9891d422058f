"""Date parsing and arithmetic for job parameters."""

import calendar
import re
from collections.abc import Iterable
from datetime import date, datetime

DateLike = date | str


def as_date(value: DateLike) -> date:
    """Convert ``value`` to a date. Strings must be valid dates in ``YYYY-MM-DD`` format."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
        try:
            return date.fromisoformat(value)
        except ValueError as error:
            raise ValueError(f"{value!r} is not a real day: {error}") from None
    raise ValueError(f"{value!r} is not a date written YYYY-MM-DD")


def as_dates(values: Iterable[DateLike]) -> list[date]:
    """Convert ``values`` to a sorted list of distinct dates."""
    return sorted({as_date(value) for value in values})


def add_months(start: date, months: int) -> date:
    """Add calendar months to ``start``, clamping to the last day of the resulting month."""
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return date(
        year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
    )


def month_starts(start: DateLike, end: DateLike) -> list[date]:
    """List the firsts of month from the month of ``start`` up to and including ``end``."""
    start_month = as_date(start).replace(day=1)
    end_date = as_date(end)
    num_months = (
        (end_date.year - start_month.year) * 12 + end_date.month - start_month.month + 1
    )
    return [add_months(start_month, offset) for offset in range(num_months)]

"""Expense date parsing and month keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, year-month or year-month-day (month and day of one or two digits),
# optionally followed by a space or 'T' and any text, which is dropped.
DATE_PATTERN = r"(?s)^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?([ T].*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str) -> Column:
    """Calendar date of an expense-date text; null for impossible dates
    ('2024-02-30') and for every other form ('1/15/2024', '15.01.2024').

    One regular-expression check admits the form; the date part (the text
    before the first space or 'T') then goes through Spark's date cast,
    which fills a missing month or day with 1 and rejects impossible dates.
    """
    t = _col(text)
    date_part = F.substring_index(F.substring_index(t, " ", 1), "T", 1)
    return F.when(t.rlike(DATE_PATTERN), date_part.try_cast("date"))


def month_key(date: Column | str) -> Column:
    """The month of a date as 'yyyy-MM'; null for a null date."""
    return F.date_format(_col(date), "yyyy-MM")

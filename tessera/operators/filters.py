"""Row filters written so that Catalyst can push them into the scan.

Year and date filters compare the bare column with literal bounds instead of
wrapping it in ``year()``: a range predicate on the stored column reaches the
Parquet reader as a pushed filter and lets it skip row groups by their
statistics, while ``year(col) = 2021`` would have to read every row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _bound(value: dt.date, timestamp: bool) -> Column:
    # A timestamp without zone is compared with midnight in no zone either, so
    # the session's time zone makes no difference.
    return F.lit(value).cast("timestamp_ntz") if timestamp else F.lit(value)


def in_years(col: str | Column, years: Iterable[int], timestamp: bool = False) -> Column:
    """True when the date (or timestamp without zone) falls in one of ``years``."""
    c = F.col(col) if isinstance(col, str) else col
    ranges = [
        (c >= _bound(dt.date(y, 1, 1), timestamp)) & (c < _bound(dt.date(y + 1, 1, 1), timestamp))
        for y in sorted(set(years))
    ]
    return reduce(lambda a, b: a | b, ranges)


def from_year(col: str | Column, year: int, timestamp: bool = False) -> Column:
    """True from the first instant of ``year`` on."""
    c = F.col(col) if isinstance(col, str) else col
    return c >= _bound(dt.date(year, 1, 1), timestamp)


def date_between(
    col: str | Column, start: dt.date | str, end: dt.date | str, timestamp: bool = False
) -> Column:
    """True when the calendar date of ``col`` lies in [start, end], any time of the end day."""
    c = F.col(col) if isinstance(col, str) else col
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    return (c >= _bound(start_d, timestamp)) & (c < _bound(end_d + dt.timedelta(days=1), timestamp))


def contains_text(col: str | Column, text: str) -> Column:
    """Literal substring match ignoring case; ``.`` and other characters are not patterns."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).contains(text.lower())

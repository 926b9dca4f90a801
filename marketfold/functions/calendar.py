"""Driver-side date arithmetic for job parameters (interval ends, lookback bounds).

These run once per job to produce literals, so filters on dates and on the ``month`` partition
column reach the Parquet scan as constants and prune partitions.
"""

from __future__ import annotations

import calendar
import datetime as dt


def parse_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift with the day clamped to the end of the target month."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def lookback_bounds(interval_end, months: int = 13, align_start: bool = False) -> tuple[dt.date, dt.date]:
    """The model's inclusive date range for an interval end E: (end - 13 months, E - 1 day).

    The start keeps the end's day of month (clamped), so the first month is a stub of a few days;
    when that stub has no trading day no symbol reaches 14 monthly rows. ``align_start`` moves the
    start to the first of its month instead.
    """
    end = parse_date(interval_end) - dt.timedelta(days=1)
    start = add_months(end, -months)
    return (start.replace(day=1) if align_start else start), end


def month_starts(first, last) -> list[dt.date]:
    """First days of every month from ``first`` to ``last`` inclusive."""
    cur, stop = parse_date(first).replace(day=1), parse_date(last)
    out = []
    while cur <= stop:
        out.append(cur)
        cur = add_months(cur, 1)
    return out

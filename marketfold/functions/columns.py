"""Column expressions. All are built-in Spark expressions, so they stay inside whole-stage codegen.

None of them depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN means missing: turn it into NULL so comparisons and aggregates skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def bar_date(t) -> Column:
    """The bar date as written: the first 10 characters of the bar time text, read as yyyy-MM-dd.

    No time-zone shift is applied, so '2024-07-01 23:00:00-05:00' gives 2024-07-01. Text whose first
    10 characters are not a valid date gives NULL.
    """
    head = F.substring(_col(t), 1, 10)
    # A cast also reads shorter forms such as 2024-7-1, which are not written back alike.
    day = head.try_cast("date")
    return F.when(day.cast("string") == head, day)


def attributes_text(attrs) -> Column:
    """Render an attribute list as stored text: ['a', 'b'], or [] for an empty list."""
    quoted = F.transform(_col(attrs), lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def month_key(d) -> Column:
    """yyyy-MM text of a date; the partition column of the stored bar table."""
    return F.date_format(_col(d), "yyyy-MM")


def run_seq(fetched_at="fetched_at", job="job", run_id="run_id") -> Column:
    """Total order of landed runs: fetch time, then job, then run id."""
    return F.struct(_col(fetched_at).alias("fetched_at"), _col(job).alias("job"),
                    _col(run_id).alias("run_id"))


def null_safe_differs(a, b) -> Column:
    """True when two values differ, NULL counting as equal to NULL."""
    return ~(_col(a).eqNullSafe(_col(b)))


def ny_trade_day(ts) -> Column:
    """Calendar date of an instant in New York local time.

    US daylight time: UTC-4 from 07:00 UTC on the second Sunday of March to 06:00 UTC on the first
    Sunday of November, otherwise UTC-5. Computed on epoch microseconds, so the session time zone
    plays no part.
    """
    us = F.unix_micros(_col(ts))
    utc_day = F.date_from_unix_date(F.floor(us / F.lit(_DAY_US)).cast("int"))
    year = F.year(utc_day)
    dst_start = F.date_add(F.next_day(F.date_sub(F.make_date(year, F.lit(3), F.lit(1)), 1), "Sun"), 7)
    dst_end = F.next_day(F.date_sub(F.make_date(year, F.lit(11), F.lit(1)), 1), "Sun")
    start_us = F.unix_date(dst_start).cast("long") * _DAY_US + 7 * _HOUR_US
    end_us = F.unix_date(dst_end).cast("long") * _DAY_US + 6 * _HOUR_US
    offset = F.when((us >= start_us) & (us < end_us), F.lit(-4 * _HOUR_US)).otherwise(F.lit(-5 * _HOUR_US))
    return F.date_from_unix_date(F.floor((us + offset) / F.lit(_DAY_US)).cast("int"))


def round_cents(x) -> Column:
    """Round a double to cents by its exact binary value, exact halves to the even cent.

    Spark's ``round`` and ``bround`` go through a decimal of the printed value, which differs for
    amounts such as 2.675 (stored as 2.67499...). ``format_number`` formats the exact binary value
    with half-even rounding, so it matches rounding the double itself.
    """
    return F.call_function("format_number", _col(x), F.lit("0.00")).cast("double")


def decimal_text(txt) -> Column:
    """Read decimal text ('10234.5600', '-12.5') as a double; empty or unreadable text gives NULL."""
    trimmed = F.trim(_col(txt))
    return F.when(trimmed != "", trimmed.try_cast("decimal(38,12)")).cast("double")

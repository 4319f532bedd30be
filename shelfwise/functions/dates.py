"""Calendar ages, as the library database computes them.

A report date is taken as its midnight. The age of a time ``ts`` on the
report date is calendar arithmetic, not elapsed time: whole months are
counted field by field and a negative day remainder borrows the length of
``ts``'s month. With m months and r days (r may be fractional):

* the copy-activity rule compares ``30*m + r`` with its day limit,
* the hold-age rule takes ``365.25*(m div 12) + 30*(m mod 12) + r`` days.

All arithmetic is done on exact microsecond counts (``bigint``), so day
boundaries such as 89.5 days are decided exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_DAY = 86_400_000_000
US_PER_30_DAY_MONTH = 30 * US_PER_DAY
US_PER_YEAR = 31_557_600_000_000  # 365.25 days


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, independent of any time zone.

    Built from ISO text: a Python datetime literal would become a zoned
    timestamp and shift with the session or process time zone.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_timestamp(as_of: dt.date) -> Column:
    """Midnight of the report date as a ``timestamp_ntz`` literal."""
    return ntz_literal(dt.datetime(as_of.year, as_of.month, as_of.day))


def _micros_of_day(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", ts.cast("date").cast("timestamp_ntz"), ts)


def _months_and_micros(later: Column, earlier: Column) -> tuple[Column, Column]:
    """(m, r) of the calendar age of ``earlier`` at ``later``, for later >= earlier.

    r is in microseconds.
    """
    m = (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
    r = ((F.dayofmonth(later) - F.dayofmonth(earlier)).cast("long") * US_PER_DAY
         + _micros_of_day(later) - _micros_of_day(earlier))
    borrow = r < 0
    m = F.when(borrow, m - 1).otherwise(m).cast("long")
    r = F.when(borrow, r + F.dayofmonth(F.last_day(earlier)).cast("long") * US_PER_DAY
               ).otherwise(r)
    return m, r


def _signed(later: Column, earlier: Column, combine) -> Column:
    """Apply ``combine(m, r)`` to the age, negated when ``earlier`` is after ``later``."""
    fwd = combine(*_months_and_micros(later, earlier))
    back = combine(*_months_and_micros(earlier, later))
    return F.when(earlier <= later, fwd).otherwise(-back)


def compare_age_micros(ts: Column, as_of: dt.date) -> Column:
    """Calendar age with 30-day months, in microseconds (negative for the future)."""
    return _signed(as_of_timestamp(as_of), ts,
                   lambda m, r: m * US_PER_30_DAY_MONTH + r)


def calendar_age_days(ts: Column, as_of: dt.date) -> Column:
    """Calendar age with 30-day months, as fractional days."""
    return compare_age_micros(ts, as_of) / F.lit(float(US_PER_DAY))


def younger_than(ts: Column, as_of: dt.date, days: int) -> Column:
    """True when the calendar age of ``ts`` is under ``days``; NULL when ts is NULL."""
    return compare_age_micros(ts, as_of) < F.lit(days * US_PER_DAY)


def wanted_from(placed: Column, delay_days: Column) -> Column:
    """When the patron wants the hold: placement plus the delay (NULL delay = 0)."""
    return F.timestamp_add("DAY", F.coalesce(delay_days, F.lit(0)), placed)


def epoch_age_micros(ts: Column, as_of: dt.date) -> Column:
    """Age in microseconds with 365.25-day years and 30-day months."""
    return _signed(as_of_timestamp(as_of), ts,
                   lambda m, r: F.floor(m / 12) * US_PER_YEAR
                   + F.pmod(m, F.lit(12)) * US_PER_30_DAY_MONTH + r)


def _rounded_age_days(later: Column, earlier: Column) -> Column:
    """Age in whole days, halves up, for later >= earlier."""
    m, r = _months_and_micros(later, earlier)
    micros = F.floor(m / 12) * US_PER_YEAR + F.pmod(m, F.lit(12)) * US_PER_30_DAY_MONTH + r
    return F.floor((micros + US_PER_DAY // 2) / US_PER_DAY)


def hold_age_days(wanted: Column, as_of: dt.date) -> Column:
    """Hold age in whole days, rounded half up; the negative of the rounded
    reverse age for a hold wanted after the report date."""
    now = as_of_timestamp(as_of)
    return F.when(wanted <= now, _rounded_age_days(now, wanted)).otherwise(
        -_rounded_age_days(wanted, now)).cast("int")


def aged_from(wanted: Column, days: int) -> Column:
    """The first report date on which ``hold_age_days`` reaches ``days``, for a positive number of days.

    After m whole months a hold still lacks some days or none. Only the last few
    m can be decisive, and for each the midnight that supplies what is missing
    follows from the day and time of ``wanted``. Months run across two calendar
    months: up to the end of one, then, with days borrowed, in the next.
    """
    start = F.trunc(wanted.cast("date"), "month")
    into = F.dayofmonth(wanted).cast("long") * US_PER_DAY + _micros_of_day(wanted)
    borrowed = F.dayofmonth(F.last_day(wanted)).cast("long") * US_PER_DAY
    found, months, lacking = [], 0, days * US_PER_DAY - US_PER_DAY // 2
    while lacking > 0:
        lacking = max(0, days * US_PER_DAY - US_PER_DAY // 2
                      - months // 12 * US_PER_YEAR - months % 12 * US_PER_30_DAY_MONTH)
        if lacking < 31 * US_PER_DAY:
            this, following = F.add_months(start, months), F.add_months(start, months + 1)
            day = F.ceil((into + lacking) / US_PER_DAY)
            found.append(F.when(day <= F.dayofmonth(F.last_day(this)), F.date_add(this, (day - 1).cast("int"))))
            day = F.greatest(F.ceil((into + lacking - borrowed) / US_PER_DAY), F.lit(1))
            found.append(F.when((day * US_PER_DAY < into) & (day <= F.dayofmonth(F.last_day(following))),
                                F.date_add(following, (day - 1).cast("int"))))
        months += 1
    return F.least(*found)

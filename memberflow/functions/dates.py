"""Month arithmetic in the two flavours the jobs need, as Python values and as Column expressions.

*Overflow* shifting keeps the day of month and lets surplus days spill into the next month, so one
month after 2013-03-31 is 2013-05-01.  *Clamped* shifting is SQL interval arithmetic: one month after
2013-01-31 is 2013-02-28.  Postal and newsletter windows use overflow, e-mail windows use clamping.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_overflow(d: dt.date, months: int) -> dt.date:
    years, month0 = divmod(d.month - 1 + months, 12)
    first = dt.date(d.year + years, month0 + 1, 1)
    return first + dt.timedelta(days=d.day - 1)


def shift_clamped(d: dt.date, months: int) -> dt.date:
    years, month0 = divmod(d.month - 1 + months, 12)
    year, month = d.year + years, month0 + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def shift_overflow_col(c: Column, months: int) -> Column:
    """Overflow month shift of a date column."""
    return F.date_add(F.add_months(F.trunc(c, "MM"), months), F.dayofmonth(c) - 1)


def shift_clamped_col(c: Column, months: int) -> Column:
    """Clamped month shift of a date column."""
    return F.add_months(c, months)


def print_date(c: Column) -> Column:
    """Month/day/year text of a date or timestamp, time dropped."""
    return F.date_format(c, "MM/dd/yyyy")


def wall_clock(ts: dt.datetime) -> Column:
    """``ts`` as a timestamp without zone, whatever zone the machine that plans the job is in."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)

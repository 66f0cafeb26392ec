"""Month/day/year date text.

Valid text, after trimming white space, is a 1 or 2 digit month, a 1 or 2 digit day and a
4 digit year separated by ``/`` and forming a real calendar date (leap years honoured).
Anything else - ISO dates, two-digit years, other separators, month 13, February 30, empty
text - gives null rather than failing, so callers can quarantine it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankforge.functions.numeric import trim_space

MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def utc_date(moment: Column) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(moment) / (24 * 3600 * 1_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def parse_mdy(text: Column) -> Column:
    """The date written in ``text`` as month/day/year, or null when it is not one."""
    trimmed = trim_space(text)
    matches = trimmed.rlike(MDY_PATTERN)

    def part(i):
        return F.when(matches, F.regexp_extract(trimmed, MDY_PATTERN, i).cast("int"))

    month, day, year = part(1), part(2), part(3)
    month_ok = matches & month.between(1, 12)
    first = F.when(month_ok, F.make_date(year, month, F.lit(1)))
    day_ok = month_ok & (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    return F.when(day_ok, F.make_date(year, month, day))

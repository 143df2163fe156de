"""Dates and season labels.

Match files write dates day first (``14/08/93``, ``1/9/18``, ``11-08-2018``) while a
requested cutoff is written month first (``06/25/2021``).  Two-digit years follow
the usual pivot: 69 to 99 are 1969 to 1999 and 00 to 68 are 2000 to 2068.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years at or above this value belong to the 1900s, the rest to the 2000s.
CENTURY_PIVOT = 69

_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$"
_SEASON_LABEL = re.compile(r"^([0-9]{4})/([0-9]{2})$")
_CUTOFF_TEXT = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$")


def full_year(two_or_four_digits: Column) -> Column:
    """Widen a two-digit year by the century pivot; four digits pass through."""
    y = two_or_four_digits.try_cast("int")
    return (
        F.when(F.length(two_or_four_digits) == 4, y)
        .when(y >= CENTURY_PIVOT, y + 1900)
        .otherwise(y + 2000)
    )


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def day_first_date(text: str | Column) -> Column:
    """Parse day-first date text into a date; anything unreadable becomes null.

    Leading and trailing spaces are ignored and ``-`` counts as ``/``.  The text must
    be day/month/year with a one- or two-digit day and month and a two- or four-digit
    year.  Dates that do not exist (``31/02/2019``, ``00/00/00``) give null.

    One shape check and one split per value; the calendar check is arithmetic, so
    ``make_date`` only ever sees real dates.
    """
    t = F.regexp_replace(F.trim(F.col(text) if isinstance(text, str) else text), "-", "/")
    parts = F.split(t, "/")
    day = F.try_element_at(parts, F.lit(1)).try_cast("int")
    month = F.try_element_at(parts, F.lit(2)).try_cast("int")
    year = full_year(F.try_element_at(parts, F.lit(3)))
    real = (
        t.rlike(_DAY_FIRST)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= _days_in_month(year, month))
    )
    return F.when(real, F.make_date(year, month, day))


def parse_cutoff(value: _dt.date | str) -> _dt.date:
    """A cutoff date: a ``datetime.date`` or month-first ``MM/DD/YYYY`` text.

    Raises ``ValueError`` for anything else, including dates that do not exist.
    """
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if isinstance(value, str):
        m = _CUTOFF_TEXT.fullmatch(value)
        if m:
            month, day, year = (int(g) for g in m.groups())
            try:
                return _dt.date(year, month, day)
            except ValueError as exc:
                raise ValueError(f"cutoff {value!r} is not a real date") from exc
    raise ValueError(f"cutoff must be a date or 'MM/DD/YYYY' text, not {value!r}")


def check_season_label(season: str) -> str:
    """Validate a season label ``YYYY/YY`` naming two consecutive years."""
    m = _SEASON_LABEL.fullmatch(season) if isinstance(season, str) else None
    if not m or (int(m.group(1)) + 1) % 100 != int(m.group(2)):
        raise ValueError(f"season must look like '2018/19' with consecutive years, not {season!r}")
    return season


def season_code(season: str | Column) -> Column:
    """Path code of a season label: ``2018/19`` gives ``1819``."""
    s = F.col(season) if isinstance(season, str) else season
    return F.concat(F.substring(s, 3, 2), F.substring(s, 6, 2))


def season_label_from_code(code: str | Column) -> Column:
    """Season label of a four-digit path code: ``9900`` gives ``1999/00``.

    The first two digits are a year by the century pivot; the label repeats the last
    two digits as written.  Codes that are not four digits give null.
    """
    c = F.col(code) if isinstance(code, str) else code
    year = full_year(F.substring(c, 1, 2))
    return F.when(
        c.rlike("^[0-9]{4}$"),
        F.concat(F.format_string("%04d", year), F.lit("/"), F.substring(c, 3, 2)),
    )

"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight_after(date: Column | str, days: int) -> Column:
    """The instant of midnight UTC at the start of ``date + days``."""
    day_number = F.unix_date(_col(date)) + F.lit(days)
    return F.timestamp_micros(day_number.cast("long") * F.lit(_MICROS_PER_DAY))


def month_start(date: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(date), "month")


def days_since(date: Column | str, as_of: _dt.date | Column | None = None) -> Column:
    """Calendar days from ``date`` to ``as_of`` (today when omitted); negative if later."""
    if as_of is None:
        end = F.current_date()
    elif isinstance(as_of, Column):
        end = as_of
    else:
        end = F.lit(as_of)
    return F.datediff(end, _col(date))


def iso_week(date: Column | str) -> Column:
    """ISO-8601 week number: weeks start Monday, week 1 holds the first Thursday."""
    return F.weekofyear(_col(date))

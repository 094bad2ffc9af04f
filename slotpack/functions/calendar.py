"""Calendar expressions behind the reverse day index.

Slot 0 is the last day of the month and the 1st sits in slot (days - 1),
so a packed row always has 31 slots and the slots past the 1st of a short
month are padding.  All helpers return built-in Column expressions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_date(ts: Column | str, utc: bool = False) -> Column:
    """Calendar date of a timestamp.

    A wall-clock (``timestamp_ntz``) value gives its own date.  With
    ``utc=True`` the date is the UTC date of an instant, computed from its
    microseconds since the epoch so the session time zone plays no part.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    if not utc:
        return F.to_date(ts)
    day = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(day)


def month_start(date: Column | str) -> Column:
    """The 1st of the date's month, as a date."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "MM")


def reverse_day_index(date: Column | str) -> Column:
    """Days from the date to its month's last day: 0 for the last day."""
    date = F.col(date) if isinstance(date, str) else date
    return F.datediff(F.last_day(date), date)


def slot_date(month: Column | str, slot: Column | str) -> Column:
    """The date a slot of a month stands for (last day minus slot).

    Padding slots decode into the previous month.
    """
    month = F.col(month) if isinstance(month, str) else month
    slot = F.col(slot) if isinstance(slot, str) else slot
    return F.date_sub(F.last_day(month), slot.cast("int"))


def days_in_month(month: Column | str) -> Column:
    """Number of real days of the month (28 to 31)."""
    return F.dayofmonth(F.last_day(F.col(month) if isinstance(month, str) else month))


def is_padding(month: Column | str, slot: Column | str) -> Column:
    """True where a slot falls before the month's 1st."""
    slot = F.col(slot) if isinstance(slot, str) else slot
    return slot >= days_in_month(month)

"""Calendar periods anchored on the snapshot date.

Bounds are computed once on the Spark driver and enter plans as literals, so
Catalyst folds them and the Parquet scan receives them as pushed filters.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def shift_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps to the month's last day (Mar 31 - 1 = Feb 28/29)."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def ts_lit(value: dt.date | dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; zone-free, like the campaign timestamps."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


@dataclass(frozen=True)
class Periods:
    """Current period ``[as_of - m months, as_of)`` and the ``m`` months before.

    ``months=None`` means all time: every row is current.
    The earlier bound is taken from ``as_of`` in one step (``as_of - 2m``), so
    March 31 minus two months is January 31.
    """

    as_of: dt.date
    months: int | None

    @classmethod
    def of(cls, as_of, months: int | None) -> "Periods":
        return cls(as_date(as_of), months if months else None)

    @property
    def all_time(self) -> bool:
        return self.months is None

    @property
    def current_start(self) -> dt.date:
        return shift_months(self.as_of, -self.months)

    @property
    def previous_start(self) -> dt.date:
        return shift_months(self.as_of, -2 * self.months)

    def sql(self, which: str, col: str = "deadline_at") -> str:
        """SQL text of ``current``, ``previous`` or ``either`` on column ``col``."""
        def between(lo, hi):
            return (f"({col} >= TIMESTAMP_NTZ '{lo.isoformat()} 00:00:00' AND "
                    f"{col} < TIMESTAMP_NTZ '{hi.isoformat()} 00:00:00')")
        if self.all_time:
            return "TRUE" if which != "previous" else "FALSE"
        if which == "current":
            return between(self.current_start, self.as_of)
        if which == "previous":
            return between(self.previous_start, self.current_start)
        return between(self.previous_start, self.as_of)

    def is_current(self, col: str | Column = "deadline_at") -> Column:
        c = F.col(col) if isinstance(col, str) else col
        if self.all_time:
            return F.lit(True)
        return (c >= ts_lit(self.current_start)) & (c < ts_lit(self.as_of))

    def is_previous(self, col: str | Column = "deadline_at") -> Column:
        c = F.col(col) if isinstance(col, str) else col
        if self.all_time:
            return F.lit(False)
        return (c >= ts_lit(self.previous_start)) & (c < ts_lit(self.current_start))

    def in_either(self, col: str | Column = "deadline_at") -> Column:
        c = F.col(col) if isinstance(col, str) else col
        if self.all_time:
            return F.lit(True)
        return (c >= ts_lit(self.previous_start)) & (c < ts_lit(self.as_of))


def launched_window(as_of, months: int | None, col: str = "launched_at") -> Column:
    """Explore's start-date window: from midnight of ``as_of - months`` through
    the end of the ``as_of`` day. ``None`` (all time) applies no filter."""
    if not months:
        return F.lit(True)
    day = as_date(as_of)
    return ((F.col(col) >= ts_lit(shift_months(day, -months)))
            & (F.col(col) < ts_lit(day + dt.timedelta(days=1))))


def started_or_ended_window(as_of, months: int) -> Column:
    """Start OR deadline inside ``[as_of - months, as_of)``; not interval overlap."""
    p = Periods.of(as_of, months)
    return p.is_current("launched_at") | p.is_current("deadline_at")

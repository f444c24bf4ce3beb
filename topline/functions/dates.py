"""Date arithmetic for restatement windows and freshness lookbacks.

Windows are turned into date literals on the driver, so a filter on a date column
reaches the Parquet scan as pushed filters and, on a table partitioned by that
column, as partition filters.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from topline.config import RESTATEMENT_WINDOWS

Windows = Sequence[tuple[int, int]] | None


def _as_date(value: _dt.date | str) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def window_bounds(as_of: _dt.date | str, windows: Windows = RESTATEMENT_WINDOWS) -> list[tuple[_dt.date, _dt.date]]:
    """Inclusive (first, last) dates of each window, given as (nearest, farthest) days back."""
    day = _as_date(as_of)
    if windows is None:
        return []
    bounds = []
    for near, far in windows:
        lo, hi = sorted((near, far))
        bounds.append((day - _dt.timedelta(days=hi), day - _dt.timedelta(days=lo)))
    return bounds


def window_dates(as_of: _dt.date | str, windows: Windows = RESTATEMENT_WINDOWS) -> list[_dt.date]:
    """Every date covered by the windows, once, in ascending order."""
    days: set[_dt.date] = set()
    for lo, hi in window_bounds(as_of, windows):
        days.update(lo + _dt.timedelta(days=i) for i in range((hi - lo).days + 1))
    return sorted(days)


def in_windows(col: Column | str, as_of: _dt.date | str, windows: Windows = RESTATEMENT_WINDOWS) -> Column:
    """True when the date lies inside any window; ``windows=None`` keeps every date."""
    c = F.col(col) if isinstance(col, str) else col
    if windows is None:
        return F.lit(True)
    cond = None
    for lo, hi in window_bounds(as_of, windows):
        part = c.between(F.lit(lo), F.lit(hi))
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def window_id(col: Column | str, as_of: _dt.date | str, windows: Windows = RESTATEMENT_WINDOWS) -> Column:
    """1-based number of the first window holding the date, null outside all windows."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, (lo, hi) in enumerate(window_bounds(as_of, windows), start=1):
        expr = (F.when if expr is None else expr.when)(c.between(F.lit(lo), F.lit(hi)), F.lit(i))
    return expr if expr is not None else F.lit(None).cast("int")


def days_back(col: Column | str, as_of: _dt.date | str) -> Column:
    """Whole days from the date to the run date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.datediff(F.lit(_as_date(as_of)), c)


def in_lookback(col: Column | str, as_of: _dt.date | str, days: int) -> Column:
    """Dates on or after ``as_of - days``, with no upper bound."""
    c = F.col(col) if isinstance(col, str) else col
    return c >= F.lit(_as_date(as_of) - _dt.timedelta(days=days))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def shift(day: _dt.date | str, days: int) -> _dt.date:
    return _as_date(day) + _dt.timedelta(days=days)


def as_date(value: _dt.date | str) -> _dt.date:
    return _as_date(value)

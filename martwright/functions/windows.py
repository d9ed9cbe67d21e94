"""Date windows used by loading, modelling, checking and publishing.

All bounds are inclusive.  A window is a pair of Python ``datetime.date``
values, resolved once per run so that every step of a run sees the same one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LOOKBACK_DAYS = 183


def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``YYYY-MM-DD`` string; reject anything else."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.date.fromisoformat(value.strip())
    raise TypeError(f"not a date: {value!r}")


def rolling_window(as_of=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> tuple[dt.date, dt.date]:
    """The default load window: ``as_of`` (today if None) minus ``lookback_days`` through ``as_of``."""
    end = dt.date.today() if as_of is None else as_date(as_of)
    return end - dt.timedelta(days=lookback_days), end


def window_dated(c: Column, start, end) -> Column:
    """True for dates inside ``[start, end]``; undated (NULL) rows are dropped."""
    return c.between(F.lit(as_date(start)), F.lit(as_date(end))) & c.isNotNull()


def window_or_undated(c: Column, start, end) -> Column:
    """True for dates inside ``[start, end]`` and for undated (NULL) rows."""
    return c.between(F.lit(as_date(start)), F.lit(as_date(end))) | c.isNull()

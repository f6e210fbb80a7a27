"""Clock and date arithmetic on timestamps without a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def current_time(as_of: dt.datetime | None = None) -> Column:
    """The load clock: ``as_of`` when given, else the local wall-clock time at
    query start, one value shared by every row of the query."""
    if as_of is not None:
        return F.lit(as_of).cast("timestamp_ntz")
    return F.localtimestamp()


def date_add_days(ts, days) -> Column:
    """Add a signed, possibly fractional day count, the fraction dropped toward zero."""
    n = (F.lit(days) if isinstance(days, (int, float)) else _col(days)).cast("double").cast("int")
    return F.timestamp_add("DAY", n, _col(ts).cast("timestamp_ntz"))


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(_col(end), _col(start))

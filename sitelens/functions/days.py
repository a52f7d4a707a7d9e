"""Day arithmetic. Reports use three different notions of a day; each has one helper.

* Elapsed days between two instants: whole 24-hour periods, truncated toward zero.
* Calendar days between the UTC dates of two instants: midnights crossed.
* Days between two DATE values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def elapsed_days(later_ms: Column, earlier_ms: Column) -> Column:
    """Whole elapsed days between two epoch-millisecond instants, rounded toward zero."""
    diff = later_ms - earlier_ms
    return F.when(diff >= 0, F.floor(diff / MS_PER_DAY)).otherwise(-F.floor(-diff / MS_PER_DAY)).cast("bigint")


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant, whatever the session's time zone."""
    return F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(ms / MS_PER_DAY).cast("int"))


def midnights_between(later_ms: Column, earlier_ms: Column) -> Column:
    """UTC midnights crossed between two instants."""
    return F.datediff(utc_date(later_ms), utc_date(earlier_ms)).cast("bigint")


def as_of_millis(as_of: str) -> Column:
    """An ISO instant (or date) as epoch milliseconds, in UTC."""
    at = dt.datetime.fromisoformat(as_of)
    return F.lit(int((at if at.tzinfo else at.replace(tzinfo=dt.UTC)).timestamp() * 1000))


def date_lit(d: str) -> Column:
    return F.to_date(F.lit(d))

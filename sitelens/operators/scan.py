"""Date-scoped selection of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.days import date_lit

SCOPES = ("user", "session", "page", "event")


def scoped_scan(log: DataFrame, start: str, end: str, scope: str = "session") -> DataFrame:
    """Rows whose `<scope>_date` lies in [start, end]; an unknown scope selects nothing.

    `user` scope returns the whole history of clients first seen in the range.
    The filter is a plain column predicate, so it reaches the Parquet scan and,
    for `event` scope on a log partitioned by `event_date`, prunes partitions.
    """
    if scope not in SCOPES:
        return log.where(F.lit(False))
    return log.where(F.col(f"{scope}_date").between(date_lit(start), date_lit(end)))


def session_scope(log: DataFrame, start: str, end: str) -> DataFrame:
    return scoped_scan(log, start, end, "session")

"""Calendar buckets of instants, computed in UTC whatever the session zone.

Each expression goes through epoch seconds, which carry no zone, so a report
bucketed by day, hour, week or month gives the same rows on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The start of the UTC hour of an instant, as an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_month(ts: str | Column) -> Column:
    """The first day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "MM")


def utc_week(ts: str | Column) -> Column:
    """The Monday starting the ISO week (UTC) of an instant."""
    return F.trunc(utc_date(ts), "week")

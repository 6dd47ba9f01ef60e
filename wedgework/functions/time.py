"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of length ``duration`` from the epoch to ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_microseconds(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period at ``period_index``."""
    return F.timestamp_micros(period_index * to_microseconds(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )

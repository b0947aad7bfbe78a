"""Date and time arithmetic in UTC, independent of the session time zone."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    timestamp_millis,
    unix_millis,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def period_number(epoch_ms: Column, period_ms: int) -> Column:
    """Return the index of the fixed-length period containing `epoch_ms`, counted from the Unix epoch."""
    return floor(epoch_ms / period_ms)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        period_number(unix_millis(timestamp), DAY_MS).cast("int")
    )


def is_on_utc_days(timestamp_col: str, days: Sequence[datetime.date]) -> Column:
    """Check whether a timestamp's UTC date is in `days`. The bound on the raw column lets scans skip older files."""
    lower_bound = datetime.datetime.combine(min(days), datetime.time(), datetime.UTC)
    return (col(timestamp_col) >= lower_bound) & utc_day(timestamp_col).isin(*days)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_millis(period_number(unix_millis(timestamp), HOUR_MS) * HOUR_MS)

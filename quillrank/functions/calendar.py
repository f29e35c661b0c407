"""Calendar buckets that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, pmod, unix_seconds

_SECONDS_PER_DAY = 86_400
_EPOCH_DAYS_AFTER_MONDAY = 3


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the UTC date of ``timestamp``."""
    epoch_day = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return date_from_unix_date(
        epoch_day - pmod(epoch_day + _EPOCH_DAYS_AFTER_MONDAY, lit(7))
    )


def period_start(year: Column, period_years: int) -> Column:
    """Round ``year`` down to a multiple of ``period_years``."""
    return (floor(year / period_years) * period_years).cast("int")

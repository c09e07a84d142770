"""Epoch seconds to calendar dates, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(seconds: Column | str) -> Column:
    """The UTC calendar date containing an epoch second.

    Day arithmetic instead of ``to_date(timestamp_seconds(x))``: the latter follows the
    session time zone. Flooring keeps dates before 1970 right. Null gives null.
    """
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    days = F.floor(col / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)

"""Calendar periods in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def truncate_to_period(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its UTC ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    epoch_day = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return F.trunc(F.date_from_unix_date(epoch_day), period)

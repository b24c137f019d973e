"""Date helpers that are independent of the session time zone for ``timestamp_ntz`` values."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, to_date, trunc


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. ``lit`` would treat a naive datetime as local time."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")

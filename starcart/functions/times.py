"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, hour, make_dt_interval, to_date, trunc

SECONDS_PER_DAY = 86_400


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate to the hour without ``date_trunc``, which depends on the session time zone."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))


def elapsed_days(start: str, end: str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional days."""
    seconds = (col(end) - col(start)).cast("decimal(18, 6)")
    return seconds.cast("double") / SECONDS_PER_DAY

"""Event time and calendar columns.

Dates and hours follow the session time zone, so jobs pin it to UTC with
``fraylake.session.use_utc`` before building plans.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds representable as a Spark timestamp (0001-01-01 to 9999-12-31).
MIN_TIMESTAMP_MS = -62_135_596_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999


def event_time(ts_ms="ts") -> Column:
    """Timestamp of epoch milliseconds, exact to the millisecond.

    Values outside Spark's timestamp range give null instead of an overflow.
    """
    ts = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.when(
        ts.between(F.lit(MIN_TIMESTAMP_MS), F.lit(MAX_TIMESTAMP_MS)), F.timestamp_millis(ts)
    )


def event_date(ts_ms="ts") -> Column:
    """Date of epoch milliseconds in the session zone."""
    return F.to_date(event_time(ts_ms))


def hour_of_day(t="event_time") -> Column:
    return F.hour(F.col(t) if isinstance(t, str) else t).cast("int")


def day_of_week(t="event_time") -> Column:
    """Day of week, Sunday 1 to Saturday 7."""
    return F.dayofweek(F.col(t) if isinstance(t, str) else t).cast("int")


def is_weekend(t="event_time") -> Column:
    return day_of_week(t).isin(1, 7)

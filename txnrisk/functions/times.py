"""UTC date and time helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_millis,
    unix_millis,
)

from txnrisk.functions.numbers import ColumnOrName, floor_to_multiple, integer_divide

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def period_start(timestamp: ColumnOrName, period_ms: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return timestamp_millis(floor_to_multiple(unix_millis(timestamp), period_ms))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = integer_divide(
        floor_to_multiple(unix_millis(timestamp), DAY_MS), DAY_MS
    )
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp's UTC date and hour as a directory name, e.g. 2025-01-02-03."""
    hour = integer_divide(pmod(unix_millis(timestamp), lit(DAY_MS)), HOUR_MS)
    return concat(
        utc_date(timestamp).cast("string"), lit("-"), lpad(hour.cast("string"), 2, "0")
    )

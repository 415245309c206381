"""Date and time expressions in UTC.

Feed timestamps are wall-clock times labelled UTC, so every day has 24 hours. These expressions work on epoch
seconds, which makes them independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS)


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of days since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / DAY_SECONDS)


def from_epoch_hour(hours: Column) -> Column:
    return F.timestamp_seconds(hours * HOUR_SECONDS)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(timestamp).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(epoch_hour(timestamp), 24).cast("int")


def floor_hour(timestamp: Column | str) -> Column:
    return from_epoch_hour(epoch_hour(timestamp))


def floor_half_day(timestamp: Column | str) -> Column:
    """Truncate a timestamp to 00:00 for hours 0 to 11, or to 12:00 for hours 12 to 23."""
    return from_epoch_hour(F.floor(epoch_hour(timestamp) / 12) * 12)


def start_of_day(date: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * DAY_SECONDS)


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(timestamp) + hours * HOUR_SECONDS)


def parse_time(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a UTC timestamp, returning null for invalid input."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return year, month, day-of-month and hour expressions for `DataFrame.withColumns`."""
    date = utc_date(timestamp)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": hour_of_day(timestamp),
    }


def from_calendar_parts() -> Column:
    """Build a timestamp from the columns produced by `calendar_parts`."""
    return add_hours(start_of_day(F.make_date("year", "month", "day")), F.col("hour"))

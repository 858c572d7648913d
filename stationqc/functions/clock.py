"""Date and time expressions for logger data, in local standard time stored as TIMESTAMP_NTZ.

No expression converts to a time-zone-aware timestamp, so results are independent of the session
time zone and daylight saving time. Invalid date or time values return null instead of raising.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_YEAR = 1900
MAX_YEAR = 2999

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_from_day_of_year(year: Column, day_of_year: Column) -> Column:
    """Build a date from a year and a 1-based day of year, or null if the date is invalid."""
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    is_valid_date = year.between(MIN_YEAR, MAX_YEAR) & day_of_year.between(
        1, 365 + is_leap.cast("int")
    )
    return F.when(
        is_valid_date,
        F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day_of_year - 1),
    )


def is_on_the_hour(hhmm: Column) -> Column:
    """Check whether an HHMM value marks the end of an hour. True for 2500, false for 0."""
    return (hhmm % 100 == 0) & (hhmm != 0)


def is_time_of_day(hhmm: Column) -> Column:
    """Check whether an HHMM value is a valid time from 00:00 to 24:00 inclusive."""
    return hhmm.between(0, 2400) & (hhmm % 100 < 60)


def interval_start_hour(hhmm: Column) -> Column:
    """Return a record's start hour. Loggers record the end time: 100 gives 0, 2400 gives 23."""
    return (hhmm / 100).cast("int") - 1


def make_hour_timestamp(date: Column, hour: Column) -> Column:
    """Build a timestamp from a date and an hour, or null if the hour is outside 0 to 23."""
    return F.when(hour.between(0, 23), date.cast("timestamp_ntz") + hours(hour))


def make_minute_timestamp(year: Column, day_of_year: Column, hhmm: Column) -> Column:
    """Build a rain record's timestamp, or null if invalid. 2400 rolls over to the next day."""
    since_midnight = minutes(F.floor(hhmm / 100) * 60 + hhmm % 100)
    return F.when(
        is_time_of_day(hhmm),
        date_from_day_of_year(year, day_of_year).cast("timestamp_ntz") + since_midnight,
    )


def hours(count: Column | int) -> Column:
    """Return an interval of `count` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def minutes(count: Column | int) -> Column:
    """Return an interval of `count` minutes."""
    return F.expr("INTERVAL 1 MINUTE") * count


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to fractional seconds since the Unix epoch."""
    return (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(18, 6)")


def to_epoch_minutes(timestamp: Column) -> Column:
    """Convert a timestamp to whole epoch minutes, so consecutive minutes differ by one."""
    return F.floor((timestamp - timestamp_ntz_literal(_EPOCH)).cast("bigint") / 60)


def to_epoch_hours(timestamp: Column) -> Column:
    """Convert a timestamp to whole epoch hours, so consecutive hours differ by one."""
    return F.floor((timestamp - timestamp_ntz_literal(_EPOCH)).cast("bigint") / 3600)


def from_epoch_minutes(epoch_minutes: Column) -> Column:
    """Convert epoch minutes to a timestamp. Inverse of `to_epoch_minutes`."""
    return timestamp_ntz_literal(_EPOCH) + minutes(epoch_minutes)


def from_epoch_hours(epoch_hours: Column) -> Column:
    """Convert epoch hours to a timestamp. Inverse of `to_epoch_hours`."""
    return timestamp_ntz_literal(_EPOCH) + hours(epoch_hours)


def minute_to_hour_start(minute_at: Column) -> Column:
    """Return the start of the end-inclusive hourly window containing a rain record's minute."""
    return from_epoch_hours(F.floor((to_epoch_minutes(minute_at) - 1) / 60))

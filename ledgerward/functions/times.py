"""Helpers for timezone-naive timestamps, independent of the session time zone and parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHORT_TIMESTAMP_PATTERN = r"\A\d\d?/\d\d?/\d\d \d\d?:\d\d\z"
_CENTURY_PREFIX = "20"


def parse_short_time(text: Column) -> Column:
    """Parse `M/d/yy H:mm`, such as `12/4/22 8:05`, as a timestamp in 2000-2099.

    Surrounding spaces and leading zeros are allowed. Other formats and invalid timestamps return null.
    """
    text = F.trim(text)
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_and_time = F.substring_index(text, "/", -1)
    year = year_and_time.substr(1, 2)
    time_of_day = year_and_time.substr(3, 6)
    iso = F.concat(F.lit(_CENTURY_PREFIX), year, F.lit("-"), month_and_day, time_of_day)
    return F.when(text.rlike(_SHORT_TIMESTAMP_PATTERN), iso.try_cast("timestamp_ntz"))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounded down."""
    days = F.unix_date(timestamp.cast("date")).cast("bigint")
    return (
        days * 86_400
        + F.hour(timestamp) * 3_600
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert the epoch seconds returned by `to_epoch_seconds` back to a timestamp."""
    return F.timestamp_add("SECOND", seconds, _epoch())


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a `timestamp_ntz` in UTC, which unlike local time has no DST shifts."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that orders later timestamps first."""
    return _epoch() - timestamp


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
